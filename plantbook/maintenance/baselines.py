"""Baseline completions: synthetic events that set the start date of a task's maintenance cycle."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from plantbook.functions.dates import month_start, sql_literal
from plantbook.maintenance.records import conform_to_table, with_new_ids
from plantbook.operators.relational import (
    anti_join,
    conform_to_schema,
    named,
    skew_join,
    summarize,
    union_all,
)
from plantbook.sources.schemas import EVENTS, RULES, TASKS
from plantbook.sources.scratch import materialize
from plantbook.sources.store import TableStore
from plantbook.sources.tables import Tables

# Baselines default to 08:00 on 1 January of next year, or 1 June for yearly tasks.
BASELINE_HOUR = 8
DEFAULT_MONTH = 1
YEARLY_MONTH = 6
BASELINE_NOTE = "AUTO_SEED baseline "


def yearly_tasks(tables: Tables) -> DataFrame:
    """Return the `task_id` of every existing task, active or not, that has an active yearly rule."""
    yearly_task_ids = (
        tables[RULES]
        .filter("active = 1 AND kind = 'YEARLY'")
        .select("task_id")
        .distinct()
    )
    return (
        tables[TASKS]
        .selectExpr("id AS task_id")
        .join(yearly_task_ids, "task_id", "left_semi")
    )


def default_anchors(tables: Tables) -> DataFrame:
    """Return an anchor for every active task, with `month` set to June for yearly tasks."""
    yearly_anchors = yearly_tasks(tables).withColumn("month", lit(YEARLY_MONTH))
    return (
        tables[TASKS]
        .filter("active = 1")
        .selectExpr("id AS task_id")
        .join(yearly_anchors, "task_id", "left")
    )


def load_baselines(store: TableStore, anchors: DataFrame, as_of: datetime) -> DataFrame:
    """Append a baseline for each anchor whose task has no completion on that date, and return the appended events.

    An anchor is a `task_id` with an optional `month` (in the year after `as_of`) or `fixed_date`. The year is
    relative to `as_of`, so rerunning the load in a later year postpones the tasks.
    """
    with store.publish() as publication:
        return publication.append(EVENTS, _missing_baselines(store, anchors, as_of))


def reanchor(
    store: TableStore,
    task_ids: DataFrame,
    as_of: datetime,
    from_month: int = DEFAULT_MONTH,
    to_month: int = YEARLY_MONTH,
) -> DataFrame:
    """Atomically delete the tasks' completions in `from_month` of next year and add baselines in `to_month`.

    Returns one row per `task_id` with `deleted_events`, `added_events`, and the resulting `events_after` and
    `last_done_at` read back from the store.
    """
    if from_month == to_month:
        raise ValueError("tasks can only be moved to a different month")
    target_ids = materialize(task_ids.select("task_id").distinct())
    first_day = date(as_of.year + 1, from_month, 1)
    start, end = (
        sql_literal(datetime.combine(month_start(first_day, offset), time.min))
        for offset in (0, 1)
    )
    in_old_month = f"done_at >= {start} AND done_at < {end}"

    old_month_events = store[EVENTS].filter(in_old_month)
    deleted = skew_join(
        old_month_events, target_ids, "task_id", "left_semi", salt_from=old_month_events
    )
    baselines = _missing_baselines(
        store, target_ids.withColumn("month", lit(to_month)), as_of
    )
    with store.publish() as publication:
        publication.delete(EVENTS, deleted.select("id"))
        added = publication.append(EVENTS, baselines)

    changes = [
        deleted.selectExpr("task_id", "true AS was_deleted"),
        added.selectExpr("task_id", "true AS was_added"),
    ]
    task_stats = summarize(
        union_all([store[EVENTS].select("task_id", "done_at"), *changes]),
        ["task_id"],
        deleted_events="count(was_deleted)",
        added_events="count(was_added)",
        events_after="count(done_at)",
        last_done_at="max(done_at)",
    )
    return task_stats.join(target_ids, "task_id", "left_semi")


def _missing_baselines(
    store: TableStore, anchors: DataFrame, as_of: datetime
) -> DataFrame:
    conformed_anchors = conform_to_schema(
        anchors, {"task_id": "bigint", "month": "int", "fixed_date": "date"}
    )
    date_sql = f"coalesce(fixed_date, make_date({as_of.year + 1}, coalesce(month, {DEFAULT_MONTH}), 1))"
    anchor_dates = conformed_anchors.select("task_id", *named(day=date_sql))

    # Most baselines are in the future, so a lower bound on the scan prunes nearly all historical events.
    earliest = datetime.combine(
        anchor_dates.agg(F.min("day")).first()[0] or date.max, time.min
    )
    existing = (
        store[EVENTS]
        .filter(f"done_at >= {sql_literal(earliest)}")
        .selectExpr("task_id", "date(done_at) AS day")
    )
    missing = anti_join(anchor_dates.distinct(), existing, ["task_id", "day"])
    baselines = with_new_ids(missing, ["task_id", "day"], store, EVENTS).selectExpr(
        "id",
        "task_id",
        f"make_timestamp_ntz(year(day), month(day), day(day), {BASELINE_HOUR}, 0, 0) AS done_at",
        f"'{BASELINE_NOTE}' || string(day) AS notes",
    )
    return conform_to_table(baselines, EVENTS, as_of)
