"""Initialise a maintenance store from a catalogue."""

from datetime import datetime

from pyspark.sql import DataFrame

from plantbook.maintenance.baselines import load_baselines, default_anchors
from plantbook.maintenance.catalog import Catalog, load_catalog, with_stored_ids
from plantbook.maintenance.records import create_tables
from plantbook.maintenance.schedule import due_times, publish_next_due
from plantbook.operators.relational import summarize
from plantbook.sources.schemas import EVENTS, RULES, TASKS
from plantbook.sources.store import TableStore
from plantbook.sources.tables import Tables


def set_up_maintenance(
    store: TableStore,
    catalog: Catalog,
    as_of: datetime,
    baseline_dates: DataFrame | None = None,
) -> None:
    """Create the tables, load tasks, rules and baselines, and publish the next-due view.

    `baseline_dates` optionally maps a catalogue `task_id` to a `fixed_date` for its baseline. If a task has several,
    the earliest is used. Each step only inserts missing data, so reruns with the same `as_of` are idempotent.
    """
    create_tables(store)
    load_catalog(store, catalog, as_of)
    anchors = default_anchors(store)
    if baseline_dates is not None:
        fixed_dates = summarize(
            with_stored_ids(baseline_dates, catalog, store),
            ["task_id"],
            fixed_date="min(fixed_date)",
        )
        anchors = anchors.join(fixed_dates, "task_id", "left")
    load_baselines(store, anchors, as_of)
    publish_next_due(store)


def plan_overview(tables: Tables) -> DataFrame:
    """Return each stored task with its department, rule count, completion count and next due time."""
    return (
        tables[TASKS]
        .selectExpr("id AS task_id", "title", "department_id")
        .join(
            summarize(tables[RULES], ["task_id"], rule_count="count(*)"),
            "task_id",
            "left",
        )
        .join(
            summarize(tables[EVENTS], ["task_id"], event_count="count(*)"),
            "task_id",
            "left",
        )
        .join(due_times(tables).select("task_id", "next_due_at"), "task_id", "left")
        .fillna(0, ["rule_count", "event_count"])
    )
