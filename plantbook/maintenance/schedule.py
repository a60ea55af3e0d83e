"""Compute each task's next due time. Only tasks and rules with `active = 1` are considered."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower

from plantbook.functions.dates import within_horizon
from plantbook.functions.recurrence import earliest_next_occurrence, step_length_sql
from plantbook.operators.numbering import number_rows
from plantbook.operators.relational import lookup, named, summarize
from plantbook.sources.schemas import EVENTS, RULES, TASKS
from plantbook.sources.store import TableStore
from plantbook.sources.tables import Tables, publish_view

NEXT_DUE_VIEW = "vw_maintenance_next_due"


def planned_tasks(tasks: DataFrame, rules: DataFrame) -> DataFrame:
    """Return active tasks that have an active rule, keyed by `task_id`, with their `day_steps` and `month_steps`.

    Rules are aggregated to one row per task. Of the non-negative intervals in each unit, only the shortest is kept,
    as it is always due first. All distinct negative intervals are kept, because the longest may fall out of range.
    """

    def candidate_steps_sql(column: str) -> str:
        negative = f"if({column} < 0, {column}, NULL)"
        non_negative = f"if({column} >= 0, {column}, NULL)"
        return (
            f"array_compact(array_append(collect_set({negative}), min({non_negative})))"
        )

    steps = rules.filter("active = 1").select(
        "task_id", *named(days=step_length_sql("DAY"), months=step_length_sql("MONTH"))
    )
    task_steps = summarize(
        steps,
        ["task_id"],
        day_steps=candidate_steps_sql("days"),
        month_steps=candidate_steps_sql("months"),
    )
    return (
        tasks.filter("active = 1")
        .withColumnRenamed("id", "task_id")
        .join(task_steps, "task_id")
    )


def last_completions(events: DataFrame) -> DataFrame:
    """Return each task's latest completion as `last_done_at`, including future-dated completions."""
    return summarize(events, ["task_id"], last_done_at="max(done_at)")


def with_due_time(tasks: DataFrame) -> DataFrame:
    """Add `anchor` (the last completion, or the creation time) and `next_due_at` (one interval after `anchor`).

    Missed periods are not caught up. The due time is null when no rule has a valid interval.
    """
    anchored = tasks.withColumn("anchor", expr("coalesce(last_done_at, created_at)"))
    return anchored.withColumn("next_due_at", earliest_next_occurrence("anchor"))


def due_times(tables: Tables) -> DataFrame:
    """Return every planned task with all its columns, its last completion and its next due time."""
    tasks = planned_tasks(tables[TASKS], tables[RULES])
    return with_due_time(
        tasks.join(last_completions(tables[EVENTS]), "task_id", "left")
    )


def publish_next_due(tables: Tables) -> DataFrame:
    """Return each planned task's id, title and next due time, and register the result as a SQL view."""
    return publish_view(
        due_times(tables).select("task_id", "title", "next_due_at"), NEXT_DUE_VIEW
    )


def serve_next_due(store: TableStore, database: str) -> str:
    """Publish the next-due view in a catalog database for all sessions, and return its name.

    The store must hold full copies of its tables, as after `intake.take_in`. The view reflects later store changes.
    """
    anchor = "coalesce(last_done_at, task.created_at)"
    due_sql = f"coalesce({', '.join(f'timestampadd({unit}, {step_length_sql(unit)}, {anchor})' for unit in ('DAY', 'MONTH'))})"
    query = f"""
        SELECT task.id AS task_id, task.title, min(if(year({due_sql}) BETWEEN 1 AND 9999, {due_sql}, NULL)) AS next_due_at
        FROM {TASKS} task
        LEFT JOIN (SELECT task_id, max(done_at) AS last_done_at FROM {EVENTS} GROUP BY task_id) done
               ON done.task_id = task.id
        JOIN (SELECT DISTINCT * EXCEPT (id, created_at) FROM {RULES} WHERE active = 1) rule ON rule.task_id = task.id
        WHERE task.active = 1
        GROUP BY task.id, task.title"""
    with store.publish() as publication:
        publication.keep_view(
            f"{database}.{NEXT_DUE_VIEW}", query, (TASKS, RULES, EVENTS)
        )
    return f"{database}.{NEXT_DUE_VIEW}"


def with_area(tasks: DataFrame, departments: DataFrame) -> DataFrame:
    """Add `department_name` (the minimum per id) and `area`: that name, falling back to the area label, then ''."""
    names = summarize(
        departments, ["department_id"], department_name="min(department_name)"
    )
    area = expr("coalesce(nullif(department_name, ''), area_label, '')")
    return lookup(tasks, names, "department_id").withColumn("area", area)


def due_tasks(tables: Tables, as_of: datetime, horizon_days: int) -> DataFrame:
    """Return tasks that are overdue or due by 00:00 on the last day of the horizon, with area and owner."""
    tasks = due_times(tables).filter(within_horizon("next_due_at", as_of, horizon_days))
    return with_area(tasks, tables["departments"]).select(
        "task_id",
        "title",
        "next_due_at",
        "department_name",
        "area_label",
        "area",
        "responsible_operator_id",
    )


def due_order() -> list[Column]:
    """Return the sort keys for due tasks: due time, case-insensitive title, then id."""
    return [col("next_due_at"), lower("title"), col("task_id")]


def due_list(tables: Tables, as_of: datetime, horizon_days: int) -> DataFrame:
    """Return the due tasks with a global row number in `position`."""
    return number_rows(
        due_tasks(tables, as_of, horizon_days).drop("responsible_operator_id"),
        due_order(),
        "position",
    )
