"""Streaming jobs for maintenance completion events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plantbook.maintenance.schedule import (
    last_completions,
    planned_tasks,
    with_due_time,
)
from plantbook.operators.relational import summarize
from plantbook.sources.schemas import RULES, TASKS
from plantbook.sources.store import TableStore
from plantbook.sources.tables import Tables
from plantbook.streaming.feeds import deduplicate_stream
from plantbook.streaming.lookups import StaticLookup
from plantbook.streaming.sinks import RollingTable

DUE_TIMES = RollingTable(
    "live_next_due",
    "task_id bigint, last_done_at timestamp_ntz, next_due_at timestamp_ntz",
    key=("task_id",),
    merge={
        "last_done_at": "max(last_done_at)",
        "next_due_at": "max(struct(last_done_at, next_due_at)).next_due_at",
    },
)
COMPLETION_WINDOWS = RollingTable(
    "live_completion_windows",
    "period_start date, department_id bigint, completion_count bigint, total_minutes bigint",
    key=("period_start", "department_id"),
    merge={
        "completion_count": "sum(completion_count)",
        "total_minutes": "sum(total_minutes)",
    },
)


def stream_due_times(
    events: DataFrame,
    tables: Tables,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update `DUE_TIMES` for the planned tasks in `tables`. Older completions never override newer ones."""
    planned_df = planned_tasks(tables[TASKS], tables[RULES]).select(
        "task_id", "created_at", "day_steps", "month_steps"
    )
    task_lookup = StaticLookup(planned_df, "task_id")

    def compute_due_times(tasks_df: DataFrame) -> DataFrame:
        return with_due_time(tasks_df).select("task_id", "last_done_at", "next_due_at")

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        return compute_due_times(batch_df.join(task_lookup.near(batch_df), "task_id"))

    initial_df = compute_due_times(
        planned_df.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS last_done_at")
    )
    return DUE_TIMES.follow(
        last_completions(events), store, compute_changes, trigger_interval, initial_df
    )


def stream_completion_windows(
    events: DataFrame,
    tasks: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
    window_days: int = 7,
) -> StreamingQuery:
    """Incrementally update `COMPLETION_WINDOWS` with distinct completions per department over daily sliding windows.

    Windows span `window_days` wall-clock dates and are built from daily totals, avoiding time zones and event fan-out.
    """
    estimates_df = tasks.selectExpr(
        "id AS task_id", "department_id", "coalesce(estimated_minutes, 0) AS estimate"
    )
    task_lookup = StaticLookup(estimates_df, "task_id")

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        task_counts_df = summarize(batch_df, ["task_id", "day"], times="count(*)").join(
            task_lookup.near(batch_df), "task_id"
        )
        daily_totals_df = summarize(
            task_counts_df,
            ["day", "department_id"],
            completion_count="sum(times)",
            total_minutes="sum(times * estimate)",
        )
        window_starts_sql = f"explode(transform(sequence(0, {window_days - 1}), back -> date_sub(day, back))) AS period_start"
        return COMPLETION_WINDOWS.current(
            daily_totals_df.selectExpr(window_starts_sql, "*")
        )

    deduplicated_df = deduplicate_stream(
        events.select("task_id", "done_at")
    ).selectExpr("task_id", "date(done_at) AS day")
    return COMPLETION_WINDOWS.follow(
        deduplicated_df, store, compute_changes, trigger_interval
    )
