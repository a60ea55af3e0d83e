"""Schedule compliance metrics: currently overdue tasks, historical backlog and late completions."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lead

from plantbook.functions.dates import sql_literal, within_horizon, year_month
from plantbook.functions.recurrence import earliest_next_occurrence
from plantbook.maintenance.schedule import (
    due_times,
    planned_tasks,
    with_area,
    with_due_time,
)
from plantbook.operators.relational import named, skew_join, summarize, union_all
from plantbook.operators.running import RunningAggregate, with_running_aggregates
from plantbook.sources.schemas import EVENTS, RULES, TASKS
from plantbook.sources.tables import Tables, create_small_table


def overdue_by_area(tables: Tables, as_of: datetime, horizon_days: int) -> DataFrame:
    """Count tasks with a due time per area: total, overdue by age (up to 7, 7 to 30, over 30 days) and due soon."""
    now, week_ago, month_ago = (
        sql_literal(as_of - timedelta(days)) for days in (0, 7, 30)
    )
    tasks = with_area(
        due_times(tables).filter("next_due_at IS NOT NULL"), tables["departments"]
    )
    return summarize(
        tasks.withColumn(
            "in_horizon", within_horizon("next_due_at", as_of, horizon_days)
        ),
        ["area"],
        task_count="count(*)",
        overdue_to_7=f"count_if(next_due_at >= {week_ago} AND next_due_at < {now})",
        overdue_to_30=f"count_if(next_due_at >= {month_ago} AND next_due_at < {week_ago})",
        overdue_longer=f"count_if(next_due_at < {month_ago})",
        due_soon=f"count_if(next_due_at >= {now} AND in_horizon)",
        overdue_minutes=f"coalesce(sum(estimated_minutes) FILTER (WHERE next_due_at < {now}), 0)",
    )


def completion_cycles(tables: Tables, as_of: datetime) -> DataFrame:
    """Return one row per planned task and distinct completion time up to `as_of`, with the task's columns.

    A cycle runs from `started_at` (the previous completion, or the task's creation time) to `done_at`. It is late
    when `days_late`, the calendar days since its `deadline` under the current rules, is positive.
    """
    completions = (
        tables[EVENTS]
        .filter(f"done_at <= {sql_literal(as_of)}")
        .select("task_id", "done_at", "id")
    )
    lagged = with_running_aggregates(
        completions,
        ["task_id"],
        ["done_at", "id"],
        previous=RunningAggregate("max", "done_at", rows="before"),
    )
    deduplicated = lagged.filter("NOT previous <=> done_at").drop("id")
    return (
        skew_join(
            deduplicated,
            planned_tasks(tables[TASKS], tables[RULES]),
            "task_id",
            salt_from=completions,
        )
        .withColumn("started_at", expr("coalesce(previous, created_at)"))
        .withColumn("deadline", earliest_next_occurrence("started_at"))
        .filter("deadline IS NOT NULL")
        .withColumn("days_late", expr("datediff(date(done_at), date(deadline))"))
    )


def monthly_compliance(completed_cycles: DataFrame) -> DataFrame:
    """Return the cycle count, late count and mean delay of late cycles per completion month and department."""
    return summarize(
        completed_cycles,
        [*named(year_month=year_month("date(done_at)")), "department_id"],
        cycle_count="count(*)",
        late_count="count_if(days_late > 0)",
        mean_days_late="avg(days_late) FILTER (WHERE days_late > 0)",
    )


def daily_backlog(tables: Tables, first_day: date, as_of: datetime) -> DataFrame:
    """Return point-in-time counts of planned and overdue tasks for each day from `first_day` to `as_of`.

    Each day is evaluated at the time of day of `as_of`. To avoid cross joining tasks with days, each task emits
    deltas on the days it enters or leaves a count. The deltas are summed per day, then accumulated.
    """
    start = sql_literal(first_day)
    end = sql_literal(as_of.date() + timedelta(days=1))
    run_time_micros = (as_of - datetime.combine(as_of.date(), time.min)) // timedelta(
        microseconds=1
    )

    def next_run_date_sql(column: str, inclusive: bool = False) -> str:
        return f"greatest(date_add(date({column} - INTERVAL {run_time_micros + inclusive} MICROSECONDS), 1), {start})"

    # Keep the latest completion visible to each run. An earlier sentinel row represents "no completion yet".
    latest_completions = summarize(
        tables[EVENTS].filter(f"done_at <= {sql_literal(as_of)}"),
        ["task_id", *named(seen_from=next_run_date_sql("done_at", inclusive=True))],
        last_done_at="max(done_at)",
    )
    sentinel_rows = tables[TASKS].selectExpr(
        "id AS task_id", f"date_sub({start}, 1) AS seen_from"
    )
    anchors = union_all([latest_completions, sentinel_rows]).withColumn(
        "seen_until",
        lead("seen_from").over(Window.partitionBy("task_id").orderBy("seen_from")),
    )
    intervals = with_due_time(
        anchors.join(planned_tasks(tables[TASKS], tables[RULES]), "task_id")
    ).selectExpr(
        "next_due_at",
        "bigint(coalesce(estimated_minutes, 0)) AS estimate",
        f"greatest(seen_from, {next_run_date_sql('created_at', inclusive=True)}) AS planned_from",
        f"coalesce(seen_until, {end}) AS planned_until",
        f"least(greatest(planned_from, {next_run_date_sql('next_due_at')}), planned_until) AS overdue_from",
    )
    deltas = intervals.filter(
        "next_due_at IS NOT NULL AND planned_from < planned_until"
    ).selectExpr(
        """stack(3, planned_from, 1, 0, 0L,
                    overdue_from, 0, 1, estimate,
                    planned_until, -1, -1, -estimate) AS (day, planned, overdue, minutes)"""
    )
    daily_deltas = summarize(
        deltas,
        ["day"],
        planned="sum(planned)",
        overdue="sum(overdue)",
        minutes="sum(minutes)",
    )
    padded = union_all(
        [
            daily_deltas,
            create_small_table(
                daily_deltas.sparkSession, [{"day": first_day}], "day date"
            ),
        ]
    )
    carried_forward = padded.filter(f"day < {end}").selectExpr(
        f"explode(sequence(unix_date(day), unix_date({end}) - 1)) AS run", "*"
    )
    return summarize(
        carried_forward,
        named(run_date="date_from_unix_date(run)"),
        planned_tasks="coalesce(sum(planned), 0)",
        overdue_tasks="coalesce(sum(overdue), 0)",
        overdue_minutes="coalesce(sum(minutes), 0)",
    )
