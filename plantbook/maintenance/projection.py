"""Project the maintenance schedule and workload, assuming all future work is completed on time."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame

from plantbook.functions.dates import sql_literal
from plantbook.functions.recurrence import get_rule_interval
from plantbook.maintenance.schedule import due_times
from plantbook.operators.relational import named, summarize
from plantbook.sources.schemas import EVENTS, RULES, TASKS
from plantbook.sources.tables import Tables

_MIN_DAYS_IN_MONTH = 28


def occurrences(tables: Tables, as_of: datetime, before: date) -> DataFrame:
    """Return each task's `planned_at` times before the given date, numbered by `occurrence`, with owner and estimate.

    The first occurrence is the due time, or `as_of` if overdue. Each later one is computed from the previous one, so
    the rule that is due first may change, and month-end clamping carries over. Only positive intervals are used.
    """
    filtered = {
        TASKS: tables[TASKS],
        RULES: tables[RULES].filter(get_rule_interval() > 0),
        EVENTS: tables[EVENTS],
    }
    end = sql_literal(datetime.combine(before, time.min))
    task_cols = ("task_id", "responsible_operator_id", "estimated_minutes")
    starts = due_times(filtered).selectExpr(
        *task_cols,
        f"if(next_due_at < {sql_literal(as_of)}, {sql_literal(as_of)}, next_due_at) AS first",
        "get(day_steps, 0) AS days",
        "get(month_steps, 0) AS months",
    )

    # If the day interval is always the shortest, occurrences are evenly spaced. Otherwise every interval is long,
    # so there are few enough occurrences to compute iteratively.
    fixed_interval_sql = f"""
        transform(sequence(0, datediff({sql_literal(before)}, date(first)) - 1, days),
                  offset -> timestampadd(DAY, offset, first))"""
    last_time = "element_at(times, -1)"
    next_time = f"least(timestampadd(DAY, days, {last_time}), timestampadd(MONTH, months, {last_time}))"
    iterative_sql = f"""
        aggregate(sequence(0, {(before - as_of.date()).days // _MIN_DAYS_IN_MONTH}), array(first),
                  (times, _) -> if({next_time} < {end}, array_append(times, {next_time}), times))"""
    times_sql = f"if(months IS NULL OR days <= {_MIN_DAYS_IN_MONTH} * months, {fixed_interval_sql}, {iterative_sql})"
    exploded = starts.filter(f"first < {end}").selectExpr(
        *task_cols, f"posexplode({times_sql}) AS (place, planned_at)"
    )
    return exploded.selectExpr(*task_cols, "place + 1 AS occurrence", "planned_at")


def weekly_workload(occurrences_df: DataFrame) -> DataFrame:
    """Aggregate `occurrences` into jobs, tasks and minutes per owner and week. Unassigned tasks form one group."""
    week_start_sql = "date_sub(date(planned_at), weekday(date(planned_at)))"
    return summarize(
        occurrences_df,
        named(operator_id="responsible_operator_id", week_start=week_start_sql),
        job_count="count(*)",
        task_count="count(DISTINCT task_id)",
        planned_minutes="coalesce(sum(estimated_minutes), 0)",
        unestimated_jobs="count_if(estimated_minutes IS NULL)",
    )
