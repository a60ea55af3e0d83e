"""Entry points for maintenance reports and loads over a directory of Parquet exports.

Loads never modify the source directory. They write to the store at `target`, which layers its changes over the
exported tables. By default, a new store is created in the shared scratch directory.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from plantbook.functions.dates import add_months
from plantbook.maintenance import baselines, compliance, projection, purge, schedule
from plantbook.settings import HORIZON_DAYS, REPORTING_TIME
from plantbook.sources.store import open_store
from plantbook.sources.tables import Source, open_tables


def next_due(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each active task's next due time from its rules and last completion, and publish it as a view."""
    return schedule.publish_next_due(open_tables(spark, source))


def due_list(
    spark: SparkSession,
    source: Source,
    as_of: datetime = REPORTING_TIME,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return overdue and upcoming tasks with their department or area, ranked by urgency."""
    return schedule.due_list(open_tables(spark, source), as_of, horizon_days)


def load_baselines(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Add a baseline for each active task in January of next year (June if yearly), and return the new events."""
    store = open_store(spark, target, open_tables(spark, source))
    return baselines.load_baselines(store, baselines.default_anchors(store), as_of)


def reanchor_tasks(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Move yearly tasks' baselines from January to June of next year, and report the changes per task."""
    store = open_store(spark, target, open_tables(spark, source))
    return baselines.reanchor(store, baselines.yearly_tasks(store), as_of)


def cascade_delete_tasks(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete inactive tasks with their rules, completions and log rows, and return row counts per table."""
    store = open_store(spark, target, open_tables(spark, source))
    return purge.delete_tasks(store, purge.inactive_tasks(store))


def overdue_by_area(
    spark: SparkSession,
    source: Source,
    as_of: datetime = REPORTING_TIME,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Summarize overdue and upcoming tasks per department or area, bucketed by days overdue."""
    return compliance.overdue_by_area(open_tables(spark, source), as_of, horizon_days)


def completion_compliance(
    spark: SparkSession, source: Source, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Report total and late completions per month and department."""
    return compliance.monthly_compliance(
        compliance.completion_cycles(open_tables(spark, source), as_of)
    )


def overdue_backlog_by_day(
    spark: SparkSession, source: Source, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Count overdue tasks at each daily run since 1 January, using only completions up to that run."""
    return compliance.daily_backlog(
        open_tables(spark, source), date(as_of.year, 1, 1), as_of
    )


def schedule_projection(
    spark: SparkSession,
    source: Source,
    as_of: datetime = REPORTING_TIME,
    months: int = 12,
) -> DataFrame:
    """Project each task's occurrences over the next `months` months."""
    occurrences_df = projection.occurrences(
        open_tables(spark, source), as_of, add_months(as_of.date(), months)
    )
    return occurrences_df.select("task_id", "occurrence", "planned_at")


def operator_workload(
    spark: SparkSession,
    source: Source,
    as_of: datetime = REPORTING_TIME,
    weeks: int = 13,
) -> DataFrame:
    """Return planned jobs and minutes per operator and week over the next `weeks` weeks."""
    occurrences_df = projection.occurrences(
        open_tables(spark, source), as_of, as_of.date() + timedelta(weeks=weeks)
    )
    return projection.weekly_workload(occurrences_df)
