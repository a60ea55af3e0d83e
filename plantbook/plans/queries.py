"""Entry points that run the scheduled jobs on a directory of Parquet exports.

The source directory is never modified. Output goes to the store at `target`, which defaults to a new store in the
shared scratch directory.
"""

from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantbook.maintenance.catalog import Catalog
from plantbook.maintenance.schedule import due_tasks
from plantbook.operators.concurrency import run_concurrently
from plantbook.plans.daily import run_daily
from plantbook.plans.maintenance_setup import plan_overview, set_up_maintenance
from plantbook.plans.reminder_run import ReminderSettings, listed_tasks, run_reminders
from plantbook.plans.warehouse_refresh import refresh_if_clean, refresh_warehouse
from plantbook.reminders.outbox import hold_all
from plantbook.reminders.recipients import DistributionList
from plantbook.settings import HORIZON_DAYS, REPORTING_TIME, THROTTLE_DAYS
from plantbook.sources.schemas import RULES, TASKS
from plantbook.sources.scratch import materialize
from plantbook.sources.store import open_store
from plantbook.sources.tables import Source, open_tables, create_small_table

# Sample distribution list, including the blank and duplicate entries typical of manually maintained lists.
SAMPLE_DISTRIBUTION = DistributionList(
    to=" Officina@example.com, ,turni@example.com,officina@EXAMPLE.com",
    cc="turni@example.com",
    bcc="registro@example.com",
)


def warehouse_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Rebuild and publish the full star schema, and return row and rejected-row counts per object."""
    return refresh_warehouse(
        open_tables(spark, source), open_store(spark, target), dry_run
    )


def warehouse_refresh_strict(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Rebuild the warehouse only if staging meets its key constraints, and report the violations."""
    return refresh_if_clean(
        open_tables(spark, source), open_store(spark, target), dry_run
    )


def daily_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = REPORTING_TIME,
    horizon_days: int = HORIZON_DAYS,
    throttle_days: int = THROTTLE_DAYS,
    distribution: DistributionList | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Send reminders to task owners or a distribution list, then rebuild the warehouse, and report both results."""
    settings = ReminderSettings(as_of, horizon_days, throttle_days, distribution)
    return run_daily(
        open_store(spark, target, open_tables(spark, source)), settings, dry_run=dry_run
    ).report


def send_owner_reminders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Remind each owner of their due tasks. Returns each listed task with its delivery status and new log entry."""
    store = open_store(spark, target, open_tables(spark, source))
    run = run_reminders(store, ReminderSettings(as_of))
    return listed_tasks(store, run.settings).join(
        run.logged.select("task_id", "sent_at", "reason"), "task_id", "left"
    )


def send_static_reminders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = REPORTING_TIME,
    distribution: DistributionList = SAMPLE_DISTRIBUTION,
) -> DataFrame:
    """Send all due tasks to a distribution list in one message. Returns the rows appended to the log."""
    store = open_store(spark, target, open_tables(spark, source))
    return run_reminders(
        store, ReminderSettings(as_of, distribution=distribution)
    ).logged


def reminder_run_counters(
    spark: SparkSession,
    source: Source,
    as_of: datetime = REPORTING_TIME,
    distribution: DistributionList = SAMPLE_DISTRIBUTION,
) -> DataFrame:
    """Run the reminder job in every mode, each against a scratch store, and return the four counters per scenario."""
    tables = open_tables(spark, source)
    due = materialize(due_tasks(tables, as_of, HORIZON_DAYS))

    def run_scenarios(
        scenarios: list[str], recipients: DistributionList | None, **options
    ) -> list[dict]:
        store = open_store(spark, None, tables)
        settings = ReminderSettings(as_of, distribution=recipients)
        return [
            {
                "scenario": scenario,
                **asdict(run_reminders(store, settings, due=due, **options).counters),
            }
            for scenario in scenarios
        ]

    jobs = [
        partial(run_scenarios, ["owner", "owner_second_run"], None),
        partial(run_scenarios, ["owner_dry_run"], None, dry_run=True),
        partial(run_scenarios, ["static"], distribution),
        partial(run_scenarios, ["static_dry_run"], distribution, dry_run=True),
        partial(run_scenarios, ["static_failed"], distribution, transport=hold_all),
        partial(run_scenarios, ["static_no_addresses"], DistributionList()),
    ]
    results = run_concurrently(spark, dict(enumerate(jobs)))
    schema = "scenario string, rows_found bigint, distinct_recipients bigint, sent bigint, skipped bigint"
    return create_small_table(
        spark, [row for rows in results.values() for row in rows], schema
    )


def bootstrap_maintenance_plan(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = REPORTING_TIME,
    loads: int = 2,
) -> DataFrame:
    """Initialise a maintenance store with the source's tasks and rules as its catalogue, and return the stored plan.

    By default the load runs twice, so the result also shows that it is idempotent.
    """
    tables = open_tables(spark, source)
    store = open_store(spark, target)
    for _ in range(loads):
        set_up_maintenance(
            store, Catalog(tables[TASKS], tables[RULES], tables["departments"]), as_of
        )
    return plan_overview(store)
