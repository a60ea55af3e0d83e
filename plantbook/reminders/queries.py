"""Reminder previews and reports on a folder of Parquet exports. The job that sends reminders is in `plans`."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plantbook.maintenance.schedule import due_tasks
from plantbook.reminders import deliveries, digests, follow_up, recipients
from plantbook.settings import HORIZON_DAYS, REPORTING_TIME, THROTTLE_DAYS
from plantbook.sources.schemas import TASKS
from plantbook.sources.store import open_store
from plantbook.sources.tables import Source, open_tables

logger = logging.getLogger(__name__)


def task_recipients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the email address of each task's responsible operator."""
    tables = open_tables(spark, source)
    return recipients.task_recipients(tables[TASKS], tables["operators"])


def clean_address_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Split each customer's comma-separated email field into cleaned, deduplicated, ordered addresses."""
    return recipients.explode_addresses(
        open_tables(spark, source)["anagrafe"].select("codice", "email"), "email"
    )


def throttle_flags(
    spark: SparkSession,
    source: Source,
    as_of: datetime = REPORTING_TIME,
    throttle_days: int = THROTTLE_DAYS,
) -> DataFrame:
    """Flag whether each task and owner address pair had a reminder within the throttle window."""
    pairs = task_recipients(spark, source).drop("operator_id")
    recent_counts = recipients.with_recent_count(
        pairs, open_tables(spark, source), as_of, throttle_days
    )
    return recent_counts.selectExpr("*", "int(recent_count > 0) AS recent")


def recipient_digest_pages(
    spark: SparkSession,
    source: Source,
    as_of: datetime = REPORTING_TIME,
    horizon_days: int = HORIZON_DAYS,
    throttle_days: int = THROTTLE_DAYS,
) -> DataFrame:
    """Return each recipient's due, unthrottled tasks, sorted and split into pages of bounded size."""
    tables = open_tables(spark, source)
    due = due_tasks(tables, as_of, horizon_days)
    return digests.digest_pages(
        digests.owner_reminders(due, tables, as_of, throttle_days)
    )


def recipient_digests(
    spark: SparkSession,
    source: Source,
    as_of: datetime = REPORTING_TIME,
    horizon_days: int = HORIZON_DAYS,
    throttle_days: int = THROTTLE_DAYS,
) -> DataFrame:
    """Return one row per recipient with a sorted array of their due, unthrottled tasks."""
    pages = recipient_digest_pages(spark, source, as_of, horizon_days, throttle_days)
    full_digests = digests.concat_pages(pages, "tasks")
    return full_digests.selectExpr(
        "recipient_email", "bigint(size(tasks)) AS task_count", "tasks"
    )


def render_digests(
    spark: SparkSession,
    source: Source,
    as_of: datetime = REPORTING_TIME,
    horizon_days: int = HORIZON_DAYS,
    throttle_days: int = THROTTLE_DAYS,
) -> DataFrame:
    """Render the subject and HTML that each recipient would receive."""
    pages = recipient_digest_pages(spark, source, as_of, horizon_days, throttle_days)
    return digests.render_full_digests(pages, as_of, horizon_days).select(
        "recipient_email", "subject", "rows_html", "html"
    )


def log_delivered_messages(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Log the reminders that the mail relay reported as delivered and return the appended rows."""
    store = open_store(spark, target, open_tables(spark, source))
    result = deliveries.log_delivered(store, deliveries.Mail.exported(store))
    logger.info("messages: %s", result.counts)
    return result.rows


def delivery_retries(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = REPORTING_TIME,
    horizon_days: int = HORIZON_DAYS,
    throttle_days: int = THROTTLE_DAYS,
) -> DataFrame:
    """Report which undelivered messages from earlier runs should be retried and which addresses fail repeatedly."""
    store = open_store(spark, target, open_tables(spark, source))
    return deliveries.plan_retries(
        store, deliveries.Mail.exported(store), as_of, horizon_days, throttle_days
    )


def reminder_response_times(
    spark: SparkSession, source: Source, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each reminder with its task's next completion and the response time."""
    return follow_up.response_times(open_tables(spark, source), as_of)


def ignored_reminders(
    spark: SparkSession, source: Source, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return overdue tasks that are still incomplete after reminders on three or more days, for escalation."""
    return follow_up.ignored_reminders(open_tables(spark, source), as_of)
