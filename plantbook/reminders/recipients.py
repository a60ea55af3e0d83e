"""Resolve reminder recipients and throttle repeat reminders."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, posexplode

from plantbook.functions.dates import within_lookback
from plantbook.functions.text import (
    normalise_address,
    clean_addresses,
    split_addresses,
    strip,
)
from plantbook.operators.relational import named, skew_join, summarize
from plantbook.reminders.log import logged_since
from plantbook.sources.tables import Tables


@dataclass(frozen=True)
class DistributionList:
    """A fixed set of recipients. Each field is a comma-separated list of addresses."""

    to: str = ""
    cc: str = ""
    bcc: str = ""

    def columns(self) -> dict[str, Column]:
        """Return `to`, `cc` and `bcc` as the array columns expected by `outbox.build_envelopes`."""
        address_lists = {"to": self.to, "cc": self.cc, "bcc": self.bcc}
        return {
            field: split_addresses(lit(addresses))
            for field, addresses in address_lists.items()
        }


def with_owner_address(tasks: DataFrame, operators: DataFrame) -> DataFrame:
    """Add the owner's address as `recipient_email` (trimmed, but not split or validated), dropping tasks without one."""
    addresses = operators.select(
        *named(responsible_operator_id="id", recipient_email=strip("email"))
    )
    return skew_join(
        tasks, addresses.filter("recipient_email != ''"), "responsible_operator_id"
    )


def task_recipients(tasks: DataFrame, operators: DataFrame) -> DataFrame:
    """Return the task ID, operator ID and email for each task whose owner has an address, including inactive tasks."""
    tasks_with_email = with_owner_address(tasks, operators)
    return tasks_with_email.selectExpr(
        "id AS task_id", "responsible_operator_id AS operator_id", "recipient_email"
    )


def explode_addresses(df: DataFrame, list_column: str) -> DataFrame:
    """Explode a comma-separated column into one row per cleaned `address`, with its 1-based `position`."""
    addresses = clean_addresses(split_addresses(list_column))
    exploded = df.select("*", posexplode(addresses).alias("position", "address")).drop(
        list_column
    )
    return exploded.withColumn("position", expr("position + 1"))


def with_recent_count(
    pairs: DataFrame, tables: Tables, as_of: datetime, throttle_days: int
) -> DataFrame:
    """Add `recent_count`: log entries per `task_id` and `recipient_email` in the throttle window, for any `reason`."""
    normalised_email = normalise_address("recipient_email")
    log_entries = logged_since(tables, as_of.date() - timedelta(throttle_days))
    recent_entries = log_entries.filter(
        within_lookback("sent_at", as_of, throttle_days)
    )
    counts = summarize(
        recent_entries, ["task_id", *named(mailbox=normalised_email)], logged="count(*)"
    )
    joined = pairs.withColumn("mailbox", normalised_email).join(
        counts, ["task_id", "mailbox"], "left"
    )
    return joined.selectExpr(*pairs.columns, "coalesce(logged, 0) AS recent_count")


def filter_unthrottled(
    pairs: DataFrame, tables: Tables, as_of: datetime, throttle_days: int
) -> DataFrame:
    """Keep the task and recipient pairs with no notification logged within the throttle window."""
    return (
        with_recent_count(pairs, tables, as_of, throttle_days)
        .filter("recent_count = 0")
        .drop("recent_count")
    )
