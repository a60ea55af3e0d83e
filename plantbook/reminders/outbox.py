"""Outbox tables that store rendered messages for a mail relay to consume.

Each message is one row in `outbox`, regardless of size. Its HTML is split across `page_count` rows in `outbox_pages`,
to be concatenated in `page` order. The `message_id` is stable, so a relay can use it to deduplicate messages.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from plantbook.functions.text import clean_addresses
from plantbook.operators.relational import conform_to_schema, named, summarize
from plantbook.sources.scratch import materialize_as_parquet
from plantbook.sources.store import Publication

OUTBOX = "outbox"
OUTBOX_COLUMNS = {
    "message_id": "string",
    "queued_at": "timestamp_ntz",
    "page_count": "int",
    "from_header": "string",
    "reply_to": "string",
    "to_header": "string",
    "cc_header": "string",
    "to": "array<string>",
    "envelope": "array<string>",
    "recipient_count": "int",
    "subject": "string",
    "text_body": "string",
}
OUTBOX_PAGES = "outbox_pages"
PAGE_COLUMNS = {
    "message_id": "string",
    "page": "int",
    "html_body": "string",
    "task_ids": "array<bigint>",
}

# Fallbacks for a missing or empty text or HTML body.
DEFAULT_BODIES = {
    "text_body": "Questa email contiene contenuto HTML.",
    "html_body": "<html><body>(vuoto)</body></html>",
}

# Takes messages and their pages, and returns one row per message with `message_id` and a `delivered` flag.
Transport = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Sender:
    """Sender address, display name and optional Reply-To address."""

    address: str = "no-reply@example.com"
    name: str = ""
    reply_to: str | None = None

    @property
    def header(self) -> str:
        """The value of the From header."""
        return (
            f"{self.name.strip()} <{self.address}>"
            if self.name.strip()
            else self.address
        )


def build_envelopes(messages: DataFrame, sender: Sender) -> DataFrame:
    """Add headers, the envelope, default bodies and a `status`: queued, or rejected if there are no recipients.

    The address arrays `to`, `cc` and `bcc` and the `text_body` and `html_body` columns are optional. Each array is
    cleaned independently, so an address in two of them appears in the envelope twice. No Bcc header is added.
    """

    def get_column_or_null(name: str, spark_type: str):
        return col(name) if name in messages.columns else lit(None).cast(spark_type)

    address_columns = {
        name: clean_addresses(get_column_or_null(name, "array<string>"))
        for name in ("to", "cc", "bcc")
    }
    body_columns = {
        name: coalesce(
            nullif(get_column_or_null(name, "string"), lit("")), lit(default)
        )
        for name, default in DEFAULT_BODIES.items()
    }
    sender_columns = {
        "from_header": lit(sender.header),
        "reply_to": lit(sender.reply_to or None).cast("string"),
    }
    return messages.withColumns(
        address_columns | body_columns | sender_columns
    ).selectExpr(
        "*",
        "nullif(array_join(`to`, ', '), '') AS to_header",
        "nullif(array_join(cc, ', '), '') AS cc_header",
        "concat(`to`, cc, bcc) AS envelope",
        "size(envelope) AS recipient_count",
        "if(recipient_count = 0, 'rejected', 'queued') AS status",
    )


def enqueue_messages(publication: Publication, envelopes: DataFrame) -> DataFrame:
    """Append the queued messages from `build_envelopes` to the outbox and return the new outbox rows.

    Each row needs a `message_id`. A long message spans several rows that differ only in `page`, body and `task_ids`.
    """
    page_defaults = {"page": "1", "page_count": "1"}
    pages = conform_to_schema(
        envelopes.filter("status = 'queued'"),
        OUTBOX_COLUMNS | PAGE_COLUMNS,
        page_defaults,
    )
    pages = materialize_as_parquet(pages, "outbox")
    publication.append(OUTBOX_PAGES, pages.select(*PAGE_COLUMNS))
    return publication.append(OUTBOX, pages.filter("page = 1").select(*OUTBOX_COLUMNS))


def accept_routable(messages: DataFrame, pages: DataFrame) -> DataFrame:
    """Mark outbox messages as delivered unless they are unroutable. This is the default transport.

    A message is unroutable when all its addresses end in `.invalid`, the TLD reserved for invalid addresses.
    """
    is_routable = (
        "exists(envelope, address -> NOT endswith(lower(address), '.invalid'))"
    )
    return messages.selectExpr("message_id", f"{is_routable} AS delivered")


def hold_all(messages: DataFrame, pages: DataFrame) -> DataFrame:
    """Mark all messages as undelivered so that a rerun retries them. Use this transport when the relay is down."""
    return messages.selectExpr("message_id", "false AS delivered")


def transport_from_outcomes(outcomes: DataFrame) -> Transport:
    """Build a transport based only on the relay's outcomes table (`message_id`, `reported_at`, `delivered`)."""
    delivery_statuses = summarize(
        outcomes, named(message_id="string(message_id)"), delivered="max(delivered)"
    )
    return lambda messages, pages: delivery_statuses
