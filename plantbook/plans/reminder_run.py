"""The reminder job: find due tasks, queue messages, pass them to the transport, and log successful deliveries.

Each of the three write steps is committed separately and is idempotent, so a restart or rerun never queues a
message twice, sends only undelivered messages, and never logs a reminder twice. The store checkpoints unfinished
runs, so a restart does not need the original run timestamp.
Sending a reminder never changes a task's due time.
"""

import hashlib
import logging
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, posexplode

from plantbook.functions.dates import sql_literal
from plantbook.maintenance.intake import ingest_pending_export
from plantbook.maintenance.records import with_new_ids
from plantbook.maintenance.schedule import due_tasks
from plantbook.operators.relational import anti_join, lookup, named, skew_join
from plantbook.reminders import digests
from plantbook.reminders.deliveries import Mail, log_delivered
from plantbook.reminders.log import log_reminders
from plantbook.reminders.outbox import (
    OUTBOX,
    OUTBOX_PAGES,
    Sender,
    Transport,
    accept_routable,
    transport_from_outcomes,
    build_envelopes,
    enqueue_messages,
)
from plantbook.reminders.recipients import DistributionList, filter_unthrottled
from plantbook.settings import HORIZON_DAYS, THROTTLE_DAYS
from plantbook.sources.schemas import NOTIFICATION_LOG
from plantbook.sources.scratch import materialize
from plantbook.sources.store import TableStore
from plantbook.sources.tables import Tables

DELIVERIES = "deliveries"

# Store metadata keys for an unfinished run: its settings, and the count of deliveries no attempt has reported yet.
_UNFINISHED_RUN_KEY = "unfinished reminder run"
_UNREPORTED_DELIVERIES_KEY = "unreported deliveries"

# A run that starts within this window of an unfinished run is a restart. A later one is the next day's run.
_RESTART_WINDOW = timedelta(hours=20)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReminderSettings:
    """Configuration that identifies a run. Runs with equal settings share a run ID.

    Without a `distribution`, each owner gets one message with their unthrottled tasks. Otherwise, the list gets one
    message with every due task, and throttling applies only to the log, which records the To addresses.
    """

    as_of: datetime
    horizon_days: int = HORIZON_DAYS
    throttle_days: int = THROTTLE_DAYS
    distribution: DistributionList | None = None
    sender: Sender = Sender()
    page_size: int = digests.PAGE_SIZE

    def __post_init__(self):
        if self.throttle_days < 0 or self.page_size < 1:
            raise ValueError(
                "the throttle cannot be negative, and a page needs room for a task"
            )

    @property
    def run_id(self) -> str:
        """The deterministic batch ID under which the run's messages are stored."""
        return f"{self.as_of:%Y%m%dT%H%M%S}-{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"

    def as_note(self) -> dict:
        """Serialise the settings to a dict that can be saved as store metadata."""
        return asdict(self) | {"as_of": self.as_of.isoformat()}

    @classmethod
    def from_note(cls, note: dict) -> "ReminderSettings":
        """Deserialise settings from the output of `as_note`."""
        distribution = note["distribution"] and DistributionList(**note["distribution"])
        parsed_fields = {
            "as_of": datetime.fromisoformat(note["as_of"]),
            "sender": Sender(**note["sender"]),
        }
        return cls(**note | parsed_fields | {"distribution": distribution})

    def restarts(self, earlier: "ReminderSettings") -> bool:
        """Return whether these settings match `earlier`, allowing `as_of` to differ within the restart window."""
        return (
            replace(self, as_of=earlier.as_of) == earlier
            and abs(self.as_of - earlier.as_of) < _RESTART_WINDOW
        )


@dataclass(frozen=True)
class Counters:
    """Run metrics: counts of due tasks, messages to send, and messages sent or skipped.

    A distribution list counts as one recipient, and as one skipped message if it is empty. Throttled and
    unassigned tasks count as neither sent nor skipped.
    """

    rows_found: int
    distinct_recipients: int
    sent: int
    skipped: int


@dataclass(frozen=True)
class ReminderRun:
    """The result of a run: its settings (the original run's after a restart), counters and new log rows."""

    settings: ReminderSettings
    counters: Counters
    logged: DataFrame


def run_reminders(
    store: TableStore,
    settings: ReminderSettings,
    transport: Transport = accept_routable,
    dry_run: bool = False,
    due: DataFrame | None = None,
    outcomes: DataFrame | None = None,
) -> ReminderRun:
    """Run the job on the maintenance tables of `store`. A dry run writes nothing and skips every message.

    Any unfinished run is completed first. A restart only resumes that run; otherwise its deliveries are included
    in this run's counters. Callers can pass a precomputed `due_tasks` result as `due`.

    If given, `outcomes` (the relay's table of `message_id`, `reported_at` and `delivered`) replaces the transport.
    Only deliveries it confirms are logged, starting with those from earlier runs. Tasks in failed or pending
    messages are therefore listed again in the next run.
    """
    if dry_run:
        due = (
            due_tasks(store, settings.as_of, settings.horizon_days)
            if due is None
            else due
        )
        return ReminderRun(
            settings,
            _dry_run_counters(store, due, settings),
            store[NOTIFICATION_LOG].limit(0),
        )
    ingest_pending_export(store)
    if outcomes is not None:
        transport = transport_from_outcomes(outcomes)
        if OUTBOX in store:
            logger.info(
                "earlier messages: %s",
                log_delivered(store, Mail.from_outbox(store, outcomes)).counts,
            )

    if note := store.note(_UNFINISHED_RUN_KEY):
        unfinished_settings = ReminderSettings.from_note(note)
        if settings.restarts(unfinished_settings):
            settings = unfinished_settings
        else:
            _deliver(store, unfinished_settings, transport)
            _log_deliveries(store, unfinished_settings, reported=False)

    if not store.has_batch(settings.run_id):
        due = (
            materialize(due_tasks(store, settings.as_of, settings.horizon_days))
            if due is None
            else due
        )
        _queue_messages(store, due, settings)
    failed = _deliver(store, settings, transport)
    sent = store.note(_UNREPORTED_DELIVERIES_KEY)
    log_rows = _log_deliveries(store, settings, reported=True)
    has_messages = (
        sent + failed > 0 or not store.batch_rows(settings.run_id, OUTBOX).isEmpty()
    )
    counters = _build_counters(
        settings, store.note(settings.run_id), sent + failed, sent, has_messages
    )
    logger.info("%s: %s", settings.run_id, counters)
    return ReminderRun(settings, counters, log_rows)


def listed_tasks(store: TableStore, settings: ReminderSettings) -> DataFrame:
    """Return one row per task and To address of a stored run, with its `position` in the message and `delivered`."""
    delivered = _successful_deliveries(store, settings).select(
        "message_id", "delivered"
    )
    messages = lookup(
        store.batch_rows(settings.run_id, OUTBOX), delivered, "message_id"
    )
    return _task_address_pairs(store, settings, messages).selectExpr(
        "task_id",
        "recipient_email",
        f"(page - 1) * {settings.page_size} + place + 1 AS position",
        "coalesce(delivered, false) AS delivered",
    )


def _build_counters(
    settings: ReminderSettings,
    rows_found: int,
    attempted: int,
    sent: int,
    has_messages: bool,
) -> Counters:
    is_distribution_empty = (
        settings.distribution is not None and rows_found > 0 and not has_messages
    )
    return Counters(
        rows_found,
        attempted,
        sent,
        skipped=1 if is_distribution_empty else attempted - sent,
    )


def _resolve_recipients(
    tables: Tables, due: DataFrame, settings: ReminderSettings
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the tasks to send, with one `recipient_email` per message, and the address list column expressions."""
    if settings.distribution is not None:
        return (
            due.withColumn("recipient_email", lit("")),
            settings.distribution.columns(),
        )
    reminders = digests.owner_reminders(
        due, tables, settings.as_of, settings.throttle_days
    )
    return reminders, {"to": array("recipient_email")}


def _dry_run_counters(
    tables: Tables, due: DataFrame, settings: ReminderSettings
) -> Counters:
    reminders, address_columns = _resolve_recipients(tables, due, settings)
    messages = build_envelopes(
        reminders.select("recipient_email").distinct().withColumns(address_columns),
        settings.sender,
    )
    attempted = messages.filter("status = 'queued'").count()
    return _build_counters(
        settings, due.count(), attempted, sent=0, has_messages=attempted > 0
    )


def _queue_messages(
    store: TableStore, due: DataFrame, settings: ReminderSettings
) -> None:
    """Publish the run's messages to the outbox, together with its due task count."""
    reminders, address_columns = _resolve_recipients(store, due, settings)
    pages = digests.render_pages(
        digests.digest_pages(reminders, settings.page_size),
        settings.as_of,
        settings.horizon_days,
    )
    message_id = f"'{settings.run_id}-' || left(sha2(recipient_email, 256), 32)"
    queued_at = sql_literal(settings.as_of)
    columns = named(
        message_id=message_id,
        queued_at=queued_at,
        html_body="html",
        task_ids="tasks.task_id",
        **address_columns,
    )
    with store.publish(settings.run_id) as publication:
        enqueue_messages(
            publication,
            build_envelopes(
                pages.select("page", "page_count", "subject", *columns), settings.sender
            ),
        )
        publication.create(
            DELIVERIES, "run_id string, message_id string, delivered boolean"
        )
        publication.note(settings.run_id, due.count())
        publication.note(_UNFINISHED_RUN_KEY, settings.as_note())


def _successful_deliveries(store: TableStore, settings: ReminderSettings) -> DataFrame:
    return store[DELIVERIES].filter(f"run_id = '{settings.run_id}' AND delivered")


def _deliver(
    store: TableStore, settings: ReminderSettings, transport: Transport
) -> int:
    """Pass undelivered messages to the transport and store the outcomes. Returns the number still undelivered."""
    pending = anti_join(
        store.batch_rows(settings.run_id, OUTBOX),
        _successful_deliveries(store, settings),
        "message_id",
    )
    pages = skew_join(
        store.batch_rows(settings.run_id, OUTBOX_PAGES),
        pending,
        "message_id",
        "left_semi",
    )
    outcomes = pending.select("message_id").join(
        transport(pending, pages), "message_id", "left"
    )
    columns = named(
        run_id=repr(settings.run_id),
        message_id="message_id",
        delivered="coalesce(delivered, false)",
    )
    with store.publish() as publication:
        deliveries = publication.append(
            DELIVERIES, outcomes.select(*columns), partition_by=["run_id"]
        )
        sent, failed = deliveries.selectExpr(
            "count_if(delivered)", "count_if(NOT delivered)"
        ).first()
        publication.note(
            _UNREPORTED_DELIVERIES_KEY, store.note(_UNREPORTED_DELIVERIES_KEY, 0) + sent
        )
        publication.note(_UNFINISHED_RUN_KEY, settings.as_note())
    return failed


def _log_deliveries(
    store: TableStore, settings: ReminderSettings, reported: bool
) -> DataFrame:
    """Log each delivered, unthrottled task/address pair and mark the run finished. Throttling prevents duplicates."""
    queued = store.batch_rows(settings.run_id, OUTBOX)
    delivered = skew_join(
        queued, _successful_deliveries(store, settings), "message_id", "left_semi"
    )
    unthrottled = filter_unthrottled(
        _task_address_pairs(store, settings, delivered),
        store,
        settings.as_of,
        settings.throttle_days,
    )
    log_rows = with_new_ids(
        unthrottled, ["task_id", "recipient_email"], store, NOTIFICATION_LOG
    )
    with store.publish() as publication:
        publication.note(_UNFINISHED_RUN_KEY, None)
        if reported:
            publication.note(_UNREPORTED_DELIVERIES_KEY, 0)
        return log_reminders(
            publication, log_rows.withColumnRenamed("queued_at", "sent_at")
        )


def _task_address_pairs(
    store: TableStore, settings: ReminderSettings, messages: DataFrame
) -> DataFrame:
    pages = skew_join(
        store.batch_rows(settings.run_id, OUTBOX_PAGES), messages, "message_id"
    )
    recipient_pages = pages.select("*", explode("to").alias("recipient_email"))
    return recipient_pages.select(
        "*", posexplode("task_ids").alias("place", "task_id")
    ).drop("to", "task_ids")
