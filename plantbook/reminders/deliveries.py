"""Process mail relay outcomes: log delivered messages and classify undelivered ones for retry.

Status depends only on the relay's outcomes. A message is delivered as of its earliest successful outcome. With no
success, it is failed if any outcome reports failure, else pending. Address matching ignores case and trailing spaces.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, struct, to_date

from plantbook.functions.dates import within_lookback
from plantbook.functions.text import normalise_address
from plantbook.maintenance.records import with_new_ids
from plantbook.maintenance.schedule import due_tasks
from plantbook.operators.hot_keys import HotKeys
from plantbook.operators.relational import (
    anti_join,
    lookup,
    named,
    skew_join,
    summarize,
)
from plantbook.reminders.digests import owner_reminders
from plantbook.reminders.log import DUE_REASON, log_reminders, logged_since
from plantbook.reminders.outbox import OUTBOX, OUTBOX_PAGES
from plantbook.sources.schemas import (
    MAIL_MESSAGES,
    MAIL_OUTCOMES,
    MAIL_TASKS,
    NOTIFICATION_LOG,
    TASKS,
)
from plantbook.sources.scratch import materialize_as_parquet
from plantbook.sources.store import TableStore
from plantbook.sources.tables import Tables

UNMATCHED_OUTCOMES = "unmatched_outcomes"
RETRIES = "messages_to_retry"
FAILING_ADDRESSES = "failing_addresses"

# An address is flagged as failing after this many failed messages since its last successful delivery.
FAILING_STREAK = 3


@dataclass(frozen=True)
class Mail:
    """Messages (message_id, recipient_email, queued_at, subject), the tasks they list, and the relay's outcomes."""

    messages: DataFrame
    tasks: DataFrame
    outcomes: DataFrame

    @classmethod
    def exported(cls, tables: Tables) -> "Mail":
        """Build an instance from the mail tables of an export."""
        return cls(tables[MAIL_MESSAGES], tables[MAIL_TASKS], tables[MAIL_OUTCOMES])

    @classmethod
    def from_outbox(cls, store: Tables, outcomes: DataFrame) -> "Mail":
        """Build an instance from the outbox, one row per message and To address, and outcomes keyed by `message_id`."""
        messages = store[OUTBOX].selectExpr(
            "message_id", "explode(`to`) AS recipient_email", "queued_at", "subject"
        )
        tasks = store[OUTBOX_PAGES].selectExpr(
            "message_id", "explode(task_ids) AS task_id"
        )
        return cls(
            messages,
            tasks,
            outcomes.withColumn("message_id", col("message_id").cast("string")),
        )

    def statuses(self) -> DataFrame:
        """Return the messages with their `mailbox`, `status`, and first and last delivery confirmation times."""
        outcome_summary = summarize(
            self.outcomes,
            ["message_id"],
            delivered_at="min(reported_at) FILTER (WHERE delivered)",
            confirmed_at="max(reported_at) FILTER (WHERE delivered)",
            best="max(delivered)",
        )
        status = expr(
            "CASE WHEN best THEN 'delivered' WHEN NOT best THEN 'failed' ELSE 'pending' END"
        )
        joined = self.messages.join(outcome_summary, "message_id", "left")
        return materialize_as_parquet(
            joined.withColumns(
                {"status": status, "mailbox": normalise_address("recipient_email")}
            ),
            "mail",
        )

    def listed_in(self, messages: DataFrame) -> DataFrame:
        """Join each row of `messages` to the distinct tasks that it lists."""
        return skew_join(
            self.tasks.distinct(), messages, "message_id", salt_from=self.tasks
        )


@dataclass(frozen=True)
class LoggedMail:
    """Message counts by status, and the rows appended to the log with their `message_id`."""

    counts: dict[str, int]
    rows: DataFrame


def log_delivered(store: TableStore, mail: Mail) -> LoggedMail:
    """Log the existing tasks of each delivered message, deduplicating against the log on (task, address, day).

    This makes reruns idempotent, while late-arriving outcomes are picked up by the next run.
    Outcomes with no matching message are deduplicated and quarantined in `unmatched_outcomes`.
    """
    statuses = mail.statuses()
    totals = summarize(
        statuses,
        ["status"],
        messages="count(DISTINCT message_id)",
        since="date(min(delivered_at))",
    )
    totals = totals.collect()
    start_date = min((row.since for row in totals if row.since), default=date.max)

    delivered_tasks = mail.listed_in(
        statuses.filter("status = 'delivered'").withColumn(
            "day", to_date("delivered_at")
        )
    )
    valid_tasks = skew_join(
        delivered_tasks,
        store[TASKS].selectExpr("id AS task_id"),
        "task_id",
        "left_semi",
        salt_from=mail.tasks,
    )
    dedup_key = {
        "task_id": "task_id",
        "mailbox": normalise_address("recipient_email"),
        "day": "date(sent_at)",
    }
    new_rows = anti_join(
        valid_tasks,
        logged_since(store, start_date).select(*named(**dedup_key)),
        list(dedup_key),
    )
    log_rows = with_new_ids(
        new_rows, ["message_id", "task_id", "recipient_email"], store, NOTIFICATION_LOG
    ).selectExpr(
        "id",
        "message_id",
        "task_id",
        "recipient_email",
        "delivered_at AS sent_at",
        "subject",
    )
    log_rows = materialize_as_parquet(
        log_rows.withColumn("reason", lit(DUE_REASON)), "logged"
    )

    unmatched = anti_join(
        mail.outcomes, mail.messages, "message_id", salt_from=mail.outcomes
    )
    unmatched = unmatched.selectExpr(
        "string(message_id) AS message_id", "to_json(struct(*)) AS outcome"
    )
    with store.publish() as publication:
        log_reminders(publication, log_rows)
        publication.append(
            UNMATCHED_OUTCOMES,
            unmatched.subtract(store.get(UNMATCHED_OUTCOMES, unmatched.limit(0))),
        )
    counts = dict.fromkeys(("delivered", "failed", "pending"), 0) | {
        row.status: row.messages for row in totals
    }
    return LoggedMail(counts, log_rows)


def plan_retries(
    store: TableStore,
    mail: Mail,
    as_of: datetime,
    horizon_days: int,
    throttle_days: int,
) -> DataFrame:
    """Assign each undelivered message a `verdict`: obsolete, wait, fix_address or retry. Nothing is sent or logged.

    A task in a message is open if its owner at that address is eligible for a reminder now, and no message listing
    it to that address was queued later or confirmed within the throttle window. Stores the messages to retry, with
    one row per open task, and the distinct failing addresses.
    """
    statuses = mail.statuses().withColumn("turn", struct("queued_at", "message_id"))
    is_recent = within_lookback("confirmed_at", as_of, throttle_days)
    task_mailboxes = summarize(
        mail.listed_in(statuses),
        ["task_id", "mailbox"],
        last="max(turn)",
        recent=count_if(is_recent),
    )
    eligible = owner_reminders(
        due_tasks(store, as_of, horizon_days), store, as_of, throttle_days
    )
    eligible = eligible.select(
        "task_id", normalise_address("recipient_email").alias("mailbox")
    )
    open_tasks = task_mailboxes.filter("recent = 0").join(
        eligible, ["task_id", "mailbox"], "left_semi"
    )
    open_tasks = materialize_as_parquet(
        open_tasks.select("last.message_id", "task_id"), "open-tasks"
    )

    hot_keys = HotKeys(statuses, "mailbox")
    last_delivered = summarize(
        statuses.filter("status = 'delivered'"), ["mailbox"], last_good="max(turn)"
    )
    failures = lookup(
        statuses.filter("status = 'failed'"),
        last_delivered,
        "mailbox",
        salt_from=hot_keys,
    )
    streaks = summarize(
        failures.filter("last_good IS NULL OR turn > last_good"),
        ["mailbox"],
        failure_streak="count(*)",
    )

    undelivered = lookup(
        statuses.filter("status != 'delivered'"), streaks, "mailbox", salt_from=hot_keys
    )
    undelivered = lookup(
        undelivered,
        summarize(open_tasks, ["message_id"], open_tasks="count(*)"),
        "message_id",
    )
    classified = undelivered.fillna(0, ["open_tasks", "failure_streak"]).selectExpr(
        *("message_id", "recipient_email", "status", "open_tasks", "failure_streak"),
        f"failure_streak >= {FAILING_STREAK} AS keeps_failing",
        """CASE WHEN open_tasks = 0 THEN 'obsolete' WHEN status = 'pending' THEN 'wait'
                WHEN keeps_failing THEN 'fix_address' ELSE 'retry' END AS verdict""",
    )
    classified = materialize_as_parquet(classified, "retries")
    retryable = classified.filter("verdict = 'retry'").select(
        "message_id", "recipient_email"
    )
    failing_addresses = classified.filter("keeps_failing").select(
        *named(address=normalise_address("recipient_email")), "failure_streak"
    )
    with store.publish() as publication:
        publication.replace(
            RETRIES,
            skew_join(open_tasks, retryable, "message_id", salt_from=open_tasks),
        )
        publication.replace(FAILING_ADDRESSES, failing_addresses.distinct())
    return classified
