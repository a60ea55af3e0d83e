"""Audit of sent reminders against a strict throttling policy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from plantbook.functions.text import normalise_address
from plantbook.operators.relational import named, skew_join, summarize, union_all
from plantbook.operators.spacing import filter_by_min_gap
from plantbook.settings import THROTTLE_DAYS
from plantbook.sources.scratch import materialize
from plantbook.sources.store import TableStore
from plantbook.streaming.sinks import RollingTable

_PAIR_COLUMNS = ["task_id", "mailbox"]
_SEND_COLUMNS = ["log_id", *_PAIR_COLUMNS, "sent_at"]

# Verdicts are partitioned by (task, mailbox) hash bucket and month, so a late row rescans only its bucket's history.
_NUM_BUCKETS = 16
_BUCKET_SQL = f"int(pmod(xxhash64(task_id, mailbox), {_NUM_BUCKETS}))"


def _year_month_sql(timestamp_col: str) -> str:
    return f"year({timestamp_col}) * 100 + month({timestamp_col})"


VERDICTS = RollingTable(
    "throttle_verdicts",
    "log_id bigint, task_id bigint, mailbox string, sent_at timestamp_ntz, blocked_by bigint, revision bigint",
    key=tuple(_SEND_COLUMNS),
    merge={"blocked_by": "max_by(blocked_by, revision)", "revision": "max(revision)"},
    layout={"bucket": _BUCKET_SQL, "month": _year_month_sql("sent_at")},
)


def select_sends(log_df: DataFrame) -> DataFrame:
    """Select `log_id`, `task_id`, the normalised `mailbox` and `sent_at` from the notification log."""
    return log_df.select(
        *named(
            log_id="id",
            task_id="task_id",
            mailbox=normalise_address("recipient_email"),
            sent_at="sent_at",
        )
    )


def with_verdict(sends_df: DataFrame, throttle_days: int) -> DataFrame:
    """Add `blocked_by`: the ID of the allowed send for the same task and mailbox in the prior `throttle_days`, if any.

    Sends are evaluated in order of timestamp, then ID. A blocked send does not extend the throttle window.
    """
    min_gap = f"INTERVAL {throttle_days} DAYS"
    candidates_df = summarize(
        sends_df,
        [*_PAIR_COLUMNS, *named(allowed_at="sent_at")],
        allowed_id="min(log_id)",
    )
    allowed_df = filter_by_min_gap(candidates_df, _PAIR_COLUMNS, "allowed_at", min_gap)

    # A throttle window overlaps at most two time bins, so the range join can be done as an equi-join on the bin.
    def time_bin_sql(timestamp_col: str) -> str:
        return f"floor(unix_date(date({timestamp_col})) / {throttle_days + 1})"

    windows_df = allowed_df.selectExpr(
        "*",
        f"explode(array({time_bin_sql('allowed_at')}, {time_bin_sql('allowed_at')} + 1)) AS slot",
    )
    binned_df = sends_df.withColumn("slot", expr(time_bin_sql("sent_at")))
    joined_df = skew_join(
        binned_df, windows_df, [*_PAIR_COLUMNS, "slot"], salt_from=binned_df
    )
    matched_df = joined_df.filter(
        f"sent_at BETWEEN allowed_at AND allowed_at + {min_gap}"
    )
    return matched_df.selectExpr(
        *sends_df.columns, "nullif(allowed_id, log_id) AS blocked_by"
    )


def read_affected_verdicts(
    store: TableStore, affected_pairs_df: DataFrame
) -> DataFrame:
    """Read the stored verdicts in the affected pairs' buckets, starting at the month of each bucket's earliest `reach`."""
    start_months = dict(
        summarize(
            affected_pairs_df,
            named(bucket=_BUCKET_SQL),
            month=f"min({_year_month_sql('reach')})",
        ).collect()
    )
    start_months_sql = ", ".join(
        f"int({start_months.get(bucket, 'NULL')})" for bucket in range(_NUM_BUCKETS)
    )
    return store.read(
        VERDICTS.name, expr(f"month >= array({start_months_sql})[bucket]")
    )


def stream_throttle_verdicts(
    log_df: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
    throttle_days: int = THROTTLE_DAYS,
) -> StreamingQuery:
    """Incrementally update `VERDICTS` from a stream of notification log rows.

    A late row can invalidate subsequent verdicts. For each (task, mailbox) pair in a micro-batch, all sends from the
    pair's earliest timestamp in the batch onward are re-evaluated, along with the allowed send whose throttle window
    was still open at that time. Only new or changed verdicts are written.
    """

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        affected_pairs_df = summarize(
            batch_df,
            _PAIR_COLUMNS,
            since="min(sent_at)",
            reach=f"min(sent_at) - INTERVAL {throttle_days} DAYS",
        )
        stored_df = read_affected_verdicts(store, affected_pairs_df)
        lookback_df = skew_join(
            stored_df, affected_pairs_df, _PAIR_COLUMNS, salt_from=stored_df
        ).filter("sent_at >= reach")
        latest_df = summarize(
            lookback_df,
            [*_SEND_COLUMNS, "since"],
            stored="true",
            stored_verdict=VERDICTS.merge["blocked_by"],
        )
        to_reprocess_df = latest_df.filter(
            "sent_at >= since OR stored_verdict IS NULL"
        ).drop("since")
        verdicts_df = with_verdict(
            materialize(union_all([to_reprocess_df, batch_df])), throttle_days
        )
        changed_df = verdicts_df.filter(
            "stored IS NULL OR NOT blocked_by <=> stored_verdict"
        )
        return changed_df.selectExpr(
            *_SEND_COLUMNS, "blocked_by", f"{store.version}L AS revision"
        )

    return VERDICTS.follow(
        select_sends(log_df), store, compute_changes, trigger_interval
    )


def current_verdicts(store: TableStore) -> DataFrame:
    """Return the latest verdict for each send: whether it is `allowed` and, if not, which send it is `blocked_by`."""
    return VERDICTS.read(store).selectExpr(
        "log_id", "task_id", "blocked_by IS NULL AS allowed", "blocked_by"
    )
