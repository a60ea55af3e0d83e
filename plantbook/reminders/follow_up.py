"""Reports on reminder response times and ignored reminders."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc

from plantbook.functions.dates import seconds_between, sql_literal
from plantbook.functions.text import normalise_address
from plantbook.maintenance.schedule import due_times
from plantbook.operators.relational import named, skew_join, summarize, union_all
from plantbook.operators.running import RunningAggregate, with_running_aggregates
from plantbook.sources.schemas import EVENTS, NOTIFICATION_LOG
from plantbook.sources.tables import Tables


def response_times(tables: Tables, as_of: datetime) -> DataFrame:
    """Return each logged reminder with its task's next completion up to `as_of` and the response time in seconds.

    Reminders and completions are unioned into one timeline per task and scanned in descending time order, so each
    reminder matches only the first completion at or after its send time.
    """
    reminders = tables[NOTIFICATION_LOG].selectExpr(
        "task_id", "sent_at AS moment", "id", "true AS is_reminder"
    )
    first_sent_at = tables[NOTIFICATION_LOG].select(F.min("sent_at")).scalar()
    completions = (
        tables[EVENTS]
        .filter(f"done_at <= {sql_literal(as_of)}")
        .filter(col("done_at") >= first_sent_at)
    )
    completions = completions.selectExpr(
        "task_id", "done_at AS moment", "id", "false AS is_reminder"
    )
    timeline = with_running_aggregates(
        union_all([reminders, completions]),
        ["task_id"],
        [desc("moment"), "is_reminder", "id"],
        done_at=RunningAggregate("min", "if(is_reminder, NULL, moment)"),
    )
    return timeline.filter("is_reminder").select(
        *named(log_id="id", task_id="task_id", sent_at="moment", done_at="done_at"),
        *named(wait_seconds=seconds_between("moment", "done_at")),
    )


def ignored_reminders(tables: Tables, as_of: datetime, min_days: int = 3) -> DataFrame:
    """Return overdue tasks with reminders on at least `min_days` distinct days since their last completion."""
    as_of_sql = sql_literal(as_of)
    overdue = (
        due_times(tables)
        .filter(f"next_due_at < {as_of_sql}")
        .select("task_id", "next_due_at", "anchor")
    )
    reminders = tables[NOTIFICATION_LOG].filter(f"sent_at <= {as_of_sql}")
    overdue_reminders = skew_join(reminders, overdue, "task_id", salt_from=reminders)
    per_task = summarize(
        overdue_reminders.filter("sent_at > anchor"),
        ["task_id", "next_due_at"],
        reminder_days="count(DISTINCT date(sent_at))",
        recipient_count=count_distinct(normalise_address("recipient_email")),
        first_sent_at="min(sent_at)",
        last_sent_at="max(sent_at)",
    )
    return per_task.filter(f"reminder_days >= {min_days}")
