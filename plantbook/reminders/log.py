"""Read and append to the notification log, which is partitioned by week in a table store."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plantbook.functions.dates import sql_literal
from plantbook.maintenance.records import PARTITION_SPECS
from plantbook.operators.relational import conform_to_schema
from plantbook.sources.schemas import MAINTENANCE, NOTIFICATION_LOG
from plantbook.sources.store import Publication, TableStore
from plantbook.sources.tables import Tables

# The `reason` value logged for due-task reminders.
DUE_REASON = "due_time"


def logged_since(tables: Tables, start_date: date) -> DataFrame:
    """Return log entries sent on or after `start_date`. Reads from a `TableStore` prune earlier weekly partitions."""
    partition_filter = expr(f"sent_week >= trunc({sql_literal(start_date)}, 'WEEK')")
    log_entries = (
        tables.read(NOTIFICATION_LOG, partition_filter)
        if isinstance(tables, TableStore)
        else tables[NOTIFICATION_LOG]
    )
    return log_entries.filter(f"date(sent_at) >= {sql_literal(start_date)}")


def log_reminders(publication: Publication, reminders: DataFrame) -> DataFrame:
    """Append reminders (`id`, `task_id`, `recipient_email`, `sent_at`, `subject`) and return the stored rows."""
    log_entries = conform_to_schema(
        reminders, MAINTENANCE[NOTIFICATION_LOG].types, {"reason": repr(DUE_REASON)}
    )
    return publication.append(
        NOTIFICATION_LOG, log_entries, layout=PARTITION_SPECS[NOTIFICATION_LOG]
    )
