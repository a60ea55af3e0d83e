"""Prepare new rows for the maintenance tables by assigning surrogate keys and column defaults."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from plantbook.functions.dates import sql_literal
from plantbook.operators.numbering import assign_surrogate_keys, next_free_key
from plantbook.operators.relational import conform_to_schema
from plantbook.sources.schemas import (
    EVENTS,
    MAINTENANCE,
    NOTIFICATION_LOG,
    RULES,
    TASKS,
)
from plantbook.sources.store import TableStore

# Tables that reference a task through the `task_id` foreign key.
TASK_CHILD_TABLES = (RULES, EVENTS, NOTIFICATION_LOG)

# First id for locally added rows: high enough to avoid collisions with source ids, but still exact as a double.
FIRST_LOCAL_ID = 2**52

# The notification log is partitioned by week, matching the usual throttle window.
PARTITION_SPECS = {NOTIFICATION_LOG: {"sent_week": "trunc(date(sent_at), 'WEEK')"}}


def create_tables(store: TableStore) -> None:
    """Create the task, rule, event and log tables if they do not exist."""
    missing = [name for name in (TASKS, *TASK_CHILD_TABLES) if name not in store]
    if missing:
        with store.publish() as publication:
            for name in missing:
                publication.create(
                    name, MAINTENANCE[name].ddl, PARTITION_SPECS.get(name)
                )


def with_new_ids(
    df: DataFrame, unique_by: Sequence[str], store: TableStore, table: str
) -> DataFrame:
    """Add an `id` that `table` has never used. New tasks never reuse an id still referenced by an orphaned row.

    Only ids at or above `FIRST_LOCAL_ID` are scanned, so Parquet statistics prune all exported history.
    """
    columns = {table: "id"} | {
        child: "task_id"
        for child in TASK_CHILD_TABLES
        if table == TASKS and child in store
    }
    used_ids = [
        filter_local_rows(store.keys_ever_held(name, column).toDF("id"))
        for name, column in columns.items()
    ]
    return assign_surrogate_keys(
        df, unique_by, "id", start=max(next_free_key(*used_ids), FIRST_LOCAL_ID)
    )


def filter_local_rows(df: DataFrame) -> DataFrame:
    """Return the rows of a maintenance table that were added locally rather than read from an export."""
    return df.filter(f"id >= {FIRST_LOCAL_ID}")


def conform_to_table(df: DataFrame, table: str, as_of: datetime) -> DataFrame:
    """Conform `df` to the schema of `table`. Missing timestamps default to `as_of`, `active` to 1, others to null."""
    now = sql_literal(as_of)
    defaults = {"active": "1", "created_at": now, "updated_at": now, "done_at": now}
    return conform_to_schema(df, MAINTENANCE[table].types, defaults)
