"""Ingest successive exports of the maintenance tables into a store."""

from functools import partial

from pyspark.sql import DataFrame

from plantbook.maintenance.records import PARTITION_SPECS, TASK_CHILD_TABLES
from plantbook.operators.concurrency import run_concurrently
from plantbook.operators.relational import summarize, union_all
from plantbook.sources.schemas import EVENTS, NOTIFICATION_LOG, RULES, TASKS
from plantbook.sources.scratch import materialize_as_parquet
from plantbook.sources.store import Publication, TableStore
from plantbook.sources.tables import Tables

_TABLES = (TASKS, *TASK_CHILD_TABLES)
_INGESTS_EXPORTS = "takes in exports"


def take_in(store: TableStore, export: Tables) -> None:
    """Upsert an export's tasks, rules, completions and log rows in one atomic, idempotent operation.

    Rows are matched by id. Stored rows missing from the export are retained, including all locally added rows.
    Rows deleted from the store are not restored, and later rows for a purged task are excluded.
    """

    def upsert_table(publication: Publication, name: str) -> None:
        df = export[name]
        if name in store:
            # Compare ids only, to avoid shuffling the history with all its columns.
            retained_ids = materialize_as_parquet(
                store[name].select("id").join(df, "id", "left_anti"), "unexported"
            )
            df = df.unionByName(store[name].join(retained_ids, "id", "left_semi"))
        publication.replace(name, df, PARTITION_SPECS.get(name))

    with store.publish() as publication:
        run_concurrently(
            store.spark,
            {name: partial(upsert_table, publication, name) for name in _TABLES},
        )
        publication.note(_INGESTS_EXPORTS, True)


def ingest_pending_export(store: TableStore) -> None:
    """Ingest the store's base export, if the store copies exports rather than reading them in place."""
    if store.note(_INGESTS_EXPORTS) and all(name in store.base for name in _TABLES):
        take_in(store, store.base)


def task_summary(tables: Tables, due_times: DataFrame) -> DataFrame:
    """Return each task's rule, completion and log row counts, with its `next_due_at` from `due_times`."""
    count_sources = {
        "rule_count": RULES,
        "event_count": EVENTS,
        "log_count": NOTIFICATION_LOG,
    }
    children = union_all(
        tables[table].selectExpr("task_id", f"true AS {name}")
        for name, table in count_sources.items()
    )
    counts = summarize(
        children, ["task_id"], **{name: f"count({name})" for name in count_sources}
    )
    tasks = (
        tables[TASKS]
        .selectExpr("id AS task_id")
        .join(counts, "task_id", "left")
        .fillna(0, list(count_sources))
    )
    return tasks.join(due_times.select("task_id", "next_due_at"), "task_id", "left")
