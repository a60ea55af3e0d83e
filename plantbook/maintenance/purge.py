"""Cascade deletes of tasks and their child rows."""

from pyspark.sql import DataFrame

from plantbook.maintenance.records import TASK_CHILD_TABLES
from plantbook.operators.relational import summarize, union_all
from plantbook.sources.schemas import TASKS
from plantbook.sources.scratch import materialize_as_parquet
from plantbook.sources.store import TableStore
from plantbook.sources.tables import Tables, create_small_table


def inactive_tasks(tables: Tables) -> DataFrame:
    """Return the `task_id` of every task whose `active` is not 1, including null."""
    return tables[TASKS].filter("NOT active <=> 1").selectExpr("id AS task_id")


def delete_tasks(store: TableStore, task_ids: DataFrame) -> DataFrame:
    """Atomically delete the tasks along with their rules, completions and log rows.

    The deletes also apply to later exports, including new child rows of these tasks. Returns `rows_before`,
    `rows_deleted` and `rows_after` per table, with `rows_after` read back from the store.
    """
    key_columns = {TASKS: "id", **dict.fromkeys(TASK_CHILD_TABLES, "task_id")}
    tables_before = {name: store[name] for name in key_columns}
    ids_to_delete = materialize_as_parquet(
        task_ids.select("task_id").distinct(), "purge"
    )
    with store.publish() as publication:
        for name, column in key_columns.items():
            publication.delete(name, ids_to_delete.toDF(column))

    marker_dfs = [
        create_small_table(
            store.spark,
            [{"table_name": name} for name in key_columns],
            "table_name string",
        ),
        *(
            tables_before[name].selectExpr(
                f"'{name}' AS table_name", "true AS was_there"
            )
            for name in key_columns
        ),
        *(
            store[name].selectExpr(f"'{name}' AS table_name", "true AS is_there")
            for name in key_columns
        ),
    ]
    return summarize(
        union_all(marker_dfs),
        ["table_name"],
        rows_before="count(was_there)",
        rows_deleted="count(was_there) - count(is_there)",
        rows_after="count(is_there)",
    )
