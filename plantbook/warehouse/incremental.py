"""Incremental loads that keep stored tables up to date between full rebuilds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from plantbook.functions.codes import with_join_key
from plantbook.functions.dates import in_date_range, year_month
from plantbook.operators.numbering import assign_surrogate_keys, next_free_key
from plantbook.operators.relational import summarize, union_all
from plantbook.sources.schemas import MASTERS
from plantbook.sources.store import TableStore
from plantbook.warehouse.dimensions import ARTICLE

MOVEMENTS_BY_MONTH = "magmov_by_month"
ARTICLE_MERGE_LOG = "dim_article_merges"
REJECTED_ARTICLE_CHANGES = "rejected_article_changes"

# Deduplication keeps the greatest row per article by these columns; the remaining columns break ties.
_ARTICLE_PRECEDENCE = ("timestamp_row", "descrizion", "gruppo", "codice")


def append_movements(store: TableStore, magmov: DataFrame, batch_id: str) -> None:
    """Append a batch of movements to the month-partitioned table, skipping batches that are already loaded.

    Late-arriving movements add a file to their own month's partition; no existing file is read or rewritten.
    Movements whose date is null or outside the calendar range go to the null partition.
    """
    if store.has_batch(batch_id):
        return
    movements_df = magmov.withColumn(
        "year_month", when(in_date_range("datamov"), year_month("datamov"))
    )
    with store.publish(batch_id) as publication:
        publication.append(
            MOVEMENTS_BY_MONTH,
            movements_df.hint("rebalance", "year_month"),
            partition_by=["year_month"],
        )


def build_movement_batch_report(store: TableStore, batch_id: str) -> DataFrame:
    """Report each stored month's row counts from `batch_id` and from all other batches, and its current totals."""
    stored_df = store[MOVEMENTS_BY_MONTH].selectExpr(
        "year_month", "quantita", "valore", "true AS is_stored"
    )
    added_df = store.batch_rows(batch_id, MOVEMENTS_BY_MONTH).selectExpr(
        "year_month", "true AS is_added"
    )
    return summarize(
        union_all([stored_df, added_df]),
        ["year_month"],
        rows_before="count(is_stored) - count(is_added)",
        rows_added="count(is_added)",
        rows_after="count(is_stored)",
        touched="count(is_added) > 0",
        qty_total="sum(quantita)",
        value_total="sum(valore)",
    )


def merge_articles(
    store: TableStore, changes_df: DataFrame, batch_id: str
) -> DataFrame:
    """Upsert article master rows into the stored dimension. Idempotent per `batch_id`.

    The latest row for each code is upserted and nothing is deleted. Existing articles keep their surrogate key,
    so fact references stay valid. Rows with a null code are quarantined. Returns the updated dimension with
    each article's `outcome` (inserted, updated or kept) and `previous_key`.
    """
    if not store.has_batch(batch_id):
        with store.publish(batch_id) as publication:
            rejected_df = changes_df.filter("codice IS NULL").withColumn(
                "reason", lit("null_key")
            )
            publication.append(REJECTED_ARTICLE_CHANGES, rejected_df)
            stored_df = (
                store[ARTICLE.name]
                if ARTICLE.name in store
                else ARTICLE.build({ARTICLE.source: changes_df.limit(0)})
            )
            upserts_df = publication.append(
                ARTICLE_MERGE_LOG, _prepare_article_upserts(stored_df, changes_df)
            )
            unchanged_df = stored_df.join(upserts_df, ARTICLE.key, "left_anti")
            publication.replace(
                ARTICLE.name, unchanged_df.unionByName(upserts_df.drop("previous_key"))
            )

    upserts_df = store.batch_rows(batch_id, ARTICLE_MERGE_LOG).selectExpr(
        ARTICLE.key, "previous_key", "true AS in_batch"
    )
    outcome_columns = {
        "outcome": "if(in_batch, if(previous_key IS NULL, 'inserted', 'updated'), 'kept')",
        "previous_key": "if(in_batch, previous_key, article_key)",
    }
    articles_df = store[ARTICLE.name].join(upserts_df, ARTICLE.key, "left")
    return articles_df.withColumns(
        {name: F.expr(expr) for name, expr in outcome_columns.items()}
    ).drop("in_batch")


def _prepare_article_upserts(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the latest change per code as a dimension row, reusing its surrogate key or assigning a new one."""
    precedence = ", ".join(
        dict.fromkeys([*_ARTICLE_PRECEDENCE, *MASTERS[ARTICLE.source].types])
    )
    latest_df = summarize(
        with_join_key(changes_df, "code", "codice"),
        ["code"],
        winner=f"max(struct({precedence}))",
    )
    stored_keys_df = with_join_key(stored_df, "code", "codicearti").selectExpr(
        "code", "article_key AS previous_key"
    )
    joined_df = latest_df.join(stored_keys_df, "code", "left")
    keyed_df = assign_surrogate_keys(
        joined_df,
        ["code"],
        "new_key",
        start=next_free_key(stored_df.select(ARTICLE.key)),
    )
    upserts_df = keyed_df.selectExpr(
        "coalesce(previous_key, new_key) AS article_key", "winner.*", "previous_key"
    )
    return upserts_df.withColumnsRenamed(dict(ARTICLE.renames)).select(
        *stored_df.columns, "previous_key"
    )
