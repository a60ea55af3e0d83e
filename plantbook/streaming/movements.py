"""Streaming jobs for stock movements."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plantbook.functions.amounts import SIGNED_QUANTITY
from plantbook.operators.hot_keys import HotKeys
from plantbook.operators.relational import lookup, summarize
from plantbook.sources.store import TableStore
from plantbook.sources.tables import Tables
from plantbook.stock.balances import POSITION_KEY
from plantbook.streaming.feeds import deduplicate_stream, row_digest
from plantbook.streaming.lookups import StaticLookup
from plantbook.streaming.sinks import RollingTable, append_to_store
from plantbook.warehouse.dimensions import (
    ARTICLE,
    CUSTOMER,
    REASON,
    WAREHOUSE,
    Dimension,
    get_code_lookup,
)
from plantbook.warehouse.facts import movements

MOVEMENT_FACT = "live_fact_magmov"
STOCK_BALANCES = RollingTable(
    "live_stock_balances",
    "article_code string, warehouse_code string, movement_count bigint, balance decimal(38,6)",
    key=("article_code", "warehouse_code"),
    merge={"movement_count": "sum(movement_count)", "balance": "sum(balance)"},
)

_CODE_COLUMNS = {
    CUSTOMER: "customer_code",
    ARTICLE: "article_code",
    WAREHOUSE: "warehouse_code",
    REASON: "reason_code",
}


def load_movements(
    magmov: DataFrame,
    staging: Tables,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append every streamed movement to `MOVEMENT_FACT`, with its four codes resolved against the master data.

    The fact stores codes instead of surrogate keys, because a warehouse rebuild may reassign the keys.
    """
    resolve_codes = _code_resolver(staging, *_CODE_COLUMNS)

    def transform_batch(batch_df: DataFrame) -> DataFrame:
        return resolve_codes(batch_df).select(
            "mov_id", "mov_date_key", *_CODE_COLUMNS.values(), "quantita", "valore"
        )

    join_keys = [dimension.key for dimension in _CODE_COLUMNS]
    movements_df = movements(magmov).select(
        "mov_id", "mov_date_key", *join_keys, "quantita", "valore"
    )
    return append_to_store(
        movements_df, store, MOVEMENT_FACT, transform_batch, trigger_interval
    )


def stream_balances(
    magmov: DataFrame,
    staging: Tables,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update `STOCK_BALANCES`. Exact duplicates of earlier rows are dropped as redeliveries."""
    resolve_codes = _code_resolver(staging, ARTICLE, WAREHOUSE)

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        totals_df = resolve_codes(
            summarize(
                batch_df, POSITION_KEY, movement_count="count(*)", balance="sum(signed)"
            )
        )
        return totals_df.drop(*POSITION_KEY).dropna(subset=STOCK_BALANCES.key)

    hashed_df = movements(magmov.withColumn("digest", row_digest(magmov)))
    deduplicated_df = deduplicate_stream(
        hashed_df.selectExpr("digest", *POSITION_KEY, f"{SIGNED_QUANTITY} AS signed")
    )
    return STOCK_BALANCES.follow(
        deduplicated_df, store, compute_changes, trigger_interval
    )


def _code_resolver(
    staging: Tables, *dimensions: Dimension
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds canonical codes to a batch, null if unknown. Master data is read once, up front."""
    code_lookups = {
        dimension.key: StaticLookup(
            get_code_lookup(staging, dimension, _CODE_COLUMNS[dimension]), dimension.key
        )
        for dimension in dimensions
    }

    def resolve_codes(batch_df: DataFrame) -> DataFrame:
        enriched_df = batch_df
        hot_keys = HotKeys(batch_df, *code_lookups)
        for key, code_lookup in code_lookups.items():
            enriched_df = lookup(
                enriched_df, code_lookup.near(batch_df), key, salt_from=hot_keys
            )
        return enriched_df

    return resolve_codes
