"""The two fact tables of the warehouse: document lines and stock movements."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, isnull, lit

from plantbook.functions.codes import build_join_key, with_join_key
from plantbook.functions.dates import date_key
from plantbook.operators.hot_keys import HotKeys
from plantbook.operators.numbering import number_rows
from plantbook.operators.placement import PARTITION_ID, Placement, should_repartition
from plantbook.operators.relational import derived_key_join, derived_key_lookup, lookup
from plantbook.sources.schemas import DOCUMENT_KEY, TRANSACTIONS
from plantbook.sources.tables import Tables
from plantbook.warehouse import documents
from plantbook.warehouse.dimensions import (
    ARTICLE,
    CUSTOMER,
    DOCUMENT_TYPE,
    REASON,
    WAREHOUSE,
    Dimension,
)

# Partition column of stored facts: the month of their first date key as yyyyMM, null outside the calendar range.
PERIOD = "period"

# Temporary column that flags the staging rows to exclude from a fact: lines without a header.
REJECTED = "rejected"

MOVEMENT_ORDER = ("datamov", "mov_id", "codicearti", "magazzino", "quantita")


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table definition: its keys, their source columns in staging, and its pass-through columns.

    `resolve` takes staging and the built dimensions, and returns the staging rows with their keys and `REJECTED`.
    If it repartitions the rows by month, the result also includes `PARTITION_ID`.
    """

    name: str
    identity: tuple[str, ...]
    dates: Mapping[str, str]
    codes: Mapping[Dimension, str]
    copied: tuple[str, ...]
    resolve: Callable[[Tables, Tables], DataFrame]

    @property
    def columns(self) -> list[str]:
        """The fact's columns after `fact_id`, in order."""
        return [
            *self.identity,
            *self.dates,
            *(dimension.key for dimension in self.codes),
            *self.copied,
        ]

    def rows(self, staging: Tables, dimensions: Tables) -> DataFrame:
        """Return the fact rows, including those flagged `REJECTED`, with `PERIOD` but without `fact_id`."""
        main_date_key = next(iter(self.dates))
        resolved_df = self.resolve(staging, dimensions)
        metadata_columns = (
            [REJECTED, PARTITION_ID]
            if PARTITION_ID in resolved_df.columns
            else [REJECTED]
        )
        return resolved_df.select(
            *self.columns, period(main_date_key).alias(PERIOD), *metadata_columns
        )

    def laid_out(self, df: DataFrame, start_id: int = 1) -> DataFrame:
        """Prepare fact rows for writing: balanced, date-sorted partitions of few months each, with ids from `start_id`.

        `fact_id` is unique and cheap to generate, but may have gaps. See `assign_movement_fact_ids` for gapless ids.
        """
        sort_columns = [REJECTED, PERIOD, next(iter(self.dates)), *self.columns]
        partitioned_df = (
            df.drop(PARTITION_ID)
            if PARTITION_ID in df.columns
            else df.hint("rebalance", PERIOD)
        )
        sorted_df = partitioned_df.sortWithinPartitions(*sort_columns)
        return sorted_df.selectExpr(
            f"monotonically_increasing_id() + {start_id} AS fact_id", "*"
        )


def period(date_key_column: str) -> Column:
    """Return the month of a date key as yyyyMM."""
    return expr(f"int({date_key_column} div 100)")


def with_surrogate_keys(
    df: DataFrame,
    dimensions: Tables,
    *dimensions_to_join: Dimension,
    salt_from: HotKeys,
    at: Placement | None = None,
) -> DataFrame:
    """Replace normalized codes in key columns with surrogate keys. Unmatched rows are kept with a null key."""
    for dimension in dimensions_to_join:
        lookup_df = _get_surrogate_key_lookup(dimensions, dimension)
        key = dimension.key
        joined_df = (
            lookup(df, *at.partners(lookup_df, key))
            if at
            else lookup(df, lookup_df, key, salt_from)
        )
        df = joined_df.drop(key).withColumnRenamed("_surrogate", key)
    return df


def _get_surrogate_key_lookup(dimensions: Tables, dimension: Dimension) -> DataFrame:
    dimension_df = dimensions[dimension.name].withColumnRenamed(
        dimension.key, "_surrogate"
    )
    return with_join_key(dimension_df, dimension.key, *dimension.natural_key).select(
        dimension.key, "_surrogate"
    )


_MOVEMENT_CODE_COLUMNS = {
    CUSTOMER: "codicecf",
    ARTICLE: "codicearti",
    WAREHOUSE: "magazzino",
    REASON: "codcausale",
}


def movements(magmov: DataFrame) -> DataFrame:
    """Return stock movements with their date key and with normalized codes as their four dimension keys."""
    join_keys = {
        dimension.key: build_join_key(column)
        for dimension, column in _MOVEMENT_CODE_COLUMNS.items()
    }
    return magmov.withColumnRenamed("id", "mov_id").withColumns(
        {"mov_date_key": date_key("datamov"), **join_keys}
    )


def _resolve_movements(staging: Tables, dimensions: Tables) -> DataFrame:
    movements_df = movements(staging["magmov"])
    join_keys = [dimension.key for dimension in _MOVEMENT_CODE_COLUMNS]
    hot_keys = HotKeys(
        movements_df.withColumn(PERIOD, period("mov_date_key")), "mov_id", *join_keys
    )
    placement = None
    if should_repartition(
        hot_keys,
        "mov_id",
        *(
            _get_surrogate_key_lookup(dimensions, dimension)
            for dimension in _MOVEMENT_CODE_COLUMNS
        ),
    ):
        # Shuffle movements directly to their output partitions, then recompute their join keys.
        placement = Placement.by_group(hot_keys, PERIOD, spread_by="mov_id")
        movements_df = movements(
            placement.rows("mov_id", *_get_staging_columns("magmov"))
        )
    resolved_df = with_surrogate_keys(
        movements_df,
        dimensions,
        *_MOVEMENT_CODE_COLUMNS,
        salt_from=hot_keys,
        at=placement,
    )
    return resolved_df.withColumn(REJECTED, lit(False))


def _resolve_lines(staging: Tables, dimensions: Tables) -> DataFrame:
    headers_df = documents.get_headers(staging["doctes"])
    lines_df = documents.get_all_lines(staging["docrig"])
    header_hot_keys, line_hot_keys = documents.get_hot_keys(headers_df, lines_df)
    # Look up customer and document type on the headers, which have several times fewer rows than the lines.
    resolved_headers_df = with_surrogate_keys(
        headers_df, dimensions, CUSTOMER, DOCUMENT_TYPE, salt_from=header_hot_keys
    )
    # Derive line keys at join time, and look up articles before the header join widens the rows.
    raw_lines_df = staging["docrig"]
    article_keys_df = _get_surrogate_key_lookup(dimensions, ARTICLE)
    placement = None
    if should_repartition(line_hot_keys, "document", article_keys_df):
        # Co-partition lines with their headers, and replicate articles to the partitions that reference them.
        placement = Placement.by_key(line_hot_keys, "document")
        raw_lines_df = placement.rows(*raw_lines_df.columns)
    with_article_df = derived_key_lookup(
        raw_lines_df,
        article_keys_df,
        ARTICLE.key,
        build_join_key("codicearti"),
        line_hot_keys,
        placement,
    )
    flagged_headers_df = resolved_headers_df.withColumn("has_header", lit(True))
    joined_df = derived_key_join(
        with_article_df,
        flagged_headers_df,
        "document",
        build_join_key(*DOCUMENT_KEY),
        "left",
        line_hot_keys,
        placement,
    ).drop(PARTITION_ID)
    keyed_df = joined_df.withColumnRenamed("_surrogate", ARTICLE.key).withColumn(
        WAREHOUSE.key, build_join_key("magpartenz")
    )
    resolved_df = with_surrogate_keys(
        keyed_df, dimensions, WAREHOUSE, salt_from=line_hot_keys
    )
    return resolved_df.withColumn(REJECTED, isnull("has_header"))


def _get_staging_columns(table: str, *excluded_columns: str) -> tuple[str, ...]:
    schema = TRANSACTIONS[table]
    return tuple(
        column
        for column in schema.types
        if column not in (*schema.key, *excluded_columns)
    )


DOCUMENT_LINES = Fact(
    "fact_docrig",
    identity=TRANSACTIONS["docrig"].key,
    dates={"doc_date_key": "datadoc", "deliv_date_key": "dataconseg"},
    codes={
        CUSTOMER: "codicecf",
        ARTICLE: "codicearti",
        WAREHOUSE: "magpartenz",
        DOCUMENT_TYPE: "tipodoc",
    },
    copied=(
        "codicecf",
        *_get_staging_columns("docrig"),
        "valuta",
        "cambio",
        "eurocambio",
    ),
    resolve=_resolve_lines,
)
STOCK_MOVEMENTS = Fact(
    "fact_magmov",
    identity=("mov_id",),
    dates={"mov_date_key": "datamov"},
    codes=_MOVEMENT_CODE_COLUMNS,
    copied=_get_staging_columns("magmov", "datamov"),
    resolve=_resolve_movements,
)
FACTS = (DOCUMENT_LINES, STOCK_MOVEMENTS)


def assign_movement_fact_ids(magmov: DataFrame) -> DataFrame:
    """Assign movements a gapless `fact_id` that is deterministic regardless of input order or partitioning.

    Rows are ordered by date, source id, article, warehouse and quantity, with nulls last.
    """
    sort_columns = [asc_nulls_last(column) for column in MOVEMENT_ORDER]
    return number_rows(
        magmov.withColumnRenamed("id", "mov_id"), sort_columns, "fact_id"
    )
