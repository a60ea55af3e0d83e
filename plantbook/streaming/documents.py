"""Streaming jobs for document lines and headers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from plantbook.functions.amounts import convert_to_euro
from plantbook.functions.codes import join_key_prefix
from plantbook.functions.dates import in_date_range, year_month
from plantbook.operators.hot_keys import HotKeys
from plantbook.operators.relational import lookup, skew_join, union_all
from plantbook.sources.schemas import TRANSACTIONS
from plantbook.sources.store import TableStore
from plantbook.sources.tables import Tables
from plantbook.streaming.lookups import StaticLookup, prune_to_batch_key_ranges
from plantbook.streaming.sinks import RollingTable, append_to_folder
from plantbook.warehouse import views
from plantbook.warehouse.dimensions import CUSTOMER, get_code_lookup
from plantbook.warehouse.documents import (
    get_headers,
    join_line_totals_with_headers,
    with_document_key,
)

MONTHLY_SALES = RollingTable(
    "live_monthly_sales",
    "doc_year_month string, customer_code string, rows_count bigint, qty_total decimal(28,6), "
    "amount_eur decimal(38,14)",
    key=("doc_year_month", "customer_code"),
    merge=views.SALES_TOTALS,
)


def stream_monthly_sales(
    docrig: DataFrame,
    staging: Tables,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update `MONTHLY_SALES` from a stream of lines, using the headers and customers in `staging`.

    Headers are joined to customers once at startup. Each micro-batch then reads the headers in its document key ranges
    and appends its totals to the table. The query is stateless, so late data can update any month.
    """
    headers_df = get_headers(staging["doctes"].filter(in_date_range("datadoc")))
    enriched_df = lookup(
        headers_df,
        get_code_lookup(staging, CUSTOMER, "customer_code"),
        CUSTOMER.key,
        headers_df,
    )
    month = year_month("datadoc").alias("doc_year_month")
    header_lookup = StaticLookup(
        enriched_df.select("document", month, "customer_code", "eurocambio"), "document"
    )
    hot_keys = HotKeys(header_lookup.rows, "document")

    def aggregate_sales(batch_df: DataFrame) -> DataFrame:
        return MONTHLY_SALES.current(
            join_line_totals_with_headers(
                batch_df, header_lookup.near(batch_df), hot_keys
            )
        )

    lines_df = with_document_key(docrig).select("document", "quantita", "prezzotot")
    return MONTHLY_SALES.follow(lines_df, store, aggregate_sales, trigger_interval)


def match_documents(
    docrig: DataFrame,
    doctes: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join the line and header streams, regardless of arrival order, and append the matches to `folder`.

    Both sides are persisted next to the output, since a match can arrive arbitrarily late. Each micro-batch joins its
    lines to all headers seen so far, and its headers to the lines of previous batches, so each pair is emitted once.
    Small batches read only their own document key ranges, and skewed documents are salted across tasks.
    """
    line_key = TRANSACTIONS["docrig"].key
    header_columns = ("datadoc", "codicecf")
    columns = {
        "line": ["document", *line_key, "prezzotot"],
        "header": ["document", *header_columns, "eurocambio"],
    }

    def select_side(df: DataFrame, kind: str) -> DataFrame:
        return df.filter(col("kind") == kind).select(*columns[kind])

    def join_sides(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        joined_df = skew_join(lines_df, headers_df, "document", salt_from=lines_df)
        return joined_df.select(
            *line_key, *header_columns, convert_to_euro("prezzotot").alias("amount_eur")
        )

    def join_batch(batch_df: DataFrame, history_df: DataFrame | None) -> DataFrame:
        lines_df = select_side(batch_df, "line")
        headers_df = select_side(batch_df, "header")
        if history_df is None:
            return join_sides(lines_df, headers_df)
        type_and_year = join_key_prefix("document", 2)
        prior_headers_df = prune_to_batch_key_ranges(
            select_side(history_df, "header"), lines_df, "document", type_and_year
        )
        prior_lines_df = prune_to_batch_key_ranges(
            select_side(history_df, "line"), headers_df, "document", type_and_year
        )
        return join_sides(lines_df, headers_df.union(prior_headers_df)).union(
            join_sides(prior_lines_df, headers_df)
        )

    combined_stream = union_all(
        with_document_key(df).select(*columns[kind], lit(kind).alias("kind"))
        for kind, df in (("line", docrig), ("header", doctes))
    )
    return append_to_folder(
        combined_stream, folder, "document", join_batch, trigger_interval
    )
