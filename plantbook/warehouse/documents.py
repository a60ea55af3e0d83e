"""Document headers and lines from staging, joined on document type, fiscal year and number.

In this module, dimension key columns such as `customer_key` hold normalized codes, as in `Dimension.members`.
The joins drop lines without a header, and duplicate headers fan out their lines.
"""

from pyspark.sql import DataFrame

from plantbook.functions.amounts import EURO_RATE, exact_product
from plantbook.functions.codes import build_join_key, with_join_key
from plantbook.functions.dates import date_key
from plantbook.functions.document_types import is_type
from plantbook.operators.hot_keys import HotKeys, fits_broadcast
from plantbook.operators.relational import named, skew_join, summarize
from plantbook.sources.schemas import DOCUMENT_KEY
from plantbook.sources.tables import Tables

DocumentTypes = tuple[str, ...] | None

# Optional table of lines already joined to their headers. When present, it is used instead of repeating the join.
JOINED_LINES = "joined_lines"

# Line-level expressions for the additive sales measures.
LINE_MEASURES = {
    "rows_count": "1",
    "qty_total": "quantita",
    "amount_eur": f"prezzotot * {EURO_RATE}",
}


def with_document_key(df: DataFrame, doc_types: DocumentTypes = None) -> DataFrame:
    """Add the normalized `document` join key, drop rows with an incomplete key and optionally filter by type."""
    df = with_join_key(df, "document", *DOCUMENT_KEY).withColumn(
        "tipodoc_key", build_join_key("tipodoc")
    )
    return df if doc_types is None else df.filter(is_type("tipodoc_key", doc_types))


def get_headers(doctes: DataFrame, doc_types: DocumentTypes = None) -> DataFrame:
    """Return the header columns to join to lines: dates, customer, currency, exchange rates and derived keys."""
    return _with_header_keys(with_document_key(doctes, doc_types).drop(*DOCUMENT_KEY))


def lines(docrig: DataFrame, doc_types: DocumentTypes = None) -> DataFrame:
    """Return the lines that have a complete document key, with their article and source warehouse keys."""
    return _with_line_keys(with_document_key(docrig, doc_types).drop("tipodoc_key"))


def get_all_lines(docrig: DataFrame) -> DataFrame:
    """Like `lines`, but keep lines with an incomplete key, setting their `document` to null."""
    return _with_line_keys(docrig.withColumn("document", build_join_key(*DOCUMENT_KEY)))


def get_hot_keys(headers_df: DataFrame, lines_df: DataFrame) -> tuple[HotKeys, HotKeys]:
    """Return `HotKeys` for headers and lines, covering all join keys so each table is sampled at most once."""
    line_hot_keys = HotKeys(lines_df, "document", "article_key", "warehouse_key")
    return HotKeys(headers_df, "customer_key", "tipodoc_key"), line_hot_keys


def join_lines_with_headers(
    staging: Tables, doc_types: DocumentTypes = None
) -> DataFrame:
    """Return one row per line and matching header, with the columns of both and the `LINE_MEASURES`."""
    if JOINED_LINES in staging:
        joined_df = _with_line_keys(
            _with_header_keys(with_document_key(staging[JOINED_LINES], doc_types))
        )
    else:
        lines_df = lines(staging["docrig"], doc_types)
        joined_df = skew_join(
            lines_df,
            get_headers(staging["doctes"], doc_types),
            "document",
            salt_from=lines_df,
        )
    return joined_df.select("*", *named(**LINE_MEASURES))


def get_document_articles(
    staging: Tables, doc_types: DocumentTypes = None
) -> DataFrame:
    """Return distinct (`document`, `article_key`) pairs for lines with a header. Duplicates cause no fan-out."""
    if JOINED_LINES in staging:
        return (
            join_lines_with_headers(staging, doc_types)
            .select("document", "article_key")
            .distinct()
        )
    pairs_df = (
        lines(staging["docrig"], doc_types).select("document", "article_key").distinct()
    )
    return skew_join(
        pairs_df,
        get_headers(staging["doctes"], doc_types).select("document").distinct(),
        "document",
    )


def compute_document_totals(
    staging: Tables, doc_types: DocumentTypes = None
) -> DataFrame:
    """Return rows with header columns whose `rows_count`, `qty_total` and `amount_eur` sum to the line totals.

    Lines are pre-aggregated before the header join, so only one row per document is shuffled regardless of its
    line count. Use this for any report that does not need article-level detail.
    """
    if JOINED_LINES in staging:
        return join_lines_with_headers(staging, doc_types)
    return join_line_totals_with_headers(
        with_document_key(staging["docrig"], doc_types),
        get_headers(staging["doctes"], doc_types),
    )


def join_line_totals_with_headers(
    lines_df: DataFrame, headers_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Like `compute_document_totals`, but for lines and headers that already have the `document` join key.

    Pass `hot_keys` when reusing the same headers across calls, so they are sampled only once.
    """
    aggregations = {
        "rows_count": "count(*)",
        "qty_total": "sum(quantita)",
        "line_total": "sum(prezzotot)",
    }
    totals_df = summarize(lines_df, ["document"], **aggregations)
    hot_keys = hot_keys or HotKeys(headers_df, "document")
    # A plain join reuses the aggregation's shuffle. Only heavily duplicated headers justify a second shuffle.
    if fits_broadcast(headers_df) or not hot_keys.exist(["document"]):
        documents_df = totals_df.join(headers_df, "document")
    else:
        documents_df = skew_join(headers_df, totals_df, "document", salt_from=hot_keys)
    return documents_df.withColumn("amount_eur", exact_product("line_total", EURO_RATE))


def _with_header_keys(df: DataFrame) -> DataFrame:
    date_keys = {
        "doc_date_key": date_key("datadoc"),
        "deliv_date_key": date_key("dataconseg"),
    }
    return df.withColumns({**date_keys, "customer_key": build_join_key("codicecf")})


def _with_line_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "article_key": build_join_key("codicearti"),
            "warehouse_key": build_join_key("magpartenz"),
        }
    )
