"""The three reporting views. They cover all document types: an order, its delivery note and its invoice all count.

Each view can run on a stored warehouse, with integer surrogate keys, or directly on staging, with normalized
codes as keys. The input rows and dimensions only need to use the same kind of key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plantbook.functions.codes import build_join_key, build_non_null_join_key
from plantbook.functions.dates import date_from_key_sql
from plantbook.operators.hot_keys import SALT_COUNT, HotKeys
from plantbook.operators.relational import (
    SaltSource,
    derived_key_join,
    derived_key_lookup,
    lookup,
    named,
    summarize,
)
from plantbook.sources.schemas import DOCUMENT_KEY
from plantbook.sources.tables import Tables
from plantbook.warehouse import documents
from plantbook.warehouse.dimensions import (
    ARTICLE,
    ARTICLE_HIERARCHY,
    CUSTOMER,
    DOCUMENT_TYPE,
    WAREHOUSE,
    Dimension,
    build_dimensions_from_staging,
    with_group_and_class,
)
from plantbook.warehouse.documents import LINE_MEASURES
from plantbook.warehouse.facts import DOCUMENT_LINES, PERIOD, period

SALES_BY_CUSTOMER_VIEW = "vw_sales_by_month_customer"
SALES_BY_GROUP_AND_CLASS_VIEW = "vw_sales_by_month_group_class"
LINE_DETAIL_VIEW = "vw_fact_docrig_detail"

# The dimensions each view reads in addition to the document-line fact. Monthly views aggregate by the first one.
VIEWS = {
    SALES_BY_GROUP_AND_CLASS_VIEW: ARTICLE_HIERARCHY,
    SALES_BY_CUSTOMER_VIEW: (CUSTOMER,),
    LINE_DETAIL_VIEW: (CUSTOMER, DOCUMENT_TYPE, WAREHOUSE, *ARTICLE_HIERARCHY),
}


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


def _year_month_sql(key_column: str) -> str:
    return f"left(string({key_column}), 4) || '-' || substr(string({key_column}), 5, 2)"


# The attributes each dimension exposes to the views, as {alias: dimension column}.
DIMENSION_ATTRIBUTES = {
    CUSTOMER: {
        "customer_code": "codice",
        "customer_name": "descrizion",
        **_identity_mapping("partita_iva", "codice_fiscale", "localita", "provincia"),
    },
    DOCUMENT_TYPE: {
        "tipodoc_code": "tipodoc",
        **_identity_mapping("tipo_fiscale", "direction"),
    },
    WAREHOUSE: {"warehouse_code": "codice", "warehouse_descr": "descrizion"},
    ARTICLE: {
        "article_code": "codicearti",
        "article_descr": "descrizion",
        **_identity_mapping("unmisura", "gruppo", "classe"),
    },
}

# The columns of the monthly views: month columns, grouping columns and aggregates.
MONTH_COLUMNS = {
    "year_num": f"smallint({PERIOD} div 100)",
    "month_num": f"tinyint({PERIOD} % 100)",
    "doc_year_month": _year_month_sql(PERIOD),
}
MONTHLY_LABELS = {
    SALES_BY_GROUP_AND_CLASS_VIEW: (
        "art_group_code",
        "art_group_descr",
        "art_class_code",
        "art_class_descr",
    ),
    SALES_BY_CUSTOMER_VIEW: tuple(DIMENSION_ATTRIBUTES[CUSTOMER]),
}
SALES_TOTALS = {
    "rows_count": "sum(rows_count)",
    "qty_total": "CAST(sum(qty_total) AS decimal(28,6))",
    "amount_eur": "sum(amount_eur)",
}

# The columns of the detail view, in order.
DETAIL_COLUMNS = {
    **_identity_mapping(*DOCUMENT_LINES.identity),
    "doc_date": date_from_key_sql("doc_date_key"),
    "doc_year": MONTH_COLUMNS["year_num"],
    "doc_month": MONTH_COLUMNS["month_num"],
    "doc_year_month": MONTH_COLUMNS["doc_year_month"],
    "deliv_date": date_from_key_sql("deliv_date_key"),
    "deliv_year_month": _year_month_sql("deliv_date_key"),
    **_identity_mapping("customer_code", "customer_name"),
    "customer_piva": "partita_iva",
    "customer_city": "localita",
    "customer_prov": "provincia",
    **_identity_mapping("article_code", "article_descr"),
    "article_um": "unmisura",
    "article_group_code": "gruppo",
    "article_class_code": "classe",
    "article_group_descr": "art_group_descr",
    "article_class_descr": "art_class_descr",
    **_identity_mapping("warehouse_code", "warehouse_descr", "tipodoc_code"),
    "tipodoc_tipo_fiscale": "tipo_fiscale",
    "tipodoc_direction": "direction",
    **_identity_mapping(
        "quantita", "quantitare", "prezzoun", "prezzotot", "scontiv", "aliiva"
    ),
    **_identity_mapping("valuta", "cambio", "eurocambio"),
    "amount_eur": LINE_MEASURES["amount_eur"],
}


def build_warehouse_view(warehouse: Tables, view_name: str) -> DataFrame:
    """Build a view over the published fact and dimensions. Filters on year or month get partition pruning."""
    fact_df = warehouse[DOCUMENT_LINES.name]
    if view_name != LINE_DETAIL_VIEW:
        return _aggregate_monthly(
            view_name, fact_df.select("*", *named(**LINE_MEASURES)), warehouse
        )

    hot_keys = get_fact_hot_keys(warehouse)
    for dimension in DIMENSION_ATTRIBUTES:
        attributes_df = _select_attributes(warehouse, dimension)
        join_keys = [dimension.key]
        if hot_keys.strain(attributes_df, join_keys):
            # Unlike the salt in `skew_join`, a salt derived from `fact_id` allows predicate pushdown.
            fact_df = hot_keys.with_shares(fact_df, join_keys).withColumn(
                "salt", expr(f"pmod(xxhash64(fact_id), {SALT_COUNT})")
            )
            salt_values = expr(f"explode(sequence(0L, {SALT_COUNT} - 1))")
            attributes_df = hot_keys.with_shares(attributes_df, join_keys).withColumn(
                "salt", salt_values
            )
            join_keys = [*join_keys, "salt"]
        # The keys are already unique. `dropDuplicates` tells the optimizer so, letting it eliminate unused joins.
        fact_df = lookup(
            fact_df, attributes_df.dropDuplicates(join_keys), join_keys
        ).drop("salt", SALT_COUNT)
    return with_group_and_class(fact_df, warehouse).select(*named(**DETAIL_COLUMNS))


def get_fact_hot_keys(warehouse: Tables) -> HotKeys:
    """Return `HotKeys` for the stored fact, covering the join keys of the detail view."""
    return HotKeys(
        warehouse[DOCUMENT_LINES.name],
        *(dimension.key for dimension in DIMENSION_ATTRIBUTES),
    )


def sales_by_month_customer(staging: Tables) -> DataFrame:
    """Return line count, quantity and euro amount by month and customer. Unknown customers share one row per month."""
    return _aggregate_monthly(
        SALES_BY_CUSTOMER_VIEW,
        _with_period(documents.compute_document_totals(staging)),
        build_dimensions_from_staging(staging, CUSTOMER),
    )


def sales_by_month_group_class(staging: Tables) -> DataFrame:
    """Return line count, quantity and euro amount by month, article group and class (null if unknown)."""
    measures_df = _with_period(documents.join_lines_with_headers(staging))
    return _aggregate_monthly(
        SALES_BY_GROUP_AND_CLASS_VIEW,
        measures_df,
        build_dimensions_from_staging(staging, *ARTICLE_HIERARCHY),
    )


def build_document_line_detail(staging: Tables) -> DataFrame:
    """Return each line with its dates, customer, article, warehouse, type and euro amount. Unknown codes give nulls.

    Headers add the most columns, so they are the last large table joined. This keeps shuffled rows narrow.
    """
    dimensions = build_dimensions_from_staging(staging, *VIEWS[LINE_DETAIL_VIEW])
    headers_df = documents.get_headers(staging["doctes"])
    lines_df = documents.lines(staging["docrig"])
    header_hot_keys, line_hot_keys = documents.get_hot_keys(headers_df, lines_df)
    enriched_headers_df = _with_dimension_attributes(
        headers_df, dimensions, DOCUMENT_TYPE, CUSTOMER, salt_from=header_hot_keys
    )
    # Derive the keys at join time to keep them out of the shuffled data.
    raw_lines_df = lines_df.select(*staging["docrig"].columns)
    with_article_df = derived_key_lookup(
        raw_lines_df,
        _select_attributes(dimensions, ARTICLE),
        ARTICLE.key,
        build_join_key("codicearti"),
        line_hot_keys,
    )
    joined_df = derived_key_join(
        with_article_df,
        enriched_headers_df,
        "document",
        build_non_null_join_key(*DOCUMENT_KEY),
        "inner",
        line_hot_keys,
    )
    with_warehouse_df = _with_dimension_attributes(
        _with_period(joined_df).withColumn(WAREHOUSE.key, build_join_key("magpartenz")),
        dimensions,
        WAREHOUSE,
    )
    return with_group_and_class(with_warehouse_df, dimensions).select(
        *named(**DETAIL_COLUMNS)
    )


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn(PERIOD, period("doc_date_key"))


def _select_attributes(dimensions: Tables, dimension: Dimension) -> DataFrame:
    return dimensions[dimension.name].select(
        dimension.key, *named(**DIMENSION_ATTRIBUTES[dimension])
    )


def _with_dimension_attributes(
    df: DataFrame,
    dimensions: Tables,
    *dimensions_to_join: Dimension,
    salt_from: SaltSource = None,
) -> DataFrame:
    """Add the `DIMENSION_ATTRIBUTES` of each dimension in `dimensions_to_join`.

    Group and class are joined to `df` rather than to the article dimension: Spark cannot estimate the size of a
    join result in advance, and would shuffle every row even when there are only a few articles.
    """
    for dimension in dimensions_to_join:
        df = lookup(
            df, _select_attributes(dimensions, dimension), dimension.key, salt_from
        )
    return with_group_and_class(df, dimensions) if ARTICLE in dimensions_to_join else df


def _aggregate_monthly(
    view_name: str, measures_df: DataFrame, dimensions: Tables
) -> DataFrame:
    """Compute a view's monthly totals, pre-aggregating by month and key to avoid skew in the dimension join."""
    dimension = VIEWS[view_name][0]
    group_columns = MONTHLY_LABELS[view_name]
    key_totals_df = summarize(
        measures_df.filter(f"{PERIOD} IS NOT NULL"),
        [PERIOD, dimension.key],
        **SALES_TOTALS,
    )
    totals_df = summarize(
        _with_dimension_attributes(key_totals_df, dimensions, dimension),
        [PERIOD, *group_columns],
        **SALES_TOTALS,
    )
    return totals_df.select(*named(**MONTH_COLUMNS), *group_columns, *SALES_TOTALS)
