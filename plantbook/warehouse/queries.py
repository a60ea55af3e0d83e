"""Build warehouse tables and views from a directory of Parquet exports.

Each load writes to the store at `target`, by default a new store in the shared scratch directory, and returns the
stored table.
"""

from pyspark.sql import DataFrame, SparkSession

from plantbook.sources.store import open_store
from plantbook.sources.tables import Source, open_tables, publish_view
from plantbook.warehouse import dimensions, facts, history, views
from plantbook.warehouse.publishing import rebuild


def dim_customer(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the customer and supplier dimension, quarantining rows with null or conflicting codes."""
    return _load(spark, source, target, dimensions.CUSTOMER.name)


def dim_article(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the article dimension, copying group and class codes without validating them."""
    return _load(spark, source, target, dimensions.ARTICLE.name)


def dim_warehouse(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the warehouse dimension."""
    return _load(spark, source, target, dimensions.WAREHOUSE.name)


def dim_tipodoc(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the document types found in the headers, classified as order, invoice, delivery note or other."""
    return _load(spark, source, target, dimensions.DOCUMENT_TYPE.name)


def dim_causale_mag(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the stock-movement reason dimension, with each reason's flags and signs."""
    return _load(spark, source, target, dimensions.REASON.name)


def dim_lotto(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the lot dimension: one row per article and lot code, with its expiry date."""
    return _load(spark, source, target, dimensions.LOT.name)


def dim_art_group(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the article group dimension."""
    return _load(spark, source, target, dimensions.ARTICLE_GROUP.name)


def dim_art_class(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the article class dimension."""
    return _load(spark, source, target, dimensions.ARTICLE_CLASS.name)


def fact_docrig(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the document-line fact and its dimensions. Each line has its header's values and six foreign keys."""
    return _load(spark, source, target, facts.DOCUMENT_LINES.name).drop(facts.PERIOD)


def fact_magmov(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the stock-movement fact and its dimensions. Every movement is kept and has five foreign keys."""
    return _load(spark, source, target, facts.STOCK_MOVEMENTS.name).drop(facts.PERIOD)


def stable_fact_numbering(spark: SparkSession, source: Source) -> DataFrame:
    """Assign deterministic, gapless ids to the stock movements, starting at 1."""
    movements_df = open_tables(spark, source)["magmov"].select(
        "datamov", "id", "codicearti", "magazzino", "quantita"
    )
    return facts.assign_movement_fact_ids(movements_df).select(
        "fact_id", *facts.MOVEMENT_ORDER
    )


def vw_sales_by_month_group_class(spark: SparkSession, source: Source) -> DataFrame:
    """Register and return the view of monthly line counts, quantities and euro amounts by article group and class."""
    return publish_view(
        views.sales_by_month_group_class(open_tables(spark, source)),
        views.SALES_BY_GROUP_AND_CLASS_VIEW,
    )


def vw_sales_by_month_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Register and return the view of monthly line counts, quantities and euro amounts by customer."""
    return publish_view(
        views.sales_by_month_customer(open_tables(spark, source)),
        views.SALES_BY_CUSTOMER_VIEW,
    )


def vw_fact_docrig_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Register and return the view of document lines denormalized with their dimension attributes."""
    return publish_view(
        views.build_document_line_detail(open_tables(spark, source)),
        views.LINE_DETAIL_VIEW,
    )


def customer_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the validity periods of each customer's name and location, for point-in-time reporting."""
    history_df = history.build_customer_history(open_tables(spark, source)["anagrafe"])
    with open_store(spark, target).publish() as publication:
        return publication.replace(history.CUSTOMER_HISTORY, history_df)


def _load(
    spark: SparkSession, source: Source, target: str | None, table_name: str
) -> DataFrame:
    store = open_store(spark, target)
    rebuild(open_tables(spark, source), store, [table_name])
    return store[table_name]
