"""The nine dimensions of the warehouse."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plantbook.functions.codes import (
    build_join_key,
    is_not_blank,
    build_non_null_join_key,
)
from plantbook.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    sql_literal,
    year_month,
)
from plantbook.functions.document_types import classify_document_type
from plantbook.operators.masters import deduplicate_master, rejected_rows
from plantbook.operators.numbering import assign_surrogate_keys
from plantbook.operators.relational import lookup, named, summarize
from plantbook.sources.schemas import MASTERS
from plantbook.sources.tables import Tables

CALENDAR = "dim_date"


def build_calendar(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension with one row per day. Weekdays run from 1 (Sunday) to 7 (Saturday)."""
    days_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days_df.selectExpr(
        f"date_add({sql_literal(start_date)}, int(id)) AS day"
    ).select(
        *named(
            date_key="year(day) * 10000 + month(day) * 100 + day(day)",
            full_date="day",
            year_num="smallint(year(day))",
            month_num="tinyint(month(day))",
            day_num="tinyint(day(day))",
            year_month=year_month("day"),
            quarter_num="tinyint(quarter(day))",
            day_of_week="tinyint(dayofweek(day))",
            day_name="date_format(day, 'EEEE')",
            month_name="date_format(day, 'MMMM')",
            is_weekend="tinyint(weekday(day) >= 5)",
        )
    )


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension sourced from a master table, with one row per natural key that has no conflicting records."""

    name: str
    source: str
    key: str
    renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def natural_key(self) -> list[str]:
        """The natural key columns, as named in the dimension."""
        return [self.renames.get(column, column) for column in MASTERS[self.source].key]

    def members(self, staging: Tables) -> DataFrame:
        """Return the dimension rows keyed by normalized code, for reports that run directly on staging."""
        deduplicated_df = deduplicate_master(
            staging[self.source], MASTERS[self.source].key, self.key
        )
        return deduplicated_df.withColumnsRenamed(dict(self.renames))

    def build(self, staging: Tables) -> DataFrame:
        """Build the dimension with integer surrogate keys, which depend only on the set of natural keys."""
        return assign_surrogate_keys(self.members(staging), [self.key], self.key)

    def rejects(self, staging: Tables, stored_df: DataFrame | None = None) -> DataFrame:
        """Return the rejected master rows with their rejection reason. Conflicting rows are all rejected.

        If the dimension has already been written from `staging`, pass it as `stored_df` to reuse its keys.
        """
        valid_keys_df = (
            None
            if stored_df is None
            else stored_df.select(build_non_null_join_key(*self.natural_key))
        )
        return rejected_rows(
            staging[self.source], MASTERS[self.source].key, valid_keys_df
        )


class DocumentTypeDimension(Dimension):
    """The document type dimension, derived from the non-blank header codes because it has no master table."""

    @property
    def natural_key(self) -> list[str]:
        return ["tipodoc"]

    def members(self, staging: Tables) -> DataFrame:
        raw_codes_df = (
            staging[self.source]
            .select("tipodoc")
            .filter(is_not_blank("tipodoc"))
            .distinct()
        )
        doc_types_df = summarize(
            raw_codes_df,
            named(tipodoc_key=build_join_key("tipodoc")),
            tipodoc="min(tipodoc)",
            descrizione="min(tipodoc)",
        )
        return doc_types_df.withColumns(classify_document_type(self.key))


# Column renames from staging to the warehouse.
_AUDIT_COLUMNS = {"timestamp_row": "timestamp_src", "username": "username_src"}
_ARTICLE_COLUMNS = {"codice": "codicearti", **_AUDIT_COLUMNS}
_CUSTOMER_COLUMNS = {
    "partiva": "partita_iva",
    "codfiscale": "codice_fiscale",
    "statocf": "stato_cf",
    "codnazione": "cod_nazione",
    "codiceiso": "cod_iso",
    "prov": "provincia",
    "dtultagg": "dt_ult_agg",
}

CUSTOMER = Dimension("dim_customer", "anagrafe", "customer_key", _CUSTOMER_COLUMNS)
ARTICLE = Dimension("dim_article", "magart", "article_key", _ARTICLE_COLUMNS)
WAREHOUSE = Dimension("dim_warehouse", "magana", "warehouse_key", _AUDIT_COLUMNS)
REASON = Dimension("dim_causale_mag", "caumag", "causale_key", _AUDIT_COLUMNS)
LOT = Dimension("dim_lotto", "lotti", "lotto_key", _AUDIT_COLUMNS)
ARTICLE_GROUP = Dimension("dim_art_group", "maggrp", "art_group_key")
ARTICLE_CLASS = Dimension("dim_art_class", "magcls", "art_class_key")
DOCUMENT_TYPE = DocumentTypeDimension("dim_tipodoc", "doctes", "tipodoc_key")

MASTER_DIMENSIONS = (
    CUSTOMER,
    ARTICLE,
    WAREHOUSE,
    REASON,
    LOT,
    ARTICLE_GROUP,
    ARTICLE_CLASS,
)
DIMENSIONS = (*MASTER_DIMENSIONS, DOCUMENT_TYPE)
ARTICLE_HIERARCHY = (ARTICLE, ARTICLE_GROUP, ARTICLE_CLASS)

# Parent levels of the article hierarchy: (dimension, foreign key on the article, column prefix in reports).
ARTICLE_LEVELS = (
    (ARTICLE_GROUP, "gruppo", "art_group"),
    (ARTICLE_CLASS, "classe", "art_class"),
)


def build_dimensions_from_staging(staging: Tables, *dimensions: Dimension) -> Tables:
    """Return the dimensions by name, with normalized codes as keys, for use in place of stored dimensions."""
    return {dimension.name: dimension.members(staging) for dimension in dimensions}


def get_code_lookup(staging: Tables, dimension: Dimension, alias: str) -> DataFrame:
    """Return a lookup from a dimension's normalized key to its original master code, in a column named `alias`."""
    (code_column,) = dimension.natural_key
    return dimension.members(staging).selectExpr(
        dimension.key, f"{code_column} AS {alias}"
    )


def with_group_and_class(df: DataFrame, dimensions: Tables) -> DataFrame:
    """Add the group and class codes and descriptions by looking up `gruppo` and `classe`; null if unmatched."""
    for level, code_column, prefix in ARTICLE_LEVELS:
        aggregations = {
            f"{prefix}_code": "min(codice)",
            f"{prefix}_descr": "min(descrizion)",
        }
        level_df = summarize(
            dimensions[level.name],
            named(_code=build_join_key("codice")),
            **aggregations,
        )
        df = lookup(
            df.withColumn("_code", build_join_key(code_column)), level_df, "_code"
        ).drop("_code")
    return df


def get_articles_with_hierarchy(dimensions: Tables) -> DataFrame:
    """Return the article dimension with each article's group and class."""
    return with_group_and_class(dimensions[ARTICLE.name], dimensions)
