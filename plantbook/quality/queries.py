"""Entry points that run the data-quality reports on a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from plantbook.quality import maintenance, staging, warehouse
from plantbook.sources.schemas import RULES
from plantbook.sources.tables import Source, open_tables


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate natural keys in staging, distinguishing exact duplicates from conflicting versions."""
    return staging.duplicate_keys(open_tables(spark, source))


def rejected_master_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return master rows excluded from the dimensions, with rejection reasons, for master data owners to fix."""
    return staging.rejected_master_rows(open_tables(spark, source))


def staging_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Return codes referenced in staging but missing from the master tables, with their reference counts."""
    return staging.orphan_codes(open_tables(spark, source))


def unmatched_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return documents with no header, no lines or duplicate headers."""
    return staging.unmatched_documents(open_tables(spark, source))


def invalid_staging_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return null keys and over-length strings that a database enforcing the declared schema would reject."""
    return staging.invalid_values(open_tables(spark, source))


def approx_staging_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return null counts and approximate distinct counts for every column of the three large staging tables."""
    return staging.column_profile(open_tables(spark, source))


def fact_key_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the fact rows resolved by each of the warehouse's eleven dimension lookups."""
    return warehouse.fact_key_coverage(open_tables(spark, source))


def sales_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile line counts and totals across staging, the fact table and both monthly views."""
    return warehouse.sales_reconciliation(open_tables(spark, source))


def maintenance_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Return maintenance rows that reference a nonexistent task, operator or department."""
    return maintenance.orphan_rows(open_tables(spark, source))


def invalid_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return recurrence rules that are malformed, would never advance a due time, or duplicate another rule."""
    return maintenance.invalid_rules(open_tables(spark, source)[RULES])


def unreminded_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Return active tasks that never trigger a reminder because they lack a rule, an owner or an email address."""
    return maintenance.tasks_without_recipient(open_tables(spark, source))
