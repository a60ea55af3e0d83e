"""Entry points that fit the models on a directory of Parquet exports and score the latest held-out data."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from plantbook.functions.dates import month_start
from plantbook.models import article_groups, demand, lateness, segments
from plantbook.settings import REPORTING_TIME
from plantbook.sources.tables import Source, open_tables


def late_completion_risk(
    spark: SparkSession,
    source: Source,
    as_of: datetime = REPORTING_TIME,
    held_out_months: int = 6,
) -> DataFrame:
    """Return the predicted risk of late completion and the actual outcome for each cycle in the held-out months."""
    cutoff = datetime.combine(month_start(as_of.date(), -held_out_months), time.min)
    return lateness.predict_late_risk(open_tables(spark, source), cutoff, as_of)


def article_demand_forecast(
    spark: SparkSession,
    source: Source,
    as_of: datetime = REPORTING_TIME,
    months: int = 3,
) -> DataFrame:
    """Return forecast and invoiced quantities per article for the last `months` complete months."""
    return demand.demand_forecast(
        open_tables(spark, source), month_start(as_of.date(), -months), months
    )


def customer_segments(
    spark: SparkSession,
    source: Source,
    as_of: datetime = REPORTING_TIME,
    num_segments: int = 5,
) -> DataFrame:
    """Cluster customers by invoice recency, frequency and monetary value (RFM)."""
    return segments.with_segment(
        segments.purchase_profiles(open_tables(spark, source), as_of), num_segments
    )


def suggest_article_groups(
    spark: SparkSession, source: Source, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Suggest a group from the description for every article that has no group or was changed this year."""
    return article_groups.suggest_groups(
        open_tables(spark, source), datetime(as_of.year, 1, 1)
    )
