"""Stock reports over a folder of Parquet exports. Balances close on the day before `as_of`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plantbook.functions.dates import last_closed_day
from plantbook.settings import REPORTING_TIME
from plantbook.sources.tables import Source, open_tables
from plantbook.stock import balances, costing


def stock_flow_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate stock movements by month, warehouse and reason."""
    return balances.monthly_flow(open_tables(spark, source))


def stock_ledger(
    spark: SparkSession, source: Source, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the daily running balance per article and warehouse, with the start date of any negative streak."""
    return balances.daily_ledger(open_tables(spark, source), last_closed_day(as_of))


def stock_aging_fifo(
    spark: SparkSession, source: Source, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return on-hand stock by FIFO aging bucket, to identify slow-moving inventory."""
    return balances.fifo_ages(open_tables(spark, source), last_closed_day(as_of))


def stock_availability(
    spark: SparkSession, source: Source, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return on-hand, on-order, reserved and available stock per article and warehouse."""
    return balances.availability(open_tables(spark, source), last_closed_day(as_of))


def stock_valuation(
    spark: SparkSession, source: Source, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the closing stock per article and warehouse, valued at the article's last cost."""
    return costing.valuation(open_tables(spark, source), last_closed_day(as_of))


def moving_average_cost(
    spark: SparkSession, source: Source, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each article's moving weighted average cost, computed over its full history."""
    return costing.moving_average_cost(
        open_tables(spark, source), last_closed_day(as_of)
    )
