"""Sales reports on a folder of Parquet exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plantbook.functions.dates import add_months, last_closed_day
from plantbook.sales import articles, currencies, customers, orders, revenue
from plantbook.settings import REPORTING_TIME
from plantbook.sources.tables import Source, open_tables


def sales_by_fiscal_class(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly euro amounts with separate columns for orders, delivery notes, invoices and other documents."""
    return revenue.by_fiscal_class(open_tables(spark, source))


def sales_by_calendar_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoiced sales per calendar day, including days with no sales, for weekday and quarter comparisons."""
    return revenue.by_calendar_day(open_tables(spark, source))


def sales_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoiced sales by year, article group and class, with subtotals and a grand total."""
    return revenue.subtotals(open_tables(spark, source))


def approx_line_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate median and upper percentiles of invoice line amounts per month."""
    return revenue.line_amount_quantiles(open_tables(spark, source))


def invoice_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly gross margin per article, using the cost as of each invoice date."""
    return revenue.margin_by_article(open_tables(spark, source))


def customer_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly invoiced sales per customer, with year-to-date, trailing 12-month and prior-year amounts."""
    return customers.sales_trend(open_tables(spark, source))


def top_customers_by_province(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return the top `places` customers by invoiced sales per province and year."""
    return customers.top_by_province(open_tables(spark, source), places)


def customer_duplicate_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster duplicate customer codes that are linked directly or transitively by VAT number or tax code."""
    return customers.duplicate_clusters(open_tables(spark, source))


def article_abc_classes(
    spark: SparkSession, source: Source, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each article's ABC class based on the last 12 months of invoices, with its manually assigned class."""
    return articles.abc_classes(
        open_tables(spark, source),
        add_months(as_of.date(), -12),
        last_closed_day(as_of),
    )


def approx_customers_per_article(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate distinct customer count for each article, per year and across all years."""
    return articles.customer_reach(open_tables(spark, source))


def articles_invoiced_together(
    spark: SparkSession, source: Source, min_invoices: int = 3
) -> DataFrame:
    """Return pairs of articles that frequently appear on the same invoice, with their lift."""
    return articles.frequent_article_pairs(open_tables(spark, source), min_invoices)


def price_outliers(
    spark: SparkSession, source: Source, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Return invoice lines priced far from the article's median, e.g. due to typos or missing exchange rates."""
    return articles.price_outliers(open_tables(spark, source), factor, min_lines)


def open_order_backlog(
    spark: SparkSession, source: Source, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the open quantity, open value and overdue quantity per order type and customer."""
    return orders.open_backlog(open_tables(spark, source), last_closed_day(as_of))


def order_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return promised lead times in working days, by month and order type."""
    return orders.lead_times(open_tables(spark, source)["doctes"])


def fill_exchange_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest known exchange rate for each foreign-currency document that lacks one."""
    return currencies.proposed_rates(open_tables(spark, source)["doctes"])
