"""Order reports: open backlog and promised lead times."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plantbook.functions.amounts import EURO_RATE
from plantbook.functions.codes import build_join_key
from plantbook.functions.dates import in_date_range, working_days_between, year_month
from plantbook.functions.document_types import ORDERS, is_type
from plantbook.operators.quantiles import distribution
from plantbook.operators.relational import lookup, named, summarize
from plantbook.sources.tables import Tables
from plantbook.warehouse import documents
from plantbook.warehouse.dimensions import CUSTOMER, get_code_lookup


def open_backlog(staging: Tables, cutoff_date: date) -> DataFrame:
    """Return the open quantity and euro value per order type and customer, and the quantity due by `cutoff_date`."""
    open_lines = documents.join_lines_with_headers(staging, ORDERS).filter(
        "quantitare > 0"
    )
    partial_totals = summarize(
        open_lines.withColumn(
            "is_overdue", in_date_range("dataconseg", last_day=cutoff_date)
        ),
        [*named(order_type="tipodoc_key"), CUSTOMER.key, "is_overdue"],
        lines="count(*)",
        quantity="sum(quantitare)",
        value=f"sum(double(quantitare * coalesce(prezzoun, 0)) * {EURO_RATE})",
        first_promised="min(dataconseg)",
    )
    return summarize(
        lookup(
            partial_totals,
            get_code_lookup(staging, CUSTOMER, "customer_code"),
            CUSTOMER.key,
        ),
        ["order_type", "customer_code"],
        open_lines="sum(lines)",
        open_qty="CAST(sum(quantity) AS decimal(28,6))",
        open_eur="sum(value)",
        overdue_qty="CAST(sum(if(is_overdue, quantity, 0)) AS decimal(28,6))",
        oldest_overdue="min(first_promised) FILTER (WHERE is_overdue)",
    )


def lead_times(doctes: DataFrame) -> DataFrame:
    """Return the mean, median and 90th percentile of promised lead time in working days, per month and order type."""
    valid_headers = doctes.filter(
        in_date_range("datadoc")
        & in_date_range("dataconseg")
        & expr("dataconseg >= datadoc")
    )
    lead_time_columns = named(
        doc_year_month=year_month("datadoc"),
        order_type=build_join_key("tipodoc"),
        days=working_days_between("datadoc", "dataconseg"),
    )
    orders = valid_headers.select(*lead_time_columns).filter(
        is_type("order_type", ORDERS)
    )
    stats = distribution(
        orders, ["doc_year_month", "order_type"], "days", median_days=50, p90_days=90
    )
    return stats.withColumnsRenamed({"value_count": "order_count", "mean": "mean_days"})
