"""Customer reports: sales trends, top customers and duplicate detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number, year

from plantbook.functions.codes import with_join_key
from plantbook.functions.dates import in_date_range, year_month
from plantbook.functions.document_types import INVOICES
from plantbook.operators.components import connected_components
from plantbook.operators.relational import named, skew_join, summarize
from plantbook.sources.scratch import materialize
from plantbook.sources.tables import Tables
from plantbook.warehouse.dimensions import CUSTOMER, get_code_lookup
from plantbook.warehouse.documents import compute_document_totals


def invoices(staging: Tables) -> DataFrame:
    """Return invoice headers within the calendar date range, with their line totals."""
    return compute_document_totals(staging, INVOICES).filter(in_date_range("datadoc"))


def sales_trend(staging: Tables) -> DataFrame:
    """Return monthly invoiced sales per known customer, with year-to-date, trailing 12-month and prior-year amounts."""
    monthly = summarize(
        invoices(staging),
        [CUSTOMER.key, *named(month="trunc(datadoc, 'MONTH')")],
        amount_eur="coalesce(sum(amount_eur), 0)",
    ).withColumn("month_index", expr("year(month) * 12 + month(month)"))
    customer_window = Window.partitionBy(CUSTOMER.key).orderBy("month_index")
    ytd_window = Window.partitionBy(CUSTOMER.key, year("month")).orderBy("month_index")
    total = F.sum("amount_eur")
    return monthly.join(
        get_code_lookup(staging, CUSTOMER, "customer_code"), CUSTOMER.key
    ).select(
        "customer_code",
        *named(
            doc_year_month=year_month("month"),
            amount_eur="amount_eur",
            ytd_eur=total.over(ytd_window),
            trailing_12m_eur=total.over(customer_window.rangeBetween(-11, 0)),
            prior_year_eur=total.over(customer_window.rangeBetween(-12, -12)),
        ),
    )


def top_by_province(staging: Tables, top_n: int) -> DataFrame:
    """Return the `top_n` known customers by invoiced sales per year and province, breaking ties by lowest code.

    Spark applies the limit in each task before the shuffle, so a large province does not cause skew.
    """
    yearly = summarize(
        invoices(staging),
        [CUSTOMER.key, *named(year_num="smallint(year(datadoc))")],
        amount_eur="coalesce(sum(amount_eur), 0)",
    )
    rank_window = Window.partitionBy("year_num", "provincia").orderBy(
        desc("amount_eur"), "codice"
    )
    ranked = yearly.join(CUSTOMER.members(staging), CUSTOMER.key).withColumn(
        "position", row_number().over(rank_window)
    )
    return ranked.filter(f"position <= {top_n}").selectExpr(
        "year_num",
        "provincia",
        "position",
        "codice AS customer_code",
        "descrizion AS customer_name",
        "amount_eur",
    )


def duplicate_clusters(staging: Tables) -> DataFrame:
    """Return each known customer with the lowest code and the size of its duplicate cluster.

    Clusters are the connected components of customer codes that share a VAT number or a tax code.
    Placeholder identifiers containing only zeros and spaces are ignored.
    """
    customers = materialize(
        CUSTOMER.members(staging).selectExpr(
            "codice AS node", "partita_iva", "codice_fiscale"
        )
    )
    unpivoted = customers.selectExpr(
        "node", "stack(2, 'vat', partita_iva, 'tax', codice_fiscale) AS (kind, number)"
    )
    identifiers = with_join_key(
        unpivoted.filter("number RLIKE '[^0 ]'"), "identifier", "kind", "number"
    )

    # Linking to the lowest node per identifier connects all customers that share it, with only one edge each.
    min_nodes = summarize(identifiers, ["identifier"], first="min(node)")
    edges = skew_join(identifiers, min_nodes, "identifier").select("node", "first")
    labelled = customers.join(connected_components(edges), "node", "left")
    members = materialize(
        labelled.selectExpr(
            "node AS customer_code", "coalesce(component, node) AS cluster"
        )
    )
    clusters = summarize(
        members, ["cluster"], cluster_code="min(customer_code)", cluster_size="count(*)"
    )
    return skew_join(members, clusters, "cluster").drop("cluster")
