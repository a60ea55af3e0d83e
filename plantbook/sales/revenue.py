"""Revenue reports: totals by fiscal class, day and article group, line amount quantiles and margins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, last, when

from plantbook.functions.amounts import exact_product, exact_sum
from plantbook.functions.codes import with_join_key
from plantbook.functions.dates import in_date_range, year_month
from plantbook.functions.document_types import DELIVERY_NOTES, INVOICES, ORDERS, is_type
from plantbook.operators.relational import (
    lookup,
    named,
    skew_join,
    summarize,
    union_all,
)
from plantbook.sources.tables import Tables
from plantbook.warehouse.dimensions import (
    ARTICLE,
    ARTICLE_HIERARCHY,
    build_calendar,
    get_articles_with_hierarchy,
    build_dimensions_from_staging,
    get_code_lookup,
)
from plantbook.warehouse.documents import (
    compute_document_totals,
    join_lines_with_headers,
)

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def invoice_lines(staging: Tables) -> DataFrame:
    """Return invoice lines within the calendar date range, with their header columns and `amount_eur`."""
    return join_lines_with_headers(staging, INVOICES).filter(in_date_range("datadoc"))


def by_fiscal_class(staging: Tables) -> DataFrame:
    """Return monthly document counts, with euro amounts split by class to avoid counting a sale at every stage."""
    class_conditions = {
        "orders_eur": is_type("tipodoc_key", ORDERS),
        "delivery_notes_eur": is_type("tipodoc_key", DELIVERY_NOTES),
        "invoices_eur": is_type("tipodoc_key", INVOICES),
        "other_eur": ~is_type("tipodoc_key", ORDERS + DELIVERY_NOTES + INVOICES),
    }
    amount = expr("coalesce(amount_eur, 0)")
    return summarize(
        compute_document_totals(staging).filter(in_date_range("datadoc")),
        named(doc_year_month=year_month("datadoc")),
        documents="count(DISTINCT document)",
        **{
            name: F.sum(when(condition, amount).otherwise(0))
            for name, condition in class_conditions.items()
        },
    )


def by_calendar_day(staging: Tables) -> DataFrame:
    """Return every calendar day with its attributes, invoice count, line count and euro amount."""
    daily_totals = summarize(
        compute_document_totals(staging, INVOICES).filter(in_date_range("datadoc")),
        named(full_date="datadoc"),
        invoice_count="count(DISTINCT document)",
        line_count="sum(rows_count)",
        amount_eur="sum(amount_eur)",
    )
    calendar = build_calendar(daily_totals.sparkSession)
    measures = (
        f"coalesce({measure}, 0) AS {measure}" for measure in daily_totals.columns[1:]
    )
    return calendar.join(daily_totals, "full_date", "left").selectExpr(
        *calendar.columns, *measures
    )


def subtotals(staging: Tables) -> DataFrame:
    """Roll up invoiced sales by year, group and class. `total_level` distinguishes totals from unknown codes."""
    levels = ["year_num", "art_group_code", "art_class_code"]
    per_article = summarize(
        invoice_lines(staging),
        [*named(year_num="smallint(year(datadoc))"), ARTICLE.key],
        lines="count(*)",
        amount="sum(amount_eur)",
    )
    articles = get_articles_with_hierarchy(
        build_dimensions_from_staging(staging, *ARTICLE_HIERARCHY)
    ).select(ARTICLE.key, *levels[1:])
    aggregates = named(
        total_level="array('class', 'group', 'year', 'all')[bit_count(grouping_id())]",
        rows_count="sum(lines)",
        amount_eur="sum(amount)",
    )
    rolled_up = (
        lookup(per_article, articles, ARTICLE.key).rollup(*levels).agg(*aggregates)
    )
    return rolled_up.filter("rows_count > 0").select(
        "total_level", *levels, "rows_count", "amount_eur"
    )


def line_amount_quantiles(staging: Tables) -> DataFrame:
    """Return the count and approximate median, 90th and 99th percentiles of non-null invoice line amounts per month."""
    monthly = summarize(
        invoice_lines(staging).filter("prezzotot IS NOT NULL"),
        named(doc_year_month=year_month("datadoc")),
        line_count="count(*)",
        estimates=f"percentile_approx(double(amount_eur), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    )
    return monthly.selectExpr(
        "doc_year_month",
        "line_count",
        "estimates[0] AS p50_eur",
        "estimates[1] AS p90_eur",
        "estimates[2] AS p99_eur",
    )


def margin_by_article(staging: Tables) -> DataFrame:
    """Return monthly revenue, cost and margin per known article, using the latest cost as of each invoice date.

    Only lines with a cost, a quantity and an amount are costed. Sales and costs are each aggregated to one row per
    article and day before the union, so the window size is bounded by the number of calendar days.
    """
    is_complete = "quantita IS NOT NULL AND prezzotot IS NOT NULL"
    sales = summarize(
        invoice_lines(staging).filter("codicearti IS NOT NULL"),
        [ARTICLE.key, *named(day="datadoc")],
        lines="count(*)",
        complete_lines=f"count_if({is_complete})",
        quantity=f"sum(quantita) FILTER (WHERE {is_complete})",
        revenue=f"sum(amount_eur) FILTER (WHERE {is_complete})",
    )
    costed_movements = with_join_key(
        staging["magmov"].filter("ultcosto > 0").filter(in_date_range("datamov")),
        ARTICLE.key,
        "codicearti",
    )
    costs = summarize(
        costed_movements, [ARTICLE.key, *named(day="datamov")], new_cost="max(ultcosto)"
    )
    fill_window = Window.partitionBy(ARTICLE.key).orderBy("day")
    timeline = union_all([sales, costs]).withColumn(
        "unit_cost", last("new_cost", ignorenulls=True).over(fill_window)
    )

    monthly = summarize(
        timeline.filter("lines IS NOT NULL"),
        [ARTICLE.key, *named(doc_year_month=year_month("day"))],
        line_count="sum(lines)",
        costed_lines="sum(if(unit_cost IS NULL, 0, complete_lines))",
        revenue_eur="sum(revenue) FILTER (WHERE unit_cost IS NOT NULL)",
        cost_eur=F.sum(exact_product("quantity", "unit_cost")),
    )
    return skew_join(
        monthly, get_code_lookup(staging, ARTICLE, "article_code"), ARTICLE.key
    ).select(
        "doc_year_month",
        "article_code",
        "line_count",
        "costed_lines",
        "revenue_eur",
        "cost_eur",
        exact_sum("revenue_eur", "-", "cost_eur").alias("margin_eur"),
    )
