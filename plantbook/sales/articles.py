"""Article reports based on invoices: ABC classification, customer reach, co-occurrence and price outliers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from plantbook.functions.amounts import below_percent_sql, convert_to_euro
from plantbook.functions.dates import filter_by_date_range
from plantbook.functions.document_types import INVOICES
from plantbook.operators.cooccurrence import frequent_pairs
from plantbook.operators.quantiles import distribution
from plantbook.operators.relational import named, skew_join, summarize
from plantbook.operators.running import RunningAggregate, with_running_aggregates
from plantbook.sales.revenue import invoice_lines
from plantbook.sources.schemas import TRANSACTIONS
from plantbook.sources.scratch import materialize
from plantbook.sources.tables import Tables
from plantbook.warehouse import documents
from plantbook.warehouse.dimensions import ARTICLE, get_code_lookup

# An article gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked articles.
ABC_PERCENTAGES = {"A": 80, "B": 95}

# A theta sketch keeps the 2^12 smallest hashes: exact up to that many customers, with a 1.6% standard error beyond.
_SKETCH_BITS = 12


def abc_classes(staging: Tables, first_day: date, last_day: date) -> DataFrame:
    """Return each known article's invoiced amount for the period, computed ABC class and manually assigned class."""
    period_lines = filter_by_date_range(
        invoice_lines(staging), "datadoc", first_day, last_day
    )
    amounts = summarize(period_lines, [ARTICLE.key], amount="sum(amount_eur)")
    articles = (
        ARTICLE.members(staging)
        .join(amounts, ARTICLE.key, "left")
        .selectExpr(
            "codicearti AS article_code",
            "coalesce(amount, 0) AS amount_eur",
            "classeabc AS stored_class",
        )
    )
    ranked = with_running_aggregates(
        articles,
        [],
        [desc("amount_eur"), "article_code"],
        ahead=RunningAggregate("sum", "greatest(amount_eur, 0)", rows="before"),
        total=RunningAggregate("sum", "greatest(amount_eur, 0)", rows="group"),
    )
    when_clauses = " ".join(
        f"WHEN amount_eur > 0 AND {below_percent_sql('coalesce(ahead, 0)', 'total', percentage)} THEN '{name}'"
        for name, percentage in ABC_PERCENTAGES.items()
    )
    return ranked.selectExpr(
        "article_code",
        "amount_eur",
        f"CASE {when_clauses} ELSE 'C' END AS abc_class",
        "stored_class",
    )


def customer_reach(staging: Tables) -> DataFrame:
    """Count invoice lines and approximate distinct customers per known article and year.

    A null year marks the total across all years. It merges the yearly sketches, so the lines are scanned only once.
    """
    yearly = summarize(
        invoice_lines(staging).filter("codicearti IS NOT NULL"),
        [ARTICLE.key, *named(year="smallint(year(datadoc))")],
        lines="count(*)",
        sketch=f"theta_sketch_agg(nullif(customer_key, ''), {_SKETCH_BITS})",
    )
    matched = yearly.join(
        get_code_lookup(staging, ARTICLE, "article_code"), ARTICLE.key
    )
    return summarize(
        matched.withColumn("year_num", expr("explode(array(year, NULL))")),
        [ARTICLE.key, "article_code", "year_num"],
        line_count="sum(lines)",
        approx_customers="theta_sketch_estimate(theta_union_agg(sketch))",
    ).drop(ARTICLE.key)


def frequent_article_pairs(staging: Tables, min_invoices: int) -> DataFrame:
    """Return pairs of known articles that co-occur on at least `min_invoices` invoices, with their lift."""
    invoice_articles = documents.get_document_articles(staging, INVOICES)
    matched = skew_join(
        invoice_articles, get_code_lookup(staging, ARTICLE, "item"), ARTICLE.key
    )
    basket_items = materialize(matched.selectExpr("document AS basket", "item"))

    invoice_count = basket_items.select("basket").distinct().count()
    per_article = summarize(basket_items, ["item"], invoices="count(*)")
    pairs = frequent_pairs(basket_items, min_invoices)
    for side in "ab":
        pairs = skew_join(
            pairs, per_article.toDF(f"item_{side}", f"invoices_{side}"), f"item_{side}"
        )
    return pairs.selectExpr(
        "item_a AS article_a",
        "item_b AS article_b",
        "shared AS pair_invoices",
        "invoices_a",
        "invoices_b",
        f"double(shared) * {invoice_count} / (double(invoices_a) * invoices_b) AS lift",
    )


def price_outliers(staging: Tables, factor: int, min_lines: int) -> DataFrame:
    """Return invoice lines whose positive euro unit price is above median * `factor` or below median / `factor`.

    Uses the exact lower median per article. Only known articles with at least `min_lines` priced lines are checked.
    """
    line_key = TRANSACTIONS["docrig"].key
    lines = documents.join_lines_with_headers(staging, INVOICES).withColumn(
        "price_eur", convert_to_euro("prezzoun")
    )
    lines = lines.filter("price_eur > 0 AND codicearti IS NOT NULL")
    priced_lines = materialize(lines.select(*line_key, ARTICLE.key, "price_eur"))
    medians = distribution(
        priced_lines, [ARTICLE.key], "price_eur", median_eur=50
    ).filter(f"value_count >= {min_lines}")
    matched_medians = medians.join(
        get_code_lookup(staging, ARTICLE, "article_code"), ARTICLE.key
    )
    side = f"""CASE WHEN price_eur > {factor} * CAST(median_eur AS decimal(36,14)) THEN 'high'
                    WHEN median_eur > {factor} * CAST(price_eur AS decimal(36,14)) THEN 'low' END"""
    lines_with_median = skew_join(
        priced_lines, matched_medians, ARTICLE.key, salt_from=priced_lines
    )
    flagged = lines_with_median.selectExpr(
        *line_key, "article_code", "price_eur", "median_eur", f"{side} AS side"
    )
    return flagged.filter("side IS NOT NULL")
