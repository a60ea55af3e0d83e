"""Stock valuation and moving average costing."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from plantbook.functions.amounts import value_in_cents
from plantbook.operators.relational import named, summarize
from plantbook.sources.tables import Tables
from plantbook.stock.balances import POSITION_KEY, booked_movements, resolve_positions
from plantbook.warehouse.dimensions import ARTICLE, get_code_lookup


def valuation(staging: Tables, closing_day: date) -> DataFrame:
    """Value each non-zero balance at the article's latest positive cost in any known warehouse, rounded to cents."""
    positions_df = summarize(
        booked_movements(staging["magmov"], closing_day),
        POSITION_KEY,
        balance="sum(signed)",
        latest="max(struct(datamov, ultcosto)) FILTER (WHERE ultcosto > 0)",
    )
    last_cost = (
        F.max("latest").over(Window.partitionBy("article_code")).getField("ultcosto")
    )
    costed_df = (
        resolve_positions(positions_df, staging)
        .withColumn("last_cost", last_cost)
        .drop("latest")
    )
    return costed_df.filter("balance != 0").withColumn(
        "stock_value", value_in_cents("balance", "last_cost")
    )


def moving_average_cost(staging: Tables, closing_day: date) -> DataFrame:
    """Return each known article's weighted average cost after its last costed receipt, across all warehouses.

    Each day's receipts are averaged with the opening balance at the previous cost. Negative or uncosted stock has
    zero weight. The recurrence is evaluated over an array with at most one element per calendar day.
    """
    is_receipt = "signed > 0 AND ultcosto > 0"
    daily_df = summarize(
        booked_movements(staging["magmov"], closing_day),
        [ARTICLE.key, "datamov"],
        net="sum(signed)",
        quantity=f"double(sum(signed) FILTER (WHERE {is_receipt}))",
        value=f"sum(double(signed) * double(ultcosto)) FILTER (WHERE {is_receipt})",
    )
    prior_days_window = (
        Window.partitionBy(ARTICLE.key)
        .orderBy("datamov")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    articles_df = summarize(
        daily_df.withColumn(
            "held",
            greatest(F.sum("net").over(prior_days_window), lit(0)).cast("double"),
        ),
        [ARTICLE.key],
        balance="sum(net)",
        receipts="sort_array(collect_list(struct(datamov, held, quantity, value)) FILTER (WHERE quantity > 0))",
    )
    average_cost_expr = """aggregate(receipts, double(NULL), (cost, day) ->
        coalesce((day.held * cost + day.value) / (day.held + day.quantity), day.value / day.quantity))"""
    matched_df = articles_df.filter("size(receipts) > 0").join(
        get_code_lookup(staging, ARTICLE, "article_code"), ARTICLE.key
    )
    result_cols = named(
        receipt_days="bigint(size(receipts))", average_cost=average_cost_expr
    )
    return matched_df.select("article_code", "balance", *result_cols)
