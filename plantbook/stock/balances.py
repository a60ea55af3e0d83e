"""Stock flow, balances, aging and availability by article and warehouse."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, least, lit, when

from plantbook.functions.amounts import SIGNED_QUANTITY
from plantbook.functions.dates import (
    CALENDAR_START,
    in_date_range,
    filter_by_date_range,
    sql_literal,
    year_month,
)
from plantbook.operators.relational import lookup, named, skew_join, summarize
from plantbook.sources.tables import Tables
from plantbook.warehouse.dimensions import ARTICLE, REASON, WAREHOUSE, get_code_lookup
from plantbook.warehouse.facts import movements

# A stock position is identified by article and warehouse.
POSITION_KEY = [ARTICLE.key, WAREHOUSE.key]


def booked_movements(magmov_df: DataFrame, closing_day: date) -> DataFrame:
    """Return article movements from `CALENDAR_START` through `closing_day`, with a `signed` quantity column."""
    booked_df = filter_by_date_range(
        magmov_df, "datamov", CALENDAR_START, closing_day
    ).filter("codicearti IS NOT NULL")
    return movements(booked_df).withColumn("signed", expr(SIGNED_QUANTITY))


def resolve_positions(df: DataFrame, staging: Tables) -> DataFrame:
    """Replace the article and warehouse join keys with their master data codes, dropping unmatched rows."""
    matched_df = skew_join(
        df, get_code_lookup(staging, WAREHOUSE, "warehouse_code"), WAREHOUSE.key
    )
    matched_df = skew_join(
        matched_df, get_code_lookup(staging, ARTICLE, "article_code"), ARTICLE.key
    )
    return matched_df.select(
        "article_code", "warehouse_code", *df.drop(*POSITION_KEY).columns
    )


def monthly_flow(staging: Tables) -> DataFrame:
    """Aggregate movement count and unsigned quantity and value by month, warehouse and reason (null if unmatched)."""
    flow_df = summarize(
        movements(staging["magmov"].filter(in_date_range("datamov"))),
        [*named(month="trunc(datamov, 'MONTH')"), WAREHOUSE.key, REASON.key],
        movements="count(*)",
        quantity="sum(quantita)",
        value="sum(valore)",
    )
    label_cols = []
    for dimension, prefix in ((WAREHOUSE, "warehouse"), (REASON, "reason")):
        aliases = {f"{prefix}_code": "codice", f"{prefix}_descr": "descrizion"}
        flow_df = lookup(
            flow_df,
            dimension.members(staging).select(dimension.key, *named(**aliases)),
            dimension.key,
        )
        label_cols += aliases
    return summarize(
        flow_df,
        [*named(year_month=year_month("month")), *label_cols],
        rows_count="sum(movements)",
        qty_total="CAST(sum(quantity) AS decimal(28,6))",
        value_total="CAST(sum(value) AS decimal(28,6))",
    )


def daily_ledger(staging: Tables, closing_day: date) -> DataFrame:
    """Return net quantity, running balance and the start of any negative streak, per position and movement date."""
    daily_df = summarize(
        booked_movements(staging["magmov"], closing_day),
        [*POSITION_KEY, "datamov"],
        net_qty="sum(signed)",
    )
    running_window = (
        Window.partitionBy(*POSITION_KEY)
        .orderBy("datamov")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The current shortage began on the last day with a non-negative opening balance.
    shortage_start = expr("max(if(balance >= net_qty, datamov, NULL))").over(
        running_window
    )
    balances_df = daily_df.withColumn("balance", F.sum("net_qty").over(running_window))
    return resolve_positions(
        balances_df.withColumn(
            "negative_since", when(expr("balance < 0"), shortage_start)
        ),
        staging,
    )


def fifo_ages(staging: Tables, closing_day: date) -> DataFrame:
    """Split each positive balance into FIFO aging buckets as of the day after `closing_day`."""
    daily_df = summarize(
        booked_movements(staging["magmov"], closing_day),
        [*POSITION_KEY, "datamov"],
        net="sum(signed)",
        received="sum(greatest(signed, 0))",
    )
    date_desc_window = Window.partitionBy(*POSITION_KEY).orderBy(desc("datamov"))
    balance = F.sum("net").over(
        date_desc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    received_later = F.sum("received").over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    fifo_layers_df = daily_df.withColumns(
        {
            "remaining": least("received", balance - coalesce(received_later, lit(0))),
            "age": expr(f"datediff({sql_literal(closing_day)}, datamov) + 1"),
        }
    )
    aging_df = summarize(
        fifo_layers_df.filter("remaining > 0"),
        POSITION_KEY,
        balance="sum(remaining)",
        qty_to_90="sum(if(age <= 90, remaining, 0))",
        qty_to_365="sum(if(age BETWEEN 91 AND 365, remaining, 0))",
        qty_older="sum(if(age > 365, remaining, 0))",
        oldest_receipt="min(datamov)",
    )
    return resolve_positions(aging_df, staging)


def availability(staging: Tables, closing_day: date) -> DataFrame:
    """Return the on-hand, on-order, reserved, available and projected quantities for each position.

    A movement's flags indicate whether it opens (1) or settles (-1) an order or a reservation. A null flag falls
    back to the sign of the movement reason: the arrival sign for inbound reasons, otherwise the departure sign.
    Goods can also move without an order or reservation, so daily settlements are capped at the open quantity.
    """

    def build_sign_expr(departure_col: str, arrival_col: str) -> str:
        return f"CASE trim(if(magaflag = 1, {arrival_col}, {departure_col})) WHEN '+' THEN 1 WHEN '-' THEN -1 END"

    sign_cols = named(
        order_sign=build_sign_expr("ppordin", "apordin"),
        reservation_sign=build_sign_expr("ppimpegn", "apimpegn"),
    )
    reasons_df = REASON.members(staging).select(REASON.key, *sign_cols)
    daily_df = summarize(
        lookup(
            booked_movements(staging["magmov"], closing_day), reasons_df, REASON.key
        ),
        [*POSITION_KEY, "datamov"],
        net="sum(signed)",
        ordered="sum(coalesce(quantita * coalesce(ordin, order_sign), 0))",
        reserved="sum(coalesce(quantita * coalesce(impegn, reservation_sign), 0))",
    )
    running_window = (
        Window.partitionBy(*POSITION_KEY)
        .orderBy("datamov")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_df = daily_df.withColumns(
        {f"{c}_so_far": F.sum(c).over(running_window) for c in ("ordered", "reserved")}
    )
    # A running balance floored at zero ends at the total minus the lowest cumulative sum, if that is negative.
    totals_df = summarize(
        running_df,
        POSITION_KEY,
        on_hand="sum(net)",
        ordered="sum(ordered) - least(min(ordered_so_far), 0)",
        reserved="sum(reserved) - least(min(reserved_so_far), 0)",
    )
    availability_df = totals_df.selectExpr(
        "*",
        "on_hand - reserved AS available",
        "on_hand - reserved + ordered AS projected",
    )
    return resolve_positions(availability_df, staging)
