"""Forecast monthly demand per article using exponential smoothing with shared seasonal factors.

Most articles sell too rarely to estimate their own seasonality, while company-wide totals show clear patterns such
as the summer shutdown.
"""

from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame

from plantbook.functions.dates import CALENDAR_START, month_start, sql_literal
from plantbook.operators.relational import named, summarize
from plantbook.sales.revenue import invoice_lines
from plantbook.sources.scratch import materialize
from plantbook.sources.tables import Tables
from plantbook.warehouse.dimensions import ARTICLE, get_code_lookup

# Half-life of the smoothing weights, in months. Sparse demand requires slow decay.
_HALF_LIFE = 24


def demand_forecast(staging: Tables, first_month: date, months: int) -> DataFrame:
    """Forecast `months` months from `first_month` for every known article invoiced before it.

    Returns `forecast_qty` and `actual_qty`. The latter is 0 for months with no invoice lines, including future ones.
    """
    start = (
        (first_month.year - CALENDAR_START.year) * 12
        + first_month.month
        - CALENDAR_START.month
    )
    lines = invoice_lines(staging).filter(
        f"datadoc < {sql_literal(month_start(first_month, months))}"
    )
    month_index_sql = f"(year(datadoc) - {CALENDAR_START.year}) * 12 + month(datadoc) - {CALENDAR_START.month}"
    monthly = summarize(
        lines,
        [ARTICLE.key, *named(month=month_index_sql)],
        demand="coalesce(sum(quantita), 0)",
    )
    demand = materialize(
        monthly.join(
            get_code_lookup(staging, ARTICLE, "article_code"), ARTICLE.key
        ).drop(ARTICLE.key)
    )

    # Safe to collect: one total per month of the calendar, at most 252 rows.
    totals = dict(
        summarize(
            demand.filter(f"month < {start}"), ["month"], total="double(sum(demand))"
        ).collect()
    )
    seasonality = _seasonal_factors(totals, start)
    decay = 0.5 ** (1 / _HALF_LIFE)
    total_weight = sum(
        seasonality[t % 12] * decay ** (start - t)
        for t in range(min(totals, default=start), start)
    )

    horizon = range(start, start + months)
    articles = summarize(
        demand,
        ["article_code"],
        smoothed=f"sum(double(demand) * pow({decay}, {start} - month)) FILTER (WHERE month < {start})",
        **{
            f"actual_{target}": f"CAST(sum(if(month = {target}, demand, 0)) AS decimal(28,6))"
            for target in horizon
        },
    )
    forecasts = ", ".join(
        f"'{month_start(CALENDAR_START, target):%Y-%m}', actual_{target}, "
        f"greatest(smoothed, 0) * {seasonality[target % 12] / (total_weight or 1)}"
        for target in horizon
    )
    return articles.filter("smoothed IS NOT NULL").selectExpr(
        "article_code",
        f"stack({months}, {forecasts}) AS (doc_year_month, actual_qty, forecast_qty)",
    )


def _seasonal_factors(totals: dict[int, float], end: int) -> list[float]:
    """Return each calendar month's ratio to the monthly mean, shrunk towards 1 by one pseudo-observation of 1."""
    history = {
        month: max(totals.get(month, 0.0), 0.0)
        for month in range(min(totals, default=end), end)
    }
    if not any(history.values()):
        return [1.0] * 12
    average = fmean(history.values())
    return [
        fmean(
            [
                1.0,
                *(
                    total / average
                    for month, total in history.items()
                    if month % 12 == month_of_year
                ),
            ]
        )
        for month_of_year in range(12)
    ]
