"""Propose missing exchange rates for foreign-currency documents, which reports would otherwise treat as euro."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, last

from plantbook.functions.dates import in_date_range
from plantbook.operators.relational import lookup, summarize
from plantbook.sources.schemas import DOCUMENT_KEY


def proposed_rates(doctes: DataFrame) -> DataFrame:
    """Return each foreign-currency header that lacks a rate, with its currency's latest rate as of the document date.

    Rates come from other headers, with no age limit. If a day has several, the highest is used. The forward fill runs
    over one row per currency and day, so the window size is bounded by the number of calendar days.
    """
    rate_keys = ["currency", "datadoc"]
    headers = doctes.filter(in_date_range("datadoc")).withColumn(
        "currency", expr("upper(rtrim(valuta))")
    )
    foreign_headers = headers.filter("currency NOT IN ('', 'EUR')")
    daily_quotes = summarize(
        foreign_headers,
        rate_keys,
        quote="max(eurocambio) FILTER (WHERE eurocambio > 0)",
    )
    fill_window = Window.partitionBy("currency").orderBy("datadoc")
    rates = daily_quotes.withColumns(
        {
            "rate_date": expr("max(if(quote IS NULL, NULL, datadoc))").over(
                fill_window
            ),
            "filled_rate": last("quote", ignorenulls=True).over(fill_window),
        }
    )
    headers_without_rate = foreign_headers.filter(
        "eurocambio IS NULL OR eurocambio = 0"
    )
    filled = lookup(
        headers_without_rate, rates, rate_keys, salt_from=headers_without_rate
    )
    return filled.select(
        *DOCUMENT_KEY, "datadoc", "currency", "rate_date", "filled_rate"
    )
