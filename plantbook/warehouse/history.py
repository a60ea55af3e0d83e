"""Customer history: a type 2 slowly changing dimension (SCD) built from the record versions in the master table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead

from plantbook.functions.codes import with_join_key
from plantbook.functions.dates import CALENDAR_START, sql_literal
from plantbook.operators.relational import named, summarize

CUSTOMER_HISTORY = "customer_history"


def build_customer_history(anagrafe: DataFrame) -> DataFrame:
    """Build contiguous validity periods for each customer's name, town and province; `valid_to` is exclusive.

    A version is valid from its last-modified date, or from `CALENDAR_START` if that is null. Versions are first
    deduplicated to one per customer and day, keeping the greatest, which bounds each window partition by the
    number of dates. A version that changes none of the three tracked columns does not start a new period.
    """
    daily_versions_df = summarize(
        with_join_key(anagrafe, "customer", "codice"),
        [
            "customer",
            *named(valid_from=f"coalesce(dtultagg, {sql_literal(CALENDAR_START)})"),
        ],
        spelling="min(codice)",
        version="max(struct(descrizion, localita, prov))",
    )
    customer_window = Window.partitionBy("customer")
    ordered_window = customer_window.orderBy("valid_from")
    changes_df = daily_versions_df.withColumns(
        {
            "customer_code": F.min("spelling").over(customer_window),
            "previous": lag("version").over(ordered_window),
        }
    ).filter("NOT version <=> previous")
    history_df = changes_df.withColumn(
        "valid_to", lead("valid_from").over(ordered_window)
    )
    return history_df.selectExpr(
        "customer_code",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "version.*",
    )
