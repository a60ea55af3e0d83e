"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, expr, lit

from plantbook.functions.dates import in_date_range, last_closed_day, sql_literal
from plantbook.operators.relational import summarize
from plantbook.sales.customers import invoices
from plantbook.sources.scratch import materialize
from plantbook.sources.tables import Tables
from plantbook.warehouse.dimensions import CUSTOMER, get_code_lookup

_MEASURES = ("recency_days", "invoice_count", "amount_eur")


def purchase_profiles(staging: Tables, as_of: datetime) -> DataFrame:
    """Return recency in days, invoice count and amount per known customer, using invoices dated before `as_of`."""
    profiles = summarize(
        invoices(staging).filter(
            in_date_range("datadoc", last_day=last_closed_day(as_of))
        ),
        [CUSTOMER.key],
        recency_days=f"datediff({sql_literal(as_of.date())}, max(datadoc))",
        invoice_count="count(DISTINCT document)",
        amount_eur="coalesce(sum(amount_eur), 0)",
    )
    matched_profiles = profiles.join(
        get_code_lookup(staging, CUSTOMER, "customer_code"), CUSTOMER.key
    )
    return matched_profiles.select("customer_code", *_MEASURES)


def with_segment(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add a `segment` using k-means on standardized log features. Segments are numbered from 0 by ascending spend."""
    profiles = materialize(profiles)
    log_exprs = [f"log1p(greatest(double({measure}), 0))" for measure in _MEASURES]
    count, *stats = profiles.selectExpr(
        "count(*)", *(f"array(avg({x}), stddev_pop({x}))" for x in log_exprs)
    ).first()
    if count == 0:
        return profiles.withColumn("segment", lit(0))

    scaled = [
        (expr(x) - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_exprs, stats)
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=1, tol=0.01).fit(features_df)
    clusters_by_spend = sorted(
        enumerate(model.clusterCenters()), key=lambda cluster: cluster[1][-1]
    )
    rank = (
        array_position(
            lit([cluster_id for cluster_id, _ in clusters_by_spend]), col("prediction")
        )
        - 1
    )
    return model.transform(features_df).select(
        *profiles.columns, rank.cast("int").alias("segment")
    )
