"""Tests comparing approximate reports with exact results."""

import math

from plantbook.quality.queries import approx_staging_profile
from plantbook.sales.queries import (
    approx_customers_per_article,
    approx_line_amount_quantiles,
)
from plantbook.sources.schemas import TRANSACTIONS
from tests.support import records, run_sql


def test_profile_has_exact_null_counts_and_distinct_counts_within_ten_percent(
    spark, large_or_awkward
):
    rows = records(approx_staging_profile(spark, large_or_awkward))
    profile = {(row["source_table"], row["column_name"]): row for row in rows}
    assert len(profile) == 42
    for table in TRANSACTIONS:
        counts_sql = f"SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {table}"
        for column, (total, non_null, distinct) in records(
            run_sql(counts_sql, large_or_awkward)
        )[0].items():
            row = profile[table, column]
            assert (row["total_rows"], row["null_rows"]) == (total, total - non_null)
            assert abs(row["approx_distinct"] - distinct) <= distinct / 10
