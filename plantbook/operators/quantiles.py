"""Exact quantiles per group, computed without collecting each group's values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plantbook.operators.relational import summarize
from plantbook.operators.running import RunningAggregate, with_running_aggregates
from plantbook.sources.scratch import materialize


def distribution(
    df: DataFrame, group_by: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute the `value_count`, `mean` and named percentiles of the non-null values in each group.

    Percentile p is the smallest value greater than or equal to at least p% of the values. Equal values are counted
    before the shuffle, and high-cardinality groups are accumulated across range partitions.
    """
    histogram = summarize(
        df.filter(f"{value_col} IS NOT NULL"),
        [*group_by, value_col],
        occurrences="count(*)",
    )
    cumulative = with_running_aggregates(
        materialize(histogram),
        group_by,
        [value_col],
        reached=RunningAggregate("sum", "occurrences"),
        total=RunningAggregate("sum", "occurrences", rows="group"),
    )
    return summarize(
        cumulative,
        group_by,
        value_count="sum(occurrences)",
        mean=f"sum(double({value_col}) * occurrences) / sum(occurrences)",
        **{
            name: f"min(if(100 * reached >= {percent} * total, {value_col}, NULL))"
            for name, percent in percentiles.items()
        },
    )
