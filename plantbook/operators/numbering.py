"""Row numbers and surrogate keys, computed without moving the table to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    rand,
    shiftright,
    spark_partition_id,
)

from plantbook.operators.relational import union_all
from plantbook.operators.running import RunningAggregate, with_running_aggregates
from plantbook.sources.scratch import materialize
from plantbook.sources.tables import create_small_table

_KEY_BUCKETS = 65_536

# `monotonically_increasing_id` stores the row's index within its partition in the lower 33 bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers starting at 1, in the given order, either globally or per `group_by` group."""
    if group_by:
        return with_running_aggregates(
            df, group_by, order_by, **{output_col: RunningAggregate("sum", "1")}
        )

    # Break ties by input partition ID, so that many equal rows are still distributed, identically on every retry.
    # Random padding stops those rows from compressing so well that Spark coalesces their partitions again.
    padded = df.withColumns({"_origin": spark_partition_id(), "_ballast": rand(0)})
    ordered = padded.repartitionByRange(*order_by, "_origin").sortWithinPartitions(
        *order_by, "_ballast"
    )
    indexed = materialize(
        ordered.select(*df.columns, monotonically_increasing_id().alias("_place"))
    )

    # Only one count per partition is collected and broadcast.
    partition_id = shiftright("_place", _ROW_BITS)
    partition_sizes = sorted(indexed.groupBy(partition_id).count().collect())
    first_row_numbers = accumulate((size for _, size in partition_sizes), initial=1)
    offsets = [
        {"_partition": index, "_first": first}
        for (index, _), first in zip(partition_sizes, first_row_numbers)
    ]
    offsets = broadcast(
        create_small_table(df.sparkSession, offsets, "_partition bigint, _first bigint")
    )
    row_number = expr(f"_first + (_place & {2**_ROW_BITS - 1})")
    return indexed.join(offsets, partition_id == offsets["_partition"]).select(
        *df.columns, row_number.alias(output_col)
    )


def assign_surrogate_keys(
    df: DataFrame, unique_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign each row a unique integer key of at least `start` that depends only on the table's content.

    Rows are hashed by `unique_by` into buckets, which are numbered independently with interleaved sequences.
    This leaves gaps, but needs only one shuffle, with no global sort or intermediate materialisation.
    """
    columns = ", ".join(unique_by)
    index_in_bucket = (
        f"bigint(row_number() OVER (PARTITION BY _lane ORDER BY {columns}) - 1)"
    )
    bucketed = df.withColumn(
        "_lane", expr(f"pmod(xxhash64({columns}), {_KEY_BUCKETS})")
    )
    return bucketed.withColumn(
        output_col, expr(f"{start} + _lane + {_KEY_BUCKETS} * {index_in_bucket}")
    ).drop("_lane")


def next_free_key(*used_keys: DataFrame) -> int:
    """Return the smallest positive integer greater than every value in the given single-column DataFrames."""
    max_key = (
        union_all(keys.toDF("used") for keys in used_keys).agg(F.max("used")).first()[0]
    )
    return max(max_key or 0, 0) + 1
