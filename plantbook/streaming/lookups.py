"""Lookup tables for stream-static joins, sorted by key so that small micro-batches can skip most of the data."""

from functools import cached_property
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, spark_partition_id, when

from plantbook.operators.hot_keys import estimated_bytes, fits_broadcast, hot_group_rows
from plantbook.operators.relational import summarize
from plantbook.sources.scratch import scratch_folder, materialize_as_parquet

_MAX_PARTITIONS = 256

# Maximum number of key range predicates evaluated per stored row, however many partitions a batch touches.
_MAX_RANGES = 16

# Pruning is only worthwhile when the table is at least this many times the size of the batch.
_PRUNING_THRESHOLD = 8


class StaticLookup:
    """A lookup table that is range-partitioned and sorted by key, stored in the shared scratch folder.

    Document numbers are sequential, so range partitioning keeps a batch's keys together, whereas hash partitioning
    would spread them over all partitions. A table that is small enough to broadcast, or has no more rows than the
    batch, is read in full from `rows`. Partitions are written lazily, when a batch first needs them.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self.rows = materialize_as_parquet(rows, "lookup")

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching `batch_df`, pruned to the batch's key range in each partition."""
        if fits_broadcast(self.rows) or self._row_count <= batch_df.count():
            return self.rows
        key, (stored_df, partition_ids, lower_bounds) = col(self._key), self._in_parts
        indexed_df = _with_range_index(batch_df.select(key), key, lower_bounds)
        key_ranges = summarize(
            indexed_df, ["place"], low=F.min(key), high=F.max(key)
        ).collect()
        matched_ranges = sorted(
            key_range for key_range in key_ranges if key_range.place > 0
        )
        range_groups = batched(
            matched_ranges, ceil(len(matched_ranges) / _MAX_RANGES) or 1
        )
        range_filter = _any_of(
            [key.between(group[0].low, group[-1].high) for group in range_groups]
            or [lit(False)]
        )
        partition_filter = col("_part").isin(
            [partition_ids[key_range.place - 1] for key_range in matched_ranges]
        )
        return stored_df.filter(partition_filter & range_filter).drop("_part")

    @cached_property
    def _row_count(self) -> int:
        return self.rows.count()

    @cached_property
    def _in_parts(self) -> tuple[DataFrame, list[int], list]:
        """Write the table partitioned by `_part`, and return it with the sorted partition IDs and their minimum keys."""
        spark, key = self.rows.sparkSession, self._key
        partitioned_df = self.rows.repartitionByRange(
            min(ceil(self._row_count / hot_group_rows(spark)), _MAX_PARTITIONS), key
        )
        sorted_df = partitioned_df.withColumn(
            "_part", spark_partition_id()
        ).sortWithinPartitions("_part", key)
        sorted_df.write.partitionBy("_part").parquet(
            folder := scratch_folder(spark, "lookup")
        )
        stored_df = spark.read.schema(sorted_df.schema).parquet(folder)
        bounds = sorted(
            summarize(stored_df, ["_part"], first=f"min({key})").dropna().collect()
        )
        return (
            stored_df,
            [partition_id for partition_id, _ in bounds],
            [min_key for _, min_key in bounds],
        )


def prune_to_batch_key_ranges(
    stored_df: DataFrame, batch_df: DataFrame, key: str, key_group: Column
) -> DataFrame:
    """Return a superset of the stored rows matching `batch_df`, pruned to the batch's key range in each `key_group`."""
    if estimated_bytes(stored_df) < _PRUNING_THRESHOLD * estimated_bytes(batch_df):
        return stored_df
    key_ranges = summarize(batch_df, [key_group], low=F.min(key), high=F.max(key)).take(
        _MAX_PARTITIONS + 1
    )
    if len(key_ranges) > _MAX_PARTITIONS:
        return stored_df
    return stored_df.filter(
        _any_of(
            [
                col(key).between(key_range.low, key_range.high)
                for key_range in key_ranges
            ]
            or [lit(False)]
        )
    )


def _with_range_index(rows: DataFrame, key: Column, bounds: list) -> DataFrame:
    """Add `place`, the count of sorted `bounds` less than or equal to `key`, using binary search. Null keys get 0."""
    rows = rows.withColumn("place", lit(0))
    bounds_array = lit(bounds)
    for power in reversed(range(len(bounds).bit_length())):
        next_index = col("place") + 2**power
        rows = rows.withColumn(
            "place",
            when(get(bounds_array, next_index - 1) <= key, next_index).otherwise(
                col("place")
            ),
        )
    return rows


def _any_of(conditions: list[Column]) -> Column:
    """Combine the conditions with OR as a balanced tree, so long lists do not overflow the stack in Spark or Parquet."""
    middle = len(conditions) // 2
    return (
        _any_of(conditions[:middle]) | _any_of(conditions[middle:])
        if middle
        else conditions[0]
    )
