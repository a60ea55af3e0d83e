"""Data skew detection: find hot keys, which have too many rows for a single task."""

from collections.abc import Sequence
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    posexplode,
)

from plantbook.sources.tables import create_small_table

# Session config: the row count above which a group is worth splitting across tasks.
HOT_GROUP_ROWS = "spark.plantbook.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 50_000

# Column holding the number of salt buckets for a row's key: 1 unless the key is hot.
SALT_COUNT = "_shares"

# Group sizes are estimated from a sample in which a group at the threshold has about this many rows.
_SAMPLE_ROWS_AT_THRESHOLD = 200

# The minimum salt bucket size is the average task size divided by this, so a few buckets can safely share a task.
_SALTS_PER_TASK = 4


def hot_group_rows(spark: SparkSession) -> int:
    """Return the configured row count above which a group is considered hot."""
    return int(spark.conf.get(HOT_GROUP_ROWS, str(_DEFAULT_HOT_GROUP_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for the DataFrame, which is based on file sizes for stored data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimated_bytes(rows) <= threshold


def key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns, casting them to their types in `rows` so that the hash is consistent across tables."""
    dtypes = dict(rows.dtypes)
    return expr(
        f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"
    )


class HotKeys:
    """Lazily detects the hot values of several keys of a table in a single pass over a sample.

    The result only affects partitioning. A group misclassified through sampling error or a hash collision is still
    processed in full.
    """

    def __init__(self, rows: DataFrame, *keys: str | Sequence[str]):
        self.rows = rows
        self._keys = [(key,) if isinstance(key, str) else tuple(key) for key in keys]

    def shares(self, key: Sequence[str]) -> dict[int, int]:
        """Return the salt count for each hot value of the key, indexed by its `key_hash`."""
        return self._shares[tuple(key)]

    def exist(self, key: Sequence[str]) -> bool:
        """Return whether any value of the key is hot."""
        return bool(self.shares(key))

    def strain(self, other: DataFrame, key: Sequence[str]) -> bool:
        """Return whether joining `other` would shuffle a hot key. Skips sampling if either side can be broadcast."""
        return (
            not fits_broadcast(self.rows)
            and not fits_broadcast(other)
            and self.exist(key)
        )

    def with_shares(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add `SALT_COUNT`, proportional to each key's row count, to any DataFrame that has the key columns."""
        # Safe to broadcast: a hot key exceeds one salt bucket, so there are at most a few per shuffle partition.
        records = [
            {"_hot": hash_value, SALT_COUNT: salt_count}
            for hash_value, salt_count in self.shares(key).items()
        ]
        salt_counts = create_small_table(
            rows.sparkSession, records, f"_hot bigint, {SALT_COUNT} int"
        )
        joined = rows.join(
            broadcast(salt_counts), key_hash(self.rows, key) == col("_hot"), "left"
        )
        return joined.withColumn(SALT_COUNT, coalesce(SALT_COUNT, lit(1))).drop("_hot")

    @property
    def row_count(self) -> int:
        """The table's estimated row count, or 0 if it does not exceed the hot group threshold."""
        return ceil(self._largest[0][-1] / self._fraction) if self._largest else 0

    @cached_property
    def _fraction(self) -> float:
        return min(
            _SAMPLE_ROWS_AT_THRESHOLD / hot_group_rows(self.rows.sparkSession), 1.0
        )

    @cached_property
    def _largest(self) -> list[Row]:
        """The (key index, hash, sampled count) of the largest groups, preceded by a row for the sample total."""
        spark = self.rows.sparkSession
        threshold = hot_group_rows(spark) * self._fraction
        max_hot_keys = _SALTS_PER_TASK * shuffle_partitions(spark)
        sample = self.rows.select(*dict.fromkeys(sum(self._keys, ()))).sample(
            self._fraction, seed=0
        )
        # Append a constant key to count the whole sample.
        hashes = array(*(key_hash(self.rows, key) for key in self._keys), lit(0))
        group_counts = sample.select(posexplode(hashes)).groupBy("pos", "col").count()
        return (
            group_counts.filter(f"count > {threshold}")
            .orderBy(desc("count"))
            .take(max_hot_keys * len(self._keys) + 1)
        )

    @cached_property
    def _shares(self) -> dict[tuple[str, ...], dict[int, int]]:
        spark = self.rows.sparkSession
        largest_groups = self._largest
        max_buckets = _SALTS_PER_TASK * shuffle_partitions(spark)
        bucket_size = max(
            [
                hot_group_rows(spark) * self._fraction,
                *(size / max_buckets for *_, size in largest_groups[:1]),
            ]
        )
        return {
            key: {
                hash_value: ceil(size / bucket_size)
                for pos, hash_value, size in largest_groups
                if pos == key_index and size > bucket_size
            }
            for key_index, key in enumerate(self._keys)
        }
