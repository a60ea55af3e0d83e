"""Co-partition lookup tables with a wide table, so that it is shuffled only once across several joins."""

from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from plantbook.operators.hot_keys import (
    SALT_COUNT,
    HotKeys,
    fits_broadcast,
    hot_group_rows,
    shuffle_partitions,
)
from plantbook.sources.tables import create_small_table

# Column holding a row's assigned partition ID.
PARTITION_ID = "_task"

# Number of rows a task can sort in memory while also holding the hash tables for their lookups.
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True, eq=False)
class Placement:
    """A partition assignment for the table sampled by `hot`, reused across all of its joins.

    The table is rescanned for the keys of each lookup, so a row's partition ID must depend only on its values.
    """

    hot: HotKeys
    assigned: DataFrame
    key: str | None = None

    @classmethod
    def by_key(cls, hot_keys: HotKeys, key: str) -> "Placement":
        """Assign partitions by the hash of `key`, which should have no hot values."""
        return cls(
            hot_keys,
            _with_partition_id(hot_keys.rows, key, _partition_count(hot_keys)),
            key,
        )

    @classmethod
    def by_group(cls, hot_keys: HotKeys, group_col: str, spread_by: str) -> "Placement":
        """Pack groups contiguously into evenly sized partitions, so that each partition holds few groups.

        Group sizes are broadcast, so `group_col` must have bounded cardinality, e.g. calendar months. Within a
        group, rows are distributed by the hash of `spread_by`, which should have no hot values.
        """
        group_counts = hot_keys.rows.groupBy(col(group_col).alias("_group")).agg(
            count("*").alias("_size")
        )
        sizes = sorted(group_counts.collect(), key=str)
        offsets = list(accumulate((size for _, size in sizes), initial=0))
        records = [
            size.asDict() | {"_start": offset} for size, offset in zip(sizes, offsets)
        ]
        group_ranges = create_small_table(
            hot_keys.rows.sparkSession,
            records,
            f"{group_counts.schema.toDDL()}, _start bigint",
        )
        position = f"coalesce(_start + pmod(xxhash64({spread_by}), _size), 0)"
        partition_id = expr(
            f"int({position} div {offsets[-1] // _partition_count(hot_keys) + 1})"
        )
        joined = hot_keys.rows.join(
            broadcast(group_ranges), col(group_col).eqNullSafe(col("_group")), "left"
        )
        return cls(hot_keys, joined.withColumn(PARTITION_ID, partition_id))

    def rows(self, *columns: str) -> DataFrame:
        """Select the given columns and `PARTITION_ID`, and shuffle the rows to their assigned partitions."""
        return self._in_tasks(self.assigned.select(*columns, PARTITION_ID))

    def partners(self, other: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
        """Return the DataFrame and join keys needed to join `other` on `key` without reshuffling the main table.

        Unless the main table is partitioned by that key, `other` should have one row per key. Each partition then
        receives at most as many lookup rows as it has rows of its own, regardless of the size of `other`.
        """
        if fits_broadcast(other):
            return broadcast(other), [key]
        if key == self.key:
            return self._in_tasks(
                _with_partition_id(other, key, _partition_count(self.hot))
            ).hint("merge"), [key, PARTITION_ID]
        return self._in_tasks(self._needed(other, key)).hint("shuffle_hash"), [
            key,
            PARTITION_ID,
        ]

    def _needed(self, table: DataFrame, key: str) -> DataFrame:
        """Replicate each row of `table` per `PARTITION_ID` that uses its key, salting hot keys by partition ID."""
        key_refs = self.hot.with_shares(self.assigned, [key]).selectExpr(
            key, PARTITION_ID, f"{PARTITION_ID} % {SALT_COUNT} AS _salt"
        )
        replicated = self.hot.with_shares(table, [key]).withColumn(
            "_salt", expr(f"explode(sequence(0, {SALT_COUNT} - 1))")
        )
        # Deduplicate after repartitioning, where partition size is bounded and the join needs no further shuffle.
        distinct_refs = key_refs.repartition(
            _partition_count(self.hot), key, "_salt"
        ).distinct()
        return (
            distinct_refs.hint("shuffle_hash")
            .join(replicated, [key, "_salt"])
            .select(*table.columns, PARTITION_ID)
        )

    def _in_tasks(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(_partition_count(self.hot), PARTITION_ID)


def should_repartition(hot_keys: HotKeys, key: str, *tables: DataFrame) -> bool:
    """Return whether a lookup in any of `tables` would need a large shuffle and `key` partitions the rows evenly."""
    if fits_broadcast(hot_keys.rows) or all(map(fits_broadcast, tables)):
        return False
    return hot_keys.row_count > 0 and not hot_keys.exist([key])


def _partition_count(hot_keys: HotKeys) -> int:
    """Target twice the shuffle partition count, since each task runs several joins, and adjust for table size."""
    spark = hot_keys.rows.sparkSession
    default_count = min(
        2 * shuffle_partitions(spark), ceil(hot_keys.row_count / hot_group_rows(spark))
    )
    return max(default_count, ceil(hot_keys.row_count / _ROWS_PER_TASK), 1)


def _with_partition_id(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    # `coalesce` makes the column non-nullable, so joins do not recompute the key for a null check.
    return df.withColumn(
        PARTITION_ID, expr(f"coalesce(int(pmod(xxhash64({key}), {num_partitions})), 0)")
    )
