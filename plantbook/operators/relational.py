"""Join, aggregation and set operation helpers shared by the jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from plantbook.operators.hot_keys import (
    SALT_COUNT,
    HotKeys,
    fits_broadcast,
    key_hash,
    shuffle_partitions,
)
from plantbook.operators.placement import Placement

_KEY_HASH = "_key_hash"
_SALT = "_salt"

# A task can sort this many rows of a few hundred bytes in memory.
_ROWS_PER_TASK = 500_000

# Source of a join's hot key statistics: a DataFrame to sample, or a `HotKeys` shared by several joins.
SaltSource = DataFrame | HotKeys | None


def named(**columns: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword name."""
    return [
        expr(f"{column} AS {name}") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]


def summarize(
    rows: DataFrame, group_by: Sequence[Column | str], **aggregates: Column | str
) -> DataFrame:
    """Group by the given columns and compute the named aggregates."""
    return rows.groupBy(*group_by).agg(*named(**aggregates))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    salt_from: SaltSource = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, spreading hot keys of `rows`, including null, across tasks.

    Spark broadcasts `other` if it is small enough, and otherwise splits skewed shuffle partitions at run time.
    It skips the split when an adjacent aggregate or window shares the join's partitioning, which is common here:
    master tables are grouped by their join key. Also joining on the key's hash gives the join its own
    partitioning and an integer leading sort key.

    Spark measures skew in compressed bytes, so it underestimates large numbers of near-identical rows. For
    unaggregated input, pass the source scan as `salt_from`: keys that are hot there by row count are salted in
    proportion to their size.
    """
    join_keys = _as_list(on)
    hot_keys = (
        HotKeys(salt_from, join_keys) if isinstance(salt_from, DataFrame) else salt_from
    )
    if hot_keys and hot_keys.strain(other, join_keys):
        rows, other = _salt_join_inputs(rows, other, join_keys, hot_keys)
        join_keys.append(_SALT)
    hash_expr = key_hash(rows, join_keys)
    joined = rows.withColumn(_KEY_HASH, hash_expr).join(
        other.withColumn(_KEY_HASH, hash_expr), [_KEY_HASH, *join_keys], how
    )
    return joined.drop(_KEY_HASH, _SALT, SALT_COUNT)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    salt_from: SaltSource = None,
) -> DataFrame:
    """Left join `table`, which must have one row per key. Its columns are null for null or unmatched keys."""
    return skew_join(rows, table, on, "left", salt_from)


def derived_key_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    key_expr: Column,
    how: str,
    hot_keys: HotKeys,
    at: Placement | None = None,
) -> DataFrame:
    """Skew-join a large DataFrame on a `key` that is computed by `key_expr` and dropped from the result.

    The key and its hash are recomputed after the shuffle instead of being shuffled with the rows. The partition
    count scales with the table sampled by `hot_keys`, so that sorts do not spill. If `rows` is already partitioned
    by a `Placement`, pass it as `at` to avoid reshuffling.
    """
    if at:
        return skew_join(
            rows.withColumn(key, key_expr), *at.partners(other, key), how
        ).drop(key)
    if fits_broadcast(hot_keys.rows):
        return skew_join(rows.withColumn(key, key_expr), other, key, how).drop(key)
    join_keys = {key: key_expr}
    if hot_keys.exist([key]):
        rows, other = _salt_join_inputs(
            rows.withColumn(key, key_expr), other, [key], hot_keys
        )
        join_keys[_SALT] = col(_SALT)
    other = other.withColumn(_KEY_HASH, xxhash64(*join_keys))
    join_keys = {_KEY_HASH: xxhash64(*join_keys.values()), **join_keys}
    # Without an explicit partition count, Spark is free to coalesce small partitions.
    num_partitions = ceil(hot_keys.row_count / _ROWS_PER_TASK)
    partition_args = (
        [num_partitions]
        if num_partitions > shuffle_partitions(rows.sparkSession)
        else []
    )
    repartitioned = (
        rows.drop(key)
        .repartition(*partition_args, *join_keys.values())
        .withColumns(join_keys)
    )
    return repartitioned.join(other.hint("merge"), list(join_keys), how).drop(
        *join_keys, SALT_COUNT
    )


def derived_key_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    key_expr: Column,
    hot_keys: HotKeys,
    at: Placement | None = None,
) -> DataFrame:
    """Left join `table` using `derived_key_join`, or a plain `lookup` if it can be broadcast."""
    if fits_broadcast(table):
        return lookup(rows.withColumn(key, key_expr), table, key).drop(key)
    return derived_key_join(rows, table, key, key_expr, "left", hot_keys, at)


def anti_join(
    rows: DataFrame,
    existing: DataFrame,
    on: str | Sequence[str],
    salt_from: SaltSource = None,
) -> DataFrame:
    """Return the rows whose key is null or not in `existing`, i.e. those an insert-if-absent would add."""
    return skew_join(
        rows, existing.select(*_as_list(on)).distinct(), on, "left_anti", salt_from
    )


def conform_to_schema(
    rows: DataFrame,
    schema: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast the columns of `schema` in order, filling missing ones with their SQL default or null."""
    exprs = {**(defaults or {}), **{name: name for name in rows.columns}}
    return rows.selectExpr(
        *(
            f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )


def _salt_join_inputs(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column to `rows` and replicate each row of `other` once per salt value of its key."""
    # Derive the salt from the input partition ID, which is stable across task retries.
    rows = (
        hot_keys.with_shares(rows, join_keys)
        .withColumn(_SALT, expr(f"spark_partition_id() % {SALT_COUNT}"))
        .drop(SALT_COUNT)
    )
    return rows, hot_keys.with_shares(other, join_keys).withColumn(
        _SALT, expr(f"explode(sequence(0, {SALT_COUNT} - 1))")
    )


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
