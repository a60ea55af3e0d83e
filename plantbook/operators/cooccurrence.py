"""Exact item co-occurrence counts that avoid a combinatorial explosion on large baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, coalesce, desc, row_number

from plantbook.operators.relational import lookup, skew_join, summarize, union_all
from plantbook.sources.scratch import materialize_as_parquet

LARGE_BASKET_THRESHOLD = 64

_PAIR_COLUMNS = ["item_a", "item_b"]


def frequent_pairs(
    basket_items: DataFrame,
    min_shared: int,
    size_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` whose `shared` basket count is at least `min_shared`.

    The input must have distinct (`basket`, `item`) rows. Infrequent items are dropped first, then a prefix filter
    is applied (Bayardo, Ma and Srikant, WWW 2007): a pair that shares n baskets shares one that is not among either
    item's n - 1 largest. Large baskets among those n - 1 are therefore deferred: they generate no candidate pairs
    and are only probed for candidates from other baskets.
    """
    frequent_items = (
        summarize(basket_items, ["item"], baskets="count(*)")
        .filter(f"baskets >= {min_shared}")
        .select("item")
    )
    eligible = skew_join(basket_items, frequent_items, "item")
    basket_sizes = summarize(eligible, ["basket"], size="count(*)").filter("size > 1")
    sized_baskets = materialize_as_parquet(
        skew_join(eligible, basket_sizes, "basket"), "baskets"
    )

    large_baskets = sized_baskets.filter(f"size > {size_threshold}")
    if large_baskets.isEmpty():
        return _count_pairs(sized_baskets, size_threshold).filter(
            f"shared >= {min_shared}"
        )

    rank = row_number().over(Window.partitionBy("item").orderBy(desc("size"), "basket"))
    deferred = materialize_as_parquet(
        large_baskets.withColumn("rank", rank)
        .filter(f"rank < {min_shared}")
        .drop("rank"),
        "baskets",
    )
    prefix_baskets = sized_baskets.join(deferred, ["basket", "item"], "left_anti")
    large_prefix_baskets = prefix_baskets.filter(f"size > {size_threshold}")
    pair_counts = _add_deferred_counts(
        _count_pairs(prefix_baskets, size_threshold),
        deferred,
        large_prefix_baskets,
        min_shared,
    )
    return pair_counts.filter(f"shared >= {min_shared}")


def _count_pairs(sized_baskets: DataFrame, block_size: int) -> DataFrame:
    """Count shared baskets per pair, splitting each basket into blocks to parallelise pair generation."""
    last_block = f"(size - 1) div {block_size}"
    left = sized_baskets.selectExpr(
        "basket", "item AS item_a", f"explode(sequence(0, {last_block})) AS block"
    )
    right = sized_baskets.selectExpr(
        "basket", "item AS item_b", f"pmod(xxhash64(item), {last_block} + 1) AS block"
    )
    pairs = left.join(right.hint("merge"), ["basket", "block"]).filter(
        "item_a < item_b"
    )
    return summarize(pairs, _PAIR_COLUMNS, shared="count(*)")


def _add_deferred_counts(
    pair_counts: DataFrame,
    deferred: DataFrame,
    large_prefix_baskets: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Add to each pair's count the shared baskets that were deferred for one or both of its items."""
    deferred_by_item = summarize(deferred, ["item"], aside="collect_list(basket)")
    for side in "ab":
        pair_counts = lookup(
            pair_counts,
            deferred_by_item.toDF(f"item_{side}", f"aside_{side}"),
            f"item_{side}",
        )
        pair_counts = pair_counts.withColumn(
            f"aside_{side}", coalesce(f"aside_{side}", array())
        )
    candidates = materialize_as_parquet(
        pair_counts.filter(
            f"shared + size(array_union(aside_a, aside_b)) >= {min_shared}"
        ),
        "pairs",
    )

    def build_probes(deferred_side: str, probe_side: str) -> DataFrame:
        basket_expr = f"explode(array_except(aside_{deferred_side}, aside_{probe_side})) AS basket"
        return candidates.selectExpr(
            *_PAIR_COLUMNS, f"item_{probe_side} AS item", basket_expr
        )

    matches = skew_join(
        union_all([build_probes("a", "b"), build_probes("b", "a")]),
        large_prefix_baskets,
        ["basket", "item"],
        "left_semi",
    )
    base_counts = candidates.selectExpr(
        *_PAIR_COLUMNS, "shared + size(array_intersect(aside_a, aside_b)) AS shared"
    )
    return summarize(
        union_all([base_counts, matches.selectExpr(*_PAIR_COLUMNS, "1L AS shared")]),
        _PAIR_COLUMNS,
        shared="sum(shared)",
    )
