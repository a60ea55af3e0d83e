"""Running totals, minima and maxima over ordered groups of any size.

A window function processes each group in a single task, so only non-skewed groups use one directly. Hot groups
are range-partitioned into consecutive slices. Each slice runs its own window, and the result is combined with
the aggregate of the preceding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, lit, spark_partition_id, struct

from plantbook.operators.hot_keys import SALT_COUNT, HotKeys
from plantbook.operators.relational import named, summarize
from plantbook.sources.scratch import materialize

_FRAME_END = {
    "before": -1,
    "through": Window.currentRow,
    "group": Window.unboundedFollowing,
}
_COMBINE = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a SQL expression over a window frame.

    `rows` selects the frame: all preceding rows ("before"), those and the current row ("through"), or the whole
    group ("group").
    """

    function: Literal["sum", "min", "max"]
    value: str
    rows: Literal["before", "through", "group"] = "through"

    @property
    def aggregate(self) -> Column:
        """The aggregate expression, without a window specification."""
        return expr(f"{self.function}({self.value})")


def with_running_aggregates(
    rows: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sized_by: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add the named running aggregates, partitioned by `within`, or over the whole table if it is empty.

    Rows that tie on `order_by` stay in one slice, so it should be unique within a group. Detecting hot groups
    takes a pass over `rows`, or over `sized_by`, a cheaper DataFrame whose groups are at least as large.
    """
    if not within:
        return _aggregate_over_slices(
            rows.withColumn("_all", lit(True)), ["_all"], order_by, aggregates
        ).drop("_all")
    hot_keys = HotKeys(rows if sized_by is None else sized_by, within)
    if not hot_keys.exist(within):
        return _aggregate_over_windows(rows, within, order_by, aggregates)
    with_salt_counts = hot_keys.with_shares(rows, within)
    non_skewed = _aggregate_over_windows(
        with_salt_counts.filter(f"{SALT_COUNT} = 1").drop(SALT_COUNT),
        within,
        order_by,
        aggregates,
    )
    return non_skewed.unionByName(
        _aggregate_over_slices(
            with_salt_counts.filter(f"{SALT_COUNT} > 1").drop(SALT_COUNT),
            within,
            order_by,
            aggregates,
        )
    )


def _aggregate_over_windows(
    rows: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*within).orderBy(*order_by)
    frames = {
        kind: window.rowsBetween(Window.unboundedPreceding, end)
        for kind, end in _FRAME_END.items()
    }
    return rows.withColumns(
        {name: agg.aggregate.over(frames[agg.rows]) for name, agg in aggregates.items()}
    )


def _aggregate_over_slices(
    rows: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialise the slices before reading them twice.
    range_partitioned = rows.repartitionByRange(*within, *order_by)
    sliced = materialize(
        range_partitioned.withColumns(
            {"_group": struct(*within), "_slice": spark_partition_id()}
        )
    )
    slice_keys = ["_group", "_slice"]

    slice_totals = summarize(
        sliced, slice_keys, **{name: agg.aggregate for name, agg in aggregates.items()}
    )
    carryover_aggs = {
        f"_carried_{name}": RunningAggregate(
            agg.function, name, "group" if agg.rows == "group" else "before"
        )
        for name, agg in aggregates.items()
    }
    carryover = _aggregate_over_windows(
        slice_totals, ["_group"], ["_slice"], carryover_aggs
    ).drop(*aggregates)

    partial_aggs = {
        name: agg for name, agg in aggregates.items() if agg.rows != "group"
    }
    final_exprs = {name: f"_carried_{name}" for name in aggregates}
    final_exprs |= {
        name: _COMBINE[agg.function].format(name, final_exprs[name])
        for name, agg in partial_aggs.items()
    }
    # Safe to broadcast: one row per slice and hot group is a small multiple of the shuffle partition count.
    joined = _aggregate_over_windows(sliced, slice_keys, order_by, partial_aggs).join(
        broadcast(carryover), slice_keys
    )
    return joined.select(*rows.columns, *named(**final_exprs))
