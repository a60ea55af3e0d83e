"""Filter a time series so that consecutive retained rows are more than a given interval apart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, desc

from plantbook.operators.hot_keys import HotKeys, hot_group_rows
from plantbook.operators.relational import skew_join, summarize, union_all
from plantbook.operators.running import RunningAggregate, with_running_aggregates
from plantbook.sources.scratch import materialize_as_parquet


def filter_by_min_gap(
    df: DataFrame, group_by: Sequence[str], time_col: str, gap: str
) -> DataFrame:
    """Keep each group's first row, then each row more than `gap` (a SQL interval) after the last retained row.

    Timestamps must be unique within a group. Each decision depends on the previous one, which a window function
    cannot express. Small groups are collected into an array and folded. In hot groups, each timestamp points to
    the next eligible one, and the chain is traversed by pointer doubling.
    """
    threshold = hot_group_rows(df.sparkSession)
    hot_groups = (
        summarize(df, group_by, _size="count(*)")
        .filter(f"_size > {threshold}")
        .drop("_size")
    )
    if hot_groups.isEmpty():
        return _filter_by_array_fold(df, group_by, time_col, gap)
    hot_groups = materialize_as_parquet(hot_groups, "spacing")
    hot_keys = HotKeys(df, group_by)
    hot_rows = materialize_as_parquet(
        skew_join(df, hot_groups, group_by, "left_semi", hot_keys), "spacing"
    )
    filtered_hot_rows = hot_rows.join(
        _filter_by_pointer_doubling(
            hot_rows.select(*group_by, time_col), group_by, time_col, gap
        ),
        [*group_by, time_col],
        "left_semi",
    )
    return _filter_by_array_fold(
        skew_join(df, hot_groups, group_by, "left_anti", hot_keys),
        group_by,
        time_col,
        gap,
    ).unionByName(filtered_hot_rows)


def _filter_by_array_fold(
    df: DataFrame, group_by: Sequence[str], time_col: str, gap: str
) -> DataFrame:
    other_cols = [
        column for column in df.columns if column not in (*group_by, time_col)
    ]
    series = summarize(
        df,
        group_by,
        _series=f"sort_array(collect_list(struct({', '.join([time_col, *other_cols])})))",
    )
    exceeds_gap = f"row.{time_col} > element_at(kept, -1).{time_col} + {gap}"
    merge_expr = f"(kept, row) -> if({exceeds_gap}, array_append(kept, row), kept)"
    return series.selectExpr(
        *group_by, f"inline(aggregate(_series, slice(_series, 1, 1), {merge_expr}))"
    )


def _filter_by_pointer_doubling(
    timestamps: DataFrame, group_by: Sequence[str], time_col: str, gap: str
) -> DataFrame:
    node_keys = [*group_by, time_col]
    gap_ends = timestamps.selectExpr(*node_keys, f"{time_col} + {gap} AS _at")
    timeline = with_running_aggregates(
        union_all(
            [
                gap_ends,
                timestamps.selectExpr(
                    *group_by, f"{time_col} AS _at", f"{time_col} AS _candidate"
                ),
            ]
        ),
        group_by,
        [desc("_at"), asc_nulls_first("_candidate")],
        _next=RunningAggregate("min", "_candidate"),
    )
    pointers = materialize_as_parquet(
        timeline.select(*node_keys, "_next").dropna(subset=[time_col, "_next"]),
        "spacing",
    )

    visited = summarize(timestamps, group_by, **{time_col: f"min({time_col})"})
    while True:
        next_nodes = materialize_as_parquet(
            visited.join(pointers, node_keys).selectExpr(
                *group_by, f"_next AS {time_col}"
            ),
            "spacing",
        )
        if next_nodes.isEmpty():
            return visited
        visited = visited.unionByName(next_nodes)
        first_hop = pointers.selectExpr(
            *group_by, f"{time_col} AS _start", f"_next AS {time_col}"
        )
        second_hop = skew_join(first_hop, pointers, node_keys, salt_from=first_hop)
        pointers = materialize_as_parquet(
            second_hop.selectExpr(*group_by, f"_start AS {time_col}", "_next"),
            "spacing",
        )
