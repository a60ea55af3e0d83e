"""Tests comparing the generic operators with brute-force results, covering hot keys, nulls and ties."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations
from math import ceil

import pytest
from pyspark.sql.functions import desc

from plantbook.operators.components import connected_components
from plantbook.operators.concurrency import run_concurrently
from plantbook.operators.cooccurrence import frequent_pairs
from plantbook.operators.hot_keys import SALT_COUNT, HotKeys
from plantbook.operators.masters import deduplicate_master, rejected_rows
from plantbook.operators.numbering import (
    assign_surrogate_keys,
    next_free_key,
    number_rows,
)
from plantbook.operators.quantiles import distribution
from plantbook.operators.relational import (
    anti_join,
    conform_to_schema,
    skew_join,
    summarize,
)
from plantbook.operators.running import RunningAggregate, with_running_aggregates
from plantbook.operators.spacing import filter_by_min_gap
from plantbook.sources.tables import create_small_table
from tests.support import (
    NOW,
    compute_partition_skew,
    make_table,
    get_physical_plan,
    make_stress_session,
    values,
)


@pytest.fixture(scope="module")
def grouped():
    """Return skewed rows, with about a third in one group and many with a null group key."""
    rng = random.Random(3)
    groups = ["hot"] * 5 + [None] * 2 + list("abcdefgh")
    return [
        {
            "team": rng.choice(groups),
            "turn": turn,
            "score": rng.choice([None, -4, 1, 9]),
        }
        for turn in range(150)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    fact_df = session.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "xxhash64(id) AS x"
    )
    master_df = summarize(
        session.range(900).selectExpr("id % 500 AS key"), ["key"], versions="count(*)"
    )

    aggregated_df = skew_join(fact_df, master_df, "key", how).groupBy("key").max()
    assert (
        len(aggregated_df.toArrow())
        == {"inner": 500, "left": 997, "left_semi": 500, "left_anti": 497}[how]
    )
    assert "skew=true" in get_physical_plan(aggregated_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicate_rows_and_matches_plain_join(spark, how):
    session = make_stress_session(spark, partitions=16)
    key_expr = "CASE id % 4 WHEN 0 THEN id % 50 WHEN 1 THEN NULL ELSE 7 END AS key"
    left_df = session.range(4_000, numPartitions=16).selectExpr(key_expr)
    right_df = session.range(40).selectExpr("int(id % 20) AS key", "id AS partner")
    joined_df = skew_join(left_df, right_df, "key", how, salt_from=left_df)
    assert values(joined_df) == values(left_df.join(right_df, "key", how))

    hot_key = None if how == "left_anti" else 7
    rows_per_partition = Counter(
        partition_id
        for key, partition_id in values(joined_df, "key", "spark_partition_id()")
        if key == hot_key
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_skew_join_matches_int_and_bigint_keys(spark):
    bigint_df = spark.range(3)
    int_df = spark.range(2).selectExpr("int(id) AS id")
    assert (
        skew_join(bigint_df, int_df, "id").count()
        == skew_join(int_df, bigint_df, "id").count()
        == 2
    )


def test_anti_join_keeps_null_keys(spark):
    df = create_small_table(spark, [{"key": key} for key in (1, 1, 2, None)], "key int")
    assert values(anti_join(df, df.filter("key IS DISTINCT FROM 1"), "key"), "key") == [
        1,
        1,
        None,
    ]


def test_conform_to_schema_reorders_casts_and_fills_columns(spark):
    conformed_df = conform_to_schema(
        spark.range(1),
        {"flag": "tinyint", "id": "string", "note": "string"},
        {"flag": "1", "id": "9"},
    )
    assert conformed_df.dtypes == [
        ("flag", "tinyint"),
        ("id", "string"),
        ("note", "string"),
    ]
    assert values(conformed_df) == [(1, "0", None)]


def test_only_large_groups_are_hot_and_salt_count_scales_with_size(
    spark, strained, grouped
):
    schema = "team string, turn int, score int"
    df = create_small_table(strained, grouped, schema)
    hot_keys = HotKeys(df, "team", "turn")
    rows_per_salt = len(grouped) / 12
    expected_salt_counts = {
        team: ceil(size / rows_per_salt)
        for team, size in Counter(row["team"] for row in grouped).items()
    }
    assert (
        dict(values(hot_keys.with_shares(df, ["team"]), "team", SALT_COUNT))
        == expected_salt_counts
    )
    assert (
        expected_salt_counts["hot"]
        > expected_salt_counts[None]
        > min(expected_salt_counts.values())
        == 1
    )
    assert not hot_keys.exist(["turn"])
    assert not HotKeys(create_small_table(spark, grouped, schema), "team").exist(
        ["team"]
    )


def test_operators_limit_partition_skew_from_hot_key(spark):
    session = make_stress_session(spark, partitions=30)
    skewed_df = session.range(60_000, numPartitions=60).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 150) AS key"
    )
    joined_df = skew_join(
        skewed_df, session.range(-1, 150).toDF("key"), "key", salt_from=skewed_df
    )
    assert compute_partition_skew(skewed_df.repartition("key")) > 10
    assert compute_partition_skew(joined_df) < 3
    assert (
        compute_partition_skew(
            number_rows(skewed_df.select("key"), ["key"], "position")
        )
        < 2
    )
    assert (
        compute_partition_skew(
            with_running_aggregates(
                skewed_df, ["key"], ["id"], position=RunningAggregate("sum", "1")
            )
        )
        < 3
    )


@pytest.mark.parametrize("within", [["team"], []])
def test_running_aggregates_across_partitions_match_whole_group_results(
    strained, grouped, within
):
    def compute_expected(row):
        group = [
            other
            for other in grouped
            if other["score"] is not None and all(other[k] == row[k] for k in within)
        ]
        preceding_scores = [
            other["score"] for other in group if other["turn"] > row["turn"]
        ]
        inclusive_scores = [
            other["score"] for other in group if other["turn"] >= row["turn"]
        ]
        total = sum(inclusive_scores) if inclusive_scores else None
        return (
            row["turn"],
            total,
            max(preceding_scores, default=None),
            min(other["score"] for other in group),
        )

    result_df = with_running_aggregates(
        create_small_table(strained, grouped, "team string, turn int, score int"),
        within,
        [desc("turn")],
        total=RunningAggregate("sum", "score"),
        best=RunningAggregate("max", "score", rows="before"),
        worst=RunningAggregate("min", "score", rows="group"),
    )
    assert values(result_df, "turn", "total", "best", "worst") == [
        compute_expected(row) for row in grouped
    ]


def test_number_rows_is_gapless_and_distributes_duplicates_across_partitions(strained):
    df = strained.range(3_000, numPartitions=6).selectExpr(
        "if(id % 10 = 0, id, 1001) AS value"
    )
    numbered_df = number_rows(df, ["value"], "position")
    assert values(numbered_df, "position", "value") == list(
        enumerate(values(df, "value"), start=1)
    )
    assert max(Counter(values(numbered_df, "spark_partition_id()")).values()) < 1_800


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(100_000)
    assignments = [
        values(
            assign_surrogate_keys(
                df.repartition(num_partitions), ["id"], "key", start=50
            )
        )
        for num_partitions in (1, 7)
    ]
    assert assignments[0] == assignments[1]
    assert len({key for _, key in assignments[0]}) == 100_000
    assert min(key for _, key in assignments[0]) >= 50


def test_next_free_key_is_positive_and_exceeds_existing_keys(spark):
    assert next_free_key(spark.range(5), spark.range(9)) == 9
    assert next_free_key(spark.range(-5, -1)) == next_free_key(spark.range(0)) == 1


def test_percentiles_are_exact_without_interpolation(strained, grouped):
    def compute_expected(team):
        turns = sorted(row["turn"] for row in grouped if row["team"] == team)
        return (
            team,
            len(turns),
            turns[(len(turns) - 1) // 2],
            turns[-(-9 * len(turns) // 10) - 1],
        )

    result_df = distribution(
        create_small_table(strained, grouped, "team string, turn int"),
        ["team"],
        "turn",
        p50=50,
        p90=90,
    )
    assert set(values(result_df, "team", "value_count", "p50", "p90")) == {
        compute_expected(row["team"]) for row in grouped
    }


def test_deduplicate_master_drops_duplicates_and_rejects_conflicts(spark):
    rows = [
        ("A", "x"),
        ("A", "x"),
        ("B", "x"),
        ("b", "x"),
        ("C", None),
        ("C", ""),
        ("C", ""),
        ("", None),
        (None, "x"),
    ]
    master_df = make_table(
        spark,
        "maggrp",
        [{"codice": code, "descrizion": description} for code, description in rows],
    )
    assert values(deduplicate_master(master_df, ["codice"], "key"), "codice") == [
        "",
        "A",
    ]
    assert values(rejected_rows(master_df, ["codice"]), "codice", "reason") == [
        *((code, "conflicting_key") for code in "BCCCb"),
        (None, "null_key"),
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(200, 300)),
        (300, 301),
        (301, 302),
        (302, 300),
    ]
    labels = values(
        connected_components(
            create_small_table(
                spark, [{"a": a, "b": b} for a, b in edges], "a int, b int"
            )
        )
    )
    components = {
        label: {node for node, node_label in labels if node_label == label}
        for _, label in labels
    }
    assert sorted(map(sorted, components.values())) == [
        list(range(200)),
        list(range(200, 300)),
        [300, 301, 302],
    ]
    assert len(labels) == 303


@pytest.mark.parametrize("min_shared, large_basket", [(3, 4), (2, 1), (1, 4)])
def test_frequent_pairs_are_exact_when_large_baskets_are_handled_separately(
    spark, min_shared, large_basket
):
    rng = random.Random(7)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 35, 20, 12, 12, 6] + [1, 2, 3, 4] * 10
    ]
    rows = [
        {"basket": basket, "item": item}
        for basket, items in enumerate(baskets)
        for item in items
    ]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    result_df = frequent_pairs(
        create_small_table(spark, rows, "basket int, item int"),
        min_shared,
        large_basket,
    )
    assert values(result_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )


def test_frequent_pairs_avoids_pair_explosion_on_huge_baskets(spark):
    df = spark.range(60_000).selectExpr(
        "explode(array(-1, -2, id div 2)) AS basket", "id AS item"
    )
    assert values(frequent_pairs(df, min_shared=3)) == [
        (item, item + 1, 3) for item in range(0, 60_000, 2)
    ]


def test_filter_by_min_gap_is_greedy_for_small_and_hot_groups(strained, grouped):
    expected_turns = {}
    for row in grouped:
        turns = expected_turns.setdefault(str(row["team"]), [])
        if not turns or row["turn"] > turns[-1] + 12:
            turns.append(row["turn"])
    rows = [
        {
            "team": str(row["team"]),
            "turn": row["turn"],
            "at": NOW + timedelta(row["turn"]),
        }
        for row in grouped
    ]
    df = create_small_table(strained, rows, "team string, turn int, at timestamp_ntz")
    result_df = filter_by_min_gap(df, ["team"], "at", "INTERVAL 12 DAYS")
    assert values(result_df, "team", "turn") == sorted(
        (team, turn) for team, turns in expected_turns.items() for turn in turns
    )


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "fails": lambda: 1 / 0,
                "works": lambda: results.append(spark.range(3).count()),
            },
        )
    assert results == [3]
