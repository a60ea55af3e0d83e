"""Tests that transfer plans minimise data movement and that resharding is lossless."""

import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from plantbook.llm import queries
from plantbook.llm.sharding import (
    load_table_as_shards,
    open_shards,
    read_shards,
    reshard,
)
from plantbook.llm.transfers import allocate_capacities, plan_transfers
from tests.llm.support import documents, prose
from tests.support import get_file_mtimes, values


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@given(
    st.lists(st.integers(0, 10**15), max_size=12),
    st.lists(st.integers(0, 5), min_size=1, max_size=12).filter(any),
)
def test_transfer_plan_minimises_bytes_moved_and_cross_zone_traffic(sizes, weights):
    capacities = allocate_capacities(sum(sizes), weights)
    plan = plan_transfers(sizes, capacities, zone_of=lambda shard: shard % 3)

    assert [
        sum(move.size for move in plan if move.old == old) for old in range(len(sizes))
    ] == sizes
    assert [
        sum(move.size for move in plan if move.new == new)
        for new in range(len(capacities))
    ] == capacities
    assert sum(move.size for move in plan if move.old == move.new) == sum(
        map(min, zip(sizes, capacities))
    )
    min_cross_zone_bytes = sum(
        max(sum(sizes[zone::3]) - sum(capacities[zone::3]), 0) for zone in range(3)
    )
    assert (
        sum(move.size for move in plan if move.old % 3 != move.new % 3)
        == min_cross_zone_bytes
    )


def test_rejects_insufficient_capacity_and_all_zero_weights():
    with pytest.raises(ValueError, match="do not fit"):
        plan_transfers([5, 5], [9])
    with pytest.raises(ValueError, match="weights"):
        allocate_capacities(10, [0, 0])


def test_sample_documents_are_balanced_across_24_shards(spark, sample_folder):
    folder = sample_folder("sf0.1")
    texts = values(
        queries.read_table(spark, folder, "documents"), "doc_id", "binary(text)"
    )
    result = queries.balanced_shards(spark, folder)

    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert (
        values(result, "doc_id", "size", "text_crc32", "law", "grown_shard") == expected
    )
    assert_contiguous_slots(values(result, "shard", "slot"))
    shards, sizes = zip(*values(result.groupBy("shard").sum("size")))
    assert shards == tuple(range(24)) and max(sizes) - min(sizes) <= max(
        len(text) for _, text in texts
    )


def test_reshard_preserves_rows_and_rewrites_only_moved_data(strained, tmp_path):
    rows = [(i, prose(i % 3 and i, 20)) for i in range(3_000)]
    rows += [(None, None), (1, ""), (1, "")]
    input_df = documents(strained, rows)
    input_df.write.option("maxRecordsPerFile", 100).parquet(f"{tmp_path}/plain files")
    original_mtimes = get_file_mtimes(tmp_path / "plain files")

    corpus = reshard(
        strained,
        load_table_as_shards(strained, f"{tmp_path}/plain files"),
        [1] * 4,
        f"{tmp_path}/four",
    )
    for name, weights in [
        ("five", [1] * 5),
        ("uneven", [2, 0, 2, 1]),
        ("same", [2, 0, 2, 1]),
    ]:
        capacities, previous = allocate_capacities(sum(corpus.sizes()), weights), corpus
        corpus = reshard(strained, previous, weights, f"{tmp_path}/{name}")
        assert corpus == open_shards(strained, f"{tmp_path}/{name}")
        assert corpus.sizes() == pytest.approx(capacities, abs=250)
        within_capacity = {
            shard
            for shard, (size, cap) in enumerate(zip(previous.sizes(), capacities))
            if size <= cap
        }
        assert {
            file for file in previous.files if file.shard in within_capacity
        } <= set(corpus.files)

        sharded_df = read_shards(strained, corpus)
        assert values(sharded_df.drop("shard", "slot")) == values(
            input_df.drop("shard", "slot")
        )
        assert_contiguous_slots(values(sharded_df, "shard", "slot"))
        old = dict(values(read_shards(strained, previous), "doc_id", "shard"))
        new = values(
            sharded_df.filter("doc_id > 1"), "doc_id", "shard", "octet_length(text) + 8"
        )
        min_moved = sum(capacities) - sum(map(min, zip(previous.sizes(), capacities)))
        assert sum(
            size for doc_id, shard, size in new if old[doc_id] != shard
        ) == pytest.approx(min_moved, abs=1_000)
    assert get_file_mtimes(tmp_path / "plain files") == original_mtimes


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "a"), (2, "x" * 3_000_000), (3, "b")]], ids=len
)
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.balanced_shards(spark, str(tmp_path))
    assert values(result, "doc_id", "size") == [
        (doc_id, len(text or "") + 8) for doc_id, text in rows
    ]
    assert_contiguous_slots(values(result, "shard", "slot"))


def test_rejects_hive_partitioned_table(spark, tmp_path):
    documents(spark, [(1, "a")]).write.partitionBy("source").parquet(
        f"{tmp_path}/table"
    )
    with pytest.raises(ValueError, match="names of its folders"):
        load_table_as_shards(spark, f"{tmp_path}/table")
