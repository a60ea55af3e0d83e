"""Tests for span deduplication and longest previous factors against brute-force references."""

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plantbook.llm import queries
from plantbook.llm.repeats import (
    partition_into_blocks,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from plantbook.llm.suffixes import longest_previous_factors
from tests.llm.support import documents, prose
from tests.support import get_physical_plan, values


def reference_deduplicate_spans(rows: list[tuple], window: int = 50) -> list[tuple]:
    """Return (doc_id, kept bytes, duplicate spans) per row by tracking the first document containing each window."""
    texts = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen: dict[bytes, int] = {}
    results = []
    for doc_id, rank, text in sorted(texts, key=lambda row: row[1]):
        mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if first_seen.setdefault(text[start : start + window], rank) < rank:
                mask[start : start + window] = b"\1" * window
        spans = [
            {"start": match.start(), "length": len(match.group())}
            for match in re.finditer(b"\1+", mask)
        ]
        results.append(
            (
                rank,
                bytes(byte for byte, drop in zip(text, mask) if not drop),
                repr(spans),
                doc_id,
                spans,
            )
        )
    return [
        (doc_id, kept, spans)
        for _, kept, _, doc_id, spans in sorted(results, key=lambda row: row[:3])
    ]


def make_overlapping_documents(seed: int, count: int) -> list[tuple]:
    """Generate documents with random IDs from new text, copied substrings, a shared passage and repetitive text."""
    rng = random.Random(seed)
    texts = [prose(seed, 60)]
    shared = prose(-1, 30)
    for i in range(count):
        pieces = []
        for _ in range(rng.randint(0, 6)):
            source = rng.choice(
                [
                    rng.choice(texts),
                    "".join(pieces),
                    shared,
                    "ab" * 90,
                    "\0" * 70,
                    "é€" * 30,
                ]
            )
            start = rng.randint(0, len(source))
            pieces += [
                source[start : start + rng.randint(30, 140)],
                prose(rng.getrandbits(30), i % 4),
            ]
        texts.append("".join(pieces))
    return [(rng.randint(-count, count), text) for text in texts]


@given(st.text("ab\0", min_size=6, max_size=60), st.integers(1, 9), st.integers(1, 6))
def test_longest_previous_factors_match_brute_force(
    text, suffixes_per_rank, min_length
):
    starts = np.arange(len(text) - 5)
    ranks = starts // suffixes_per_rank
    match_lengths = [
        max(
            (
                len(commonprefix([text[pos : pos + 6], text[prev:]]))
                for prev in starts[ranks < ranks[pos]]
            ),
            default=0,
        )
        for pos in starts
    ]
    actual = longest_previous_factors(
        np.frombuffer(text.encode(), np.uint8), starts, ranks, 6, min_length
    )
    assert actual.tolist() == [
        length if length >= min_length else 0 for length in match_lengths
    ]


@pytest.mark.parametrize(
    ("window", "settings"),
    [
        (50, {}),
        (50, {"block_bytes": 3_000}),
        (50, {"block_bytes": 9_000, "hot_load": 4}),
        (13, {"block_bytes": 9_000}),
    ],
)
def test_duplicate_spans_match_reference_on_overlapping_documents(
    strained, window, settings
):
    rows = make_overlapping_documents(window, 400)
    rows += [
        (7, None),
        (8, ""),
        (None, rows[5][1]),
        (None, prose(9, 40)),
        rows[20],
        rows[20],
    ]
    spans_df = find_duplicate_spans(documents(strained, rows), window, **settings)
    assert values(spans_df, "doc_id", "kept", "spans") == reference_deduplicate_spans(
        rows, window
    )


@pytest.mark.parametrize("doc_id", [300, None])
def test_many_identical_rows_do_not_skew_blocks(strained, doc_id):
    rows = [(i, prose(i, 15)) for i in range(600)] + [
        (doc_id, prose(1, 15) + prose(599, 15))
    ] * 300
    spans_df = find_duplicate_spans(documents(strained, rows), block_bytes=8_000)
    assert values(spans_df, "doc_id", "kept", "spans") == reference_deduplicate_spans(
        rows
    )
    blocks_df, _ = partition_into_blocks(documents(strained, rows), 8_000)
    assert (
        max(values(blocks_df, "sum(octet_length(text)) OVER (PARTITION BY block)"))
        < 2 * 8_000
    )


def test_repeated_passages_match_reference_on_sample_data(spark, sample_folder):
    folder = sample_folder("sf0.01")
    rows = values(queries.read_table(spark, folder, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for (_, text), (doc_id, kept, spans) in zip(
            rows, reference_deduplicate_spans(rows)
        )
    ]
    assert values(queries.repeated_passages(spark, folder)) == expected


def test_duplicate_span_requires_fifty_bytes_from_a_single_document(spark):
    text = prose(4, 40).replace("é", "e")
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, text[10:60]),
        (4, text[10:59] + "#"),
        (5, text[70:130]),
    ]
    spans_df = find_duplicate_spans(documents(spark, rows))
    assert values(spans_df, "doc_id", "n_bytes - length(kept)")[2:] == [
        (3, 50),
        (4, 0),
        (5, 0),
    ]


def test_deduplicates_very_long_and_repetitive_texts(spark):
    long = prose(5, 300_000)
    repetitive = "la " * 1_000_000
    rows = [(1, long), (2, f"<{long}>"), (3, repetitive), (4, f"({repetitive})")]
    spans_df = find_duplicate_spans(documents(spark, rows))
    assert values(spans_df, "doc_id", "length(kept)") == [
        (1, len(long.encode())),
        (2, 2),
        (3, len(repetitive)),
        (4, 2),
    ]


def test_span_removal_preserves_columns_and_utf8_boundaries_and_drops_full_duplicates(
    spark,
):
    shared = prose(6, 20)
    input_df = documents(
        spark, [(1, f"é{shared}é"), (2, f"ѩ{shared}è"), (3, shared), (4, None)]
    )
    result = remove_duplicate_spans(input_df)
    assert result.columns == input_df.columns
    assert values(result, "doc_id", "text", "kept") == [
        (1, f"é{shared}é", "extra"),
        (2, "ѩè", "extra"),
        (4, "", "extra"),
    ]
    assert remove_duplicate_spans(documents(spark, [])).count() == 0


def test_repeated_passages_plan_has_a_single_parquet_scan(spark, sample_folder):
    result = queries.repeated_passages(spark, sample_folder("sf0.001"))
    result.collect()
    assert (
        get_physical_plan(result).partition("Initial Plan")[0].count("Scan parquet")
        == 1
    )
