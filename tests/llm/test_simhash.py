"""Tests for SimHash fingerprints, the Gray-order index and clustering against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from plantbook.llm import queries
from plantbook.llm.gray_index import GrayIndex, gray_rank
from plantbook.llm.simhash import fingerprint, group_fingerprints, near_duplicate_groups
from tests.llm.support import documents, prose, table
from tests.support import values


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match.group().lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_clusters(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    components = {doc_id: doc_id for doc_id in fingerprints}
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def make_near_duplicate_fingerprints(count: int) -> list[int]:
    """Generate random fingerprints, plus chains and clusters made by flipping a few bits of earlier ones."""
    rng, hashes = random.Random(3), [0, 2**64 - 1]
    while len(hashes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        hashes.append(
            rng.choice([rng.getrandbits(64), hashes[-1], hashes[1], rng.choice(hashes)])
            ^ flip_mask
        )
    return hashes


@given(st.text("abZÉ \t\n\x0b\x1c\xa0😀", max_size=30))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(
    "text", [prose(1, 90_000), "one" + " " * 600_000 + "two", "x" * 600_000], ids=len
)
def test_fingerprint_does_not_truncate_long_text(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1_000, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


@pytest.mark.parametrize("count", [1, 2, 5, 17, 900])
@pytest.mark.parametrize("distance", [1, 3, 6])
def test_index_finds_exactly_the_pairs_within_hamming_distance(count, distance):
    index = GrayIndex(
        np.unique(np.array(make_near_duplicate_fingerprints(count)[:count], np.uint64))
    )
    fingerprints = index.fingerprints.tolist()
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance
    ]
    assert (
        sorted(pair for batch in index.close_pairs(distance) for pair in zip(*batch))
        == expected
    )


def test_splitting_oversized_cells_preserves_connected_components(strained):
    fingerprints = dict(enumerate(make_near_duplicate_fingerprints(700)))
    rows = [
        (doc_id, int(np.uint64(simhash).view(np.int64)))
        for doc_id, simhash in fingerprints.items()
    ]
    groups_df = group_fingerprints(
        table(strained, "doc_id bigint, fingerprint bigint", rows), largest_cell=160
    )
    assert dict(values(groups_df, "doc_id", "component_id")) == reference_clusters(
        fingerprints
    )


def test_simhash_groups_match_reference_on_sample_data(spark, sample_folder):
    folder = sample_folder("sf0.01")
    texts = values(queries.read_table(spark, folder, "documents"), "doc_id", "text")
    hashes = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", group)
        for doc_id, group in reference_clusters(hashes).items()
    ]
    assert values(queries.simhash_groups(spark, folder)) == expected


def test_grouping_handles_edge_cases_and_many_exact_duplicates(strained):
    text = prose(2, 50)
    rows = [
        (5, None),
        (3, ""),
        (4, " \n"),
        (-7, "Two words"),
        (8, "two\tWORDS"),
        (9, text),
        (None, text),
    ]
    groups_df = near_duplicate_groups(documents(strained, rows + [(10, text)] * 40))
    expected = [
        (-7, -7),
        (3, 3),
        (4, 3),
        (5, 3),
        (8, -7),
        (9, 9),
        *[(10, 9)] * 40,
        (None, 9),
    ]
    assert values(groups_df, "doc_id", "component_id") == expected
    assert near_duplicate_groups(documents(strained, [])).count() == 0
