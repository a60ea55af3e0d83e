"""Tests for benchmark leak retrieval and verification against a brute-force reference. All items are synthetic."""

import random
from math import log

import numpy as np
import pytest

from plantbook.llm import queries
from plantbook.llm.bm25 import Bm25Index
from plantbook.llm.decontamination import (
    split_question_answer,
    drop_contaminated_documents,
    find_leaks,
    words,
)
from tests.llm.support import documents, prose, table
from tests.support import values

QUESTION, ANSWER = prose(1, 20), prose(2, 15)


def items(spark, rows):
    return table(spark, "item_id bigint, question string, answer string", rows)


def reference_is_contaminated(text: str, question: str, answer: str) -> bool:
    """Apply the default contamination criteria by scanning every passage without an index."""
    doc_words = words(text)
    question_length = len(words(question))
    item_words = words(question) + words(answer)

    def get_covered_positions(ngram_starts: set[int]) -> set[int]:
        return {i + offset for i in ngram_starts for offset in range(5)}

    matched_starts: set[int] = set()
    for start in range(0, len(doc_words), 96):
        passage = f" {' '.join(doc_words[start : start + 192])} "
        passage_matches = {
            i
            for i in range(len(item_words) - 4)
            if f" {' '.join(item_words[i : i + 5])} " in passage
        }
        if len(get_covered_positions(passage_matches)) >= min(8, len(item_words)):
            matched_starts |= passage_matches
    positions = get_covered_positions(matched_starts)
    overlap = max(
        len(positions) / len(item_words),
        sum(pos < question_length for pos in positions) / question_length,
    )
    return overlap >= 0.6 or any(
        matched_starts.issuperset(range(i, i + 9)) for i in matched_starts
    )


def test_block_max_wand_matches_exhaustive_scoring():
    rng = np.random.default_rng(1)
    texts = [rng.zipf(1.3, rng.integers(4, 30)) % 150 for _ in range(400)]
    index = Bm25Index(texts, np.full(400, 4))
    avg_length = np.mean([len(text) for text in texts])
    doc_freqs = np.bincount(np.concatenate([np.unique(text) for text in texts]))

    def score_term(term: int, text: np.ndarray) -> float:
        tf = (text == term).sum()
        idf = log(1 + (400 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(text) / avg_length))

    for query_length in (1, 2, 3, 5, 8, 20, 60) * 4:
        query = rng.zipf(1.3, query_length) % 170
        scores = [
            sum(score_term(term, text) for term in np.intersect1d(query, text))
            for text in texts
        ]
        expected = {
            item: score
            for item, score in enumerate(scores)
            if score >= index.thresholds[item] - 1e-9
        }
        assert dict(index.retrieve(index.look_up(query)[1])) == pytest.approx(expected)


def test_finds_all_leaks_regardless_of_shard_size(strained):
    rng = random.Random(2)
    benchmark = [
        (item_id, prose(item_id, rng.randint(2, 30)), prose(-item_id, item_id % 12))
        for item_id in range(100, 130)
    ]
    rows = []
    for doc_id in range(150):
        copied_words = " ".join(rng.choice(benchmark)[1:]).split()[rng.randint(0, 3) :][
            : rng.randint(4, 40)
        ]
        edited_words = [
            word if rng.random() > 0.07 else "other" for word in copied_words
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        prose(1_000 + doc_id, rng.randint(0, 250)),
                        *edited_words,
                        prose(doc_id, 9),
                    ]
                ),
            )
        )

    expected = [
        (doc_id, item[0])
        for doc_id, text in rows
        for item in benchmark
        if reference_is_contaminated(text, *item[1:])
    ]
    assert 30 < len(expected) < 140
    for shard_bytes in (1 << 20, 2_000):
        leaks_df = find_leaks(
            documents(strained, rows),
            items(strained, benchmark),
            shard_bytes=shard_bytes,
        )
        assert values(leaks_df, "doc_id", "item_id") == expected
        clean_df = drop_contaminated_documents(
            documents(strained, rows),
            items(strained, benchmark),
            shard_bytes=shard_bytes,
        )
        assert values(clean_df, "doc_id") == sorted(
            dict(rows).keys() - dict(expected).keys()
        )


def test_classifies_each_leak_type(spark):
    rows = [
        (1, f"{prose(3, 150_000)} {QUESTION.upper()}\nA: {ANSWER.replace(' ', ' | ')}"),
        (2, QUESTION),
        (3, ANSWER),
        (4, " ".join(f"{QUESTION} {ANSWER}".split()[13:26])),
        (5, " ".join(QUESTION.split()[:7])),
        (6, " ".join(sorted(f"{QUESTION} {ANSWER}".split()))),
    ]
    leaks_df = find_leaks(documents(spark, rows), items(spark, [(9, QUESTION, ANSWER)]))
    assert values(
        leaks_df,
        "doc_id",
        "leaked",
        "question_overlap",
        "answer_overlap",
        "longest_run",
    ) == [
        (1, "question_and_answer", 1, 1, 20),
        (2, "question", 1, 0, 20),
        (3, "answer", 0, 1, 15),
        (4, "excerpt", 7 / 20, 6 / 15, 13),
    ]


def test_aggregates_overlap_across_passages_for_long_edited_item(spark):
    question = prose(7, 600)
    edited_words = [
        "other" if i % 10 == 9 else word for i, word in enumerate(question.split())
    ]
    rows = [(1, " ".join(edited_words)), (2, " ".join(edited_words[:300]))]
    leaks_df = find_leaks(documents(spark, rows), items(spark, [(9, question, "Yes.")]))
    assert values(leaks_df, "doc_id", "leaked", "question_overlap", "longest_run") == [
        (1, "question", 0.9, 9)
    ]


def test_sample_leaks_match_substring_search(spark, sample_folder):
    folder = sample_folder("sf0.01")

    def read_normalised_texts(table_name: str, id_column: str) -> list[tuple[int, str]]:
        rows = values(queries.read_table(spark, folder, table_name), id_column, "text")
        return [(row_id, " ".join(words(text))) for row_id, text in rows]

    benchmark = read_normalised_texts("benchmark", "item_id")
    texts = read_normalised_texts("documents", "doc_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in benchmark
        if item in text
    ]
    assert (
        expected
        and values(queries.benchmark_leaks(spark, folder), "doc_id", "item_id")
        == expected
    )


def test_handles_edge_case_items_and_documents(spark):
    edge_case_items = [
        (1, None, None),
        (2, "", "..."),
        (3, "too short", None),
        (4, "一二三四五六", None),
    ]
    benchmark_df = items(
        spark,
        [*edge_case_items, (None, None, ANSWER), (5, QUESTION, ""), (5, QUESTION, "")],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, "零一二三四五六七"),
        (5, QUESTION),
        (5, QUESTION),
        (None, ANSWER),
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark_df)
    assert values(leaks_df, "doc_id", "item_id", "answer_overlap") == [
        (4, 4, None),
        *[(5, 5, None)] * 2,
        (None, None, 1),
    ]
    assert find_leaks(documents(spark, []), benchmark_df).count() == 0
    assert find_leaks(documents(spark, rows), items(spark, [])).count() == 0
    assert (
        find_leaks(documents(spark, rows), items(spark, edge_case_items[:3])).count()
        == 0
    )


def test_uses_last_line_or_sentence_as_answer(spark):
    texts = ["Why? Say. Because.", "Pick one\n(b) été\n", "Only this.", None]
    split_df = split_question_answer(
        table(spark, "item_id bigint, text string", list(enumerate(texts)))
    )
    assert values(split_df) == [
        (0, "Why? Say. ", "Because."),
        (1, "Pick one\n", "(b) été\n"),
        (2, "Only this.", ""),
        (3, "", ""),
    ]
