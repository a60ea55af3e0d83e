"""Detect benchmark items that have leaked into training text.

Items are indexed for BM25 using word trigrams as terms. Every passage of every document is run as a query, and each
candidate item is then verified by measuring how much of its question and answer the passages cover. The thresholds
are set so that retrieval never misses an item that verification would accept.

Words are runs of letters and digits, or single Chinese and Japanese characters, compared ignoring case and
punctuation. Documents are never shuffled. The index is sharded to fit its size limit, and each shard is broadcast.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, regexp_extract

from plantbook.llm.arrays import run_lengths, run_starts
from plantbook.llm.bm25 import MIN_SCORE_RATIO, Bm25Index
from plantbook.llm.tasks import Result, map_batches, sanitise_text, filter_by_text
from plantbook.operators.relational import union_all
from plantbook.operators.running import RunningAggregate, with_running_aggregates
from plantbook.sources.scratch import materialize_as_parquet
from plantbook.sources.tables import create_small_table

_LEAKS_SCHEMA = (
    "doc_id bigint, item_id bigint, leaked string, bm25 double, question_overlap double, answer_overlap double, "
    "longest_run int"
)

_SHARD_BYTES = 8 << 20

_NGRAM_SIZE = 3
_NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Kana and Han characters, which are written without spaces.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_TEXT_CHUNK_PATTERN = re.compile(r"(?s).{1,262144}\S*")

# Captures everything before the last line or sentence.
_QUESTION_PATTERN = r"(?s)^(.*(?:[.?!]\s|\n))(?=[^\p{L}\p{N}]{0,20}[\p{L}\p{N}])"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a document leaks a benchmark item.

    Passages are sliding windows of `2 * stride` words, starting every `stride` words. An item's word is matched if it
    is part of an n-gram of `run_words` words shared with the passage. A passage qualifies if it matches at least
    `least_words` words (or all of a shorter item). An item has leaked if the combined matches of qualifying passages
    cover at least `overlap` of its question or of the whole item, or include `excerpt_words` contiguous words. Items
    can therefore be longer than a passage. Items shorter than `run_words` never match, as a match could be coincidental.
    """

    run_words: int = 5
    least_words: int = 8
    excerpt_words: int = 13
    overlap: float = 0.6
    stride: int = 96

    def __post_init__(self):
        if (
            not _NGRAM_SIZE
            <= self.run_words
            <= self.least_words
            <= self.excerpt_words
            <= self.stride
        ):
            raise ValueError(
                f"{_NGRAM_SIZE} <= run_words <= least_words <= excerpt_words <= stride must hold"
            )


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split (item_id, text) rows, taking the last line or sentence as the answer unless it is the only one."""
    text = col("text")
    question = coalesce(
        nullif(regexp_extract(text, _QUESTION_PATTERN, 1), lit("")), text
    )
    questions_df = items.select("item_id", sanitise_text("text")).withColumn(
        "question", question
    )
    return questions_df.selectExpr(
        "item_id", "question", "substring(text, length(question) + 1) AS answer"
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    shard_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Return one row per document row and leaked item, given `items` with columns (item_id, question, answer).

    Output columns are doc_id, item_id, `leaked` (question_and_answer, question, answer or excerpt), `bm25` (the best
    passage score), question_overlap, answer_overlap (null for a part with no words) and longest_run. Clean documents,
    including null and empty ones, produce no rows. Items are deduplicated.

    Each index shard holds `shard_bytes` of items plus at most one more item. Documents are scanned once per shard.
    """
    texts_df = documents.select("doc_id", sanitise_text("text"))

    def find_shard_leaks(shard: Broadcast) -> DataFrame:
        def find_batch_leaks(batch: pa.RecordBatch) -> Result:
            rows = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            return [
                {"doc_id": doc_id, **leak}
                for doc_id, text in rows
                for leak in shard.value.leaks_in(text)
            ]

        return map_batches(texts_df, find_batch_leaks, _LEAKS_SCHEMA, "text")

    empty_df = create_small_table(documents.sparkSession, [], _LEAKS_SCHEMA)
    return union_all(
        [
            empty_df,
            *map(
                find_shard_leaks,
                _broadcast_benchmark_shards(items, criteria, shard_bytes),
            ),
        ]
    )


def drop_contaminated_documents(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    shard_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Drop the rows of `documents` that `find_leaks` would flag, preserving all columns."""

    def drop_shard_leaks(df: DataFrame, shard: Broadcast) -> DataFrame:
        def are_clean(texts: list[str]) -> list[bool]:
            return [not any(shard.value.leaks_in(text)) for text in texts]

        return filter_by_text(df, sanitise_text("text"), are_clean)

    return reduce(
        drop_shard_leaks,
        _broadcast_benchmark_shards(items, criteria, shard_bytes),
        documents,
    )


def words(text: str) -> list[str]:
    """Split text into NFKC-normalised, case-folded words for matching."""
    return _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


def _broadcast_benchmark_shards(
    items: DataFrame, criteria: LeakCriteria, shard_bytes: int
) -> Iterator[Broadcast]:
    """Shard the items by cumulative size, then index and broadcast one shard at a time."""
    distinct_df = items.select(
        col("item_id").cast("long"), sanitise_text("question"), sanitise_text("answer")
    ).distinct()
    size_expr = "bigint(octet_length(question) + octet_length(answer) + 8)"
    shards = [distinct_df]
    if (
        distinct_df.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]
        > shard_bytes
    ):
        sharded_df = with_running_aggregates(
            distinct_df,
            [],
            distinct_df.columns,
            before=RunningAggregate("sum", size_expr, "before"),
        )
        sharded_df = materialize_as_parquet(
            sharded_df.withColumn(
                "shard", expr(f"coalesce(before, 0) DIV {shard_bytes}")
            ),
            "items",
        )
        shards = [
            sharded_df.filter(f"shard = {shard_id}")
            for (shard_id,) in sharded_df.select("shard").distinct().collect()
        ]
    for shard in shards:
        yield items.sparkSession.sparkContext.broadcast(
            _BenchmarkShard(shard.collect(), criteria)
        )


class _BenchmarkShard:
    """A shard of benchmark items, encoded as 1-based word ids, and the BM25 index of their terms."""

    def __init__(self, items: Sequence[Row], criteria: LeakCriteria):
        self._criteria = criteria
        self._numbers: dict[str, int] = {}
        self._items: list[tuple[int | None, int, np.ndarray]] = []
        for item in items:
            question = words(item.question)
            word_ids = [
                self._numbers.setdefault(word, len(self._numbers) + 1)
                for word in question + words(item.answer)
            ]
            if len(word_ids) >= criteria.run_words:
                self._items.append(
                    (item.item_id, len(question), np.array(word_ids, np.uint32))
                )
        if self._items:
            # Matched words occur in runs. Minimum-length runs contain the fewest terms, giving a lower bound.
            min_words = np.minimum(
                [len(word_ids) for *_, word_ids in self._items], criteria.least_words
            )
            min_terms = -(
                -min_words
                * (criteria.run_words - _NGRAM_SIZE + 1)
                // criteria.run_words
            )
            self._index = Bm25Index(
                [_terms(word_ids) for *_, word_ids in self._items], min_terms
            )

    def leaks_in(self, text: str) -> Iterator[dict]:
        """Yield a record per leaked item, verified against the combined matches of its qualifying passages."""
        if not self._items or not text:
            return
        matches_by_item = defaultdict(list)
        for passage, query in self._promising_passages(self._spell(text)):
            passage_ngrams = set(self._runs(passage))
            for item_idx, score in self._index.retrieve(query):
                word_ids = self._items[item_idx][2]
                ngram_hits = np.array(
                    [ngram in passage_ngrams for ngram in self._runs(word_ids)]
                )
                if self._matched(ngram_hits).sum() >= min(
                    self._criteria.least_words, len(word_ids)
                ):
                    matches_by_item[item_idx].append((score, ngram_hits))
        for item_idx, matches in matches_by_item.items():
            scores, ngram_hits = zip(*matches)
            if leak := self._verify(item_idx, np.logical_or.reduce(ngram_hits)):
                yield {"bm25": max(scores), **leak}

    def _spell(self, text: str) -> np.ndarray:
        """Encode text as word ids, using 0 for out-of-vocabulary words."""
        chunks = (words(match.group()) for match in _TEXT_CHUNK_PATTERN.finditer(text))
        return np.concatenate(
            [
                np.fromiter(map(self._numbers.get, chunk, repeat(0)), np.uint32)
                for chunk in chunks
            ]
        )

    def _promising_passages(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[int]]]:
        """Yield the word ids and indexed terms of each passage that passes a vectorised WAND upper-bound check."""
        stride = self._criteria.stride
        positions, terms = self._index.look_up(_terms(word_ids))
        stride_upper_bounds = np.bincount(
            positions // stride,
            self._index.ceilings[terms],
            len(word_ids) // stride + 2,
        )
        for start in (
            np.flatnonzero(
                stride_upper_bounds[:-1] + stride_upper_bounds[1:] >= MIN_SCORE_RATIO
            )
            * stride
        ):
            term_start, term_end = np.searchsorted(
                positions, (start, start + 2 * stride - _NGRAM_SIZE + 1)
            )
            yield word_ids[start : start + 2 * stride], terms[
                term_start:term_end
            ].tolist()

    def _runs(self, word_ids: np.ndarray) -> Iterator[tuple[int, ...]]:
        ids = word_ids.tolist()
        return zip(*(ids[offset:] for offset in range(self._criteria.run_words)))

    def _matched(self, ngram_hits: np.ndarray) -> np.ndarray:
        """Expand a mask of shared n-gram start positions into a mask of the item's matched words."""
        return np.convolve(ngram_hits, np.ones(self._criteria.run_words)) > 0

    def _verify(self, item_idx: int, ngram_hits: np.ndarray) -> dict | None:
        """Return the item's leak record, or None if the shared n-grams do not meet the leak criteria."""
        criteria, (item_id, question_length, _) = self._criteria, self._items[item_idx]
        matched = self._matched(ngram_hits)
        run_offsets = run_starts(ngram_hits)
        longest_run = (
            int(
                run_lengths(run_offsets, len(ngram_hits))[ngram_hits[run_offsets]].max()
            )
            + criteria.run_words
            - 1
        )
        parts = {
            "question": matched[:question_length],
            "answer": matched[question_length:],
        }
        overlaps = {
            name: float(part.mean()) for name, part in parts.items() if len(part)
        }
        leaked = [
            name for name, overlap in overlaps.items() if overlap >= criteria.overlap
        ]
        if (
            "question" not in leaked
            and matched.mean() < criteria.overlap
            and longest_run < criteria.excerpt_words
        ):
            return None
        metrics = {f"{name}_overlap": overlap for name, overlap in overlaps.items()}
        return {
            "item_id": item_id,
            "leaked": "_and_".join(leaked) or "excerpt",
            "longest_run": longest_run,
            **metrics,
        }


def _terms(word_ids: np.ndarray) -> np.ndarray:
    """Hash the word n-gram at each position. Collisions only add false positives, which verification removes."""
    hashes = np.zeros(max(len(word_ids) - _NGRAM_SIZE + 1, 0), np.uint64)
    for offset in range(_NGRAM_SIZE):
        hashes = hashes * _NGRAM_HASH_BASE + word_ids[offset : offset + len(hashes)]
    return hashes
