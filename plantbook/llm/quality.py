"""Compression-based text quality classifier.

A text is most similar to the class whose zstandard dictionary compresses it best. Its margin is its compressed size
with the low-quality dictionary minus its compressed size with the high-quality one, divided by its length in bytes.
Isotonic regression calibrates the margin into the probability that the text is high quality (the positive class).

The labelled sample is split into folds, and each fold is calibrated on a dictionary pair trained on the other folds.
Scoring uses the median margin over all pairs, which is robust to a dictionary that contains the text verbatim.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from plantbook.llm.arrays import lengths_to_offsets
from plantbook.llm.tasks import Result, map_batches, to_utf8_bytes, filter_by_text
from plantbook.operators.relational import summarize
from plantbook.sources.tables import create_small_table

QUALITY_THRESHOLD = 0.7

_FOLDS = 5
_COMPRESSION_LEVEL = 3

# High-quality text is identified by its vocabulary, low-quality text by a few patterns. A larger low-quality
# dictionary would also capture the ordinary words around those patterns.
_DICTIONARY_BYTES = {True: 32_768, False: 8_192}

# Compress texts in short chunks. On longer input the compressor relies on the text itself instead of the dictionary.
_TRAINING_CHUNK_BYTES = 256

# Margins of short texts are noisy, so smooth every margin with this many pseudo-bytes at the typical margin.
_SMOOTHING_BYTES = 32


@dataclass(frozen=True)
class CompressionClassifier:
    """A (negative, positive) dictionary pair per fold, plus the calibration curve. At most about 250 kB in total."""

    dictionaries: Sequence[tuple[bytes, bytes]]
    typical_margin: float
    curve: tuple[np.ndarray, np.ndarray]

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 for an empty text."""
        lengths = _text_lengths(texts)
        savings = np.median(_compression_savings(texts, self.dictionaries), axis=1)
        return np.where(
            lengths > 0,
            np.interp(
                _smoothed_margins(savings, lengths, self.typical_margin), *self.curve
            ),
            0.0,
        )


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6_000,
    sample_bytes: int = 24 << 20,
) -> CompressionClassifier:
    """Train a classifier on `documents` (doc_id, text) and `labels` (doc_id, label: 1 high quality, 0 low quality).

    Samples by text hash, taking at most `sample_rows` distinct texts and `sample_bytes` in total. Texts larger than
    an eighth of `sample_bytes`, empty texts and any other labels, including null, are ignored.
    If the sample has only one class, all texts get the same score. If the sample is empty, every non-empty text
    scores 1.
    """
    texts, is_positive = _sample_labelled_texts(
        documents, labels, sample_rows, sample_bytes
    )
    if not texts:
        return CompressionClassifier([(b"", b"")], 0.0, (np.zeros(1), np.ones(1)))

    fold_ids = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)) % _FOLDS
    )
    cleaned_texts = _without_common_lines(texts, is_positive)

    def train_fold_dictionary(label: bool, holdout_fold: int) -> bytes:
        train_mask = (is_positive == label) & (fold_ids != holdout_fold)
        return _train_dictionary(
            list(compress(cleaned_texts, train_mask)), _DICTIONARY_BYTES[label]
        )

    pairs = [
        (train_fold_dictionary(False, fold), train_fold_dictionary(True, fold))
        for fold in range(_FOLDS)
    ]
    savings = np.zeros(len(texts))
    lengths = _text_lengths(texts)
    for fold, pair in enumerate(pairs):
        savings[fold_ids == fold] = _compression_savings(
            list(compress(texts, fold_ids == fold)), [pair]
        ).ravel()
    typical_margin = float(np.median(savings / lengths))
    return CompressionClassifier(
        pairs,
        typical_margin,
        fit_isotonic_curve(
            _smoothed_margins(savings, lengths, typical_margin), is_positive
        ),
    )


def score_quality(
    documents: DataFrame,
    classifier: CompressionClassifier,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return each row's doc_id, the `score` of its full text, and `predicted` (1 if score >= `threshold`, else 0).

    The score depends only on the text, so identical texts score the same. Null or empty text scores 0. No shuffle.
    """

    def score_batch(batch: pa.RecordBatch) -> Result:
        return {
            "doc_id": batch["doc_id"],
            "score": classifier.scores(batch["text"].to_pylist()),
        }

    scored = map_batches(
        documents.select("doc_id", to_utf8_bytes("text")),
        score_batch,
        "doc_id bigint, score double",
        "text",
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame,
    classifier: CompressionClassifier,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows of `documents` that `score_quality` predicts to be high quality, preserving all columns."""
    return filter_by_text(
        documents,
        to_utf8_bytes("text"),
        lambda texts: classifier.scores(texts) >= threshold,
    )


def fit_isotonic_curve(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an increasing step function to the positive rate (pool adjacent violators) and return its breakpoints."""
    margin_ranks = np.unique(margins, return_inverse=True)[1]
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [
            np.bincount(margin_ranks),
            np.bincount(margin_ranks[is_positive], minlength=margin_ranks.max() + 1),
        ]
    ):
        while pools and pools[-1][1] / pools[-1][0] >= pool[1] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, positive_counts = np.transpose(pools)
    bounds = lengths_to_offsets(counts)
    # Clip away from 0 and 1, since a finite sample cannot justify either probability.
    epsilon = 0.5 / (len(margins) + 1)
    probabilities = np.clip(positive_counts / counts, epsilon, 1 - epsilon)
    return np.sort(margins)[
        np.column_stack([bounds[:-1], bounds[1:] - 1]).ravel()
    ], np.repeat(probabilities, 2)


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[bytes], np.ndarray]:
    """Return sampled texts and their boolean labels. The sample is selected on hashes to avoid shuffling the text."""
    texts = documents.select("doc_id", to_utf8_bytes("text")).withColumn(
        "draw", xxhash64("text")
    )
    candidates = texts.selectExpr("doc_id", "draw", "length(text) AS size").filter(
        f"size BETWEEN 1 AND {max_bytes // 8}"
    )
    labelled = candidates.join(
        labels.selectExpr("doc_id", "int(label) AS label").filter("label IN (0, 1)"),
        "doc_id",
    )
    sample = summarize(
        labelled,
        ["draw"],
        doc_id="min(doc_id)",
        size="max(size)",
        good="avg(label) >= 0.5",
    )
    sample = sample.orderBy("draw").take(max_rows)
    sample = [
        row
        for row, cumulative_bytes in zip(sample, accumulate(row.size for row in sample))
        if cumulative_bytes <= max_bytes
    ]

    sample_keys = create_small_table(
        documents.sparkSession,
        [row.asDict() for row in sample],
        "doc_id bigint, draw bigint",
    )
    sampled_texts = (
        texts.join(broadcast(sample_keys), ["doc_id", "draw"], "left_semi")
        .select("draw", "text")
        .distinct()
    )
    text_by_hash = dict(sampled_texts.collect())
    return [bytes(text_by_hash[row.draw]) for row in sample], np.array(
        [row.good for row in sample], bool
    )


def _without_common_lines(
    texts: Sequence[bytes], is_positive: np.ndarray
) -> list[bytes]:
    """Remove lines that occur in both classes, so that boilerplate is not learned as a feature of either."""
    lines_per_text = [text.split(b"\n") for text in texts]
    common_lines = set().union(*compress(lines_per_text, is_positive)) & set().union(
        *compress(lines_per_text, ~is_positive)
    )
    return [
        b"\n".join(line for line in lines if line not in common_lines)
        for lines in lines_per_text
    ]


def _pieces(text: bytes) -> list[bytes]:
    return [
        text[start : start + _TRAINING_CHUNK_BYTES]
        for start in range(0, len(text), _TRAINING_CHUNK_BYTES)
    ]


def _text_lengths(texts: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _pieces(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=64, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few chunks, so fall back to using them as a raw content dictionary.
        return b"".join(chunks)[-size:]


def _compression_savings(
    texts: Sequence[bytes], pairs: Sequence[tuple[bytes, bytes]]
) -> np.ndarray:
    """Return the bytes saved by the positive dictionary over the negative one, per text and dictionary pair."""
    chunks_per_text = [_pieces(text) for text in texts]

    def compressed_sizes(dictionary: bytes) -> np.ndarray:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress_chunk = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False, write_content_size=False
        ).compress
        return np.array(
            [sum(map(len, map(compress_chunk, chunks))) for chunks in chunks_per_text],
            float,
        )

    return np.column_stack(
        [
            compressed_sizes(negative) - compressed_sizes(positive)
            for negative, positive in pairs
        ]
    )


def _smoothed_margins(
    savings: np.ndarray, lengths: np.ndarray, typical_margin: float
) -> np.ndarray:
    return (savings + typical_margin * _SMOOTHING_BYTES) / (lengths + _SMOOTHING_BYTES)
