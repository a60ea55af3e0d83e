"""Byte-level BPE tokenization with vectorised merge rounds.

The distinct words of a batch are stored in one flat symbol array. Each round looks up the rank of every new adjacent
pair by binary search over the sorted pair keys, merges the lowest-ranked pairs in each word, and removes words with no
remaining merges from the working set. The vocabulary is broadcast, and no step requires a shuffle.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from plantbook.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_binary,
    run_lengths,
    run_starts,
)
from plantbook.llm.tasks import Result, map_batches, sanitise_text
from plantbook.llm.word_splitting import split_words

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_NO_MERGE = np.iinfo(np.int32).max

# Maximum tokenizer file size, which bounds the size of the broadcast.
_MAX_FILE_BYTES = 64 << 20

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 and up, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_DECODE_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Token and merge lookup tables for a BPE tokenizer."""

    token_bytes: np.ndarray
    token_bounds: np.ndarray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special: dict[bytes, int]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, text_offsets = split_words(texts, list(self.special))
        dict_encoded = pc.dictionary_encode(words)
        data, offsets = flatten_binary(dict_encoded.dictionary)
        symbols = self.byte_ids[data]
        word_ids = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )

        keep_mask = np.ones(len(symbols), bool)
        special_indices = pc.index_in(
            pa.array(self.special.keys(), words.type), dict_encoded.dictionary
        ).to_pylist()
        for idx, token_id in zip(special_indices, self.special.values()):
            if idx is not None:
                (
                    symbols[offsets[idx]],
                    keep_mask[offsets[idx] + 1 : offsets[idx + 1]],
                ) = (token_id, False)

        symbols, word_ids = self._merge(symbols[keep_mask], word_ids[keep_mask])
        word_tokens = to_list_array(
            symbols, lengths_to_offsets(np.bincount(word_ids))
        ).take(dict_encoded.indices)
        return to_list_array(
            word_tokens.flatten(), word_tokens.offsets.to_numpy()[text_offsets]
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        vocab_size = len(self.token_bounds) - 1
        tokens = to_binary_array(
            self.token_bytes, np.append(self.token_bounds, self.token_bounds[-1])
        )
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        data, offsets = flatten_binary(
            tokens.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, vocab_size
                )
            )
        )
        texts = to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all BPE merges to `symbols`. `word_ids` maps each symbol to its word."""
        max_token_length = int(np.diff(self.token_bounds).max())
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            merge_positions = _select_next_merges(ranks, word_ids, max_token_length)
            has_merge = np.zeros(word_ids[-1] + 1, bool)
            has_merge[word_ids[merge_positions]] = True
            is_active = has_merge[word_ids]
            finished.append((symbols[~is_active], word_ids[~is_active]))

            symbols[merge_positions], is_active[merge_positions + 1] = (
                self.merged_ids[ranks[merge_positions]],
                False,
            )
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks(symbols, word_ids, stale_positions)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position in `left`. Pairs never span words."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = _pair_keys(symbols[left], symbols[right])
        key_indices = np.searchsorted(self.pair_keys, keys)
        can_merge = (
            (self.pair_keys[key_indices] == keys)
            & (word_ids[left] == word_ids[right])
            & (left < right)
        )
        return np.where(can_merge, self.pair_ranks[key_indices], _NO_MERGE)


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE tokenizer from a `tokenizers` JSON file. Other tokenizer types raise ValueError."""
    if Path(path).stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    vocab = config["model"]["vocab"]
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    left, right, merged = (
        np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32)
        .reshape(-1, 3)
        .T
    )
    ranks = np.arange(len(pairs), dtype=np.int32)
    rank_by_token = np.full(max(vocab.values()) + 1, -1)
    rank_by_token[merged] = ranks
    if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
        raise ValueError(
            f"{path} has a merge that ranks before one that makes its parts"
        )

    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE]
    byte_to_char = {byte: chr(byte) for byte in _PRINTABLE} | {
        byte: chr(256 + i) for i, byte in enumerate(unprintable)
    }
    char_to_byte = {char: byte for byte, char in byte_to_char.items()}
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    tokens = {token_id: text for text, token_id in special_tokens.items()}
    tokens |= {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab.items()
        if token_id not in tokens
    }

    keys = _pair_keys(left, right)
    order = np.argsort(keys)
    return Vocabulary(
        *flatten_binary(
            pa.array([tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)])
        ),
        byte_ids=np.array([vocab[byte_to_char[byte]] for byte in range(256)], np.int32),
        # Append a sentinel key so that binary search always returns an in-bounds index.
        pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
        pair_ranks=np.append(ranks[order], np.int32(_NO_MERGE)),
        merged_ids=merged,
        special=special_tokens,
    )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning doc_id and token `ids` without truncation, padding or added tokens.

    Null or empty text yields an empty list. Special token strings in the text are encoded as those tokens.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> Result:
        return {
            "doc_id": batch["doc_id"],
            "ids": broadcast_vocab.value.encode(batch["text"]),
        }

    return map_batches(
        documents.select("doc_id", sanitise_text("text")),
        encode_batch,
        _ENCODED_SCHEMA,
        "text",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids`, including special tokens, into a `text` column, replacing any existing column of that name.

    A null list yields an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    input_df = encoded_df.drop("text")

    def decode_batch(batch: pa.RecordBatch) -> Result:
        return dict(
            zip(batch.schema.names, batch.columns),
            text=broadcast_vocab.value.decode(batch["ids"]),
        )

    schema = input_df.withColumn("text", lit(None).cast("string")).schema
    return map_batches(input_df, decode_batch, schema, "ids", _DECODE_BATCH_TOKENS)


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run the equivalent of `encode` followed by `decode`, using one Python worker per task instead of two."""
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batch(batch: pa.RecordBatch) -> Result:
        ids = broadcast_vocab.value.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "text": broadcast_vocab.value.decode(ids),
        }

    return map_batches(
        documents.select("doc_id", sanitise_text("text")),
        round_trip_batch,
        f"{_ENCODED_SCHEMA}, text string",
        "text",
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _select_next_merges(
    ranks: np.ndarray, word_ids: np.ndarray, max_token_length: int
) -> np.ndarray:
    """Return the positions to merge this round: the lowest-ranked pairs in each word, or window of a long word.

    A lower-ranked pair more than `max_token_length` away cannot consume a pair's symbols first. A word of a million
    characters therefore needs a few hundred rounds rather than one for every merge in the vocabulary.
    """
    tile_starts = np.union1d(
        run_starts(word_ids), np.arange(0, len(word_ids), max_token_length)
    )
    tile_min = np.minimum.reduceat(ranks, tile_starts)
    same_word = np.diff(word_ids[tile_starts]) == 0
    window_min = tile_min.copy()
    window_min[1:] = np.minimum(
        window_min[1:], np.where(same_word, tile_min[:-1], _NO_MERGE)
    )
    window_min[:-1] = np.minimum(
        window_min[:-1], np.where(same_word, tile_min[1:], _NO_MERGE)
    )
    is_lowest = (
        ranks == np.repeat(window_min, run_lengths(tile_starts, len(ranks)))
    ) & (ranks != _NO_MERGE)

    # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
    candidates = np.flatnonzero(is_lowest)
    run_offsets = run_starts(ranks)
    run_start = run_offsets[np.searchsorted(run_offsets, candidates, "right") - 1]
    return candidates[is_lowest[run_start] & ((candidates - run_start) % 2 == 0)]
