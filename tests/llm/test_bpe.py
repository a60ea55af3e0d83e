"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plantbook.llm import queries
from plantbook.llm.bpe import decode, encode, load_vocabulary
from tests.llm.support import documents, table
from tests.support import values

TEXT_FRAGMENTS = [
    *"aast'' \t\n\r19.=é中😀\xa0\x85\x1c ́²\0",
    "'re",
    "'ll",
    "'S",
    " the",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def encode_with_reference(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
        | st.text(max_size=20),
        min_size=1,
    )
)
def test_batch_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == encode_with_reference(library, texts)
    assert vocabulary.decode(encoded) == texts


def test_character_classes_match_reference(vocabulary, library):
    code_points = [
        code_point for code_point in range(0x33500) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[start::50])
        for start in range(50)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


@pytest.mark.parametrize(
    "pieces",
    ["abcdefghijklmnopqrstuvwxyz", "a", "0123456789", ["=" * 301, "-" * 77, ".", "-"]],
)
def test_long_word_merges_match_reference(vocabulary, library, pieces):
    word = "".join(random.Random(1).choices(pieces, k=100_001))[:100_001]
    assert vocabulary.encode(pa.array([word])).to_pylist() == encode_with_reference(
        library, [word]
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decoding_arbitrary_ids_matches_reference(vocabulary, library, ids):
    assert vocabulary.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        library.decode(ids, skip_special_tokens=False)
    ]


def test_sample_document_digests_match_reference(spark, sample_folder, library):
    folder = sample_folder("sf0.01")
    doc_ids, texts = zip(
        *values(queries.read_table(spark, folder, "documents"), "doc_id", "text")
    )

    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = zip(doc_ids, texts, encode_with_reference(library, texts))
    expected = [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for doc_id, text, ids in rows
    ]
    assert values(queries.token_digests(spark, folder)) == expected


def test_handles_null_empty_duplicate_and_invalid_input(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, "Hi<|endoftext|>"),
        (3, "Hi<|endoftext|>"),
        (None, "Hi"),
    ]
    duplicate_row = (3, [17250, 50256], "Hi<|endoftext|>")
    expected = [
        (1, [], ""),
        (2, [], ""),
        duplicate_row,
        duplicate_row,
        (None, [17250], "Hi"),
    ]
    assert (
        values(decode(encode(documents(spark, rows), vocabulary), vocabulary))
        == expected
    )
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).count() == 0

    invalid_ids_df = table(
        spark,
        "text string, ids array<int>",
        [("old", None), ("old", [None, -1, 17250, 99_999])],
    )
    assert values(decode(invalid_ids_df, vocabulary), "text", "score") == [
        ("", "extra"),
        ("Hi", "extra"),
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
