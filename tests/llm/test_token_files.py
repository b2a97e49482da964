"""Test per-word encoding against the underlying tokenizer, and round trips through token files."""

from __future__ import annotations

import json
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_random_ids,
    generate_text,
    token_ids,
    tokenizer,
)
from tillhouse.llm import token_files, tokens
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, WordEncoder

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

FRAGMENTS = (
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\0",
    ),
    *(
        "a",
        "It",
        "'s",
        "'",
        "ll",
        "7",
        "_",
        ",",
        "...",
        "<",
        "é",
        "\u0301",
        "\u0338",
        "Σ",
        "İ",
        "中",
        "😀",
        "—",
    ),
    *("<|endoftext|>", "<|startoftext|>"),
)
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    min_size=1,
    max_size=8,
)


@cache
def encoder(file):
    return WordEncoder(tokenizer(file))


def encode_texts(word_encoder, texts):
    return [
        ids.tolist() for ids in word_encoder.encode(Ragged.from_binary(pa.array(texts)))
    ]


@pytest.mark.parametrize("file", [WORDS, BYTES])
@settings(deadline=None, database=None, max_examples=600)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(file, texts):
    assert encoder(file).by_word
    assert encode_texts(encoder(file), texts) == [
        token_ids(file, text)[:-1] for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_WORDS", 30)
    monkeypatch.setattr(tokens, "MAX_LOOKUPS", 150)
    rng = random.Random(1)
    small_cache_encoder = WordEncoder(tokenizer(BYTES))
    for text in (generate_text(rng, 100) for _ in range(5)):
        assert encode_texts(small_cache_encoder, [text]) == [
            token_ids(BYTES, text)[:-1]
        ]


def test_incompatible_tokenizer_falls_back_to_full_text_encoding():
    prefix_tokenizer = Tokenizer.from_str(tokenizer(BYTES).to_str())
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = ["one,two\nthree", "", "four"]
    assert encode_texts(WordEncoder(prefix_tokenizer), texts) == [
        prefix_tokenizer.encode(text).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_integer_encoding_round_trips(numbers):
    controls, data = token_files.encode_numbers(np.array(numbers, TOKEN_ID_DTYPE))
    assert (
        token_files.decode_numbers(controls, data)[: len(numbers)].tolist() == numbers
    )


def test_lengths_are_stored_separately_from_data_bytes():
    controls, data = token_files.encode_numbers(
        np.array([1, 0x0302, 0x060504, 0x0A090807])
    )
    assert (controls.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


def test_token_files_contain_all_documents_in_order(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        *(generate_text(rng, rng.randint(1, 300), "cc") for _ in range(80)),
        generate_text(rng, 70_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*assign_random_ids(rng, texts), (5000, "b"), (5000, "a"), (5000, "a")]
    folder = tmp_path / "tokens"
    docs = documents(spark, [*rows, (None, "nameless")])
    token_files.write_tokens(
        docs, Vocabulary(spark, WORDS, 2), str(folder), file_ids=3000
    )

    doc_tokens = [(doc_id, token_ids(WORDS, text)) for doc_id, text in sorted(rows)]
    offsets = accumulate((len(ids) for _, ids in doc_tokens), initial=0)
    expected = [
        (doc_id, offset, np.array(ids, TOKEN_ID_DTYPE).tobytes())
        for (doc_id, ids), offset in zip(doc_tokens, offsets)
    ]
    assert (
        sorted(map(tuple, token_files.read_tokens(spark, str(folder)).collect()))
        == expected
    )

    ranked_ids = json.loads((folder / token_files.RANKS_FILE).read_text())
    token_counts = Counter(token for _, ids in doc_tokens for token in ids)
    assert ranked_ids == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )

    files = [np.fromfile(path, np.uint8) for path in sorted(folder.glob("*/part-*"))]
    frames = [
        frame
        for content in files
        for frame in token_files.read_frames(
            content, np.array(ranked_ids, TOKEN_ID_DTYPE)
        )
    ]
    assert [
        tuple(row.values()) for frame in frames for row in frame.to_pylist()
    ] == expected
    assert len(files) > 5 and sum(map(len, files)) < 1.5 * token_counts.total()
    with pytest.raises(ValueError, match="cut short"):
        list(
            token_files.read_frames(files[0][:-1], np.array(ranked_ids, TOKEN_ID_DTYPE))
        )


def test_empty_input_writes_no_frames_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    folder = str(tmp_path / "tokens")
    vocabulary = Vocabulary(spark, WORDS, 2)
    token_files.write_tokens(documents(spark, []), vocabulary, folder)
    with pytest.raises(AnalysisException):
        token_files.write_tokens(documents(spark, [(1, "text")]), vocabulary, folder)
    assert token_files.read_tokens(spark, folder).isEmpty()
