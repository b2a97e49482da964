"""Test suffix-array and substring deduplication against a brute-force set lookup of every window."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_random_ids,
    generate_text,
)
from tests.support import executed_plan, create_session_with_settings
from tillhouse.llm import blocks
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.substring_dedup import (
    PERFECT_PERIODS,
    difference_cover,
    remove_repeated_words,
)
from tillhouse.llm.suffix_array import SuffixArray, find_repeated_windows
from tillhouse.llm.suffix_dedup import remove_repeated_bytes

PIECES = st.lists(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=3, max_size=24).map(bytes),
    min_size=1,
)


def assert_same_rows(df, expected):
    actual = [
        (doc_id, size, list(map(tuple, spans)), deduped)
        for doc_id, size, spans, deduped in df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def rows():
    """Build a corpus with duplicates, self-overlapping repeats, a long text and edge cases.

    A third of the texts share one passage, which appears at every alignment.
    """
    rng = random.Random(1)
    passage = generate_text(rng, 40, "dd")
    original = generate_text(rng, 300)
    long = generate_text(rng, 30_000, "cc")
    texts = [
        *(
            f"{generate_text(rng, prefix_length)}\n{passage}\t {generate_text(rng, 5)}"
            for prefix_length in range(30)
        ),
        *(generate_text(rng, rng.randint(1, 120), "bb") for _ in range(30)),
        *(
            original,
            original,
            original.upper(),
            original.replace(" ", "\n "),
            replace_random_words(rng, original, 4),
        ),
        *(
            "ab " * 35,
            "cd " * 36,
            "e f g " * 50,
            "z" * 100,
            "y" * 101,
            long + " " + long[5000:5400],
        ),
        *EDGE_CASE_TEXTS,
    ]
    duplicate = (7000, generate_text(rng, 80))
    return [
        *assign_random_ids(rng, texts),
        duplicate,
        duplicate,
        (7000, passage),
        (None, original[:700]),
        (None, None),
    ]


@settings(deadline=None, database=None)
@given(PIECES)
def test_two_stage_sorting_orders_all_suffixes(chunks):
    index = SuffixArray(Ragged.from_binary(pa.array(chunks)))
    suffixes = [
        chunks[pos // index.stride][pos % index.stride :].ljust(24, b"\0")
        for pos in index.order
    ]
    assert suffixes == sorted(
        chunk[start:].ljust(24, b"\0")
        for chunk in chunks
        for start in range(len(chunk))
    )
    assert len(set(index.order)) == len(index.order)

    expected = [
        next(n for n in (3, 2, 1, 0) if a[:n] == b[:n])
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert index.common_prefixes(index.order, 3).tolist() == [0, *expected]


@settings(deadline=None, database=None)
@given(PIECES, st.integers(1, 3))
def test_flags_duplicate_windows_except_first_occurrence(chunks, width):
    windows = [
        chunk[start : start + width]
        for chunk in chunks
        for start in range(len(chunk) - width + 1)
    ]
    repeated = find_repeated_windows(Ragged.from_binary(pa.array(chunks)), width)
    assert repeated.values.tolist() == [
        window in windows[:i] for i, window in enumerate(windows)
    ]


@pytest.mark.parametrize(
    "width, crowd, block_bytes",
    [(100, 1024, 1 << 21), (100, 3, 20_000), (13, 2, 50_000)],
)
def test_removes_repeated_bytes_regardless_of_partitioning(
    spark, rows, width, crowd, block_bytes
):
    result_df = remove_repeated_bytes(documents(spark, rows), width, crowd, block_bytes)
    assert_same_rows(result_df, brute_force.without_repeated_bytes(rows, width))


def test_shard_can_span_multiple_suffix_arrays(spark, rows):
    small_batch_session = create_session_with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    )
    result_df = remove_repeated_bytes(
        documents(small_batch_session, rows[:30]), crowd=12
    )
    assert_same_rows(result_df, brute_force.without_repeated_bytes(rows[:30], 100))


def test_match_requires_full_window_within_one_document(spark):
    text = generate_text(random.Random(2), 60)[:100]
    rows = [
        (1, text[:50]),
        (2, text[50:]),
        (3, text),
        (4, text[:99] + "!"),
        (5, f"<{text}>"),
    ]
    result_df = remove_repeated_bytes(documents(spark, rows)).where("size(removed) > 0")
    assert_same_rows(result_df, [(5, 102, [(1, 101)], b"<>")])


@pytest.mark.parametrize("period", PERFECT_PERIODS)
def test_difference_cover_has_common_shift_for_any_two_positions(period):
    cover = difference_cover(period)
    offsets = range(period)
    assert len(cover) * (len(cover) - 1) + 1 == period
    for i, j in product(offsets, repeat=2):
        assert any(
            {(i + shift) % period, (j + shift) % period} <= set(cover)
            for shift in offsets
        )


@pytest.mark.parametrize(
    "window, block_bytes", [(35, 1 << 21), (35, 10_000), (4, 50_000), (1, 50_000)]
)
def test_removes_repeated_words_regardless_of_partitioning(
    spark, rows, window, block_bytes
):
    result_df = remove_repeated_words(documents(spark, rows), window, block_bytes)
    assert_same_rows(result_df, brute_force.without_repeated_words(rows, window))


def test_counting_by_block_group_gives_same_totals(spark, rows, monkeypatch):
    monkeypatch.setattr(blocks, "TEAM_BLOCKS", 4)
    result_df = remove_repeated_words(documents(spark, rows), block_bytes=10_000)
    assert_same_rows(result_df, brute_force.without_repeated_words(rows, 35))


def test_detects_single_window_match_at_every_alignment_pair(spark):
    texts = []
    for first_offset in range(21):
        for second_offset in range(21):
            for length in (34, 35):
                shared = [
                    f"{first_offset}.{second_offset}.{length}.{i}"
                    for i in range(length)
                ]
                texts += [
                    " ".join(["<"] * first_offset + shared),
                    " ".join([">"] * second_offset + shared),
                ]
    actual = remove_repeated_words(documents(spark, enumerate(texts))).collect()
    assert all(
        sum(end - start for start, end in row.removed) == 35 * (row.doc_id % 4 // 2)
        for row in actual
    )


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_texts_are_scanned_and_shuffled_once_for_all_passes(spark, data_root, operator):
    plan = executed_plan(
        operator(spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")))
    )
    assert plan.split("== Initial Plan ==")[0].count("FileScan") == 1


@pytest.mark.parametrize(
    "operator, nothing", [(remove_repeated_bytes, b""), (remove_repeated_words, "")]
)
def test_handles_empty_input_and_null_text(spark, operator, nothing):
    assert_same_rows(operator(documents(spark, [])), [])
    assert_same_rows(operator(documents(spark, [(1, None)])), [(1, 0, [], nothing)])
