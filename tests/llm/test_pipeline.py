"""Test each pipeline stage on a synthetic corpus with known duplicates and edge cases."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, replace_random_words, generate_text, token_ids
from tests.support import assert_rows
from tillhouse.sources.scratch import materialize

LETTERLESS = {200, 201, 202}
EXACT_COPIES = {1, 211}
NEAR_COPIES = {220, 221}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    languages = enumerate(rng.choices(["aa", "bb", "cc"], k=150))
    sources = ["src0", "src0", "src12", "src17", None]
    clean = [
        (n, generate_text(rng, rng.randint(150, 400), lang), lang, rng.choice(sources))
        for n, lang in languages
    ]
    return [
        *clean,
        *[(200, None), (201, ""), (202, "1 2 3", "aa", "src0")],
        *[
            (210, clean[1][1] + "\n\n"),
            (211, *clean[2][1:]),
            clean[3],
            (None, generate_text(rng, 50), "aa"),
        ],
        *[
            (220, replace_random_words(rng, clean[4][1], 2)),
            (221, replace_random_words(rng, clean[4][1], 1)),
        ],
        (230, generate_text(rng, 20_000), "aa", "src0"),
    ]


def test_each_stage_removes_only_expected_documents(spark, rows, tmp_path):
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    results = []
    for _, step in corpus_pipeline.STAGES:
        results.append(
            materialize(step(spark, results[-1] if results else docs, str(tmp_path)))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    identified, exact_deduped, near_deduped, mixed, packed = (
        result.collect() for result in results
    )

    def get_ids(records):
        return sorted((row[0] for row in records), key=repr)

    assert get_ids(identified) == [
        doc_id for doc_id in get_ids(rows) if doc_id not in LETTERLESS
    ]
    assert get_ids(exact_deduped) == sorted(
        set(get_ids(identified)) - EXACT_COPIES - {None}, key=repr
    )
    assert get_ids(near_deduped) == [
        doc_id for doc_id in get_ids(exact_deduped) if doc_id not in NEAR_COPIES
    ]
    assert all(row.lang is not None and row.kept == "mine" for row in mixed)

    token_counts = {
        row.doc_id: len(token_ids("byte_bpe_50k.json", row.text))
        for row in near_deduped
    }
    selected_tokens = sum(token_counts[row.doc_id] for row in mixed)
    assert (
        0.8 * sum(token_counts.values()) - 20
        <= selected_tokens
        < sum(token_counts.values())
    )
    assert (
        set(get_ids(packed)) == set(get_ids(mixed))
        and sum(chunk.length for chunk in packed) == selected_tokens
    )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), packed)


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, step):
    edge_case_rows = [
        (None, None),
        (None, "kalo"),
        (1, None),
        (2, ""),
        (3, "kalo mi"),
        (3, "kalo mi"),
    ]
    expected = {
        "language_id": [None, 3, 3],
        "exact_dedup": [1, 3],
        "minhash_near_dedup": [1, 2, 3],
        "best_fit_packing": [None, None, 1, 2, 3, 3],
    }
    result_df = step(spark, documents(spark, edge_case_rows), "").select("doc_id")
    if name in expected:
        assert_rows(result_df, zip(expected[name]))
    else:
        assert_rows(
            result_df.where("NOT doc_id <=> 1 AND NOT doc_id <=> 2"), [(3,), (3,)]
        )
    assert step(spark, documents(spark, []), "").isEmpty()
