"""Tests for source mixing against hand-computed quotas and a sequential, epoch-by-epoch reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import documents
from tests.support import assert_rows
from tillhouse.llm.mixing import Mixture, build_token_counts, mix, compute_quotas

DOMAINS = {"blog": "web", "forum": "web", "novel": "books"}
AVAILABLE_TOKENS = {
    ("en", "blog"): 1000,
    ("en", "forum"): 50,
    ("de", "blog"): 400,
    ("en", "novel"): 2000,
}
WEIGHTS = {("web",): 3, ("books",): 1, ("web", "en"): 2}


@pytest.mark.parametrize(
    "changes, expected",
    [
        pytest.param({"tokens": 120}, [30, 30, 30, 30], id="by weight"),
        pytest.param(
            {"tokens": 1200},
            [550, 50, 300, 300],
            id="the sibling source makes up a shortage",
        ),
        pytest.param(
            {"tokens": 1800}, [900, 50, 400, 450], id="then the sibling language"
        ),
        pytest.param(
            {"tokens": 2400}, [1000, 50, 400, 950], id="then the other domain"
        ),
        pytest.param(
            {"tokens": 2400, "max_epochs": 2},
            [1100, 100, 600, 600],
            id="epochs raise the supply",
        ),
        pytest.param({"share": 3}, [1000, 50, 400, 2000], id="more than there is"),
        pytest.param(
            {"tokens": 600, "weights": {("web", "en"): 0}},
            [0, 0, 300, 300],
            id="a node left out",
        ),
    ],
)
def test_quotas(spark, changes, expected):
    mixture = replace(Mixture(DOMAINS, WEIGHTS), **changes)
    docs = documents(
        spark, [(1, "x" * size, *leaf) for leaf, size in AVAILABLE_TOKENS.items()]
    )
    quota_rows = compute_quotas(
        build_token_counts(docs, mixture, length("text")), mixture
    ).collect()
    quotas = {(row.lang, row.source): row.quota for row in quota_rows}
    assert [quotas.get(leaf, 0) for leaf in AVAILABLE_TOKENS] == expected


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["blog"] * 12 + ["forum", "novel", "unlisted", None]
    rows = [
        (
            n,
            "x" * rng.randint(1, 60),
            rng.choice(["en", "de", None]),
            rng.choice(sources),
        )
        for n in range(900)
    ]
    edge_cases = [
        (None, "nameless", "en", "novel"),
        (1000, None),
        (1001, ""),
        (1002, "x" * 20_000, "en", "blog"),
        rows[0],
    ]
    return documents(spark, [*rows, *edge_cases])


def test_each_leaf_is_sampled_in_epoch_order_until_quota_is_met(docs):
    mixture = Mixture(DOMAINS, WEIGHTS, share=0.6, max_epochs=3, seed=5)
    token_count = length("text")
    quotas = {
        row[:3]: row.quota
        for row in compute_quotas(
            build_token_counts(docs, mixture, token_count), mixture
        ).collect()
    }
    all_rows = mix(docs, replace(mixture, share=3), token_count).collect()
    assert len(all_rows) == 3 * 903

    expected, sampled_tokens = [], Counter()
    for row in sorted(all_rows, key=lambda row: (row.epoch, row.lot)):
        if sampled_tokens[row[1:4]] < quotas[row[1:4]]:
            sampled_tokens[row[1:4]] += row.n_tokens
            expected.append(row)
    assert {row.epoch for row in expected} == {0, 1, 2}
    assert sum(quotas.values()) == pytest.approx(
        0.2 * sum(row.n_tokens for row in all_rows), abs=len(quotas)
    )
    assert_rows(mix(docs.repartition(5, "doc_id"), mixture, token_count), expected)

    order_by_epoch = defaultdict(list)
    for row in sorted(all_rows, key=lambda row: row.lot):
        order_by_epoch[row.epoch].append(row.doc_id)
    assert order_by_epoch[0] != order_by_epoch[1]


def test_different_seeds_sample_different_documents(docs):
    first, second = (
        mix(docs, Mixture(share=0.2, seed=seed), length("text")).select("doc_id")
        for seed in (1, 2)
    )
    assert set(first.collect()) != set(second.collect())


def test_empty_input_or_zero_budget_returns_no_rows(spark, docs):
    assert mix(documents(spark, []), Mixture(), length("text")).isEmpty()
    assert mix(docs, Mixture(tokens=0), length("text")).isEmpty()


@pytest.mark.parametrize(
    "settings",
    [{"weights": {("web",): -1}}, {"weights": {"web": 1}}, {"max_epochs": 0}],
)
def test_rejects_invalid_mixture_settings(settings):
    with pytest.raises(ValueError):
        Mixture(**settings)
