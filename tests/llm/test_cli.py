"""End-to-end tests for the corpus CLI commands. All texts and ratings are synthetic."""

from __future__ import annotations

import json
import random
from itertools import count

import numpy as np
import pytest

from tests.llm.corpus import documents, replace_random_words, generate_text, token_ids
from tests.support import assert_rows
from tillhouse.llm import cli
from tillhouse.llm.language import LanguageModel
from tillhouse.llm.models import load_model, save_model
from tillhouse.llm.quality import QualityModel
from tillhouse.llm.token_files import read_tokens
from tillhouse.session import create_local_dataframe

TOKENIZER = "byte_bpe_50k.json"
VOCABULARY_ARGS = ("--tokenizer", TOKENIZER, "--end-id", 2)


@pytest.fixture
def new_path(tmp_path):
    counter = count()
    return lambda: str(tmp_path / str(next(counter)))


@pytest.fixture
def store(new_path):
    def write_parquet(df):
        df.write.parquet(path := new_path())
        return path

    return write_parquet


@pytest.fixture
def run(spark, new_path):
    def run_command(name, input_path, *options):
        cli.main(
            [
                name,
                "--input",
                input_path,
                "--output",
                output_path := new_path(),
                *map(str, options),
            ]
        )
        return output_path

    return run_command


def test_saved_language_model_labels_batch_without_lang_column(spark, store, run):
    rng = random.Random(1)
    labelled = [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 20)
    ]
    model_path = run("fit-language", store(documents(spark, labelled)))
    batch = documents(
        spark,
        [
            (1, generate_text(rng, 40, "bb")),
            (2, generate_text(rng, 40, "aa")),
            (3, "123"),
            (4, None),
        ],
    )
    filtered = spark.read.parquet(
        run("filter-language", store(batch.drop("lang")), "--model", model_path)
    )
    assert_rows(filtered.select("doc_id", "lang"), [(1, "bb"), (2, "aa")])
    with pytest.raises(ValueError, match="holds no QualityModel"):
        load_model(spark, QualityModel, model_path)


def test_saved_quality_model_filters_new_batch(spark, store, run):
    rng = random.Random(2)

    def generate_batch():
        texts = [generate_text(rng, 60) for _ in range(80)]
        return [
            (doc_id, text if doc_id % 2 else text.replace(" ", " | "))
            for doc_id, text in enumerate(texts)
        ]

    ratings_path = store(spark.range(80).selectExpr("id AS doc_id", "id % 2 AS grade"))
    model_path = run(
        "fit-quality",
        store(documents(spark, generate_batch())),
        "--ratings",
        ratings_path,
    )
    new_batch = documents(
        spark,
        [*generate_batch(), (None, generate_text(rng, 60)), (90, None), (91, " ")],
    )
    filtered = spark.read.parquet(
        run("filter-quality", store(new_batch), "--model", model_path, "--min-grade", 1)
    )
    assert filtered.dtypes == new_batch.dtypes
    assert_rows(
        filtered.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in (None, *range(1, 80, 2))],
    )


def test_empty_model_round_trips_and_existing_paths_are_not_overwritten(
    spark, new_path
):
    model = LanguageModel.fit(documents(spark, []))
    path = new_path()
    save_model(spark, model, path)
    assert load_model(spark, LanguageModel, path).languages == ()
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)
    with pytest.raises(SystemExit):
        cli.main(["dedup-near", "--input", new_path(), "--output", path])


def test_deduplicates_against_index_then_within_batch(spark, store, run, new_path):
    rng, index_path = random.Random(3), new_path()
    old, new, other = (generate_text(rng, 200) for _ in range(3))
    run("dedup-exact", store(documents(spark, [(9, old)])), "--index", index_path)
    batch_path = store(
        documents(
            spark,
            [
                (1, old),
                (2, new),
                (3, new),
                (4, replace_random_words(rng, new, 1)),
                (5, other),
            ],
        )
    )
    deduped_path = run("dedup-exact", batch_path, "--index", index_path)
    assert_rows(spark.read.parquet(deduped_path).select("doc_id"), [(2,), (4,), (5,)])
    assert_rows(
        spark.read.parquet(run("dedup-near", deduped_path)).select("doc_id", "text"),
        [(2, new), (5, other)],
    )


def test_removes_repeated_spans_and_clusters_vectors(spark, store, run):
    docs_path = store(documents(spark, [(1, "a one two b"), (2, "c one two d")]))
    assert_rows(
        spark.read.parquet(run("cut-words", docs_path, "--window", 2)).select("text"),
        [("a b",), ("c d",)],
    )
    assert_rows(
        spark.read.parquet(run("cut-bytes", docs_path, "--width", 5)).select("kept"),
        [(b"a one two b",), (b"cd",)],
    )
    vectors = create_local_dataframe(
        spark,
        enumerate([[1.0, 0.0], [2.0, 0.1], [0.0, 1.0]]),
        "vec_id long, embedding array<float>",
    )
    clusters = spark.read.parquet(run("group-vectors", store(vectors)))
    assert_rows(clusters.select("vec_id", "component_id"), [(0, 0), (1, 0), (2, 2)])


def test_mix_upsamples_scarce_source_and_output_is_fully_packed_and_tokenized(
    spark, store, run, tmp_path
):
    ids = token_ids(TOKENIZER, "kalo mi tura")
    rows = [
        (doc_id, "kalo mi tura", "aa", "crawl" if doc_id else "library")
        for doc_id in range(10)
    ]
    settings = {
        "domains": {"crawl": "web", "library": "books"},
        "weights": {"web": {"weight": 3, "children": {"bb": 0}}, "books": 2},
        "tokens": 5 * len(ids),
        "max_epochs": 2,
    }
    (tmp_path / "mixture.json").write_text(json.dumps(settings))
    docs_path = store(
        documents(
            spark, [*rows, (10, "zwei", "bb", "crawl"), (None, "kalo", "aa", "library")]
        )
    )
    mixed_path = run(
        "mix", docs_path, "--mixture", tmp_path / "mixture.json", *VOCABULARY_ARGS
    )
    sample_counts = (
        spark.read.parquet(mixed_path).groupBy("source", "lang", "epoch").count()
    )
    assert_rows(
        sample_counts,
        [("crawl", "aa", 0, 3), ("library", "aa", 0, 1), ("library", "aa", 1, 1)],
    )

    sequences = spark.read.parquet(
        run("pack", mixed_path, "--capacity", 3 * len(ids), *VOCABULARY_ARGS)
    ).collect()
    assert sorted(np.frombuffer(row.ids, "<u4").tolist() for row in sequences) == [
        2 * ids,
        3 * ids,
    ]
    token_rows = read_tokens(
        spark, run("tokenize", mixed_path, *VOCABULARY_ARGS)
    ).collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in token_rows] == 5 * [ids]
