"""Test each named corpus query on a provided dataset against its SQL or a reference implementation."""

from __future__ import annotations

import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_matches_sql, create_duckdb_connection
from tests.llm import brute_force
from tests.llm.corpus import token_ids
from tests.support import assert_rows
from tillhouse import catalog
from tillhouse.llm import queries, recipe
from tillhouse.llm.tokens import TOKEN_ID_DTYPE


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return pd.read_parquet(f"{folder}/documents.parquet").sort_values("doc_id")


@pytest.fixture(scope="module")
def rows(docs):
    return list(zip(docs.doc_id, docs.text))


def checksum(ids):
    return zlib.crc32(np.array(ids, TOKEN_ID_DTYPE))


def total(spans):
    return sum(end - start for start, end in spans)


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.substring_dedup])
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(
        query(spark, folder),
        create_duckdb_connection(folder),
        catalog.get_query_sql(query),
    )


def test_embedding_near_dedup(spark, folder):
    table = pd.read_parquet(f"{folder}/embeddings.parquet")
    expected = brute_force.near_duplicate_vectors(
        table.vec_id.tolist(), np.stack(table.embedding), 0.9
    )
    assert_rows(queries.embedding_near_dedup(spark, folder), expected)


def test_suffix_array_dedup(spark, folder, rows):
    expected = [
        (doc_id, size, total(spans), len(spans), sha256(deduped_bytes).hexdigest())
        for doc_id, size, spans, deduped_bytes in brute_force.without_repeated_bytes(
            rows, 100
        )
    ]
    assert_rows(queries.suffix_array_dedup(spark, folder), expected)


def test_minhash_near_dedup(spark, folder, rows):
    assert_rows(
        queries.minhash_near_dedup(spark, folder),
        brute_force.near_duplicates(rows, 3, 85),
    )


def test_token_files(spark, folder, rows):
    doc_tokens = {doc_id: token_ids("word_bpe_49k.json", text) for doc_id, text in rows}
    offsets = accumulate(map(len, doc_tokens.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), checksum(ids))
        for (doc_id, ids), offset in zip(doc_tokens.items(), offsets)
    ]
    assert_rows(queries.token_files(spark, folder), expected)


def test_best_fit_packing(spark, folder, rows):
    doc_tokens = {doc_id: token_ids("byte_bpe_50k.json", text) for doc_id, text in rows}
    chunks = queries.best_fit_packing(spark, folder).collect()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.ids_crc32 == checksum(
            doc_tokens[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sequence_lengths.total() == sum(map(len, doc_tokens.values()))
        and max(sequence_lengths.values()) == 1024
    )
    assert len(sequence_lengths) < 1.01 * sequence_lengths.total() / 1024


def test_source_mixing(spark, folder, rows):
    token_counts = {
        doc_id: len(token_ids("byte_bpe_50k.json", text)) for doc_id, text in rows
    }
    sampled = queries.source_mixing(spark, folder).toPandas()
    assert sampled.n_tokens.tolist() == [
        token_counts[doc_id] for doc_id in sampled.doc_id
    ]
    assert not sampled.duplicated(["doc_id", "epoch"]).any() and set(sampled.epoch) == {
        0,
        1,
    }
    shares = sampled.groupby("domain").n_tokens.sum() / sampled.n_tokens.sum()
    weights = pd.Series(recipe.DOMAIN_WEIGHTS)[shares.index]
    assert shares.tolist() == pytest.approx(
        (weights / weights.sum()).tolist(), abs=0.02
    )


def test_quality_classifier(spark, folder):
    scored = (
        queries.quality_classifier(spark, folder)
        .toPandas()
        .merge(pd.read_parquet(f"{folder}/labels.parquet"))
    )
    is_clean = (scored.quality == 1) & (scored.toxic == 0)
    assert scored.kept[is_clean].mean() > 0.97 and scored.kept[~is_clean].mean() < 0.1


def test_language_id(spark, folder, docs):
    scored = queries.language_id(spark, folder).toPandas().merge(docs)
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    assert (
        len(scored) == len(docs)
        and (scored.lang_pred == scored.lang)[scored.held_out].mean() > 0.97
    )
