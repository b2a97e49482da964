"""Queries that run each corpus operator on a full table and summarise the result per row.

The data directory contains documents.parquet (doc_id, text, lang, source), labels.parquet (doc_id,
quality, toxic) and embeddings.parquet (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower

from tillhouse.llm import recipe
from tillhouse.llm.embedding_dedup import near_duplicate_vectors
from tillhouse.llm.exact_dedup import DigestIndex
from tillhouse.llm.language import LanguageModel
from tillhouse.llm.minhash_dedup import near_duplicates
from tillhouse.llm.mixing import mix
from tillhouse.llm.packing import tokenize_and_split, pack
from tillhouse.llm.quality import QualityModel, grade
from tillhouse.llm.shingles import Similarity
from tillhouse.llm.substring_dedup import remove_repeated_words
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.token_files import read_tokens, write_tokens
from tillhouse.sources.scratch import create_scratch_folder

N_REMOVED_EXPR = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group and its number of matches at cosine similarity >= 0.9."""
    return near_duplicate_vectors(
        recipe.table(spark, data_dir, "embeddings"), cosine=0.9
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and return removal statistics per document."""
    return remove_repeated_bytes(
        recipe.table(spark, data_dir, "documents"), width=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        N_REMOVED_EXPR,
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 35-word sequences and return removal statistics per document."""
    return remove_repeated_words(
        recipe.table(spark, data_dir, "documents"), window=35
    ).selectExpr("doc_id", "n_words", N_REMOVED_EXPR, "sha2(text, 256) AS kept_sha256")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mix using the recipe's weights, with one row each time a document is sampled."""
    return mix(
        recipe.table(spark, data_dir, "documents"),
        recipe.MIXTURE,
        recipe.load_byte_vocabulary(spark).count(),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade on the scale toxic (0), non-toxic junk (1), clean (2).

    A document is kept if its probability of being clean is at least 0.5.
    """
    docs, labels = (
        recipe.table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return grade(docs, QualityModel.fit(docs, recipe.ratings(labels)), recipe.CLEAN)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace differences."""
    decisions = DigestIndex(spark, create_scratch_folder(spark).path).add(
        recipe.table(spark, data_dir, "documents")
    )
    return decisions.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking texts with Jaccard similarity >= 85% on 3-word shingles."""
    return near_duplicates(
        recipe.table(spark, data_dir, "documents"), Similarity(words=3, percent=85)
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and token id checksum."""
    output_dir = f"{create_scratch_folder(spark).path}/tokens"
    write_tokens(
        recipe.table(spark, data_dir, "documents"),
        recipe.load_word_vocabulary(spark),
        output_dir,
    )
    return read_tokens(spark, output_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences and return each chunk's position and token id checksum."""
    docs = recipe.table(spark, data_dir, "documents")
    chunks = tokenize_and_split(
        docs, recipe.load_byte_vocabulary(spark), recipe.SEQUENCE_TOKENS
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), recipe.SEQUENCE_TOKENS
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, flagged `held_out`, are excluded from training."""
    docs = recipe.table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    prediction = LanguageModel.fit(docs.where(~held_out)).prediction(spark)
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return scored.select("doc_id", "held_out", "prediction.*")
