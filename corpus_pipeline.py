"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return rows of `docs` with every input column preserved, regardless of its name. Empty
input produces empty output, and no stage truncates text.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillhouse.llm import recipe
from tillhouse.llm.exact_dedup import DigestIndex
from tillhouse.llm.frames import filter_kept_docs
from tillhouse.llm.language import LanguageModel, filter_by_language_confidence
from tillhouse.llm.minhash_dedup import near_duplicates
from tillhouse.llm.mixing import mix
from tillhouse.llm.packing import tokenize_and_split, pack
from tillhouse.llm.shingles import Similarity
from tillhouse.sources.scratch import (
    freeing_shuffles,
    create_scratch_folder,
    materialize,
)

# Upsampling would reintroduce duplicates, so meet the mixture weights by downsampling to 80% instead.
MIXTURE = replace(recipe.MIXTURE, share=0.8, max_epochs=1)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on labelled rows, drop null, letterless or ambiguous texts, and fill null `lang`."""
    return filter_by_language_confidence(docs, LanguageModel.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the first. Drop rows with a null id."""
    return filter_kept_docs(
        docs, DigestIndex(spark, create_scratch_folder(spark).path).add(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8). Drop rows with a null id."""
    return filter_kept_docs(
        docs, near_duplicates(docs, Similarity(words=5, percent=80))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using `MIXTURE`. Drop rows with a null id; rows sharing an id are kept or dropped together."""
    sampled = mix(
        docs.where("doc_id IS NOT NULL"),
        MIXTURE,
        recipe.load_byte_vocabulary(spark).count(),
    )
    sampled_ids = sampled.selectExpr("doc_id AS chosen_id")
    return docs.join(
        sampled_ids, docs["doc_id"] == sampled_ids["chosen_id"], "left_semi"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, treating null text as empty. Return each chunk's `ids` and sequence position."""
    chunks = tokenize_and_split(
        docs, recipe.load_byte_vocabulary(spark), recipe.SEQUENCE_TOKENS
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = recipe.table(spark, sf_dir, "documents")
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
