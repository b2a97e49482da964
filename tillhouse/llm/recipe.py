"""Shared configuration and table readers for the named corpus queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.llm.mixing import Mixture
from tillhouse.llm.tokens import Vocabulary
from tillhouse.session import apply_skew_settings

END_ID = 2
SEQUENCE_TOKENS = 1024

# TOXIC ranks lowest because each toxic term lowers the score further and only the lowest grade is unbounded below.
TOXIC, JUNK, CLEAN = 0, 1, 2

SOURCES = {"web": range(0, 10), "reference": range(10, 15), "books": range(15, 20)}
DOMAIN_WEIGHTS = {"web": 45, "reference": 30, "books": 20, "other": 5}
LANGUAGE_WEIGHTS = {"en": 11, "de": 3, "fr": 3, "es": 3}

MIXTURE = Mixture(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in SOURCES.items()
        for source_id in source_ids
    },
    weights={
        **{(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()},
        **{
            (domain, lang): weight
            for domain in DOMAIN_WEIGHTS
            for lang, weight in LANGUAGE_WEIGHTS.items()
        },
    },
    max_epochs=2,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table (documents, labels or embeddings) from `data_dir`."""
    return apply_skew_settings(spark).read.parquet(f"{data_dir}/{name}.parquet")


def ratings(labels: DataFrame) -> DataFrame:
    """Derive a `grade` for each labelled `doc_id` from its `quality` and `toxic` flags, or null if inconclusive."""
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(toxic == 1, TOXIC)
        .when(quality == 0, JUNK)
        .when((quality == 1) & (toxic == 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def load_byte_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the byte-level vocabulary used for token budgets and sequence packing."""
    return Vocabulary(spark, "byte_bpe_50k.json", END_ID)


def load_word_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the lowercase vocabulary used for token files."""
    return Vocabulary(spark, "word_bpe_49k.json", END_ID)
