"""Helpers for building small test corpora. All languages, texts and insults are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tillhouse.session import create_local_dataframe

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ra", "no", "ki", "sa"),
    "bb": ("sch", "ung", "ei", "ber", "ü", "ach", "en", "zw"),
    "cc": ("eau", "ç", "ou", "lé", "qui", "tre", "ai", "ment"),
    "dd": ("же", "ла", "ст", "во", "ни", "пр", "ко", "ы"),
}

EDGE_CASE_TEXTS = (
    None,
    None,
    "",
    "",
    " \t\r\n",
    "x",
    "x",
    "12 + 3 = 15!",
    "\0\0 a\0",
    "é\u00a0ü\u2003中文 😀",
    "a" * 3000,
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "lot",
        "block",
        "kept",
        "keep_id",
        "kept_id",
        "chosen_id",
        "digest",
        "length",
        "size",
        "group",
    ),
    *(
        "label",
        "score",
        "ambiguous",
        "lang_pred",
        "domain",
        "n_tokens",
        "epoch",
        "ids",
        "start",
        "offset",
        "node",
    ),
    *("root", "one", "component_id", "count", "a.b"),
)


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random text in `lang`, with one to four syllables per word."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def assign_random_ids(
    rng: random.Random, texts: Sequence[str | None]
) -> list[tuple[int, str | None]]:
    """Pair texts with unique ids in random order, including negative values and the int64 limits."""
    ids = [
        -(2**63),
        2**63 - 1,
        *rng.sample(range(-50, 10 * len(texts)), len(texts)),
    ][: len(texts)]
    rng.shuffle(ids)
    return list(zip(ids, texts))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text, lang, source) DataFrame, padding short rows with nulls and adding conflicting columns."""
    padded = [(*row, None, None)[:4] for row in rows]
    docs = create_local_dataframe(
        spark, padded, "doc_id long, text string, lang string, source string"
    )
    return add_conflicting_columns(docs.coalesce(3))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and a map column, which Spark cannot compare."""
    return df.withColumns(
        {
            **dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")),
            "tags": create_map(lit("a"), lit(1)),
        }
    )


@cache
def tokenizer(file: str) -> Tokenizer:
    """Load a tokenizer from TOKENIZER_DIR."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def token_ids(file: str, text: str | None) -> list[int]:
    """Encode the whole text in one call and append the EOS token id."""
    return [*tokenizer(file).encode(text or "", add_special_tokens=False).ids, 2]
