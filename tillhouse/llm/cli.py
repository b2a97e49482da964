"""The corpus operators as commands. Each reads Parquet from `--input` and writes to a new `--output`.

The filters write documents with all their columns, so one command's output is the next one's input.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.llm import packing, recipe
from tillhouse.llm.embedding_dedup import near_duplicate_vectors
from tillhouse.llm.exact_dedup import DigestIndex
from tillhouse.llm.frames import filter_kept_docs
from tillhouse.llm.language import (
    MIN_MARGIN,
    LanguageModel,
    filter_by_language_confidence,
)
from tillhouse.llm.minhash_dedup import near_duplicates
from tillhouse.llm.mixing import Mixture, select_mixed_documents
from tillhouse.llm.models import load_model, save_model
from tillhouse.llm.quality import QualityModel, filter_by_quality
from tillhouse.llm.shingles import Similarity
from tillhouse.llm.substring_dedup import remove_repeated_words
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.token_files import write_tokens
from tillhouse.llm.tokens import Vocabulary
from tillhouse.session import build_session, build_local_session
from tillhouse.sources import files

# A command returns the rows to write as Parquet, or writes its output itself.
Command = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def fit_language(docs: DataFrame, args: argparse.Namespace) -> None:
    """Learn the languages of the documents that have a `lang`, and save the model."""
    save_model(docs.sparkSession, LanguageModel.fit(docs), args.output)


def filter_language(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents whose language is clear, and fill in a null `lang`."""
    return filter_by_language_confidence(
        docs, load_model(docs.sparkSession, LanguageModel, args.model), args.min_margin
    )


def fit_quality(docs: DataFrame, args: argparse.Namespace) -> None:
    """Learn to grade texts from the rated documents, and save the model."""
    spark = docs.sparkSession
    save_model(
        spark, QualityModel.fit(docs, spark.read.parquet(args.ratings)), args.output
    )


def filter_quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that probably have a given grade or a better one."""
    model = load_model(docs.sparkSession, QualityModel, args.model)
    return filter_by_quality(docs, model, args.min_grade, args.min_probability)


def dedup_exact(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each text that no earlier batch had, and add those to the index."""
    return filter_kept_docs(
        docs, DigestIndex(docs.sparkSession, args.index, args.buckets).add(docs)
    )


def dedup_near(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return filter_kept_docs(
        docs, near_duplicates(docs, Similarity(args.words, args.percent))
    )


def group_vectors(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Give each `vec_id` its group of near-equal values of `embedding`."""
    return near_duplicate_vectors(vectors, args.cosine)


def cut_bytes(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Give each document's bytes without the strings that occurred earlier, and the spans removed."""
    return remove_repeated_bytes(docs, args.width)


def cut_words(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Give each document's text without the word sequences that occur twice, and the spans removed."""
    return remove_repeated_words(docs, args.window)


def mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Select documents to target weights, each once for every `epoch` in which it is taken."""
    mixture = Mixture.from_settings(
        json.loads(files.read_text(docs.sparkSession, args.mixture))
    )
    return select_mixed_documents(docs, mixture, _load_vocabulary(docs, args).count())


def pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    pieces = packing.tokenize_and_split(
        docs, _load_vocabulary(docs, args), args.capacity
    )
    return packing.assemble_sequences(packing.pack(pieces, args.capacity))


def tokenize(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the documents' token ids as compact binary files."""
    write_tokens(docs, _load_vocabulary(docs, args), args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An output that exists is refused before any work is done."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_local_session(args.local) if args.local else build_session()
    if files.glob_exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    rows = args.command(spark.read.parquet(args.input), args)
    if rows is not None:
        rows.write.parquet(args.output)


def _load_vocabulary(docs: DataFrame, args: argparse.Namespace) -> Vocabulary:
    return Vocabulary(docs.sparkSession, args.tokenizer, args.end_id)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with settings that suit it",
    )
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)

    def add(command: Command, tokenizes: bool = False) -> Callable[..., object]:
        options = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        options.set_defaults(command=command)
        options.add_argument(
            "--input", required=True, metavar="PATH", help="the Parquet files to read"
        )
        options.add_argument(
            "--output",
            required=True,
            metavar="PATH",
            help="where to write; it must not exist",
        )
        if tokenizes:
            options.add_argument(
                "--tokenizer",
                required=True,
                metavar="FILE",
                help="a file of the tokenizers library",
            )
            options.add_argument(
                "--end-id",
                required=True,
                type=int,
                help="the id that ends each document",
            )
        return options.add_argument

    add(fit_language)
    option = add(filter_language)
    option("--model", required=True, metavar="PATH", help="the output of fit-language")
    option(
        "--min-margin",
        type=float,
        default=MIN_MARGIN,
        help="the lead that the best language needs, from 0 to 1",
    )

    option = add(fit_quality)
    option(
        "--ratings",
        required=True,
        metavar="PATH",
        help="Parquet files with doc_id and grade, higher for better",
    )
    option = add(filter_quality)
    option("--model", required=True, metavar="PATH", help="the output of fit-quality")
    option("--min-grade", required=True, type=float, help="the lowest grade wanted")
    option(
        "--min-probability",
        type=float,
        default=0.5,
        help="how probable that grade or a better one must be",
    )

    option = add(dedup_exact)
    option(
        "--index",
        required=True,
        metavar="PATH",
        help="the folder of the index, which is created if need be",
    )
    option(
        "--buckets",
        type=int,
        help="the buckets of a new index; by default one per shuffle partition",
    )
    option = add(dedup_near)
    option("--words", type=int, default=Similarity.words, help="the words in a shingle")
    option(
        "--percent",
        type=int,
        default=Similarity.percent,
        help="the share of shingles that links two texts",
    )
    option = add(group_vectors)
    option(
        "--cosine", type=float, default=0.9, help="the cosine that links two vectors"
    )
    option = add(cut_bytes)
    option(
        "--width",
        type=int,
        default=100,
        help="the bytes in the shortest string that counts as a repeat",
    )
    option = add(cut_words)
    option(
        "--window",
        type=int,
        default=35,
        help="the words in the shortest sequence that counts as a repeat",
    )

    option = add(mix, tokenizes=True)
    option(
        "--mixture",
        required=True,
        metavar="PATH",
        help="a JSON file with the domains, weights and budget",
    )
    option = add(pack, tokenizes=True)
    option(
        "--capacity",
        type=int,
        default=recipe.SEQUENCE_TOKENS,
        help="the tokens in a sequence",
    )
    add(tokenize, tokenizes=True)
    return parser
