"""Read and write token ids as compact binary files using Stream VByte (Lemire, Kurz and Rupp, 2017).

Ids are replaced by their frequency rank in the corpus, so the most frequent take one byte.
A rank is stored as its 1 to 4 low bytes, little-endian. Lengths are stored separately, as two bits each
in control bytes, which lets a reader locate all ranks by table lookup instead of scanning byte by byte.

    <folder>/_ids_by_rank.json                 rank-to-id mapping; written last
    <folder>/from=<20 digits>/part-*           frames, starting at that token offset in the corpus

Files sorted by name hold the documents in `doc_id` order. A frame contains only complete documents:

    "SVB1", then as int64: token offset of the frame, document count, data size in bytes
    each document's doc_id, then each document's token count, as int64
    control bytes, data bytes, and a line feed

Spark's text writer writes the frames unchanged and appends the line feed. Output can therefore go to
any file system that Spark supports, and a failed task leaves no partial files.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tillhouse.llm.arrays import (
    Ragged,
    changes,
    lengths_to_offsets,
    overlapping,
    chunk_slices,
)
from tillhouse.llm.frames import select_docs_with_id
from tillhouse.llm.tokens import TOKEN_ID_DTYPE, CHUNK_BYTES, Vocabulary
from tillhouse.llm.workers import prepare_workers
from tillhouse.session import create_local_dataframe
from tillhouse.sources import files
from tillhouse.sources.scratch import freeing_shuffles, staged

RANKS_FILE = "_ids_by_rank.json"
MAGIC = b"SVB1"
HEADER = struct.Struct("<4sqqq")

IDS_PER_FRAME = 1 << 17
IDS_PER_FILE = 1 << 24

# Lookup tables by control byte: the byte lengths of its four ranks, their bit masks, and which of their 16 bytes are stored.
BYTE_LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1).astype(
    np.uint8
)
VALUE_MASKS = (256 ** BYTE_LENGTHS.astype(np.int64) - 1).astype(TOKEN_ID_DTYPE)
STORED_BYTE_MASKS = (np.arange(4) < BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def write_tokens(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, file_ids: int = IDS_PER_FILE
) -> None:
    """Tokenize `docs` and write them to a new `folder` in `doc_id` order, with up to about `file_ids` tokens per file.

    Null or empty text produces only the end-of-document token, and long texts are never truncated. Rows
    with a null id are dropped. Rows that share an id are all written, ordered by text. Other
    columns are ignored. Empty input produces a folder with no frames.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sorted_df = (
        select_docs_with_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = "part int, offset long, n_tokens long, doc_id long, ids binary"
    tokenized_df = sorted_df.mapInArrow(partial(_tokenize, vocabulary), schema)
    with freeing_shuffles(spark), staged(tokenized_df, compression="zstd") as staged_df:
        # The driver collects only one row per distinct token id and one per partition.
        token_counts = (
            staged_df.select("ids")
            .mapInArrow(_count_ids, "id long, uses long")
            .groupBy("id")
            .sum("uses")
        )
        ids_by_rank = [
            token_id
            for token_id, _ in sorted(
                token_counts.collect(), key=lambda row: (-row[1], row[0])
            )
        ]
        partition_sizes = dict(
            sorted(staged_df.groupBy("part").sum("n_tokens").collect())
        )
        offsets_df = create_local_dataframe(
            spark,
            zip(partition_sizes, accumulate(partition_sizes.values(), initial=0)),
            "part int, origin long",
        )

        positioned_df = staged_df.join(broadcast(offsets_df), "part").selectExpr(
            "origin + offset AS start", "doc_id", "ids"
        )
        ranks = np.zeros(max(ids_by_rank, default=0) + 1, TOKEN_ID_DTYPE)
        ranks[ids_by_rank] = np.arange(len(ids_by_rank))
        frames_df = positioned_df.mapInArrow(
            partial(_encode_frames, ranks, file_ids),
            "from string, start long, frame binary",
        )
        output_df = frames_df.sortWithinPartitions("from", "start").select(
            "from", col("frame").cast("string")
        )
        output_df.write.partitionBy("from").text(folder, compression="none")
    files.write_text(spark, f"{folder}/{RANKS_FILE}", json.dumps(ids_by_rank))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files as one row per document: `doc_id`, `start` (corpus token offset) and `ids`."""
    prepare_workers(spark)
    ids_by_rank = np.array(
        json.loads(files.read_text(spark, f"{folder}/{RANKS_FILE}")), TOKEN_ID_DTYPE
    )

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in Ragged.from_binary(batch["content"]):
                yield from read_frames(content, ids_by_rank)

    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        "content"
    )
    return files_df.mapInArrow(decode_files, "doc_id long, start long, ids binary")


def read_frames(
    content: np.ndarray, ids_by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Decode one file's bytes frame by frame. No SparkSession is required, so a training loop can call this."""
    while len(content):
        magic, start, n_docs, data_size = HEADER.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a frame of token ids")
        doc_ids, lengths = (
            np.frombuffer(content, "<i8", 2 * n_docs, HEADER.size).reshape(2, -1).copy()
        )
        n_tokens = lengths.sum()
        control_offset = HEADER.size + 16 * n_docs
        data_offset = control_offset + (n_tokens + 3) // 4
        end = data_offset + data_size
        if end >= len(content):
            raise ValueError("a frame of token ids is cut short")
        ranks = decode_numbers(
            content[control_offset:data_offset], content[data_offset:end]
        )[:n_tokens]
        ids = Ragged.of_lengths(ids_by_rank.take(ranks), lengths)
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": start + ids.starts, "ids": ids.to_binary()}
        )
        content = content[end + 1 :]


def encode_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit integers as Stream VByte control and data bytes, zero-padding the input to a multiple of four."""
    values = np.pad(values.astype(TOKEN_ID_DTYPE), (0, -len(values) % 4))
    length_codes = sum((values >= 256**length).view(np.uint8) for length in (1, 2, 3))
    control_bytes = sum(length_codes[slot::4] << 2 * slot for slot in range(4))
    return control_bytes, values.view(np.uint8).compress(
        STORED_BYTE_MASKS.take(control_bytes, axis=0).ravel()
    )


def decode_numbers(control_bytes: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode Stream VByte data into four integers per control byte."""
    starts = lengths_to_offsets(BYTE_LENGTHS.take(control_bytes, axis=0).ravel())[:-1]
    return (
        overlapping(data, TOKEN_ID_DTYPE).take(starts)
        & VALUE_MASKS.take(control_bytes, axis=0).ravel()
    )


def _tokenize(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for batch in batches:
        texts = Ragged.from_binary(batch["text"])
        for chunk in chunk_slices(texts.lengths, CHUNK_BYTES):
            ids = vocabulary.encode(texts[chunk])
            yield pa.record_batch(
                {
                    "part": np.full(len(ids), partition_id, np.int32),
                    "offset": offset + ids.starts,
                    "n_tokens": ids.lengths,
                    "doc_id": batch["doc_id"][chunk],
                    "ids": ids.to_binary(),
                }
            )
            offset += len(ids.values)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        ids = Ragged.from_binary(batch["ids"], TOKEN_ID_DTYPE)
        for chunk in chunk_slices(ids.lengths, CHUNK_BYTES // TOKEN_ID_DTYPE.itemsize):
            chunk_counts = np.bincount(ids[chunk].values, minlength=len(counts))
            counts = chunk_counts + np.pad(counts, (0, len(chunk_counts) - len(counts)))
    yield pa.record_batch({"id": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _encode_frames(
    ranks: np.ndarray, file_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode documents as frames. Roll over to a new file when one is full or the task's token offsets have a gap."""
    file_start = end = None
    for start, doc_ids, ids in _iter_consecutive_runs(
        batches, min(IDS_PER_FRAME, file_ids)
    ):
        if start != end or start - file_start >= file_ids:
            file_start = start
        end = start + len(ids.values)
        control_bytes, data = encode_numbers(ranks.take(ids.values))
        doc_index = np.concatenate([doc_ids, ids.lengths]).astype("<i8")
        frame = b"".join(
            [
                HEADER.pack(MAGIC, start, len(ids), len(data)),
                doc_index,
                control_bytes,
                data,
            ]
        )
        yield pa.record_batch(
            {"from": [f"{file_start:020d}"], "start": [start], "frame": [frame]}
        )


def _iter_consecutive_runs(
    batches: Iterator[pa.RecordBatch], target_tokens: int
) -> Iterator[tuple[int, np.ndarray, Ragged]]:
    """Yield (start offset, doc ids, token ids) for each run of contiguous documents with about `target_tokens` tokens."""
    for batch in batches:
        starts = batch["start"].to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        ids = Ragged.from_binary(batch["ids"], TOKEN_ID_DTYPE)
        run_starts = np.flatnonzero(
            changes(starts - ids.starts) | changes(starts // target_tokens)
        )
        for run_start, run_end in pairwise([*run_starts, len(batch)]):
            yield int(starts[run_start]), doc_ids[run_start:run_end], ids[
                run_start:run_end
            ]
