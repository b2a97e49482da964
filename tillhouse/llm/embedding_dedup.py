"""Near-duplicate detection for embeddings, using an inverted index of product-quantised residuals (IVF-PQ).

Identical vectors are indexed once. Each distinct vector is a member of its nearest inverted list and,
as a query, probes enough lists to find its neighbours. Lookup tables give its distance to each member's
PQ code. A member is a candidate if that distance minus its quantisation error is within the search
radius, so this step adds no false negatives. Candidates are verified by exact cosine similarity.

Long lists are split into tiles of bounded size. A tile emits one row per linked vector, not per pair.
Links within a large dense cluster are counted in aggregate, and its members are compared only with
vectors outside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Ragged,
    to_list_column,
    matrix_to_column,
    column_to_matrix,
)
from tillhouse.llm.crowds import NO_CLUSTER, DenseClusters
from tillhouse.llm.frames import sample_by_hash
from tillhouse.llm.graph import find_connected_components, find_component_roots
from tillhouse.llm.quantizer import Quantizer, nearest_centroids
from tillhouse.llm.workers import prepare_workers
from tillhouse.operators.joins import lookup_join
from tillhouse.session import create_local_dataframe
from tillhouse.sources.scratch import freeing_shuffles, materialize, staged

INDEX_SCHEMA = (
    "vec_id long, copies long, vector binary, home long, probes array<long>, codes binary, error float, "
    "crowd long, nearby array<long>"
)
EDGES_SCHEMA = "one long, other long, links long"

TILE_MEMBERS = 2048
QUERIES_PER_MEMBER = 8
QUERY_BATCH_SIZE = 256

MIN_ROWS_PER_LIST = 16
MIN_CLUSTER_SIZE = 256

# Allows for rounding error in distances, which are computed in single precision.
TOLERANCE = 1e-2


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.999,
    sample_rows: int = 65_536,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity is at least `cosine`, and group them into connected components.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows linked directly),
    `component_id` (the smallest id in the component) and `kept` (whether that is the row's own id).
    Links are verified in double precision, so there are no false positives. The index is fitted on at
    most `sample_rows` vectors but covers every vector. It has sqrt(n) inverted lists, sample size
    permitting, and probes enough of them to reach the target `recall` for pairs exactly at the threshold.

    A vector has no links if it is null, empty or zero, contains a null or non-finite element, or does
    not have the most common dimension. Rows with a null id are dropped, and repeated rows count as
    duplicates of each other. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < cosine <= 1:
        raise ValueError("the cosine must be above 0 and at most 1")
    spark = vectors.sparkSession
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(embedding, lambda x: F.abs(x) < math.inf) & exists(
        embedding, lambda x: x != 0
    )
    rows = vectors.select(
        col("vec_id").cast("long"), when(is_valid, embedding).alias("embedding")
    )
    rows = rows.where("vec_id IS NOT NULL")

    with freeing_shuffles(spark):
        distinct, total = _deduplicate_vectors(rows)
        edges = create_local_dataframe(spark, [], EDGES_SCHEMA)
        if total:
            search = _fit_search(
                sample_by_hash(distinct, "vec_id", total, sample_rows),
                total,
                cosine,
                recall,
            )
            with staged(distinct.mapInArrow(search.encode, INDEX_SCHEMA)) as index:
                tiles = _tiles(index, tile_members).groupBy(
                    "list", "crowd", "row", "column"
                )
                tile_edges = tiles.applyInArrow(
                    lambda tile: search.findings(tile), EDGES_SCHEMA
                )
                edges = materialize(
                    tile_edges.unionByName(_link_within_clusters(index))
                )
        roots = find_connected_components(edges)

    degrees = edges.groupBy(col("one").alias("node")).agg(F.sum("links").alias("links"))
    nodes = (
        distinct.withColumnRenamed("vec_id", "node")
        .join(degrees, "node", "left")
        .join(roots, "node", "left")
    )
    return lookup_join(rows, nodes, "embedding").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(root, node, vec_id) AS component_id",
        "coalesce(root, node, vec_id) = vec_id AS kept",
    )


def _deduplicate_vectors(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct vectors of the most common dimension, and their count.

    Each vector has its smallest id and its number of `copies`.
    """
    grouped = rows.where("embedding IS NOT NULL").groupBy("embedding")
    distinct = materialize(
        grouped.agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
    )
    dim_counts = distinct.groupBy(size("embedding").alias("length")).agg(
        F.sum("copies").alias("rows"), count("*")
    )
    dim, _, total = dim_counts.orderBy(desc("rows"), "length").first() or (0, 0, 0)
    return distinct.where(size("embedding") == dim), total


def _fit_search(
    sample: DataFrame, total: int, cosine: float, recall: float
) -> _NeighbourSearch:
    vectors = column_to_matrix(sample.toArrow()["embedding"])
    unit_vectors = _l2_normalize(vectors)
    broadcast = sample.sparkSession.sparkContext.broadcast
    quantizer = Quantizer.fit(
        unit_vectors, min(math.isqrt(total), 1 + len(unit_vectors) // MIN_ROWS_PER_LIST)
    )
    clusters = DenseClusters.find(unit_vectors, cosine, MIN_CLUSTER_SIZE / total)
    num_probes = quantizer.sufficient_probes(unit_vectors, cosine, recall)
    prepare_workers(sample.sparkSession)
    return _NeighbourSearch(
        broadcast(quantizer), broadcast(clusters), num_probes, cosine, vectors.dtype
    )


def _link_within_clusters(index: DataFrame) -> DataFrame:
    """Link each member of a dense cluster to all the others. The sample size bounds the number of clusters."""
    members = index.where(col("crowd") != NO_CLUSTER)
    clusters = members.groupBy("crowd").agg(
        F.min("vec_id").alias("other"), F.sum("copies").alias("size")
    )
    return members.join(F.broadcast(clusters), "crowd").selectExpr(
        "vec_id AS one", "other", "size - copies AS links"
    )


def _tiles(index: DataFrame, tile_members: int) -> DataFrame:
    """Partition each (list, cluster) group into a grid of tiles, hashing members to rows and queries to columns."""
    grid_keys = ["list", "crowd"]
    members = index.withColumn("list", col("home")).drop("nearby")
    queries = index.withColumn("list", explode("probes")).withColumn(
        "crowd", explode("nearby")
    )
    queries = queries.select("vec_id", "copies", "vector", "home", *grid_keys)

    def count_tiles(rows: DataFrame, per_tile: int, output_col: str) -> DataFrame:
        return rows.groupBy(grid_keys).agg(
            ceil(count("*") / per_tile).alias(output_col)
        )

    # Safe to broadcast: the sample size bounds the number of lists and clusters.
    column_counts = count_tiles(queries, tile_members * QUERIES_PER_MEMBER, "columns")
    grid_sizes = F.broadcast(
        count_tiles(members, tile_members, "rows").join(column_counts, grid_keys)
    )

    def assign_tiles(rows: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        assigned = rows.join(grid_sizes, grid_keys).withColumn(
            hash_axis, pmod(xxhash64("vec_id"), f"{hash_axis}s")
        )
        return assigned.withColumn(
            replicate_axis, explode(sequence(lit(0), col(f"{replicate_axis}s") - 1))
        )

    tiled = assign_tiles(members, "row", "column").unionByName(
        assign_tiles(queries, "column", "row"), allowMissingColumns=True
    )
    return tiled.drop("rows", "columns")


@dataclass(frozen=True)
class _NeighbourSearch:
    quantizer: Broadcast[Quantizer]
    crowds: Broadcast[DenseClusters]
    probes: int
    cosine: float
    dtype: np.dtype

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each vector's nearest inverted list, lists to probe, PQ codes and cluster assignment."""
        for batch in batches:
            vectors = column_to_matrix(batch["embedding"])
            unit_vectors = _l2_normalize(vectors)
            list_ids = nearest_centroids(
                unit_vectors, self.quantizer.value.centroids, self.probes
            )
            codes, errors = self.quantizer.value.encode(unit_vectors, list_ids[:, 0])
            cluster_ids, nearby_clusters = self.crowds.value.place(unit_vectors)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "copies": batch["copies"],
                    "vector": Ragged.of_matrix(vectors).to_binary(),
                    "home": list_ids[:, 0],
                    "probes": matrix_to_column(list_ids),
                    "codes": Ragged.of_matrix(codes).to_binary(),
                    "error": errors,
                    "crowd": cluster_ids,
                    "nearby": to_list_column(
                        nearby_clusters.values, nearby_clusters.offsets
                    ),
                }
            )

    def findings(self, tile: pa.Table) -> pa.Table:
        """Return each linked vector (`one`) with its tile-local component root (`other`) and link count (`links`)."""
        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for member_idx, query_idx in self._linked_rows(tile):
            np.add.at(degrees, member_idx, copies[query_idx])
            np.add.at(degrees, query_idx, copies[member_idx])
            roots = find_component_roots(
                len(tile), roots[member_idx], roots[query_idx]
            )[roots]
        return pa.table({"one": ids, "other": ids[roots], "links": degrees}).filter(
            degrees > 0
        )

    def _linked_rows(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of linked (member, query) pairs, one batch of queries at a time."""
        is_member = np.asarray(tile["codes"].is_valid())
        if not is_member.any():
            return
        members = np.flatnonzero(is_member)
        queries = np.flatnonzero(~is_member)
        encoded = tile.filter(is_member)
        codes = Ragged.from_binary(encoded["codes"]).values.reshape(len(encoded), -1)
        probes = column_to_matrix(encoded["probes"])
        radii = encoded["error"].to_numpy()[:, None] + (
            math.sqrt(2 - 2 * self.cosine) + TOLERANCE
        )
        vectors = Ragged.from_binary(tile["vector"], self.dtype).values.reshape(
            len(tile), -1
        )
        ids = tile["vec_id"].to_numpy()
        list_ids = tile["home"].to_numpy()

        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries[start : start + QUERY_BATCH_SIZE]
            is_candidate = (
                self.quantizer.value.distances(
                    codes, list_ids[members[0]], _l2_normalize(vectors[batch])
                )
                <= radii
            )
            rows = np.flatnonzero(is_candidate.any(axis=1))
            columns = np.flatnonzero(is_candidate.any(axis=0))
            similarities = _cosine_similarities(
                vectors[members[rows]], vectors[batch[columns]]
            )
            row, column = np.nonzero(
                is_candidate[np.ix_(rows, columns)] & (similarities >= self.cosine)
            )
            member_idx = members[rows[row]]
            query_idx = batch[columns[column]]
            # If both vectors probe each other's list, count the pair only where the query has the smaller id.
            is_mutual = np.zeros(len(member_idx), bool)
            for probe in probes[rows].T:
                is_mutual |= probe[row] == list_ids[query_idx]
            should_count = ~is_mutual | (ids[query_idx] < ids[member_idx])
            yield member_idx[should_count], query_idx[should_count]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    def rescale(vectors: np.ndarray) -> np.ndarray:
        """Scale each vector by a power of two, which is exact and prevents overflow when squaring."""
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        return np.ldexp(vectors.astype(np.float64), -exponents)

    left, right = rescale(left), rescale(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
