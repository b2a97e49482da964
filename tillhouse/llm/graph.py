"""Connected components for grouping duplicates from pairwise links."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.workers import prepare_workers
from tillhouse.operators.components import components
from tillhouse.sources.scratch import staged

LINKS_PER_TASK = 1_000_000
BATCHES_PER_CHUNK = 100


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component (`root`), given edges between `one` and `other`.

    Root nodes are omitted. Each task first reduces a bounded chunk of the edges to star graphs, which
    saves most iterations of the distributed algorithm.
    """
    prepare_workers(links.sparkSession)
    with staged(links.select("one", "other")) as edges:
        coalesced = edges.coalesce(1 + edges.count() // LINKS_PER_TASK)
        return components(
            coalesced.mapInArrow(_reduce_to_star_edges, "high long, low long")
        )


def find_component_roots(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to `size` - 1."""
    roots = np.arange(size)
    while len(one):
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[one] != roots[other]
        one = roots[one[is_unmerged]]
        other = roots[other[is_unmerged]]
    return roots


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([edges["one"], edges["other"]]), return_inverse=True
        )
        roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"high": nodes, "low": roots}).filter(nodes != roots)
