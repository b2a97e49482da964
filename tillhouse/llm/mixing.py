"""Mixing sources to target weights, by budgeting tokens down a tree of domains, languages and sources.

Each node divides its tokens among its children by weight. A child that cannot supply its share
gives all it has, and its siblings make up the rest by their weights. A node is only short when all
its children are, so a shortage passes to an ancestor only after the siblings are used up.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    sequence,
    xxhash64,
)

from tillhouse.llm.frames import with_preceding_total
from tillhouse.operators.joins import lookup_join, matched
from tillhouse.session import create_local_dataframe
from tillhouse.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Mixture:
    """What a training mix should hold.

    `domains` gives the domain of each source; any other is in `other_domain`. `weights` gives a
    node's weight among its siblings, by its path: ("web",), ("web", "en") or ("web", "en", "news").
    Nodes not named weigh `default_weight`, and a weight of 0 leaves a node out. The budget is
    `tokens`, or else `share` times the tokens of the corpus. No document is taken more than
    `max_epochs` times, even if the budget is then not met.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    other_domain: str = "other"
    default_weight: float = 1.0

    def __post_init__(self):
        if (
            min(
                self.default_weight,
                self.share,
                self.tokens or 0,
                self.max_epochs - 1,
                *self.weights.values(),
            )
            < 0
        ):
            raise ValueError(
                "weights and the budget cannot be negative, and there must be one epoch at least"
            )
        if not all(
            isinstance(path, tuple) and 1 <= len(path) <= len(LEVELS)
            for path in self.weights
        ):
            raise ValueError(f"a weight's path is a tuple that follows {LEVELS}")

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Mixture:
        """Read the fields as JSON can hold them, with `weights` as a tree.

        A node is its weight, or has a `weight` and `children`: {"web": {"weight": 3, "children": {"en": 2}}}.
        """
        return cls(**{**settings, "weights": dict(_paths(settings.get("weights", {})))})


def mix(docs: DataFrame, mixture: Mixture, n_tokens: Column) -> DataFrame:
    """Select documents to the mixture's weights, measuring each by `n_tokens`.

    The result has one row each time a document is taken: `doc_id`, `domain`, `lang`, `source`,
    `n_tokens`, `epoch` (from 0) and `lot`, the key of that epoch's seeded order. A leaf gives the
    shortest prefix of its epochs that meets its quota, so it overshoots by less than one document.
    No document is cut, however long.

    A null language or source is a node of its own, with the default weight. Rows without tokens are
    never taken. Rows with a null or repeated id are documents like any other. Other columns are
    ignored, and no rows give no rows.
    """
    entries = materialize(build_token_counts(docs, mixture, n_tokens))
    leaves = materialize(compute_quotas(entries, mixture).where("quota > 0"))
    owed = lookup_join(entries, leaves, LEVELS, nulls_match=True).where(
        "quota IS NOT NULL"
    )

    def lot(epoch: Column) -> Column:
        return xxhash64(lit(mixture.seed), epoch, "doc_id", "n_tokens")

    # Whole epochs need no order. Only the last, unfinished one is put in sequence.
    whole_epochs = expr("quota DIV supply")
    queued = with_preceding_total(
        owed, LEVELS, lot(whole_epochs), col("n_tokens")
    ).select("row.*", "before")
    times = whole_epochs + expr("before < quota % supply").cast("long")
    taken = queued.where(times > 0).select(
        *entries.columns, explode(sequence(lit(0), times - 1)).alias("epoch")
    )
    return taken.withColumn("lot", lot(col("epoch")))


def select_mixed_documents(
    docs: DataFrame, mixture: Mixture, n_tokens: Column
) -> DataFrame:
    """The rows that `mix` selects, with all their columns, once for each `epoch` in which they are taken.

    Rows without an id go, and rows that share one stay or go together. A column `epoch` is replaced.
    """
    taken = (
        mix(docs.where("doc_id IS NOT NULL"), mixture, n_tokens)
        .select("doc_id", "epoch")
        .distinct()
    )
    return matched(docs.drop("epoch"), taken, "doc_id")


def build_token_counts(
    docs: DataFrame, mixture: Mixture, n_tokens: Column
) -> DataFrame:
    """The `doc_id`, leaf and `n_tokens` of each document that has tokens."""
    domains = create_local_dataframe(
        docs.sparkSession, mixture.domains.items(), "source string, domain string"
    )
    # Behind a generator, the count is not computed a second time for the filter.
    counted = explode_outer(array(n_tokens.cast("long"))).alias("n_tokens")
    rows = docs.select(
        "doc_id", col("lang").cast("string"), col("source").cast("string"), counted
    )
    domain = coalesce("domain", lit(mixture.other_domain)).alias("domain")
    placed = rows.where("n_tokens > 0").join(broadcast(domains), "source", "left")
    return placed.select("doc_id", domain, "lang", "source", "n_tokens")


def compute_quotas(entries: DataFrame, mixture: Mixture) -> DataFrame:
    """For each leaf of a `ledger` that isn't left out, its `supply` of tokens and the `quota` to take from it."""
    leaves = materialize(
        _add_level_weights(
            entries.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("supply")), mixture
        )
    )
    budget = mixture.tokens
    if budget is None:
        budget = mixture.share * (leaves.agg(F.sum("supply")).first()[0] or 0)

    leaves = leaves.where(least(*(f"{level}_weight" for level in LEVELS)) > 0)
    capacity = F.sum("supply").cast("double") * mixture.max_epochs
    parents = None
    for depth, level in enumerate(LEVELS):
        above = LEVELS[:depth]
        nodes = leaves.groupBy(*above, level).agg(
            F.max(f"{level}_weight").alias("weight"), capacity.alias("capacity")
        )
        nodes = (
            lookup_join(nodes, parents, above, nulls_match=True)
            if above
            else nodes.withColumn("budget", lit(budget))
        )
        parents = _allocate_budget(nodes, above, level)
    budgeted = lookup_join(leaves, parents, LEVELS, nulls_match=True)
    return budgeted.select(
        *LEVELS, "supply", F.round("budget").cast("long").alias("quota")
    )


def _paths(
    nodes: Mapping[str, Any], parent: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], float]]:
    """The path and weight of each node of a tree."""
    for name, node in nodes.items():
        weight, children = (
            (node["weight"], node["children"])
            if isinstance(node, Mapping)
            else (node, {})
        )
        yield (*parent, name), weight
        yield from _paths(children, (*parent, name))


def _add_level_weights(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the weight of each leaf's node at every level."""
    for depth, level in enumerate(LEVELS, 1):
        path, weight = list(LEVELS[:depth]), f"{level}_weight"
        rows = [
            (*node, value)
            for node, value in mixture.weights.items()
            if len(node) == depth
        ]
        schema = ", ".join([*(f"{name} string" for name in path), f"{weight} double"])
        named = create_local_dataframe(leaves.sparkSession, rows, schema)
        leaves = leaves.join(broadcast(named), path, "left").fillna(
            {weight: mixture.default_weight}
        )
    return leaves


def _allocate_budget(nodes: DataFrame, parent: Sequence[str], level: str) -> DataFrame:
    """Turn the parent's `budget` into each node's own: the same tokens per `weight` for all, up to their `capacity`.

    Siblings run dry in the order of capacity per weight. Supposing that just those before one have
    done so gives a rate for the others, and the highest of these rates is the true one.
    """
    siblings = Window.partitionBy(*parent)
    order = [col("capacity") / col("weight"), col(level)]
    spent = F.sum("capacity").over(siblings.orderBy(*order)) - col("capacity")
    weight_left = F.sum("weight").over(siblings.orderBy(*(key.desc() for key in order)))
    rates = nodes.withColumn("rate", (col("budget") - spent) / weight_left)
    own = least(col("capacity"), col("weight") * F.max("rate").over(siblings))
    return rates.select(*parent, level, own.alias("budget"))
