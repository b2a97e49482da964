"""Exact matching of accounts on contact details, and fuzzy matching on name and location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.text import digits, normalize_text, normalize_name
from tillhouse.operators.components import components, build_shared_value_edges
from tillhouse.operators.joins import lookup_join, matched
from tillhouse.sources.scratch import materialize

_PROFILE_COLUMNS = ["name", "city", "country"]

# Length of the name prefix used for blocking. Candidate pairs are then compared on the full name.
MAX_INDEXED_CHARS = 48


def cluster_customers(customers: DataFrame) -> DataFrame:
    """Cluster customers into connected components linked by shared emails or phone numbers."""
    contacts = materialize(
        customers.select(
            "customer_id",
            normalize_text("email").alias("email"),
            digits("phone").alias("phone"),
        )
    )
    contact_keys = (
        contacts.unpivot("customer_id", ["email", "phone"], "kind", "value")
        .dropna()
        .select("customer_id", concat("kind", "value").alias("contact"))
    )
    members = components(
        build_shared_value_edges(contact_keys, "customer_id", "contact")
    ).toDF("customer_id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    assignments = lookup_join(
        contacts.select("customer_id"), members, "customer_id"
    ).withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    return lookup_join(assignments, cluster_sizes, "cluster_id").fillna(
        {"cluster_size": 1}
    )


def lookalikes(
    customer_history: DataFrame, clusters: DataFrame, min_similarity: float = 0.85
) -> DataFrame:
    """Find groups of accounts that fuzzy-match on name and city but span multiple contact clusters.

    `customer_history` holds every name and location the accounts have had, since people who move
    tend to update only one of their accounts. `clusters` is the output of `cluster_customers`.
    Returns one row per matched account with its `cluster_id`, its `person_id` (the smallest account
    ID in its connected component of matches) and that person's `account_count`.

    Names are compared ignoring case, accents and punctuation. Two names match if they are equal or
    one typo apart (a character deleted, inserted, substituted or moved), and their similarity
    (1 - edit distance / longer length) is at least `min_similarity`. Countries must match unless null.

    Blocking avoids an all-pairs comparison. Accounts with the same name and location share a profile,
    and two profiles are compared only if their name prefixes match after at most one deletion from each.
    """
    normalized = customer_history.select(
        "customer_id",
        concat(
            normalize_name("first_name"), lit(" "), normalize_name("last_name")
        ).alias("name"),
        normalize_name("city").alias("city"),
        normalize_name("country").alias("country"),
    )
    accounts = materialize(
        normalized.dropna(subset=["customer_id", "name", "city"]).distinct()
    )
    profiles = materialize(
        accounts.groupBy(*_PROFILE_COLUMNS).agg(
            F.min("customer_id").alias("first_account")
        )
    )

    exact_edges = build_shared_value_edges(
        accounts.withColumn("profile", struct(*_PROFILE_COLUMNS)),
        "customer_id",
        "profile",
    )
    non_roots = components(
        exact_edges.unionByName(_link_similar_profiles(profiles, min_similarity))
    )
    members = non_roots.union(non_roots.select("root", "root").distinct()).toDF(
        "customer_id", "person_id"
    )
    members = materialize(
        members.join(clusters.select("customer_id", "cluster_id"), "customer_id")
    )
    spans_clusters = (F.min("cluster_id") < F.max("cluster_id")).alias("unlinked")
    people = (
        members.groupBy("person_id")
        .agg(count("*").alias("account_count"), spans_clusters)
        .where("unlinked")
    )
    return matched(members, people, "person_id").drop("unlinked")


def _link_similar_profiles(profiles: DataFrame, min_similarity: float) -> DataFrame:
    """Build edges between similar profiles, each represented by its smallest account ID."""
    profiles = profiles.withColumn("profile_id", xxhash64(*_PROFILE_COLUMNS))

    # Position 0 deletes nothing. Names too short to meet the threshold after one edit need no deletion variants.
    max_position = when(
        1 - 1 / (length("name") + 1) >= min_similarity, length("start")
    ).otherwise(0)
    variant_sql = (
        f"left(left(start, at - 1) || substr(start, at + 1), {MAX_INDEXED_CHARS})"
    )
    blocking_keys = (
        profiles.withColumn("start", left("name", lit(MAX_INDEXED_CHARS + 1)))
        .withColumn("at", explode(sequence(lit(0), max_position)))
        .selectExpr("profile_id", f"xxhash64(city, {variant_sql}) AS spelling")
        .distinct()
    )
    candidate_pairs = (
        blocking_keys.join(
            blocking_keys.withColumnRenamed("profile_id", "other_profile_id"),
            "spelling",
        )
        .where("profile_id < other_profile_id")
        .select("profile_id", "other_profile_id")
        .distinct()
    )
    distance_sql = "IF(name = other_name, 0, levenshtein(name, other_name, 2))"
    return (
        candidate_pairs.join(profiles, "profile_id")
        .join(
            profiles.toDF(*(f"other_{name}" for name in profiles.columns)),
            "other_profile_id",
        )
        .where("city = other_city AND coalesce(country = other_country, true)")
        .where(
            expr(
                f"1 - {distance_sql} / greatest(length(name), length(other_name))"
            ).between(min_similarity, 1)
        )
        .selectExpr(
            "greatest(first_account, other_first_account) AS high",
            "least(first_account, other_first_account) AS low",
        )
        .where("high > low")
    )
