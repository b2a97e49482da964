"""Test clustering and fuzzy matching against an all-pairs comparison, plus PII erasure. All people are fictional."""

from __future__ import annotations

import random
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.comparison import run_sql
from tests.support import SimulatedCrash, assert_rows, day, stopping
from tillhouse.identity import accounts, erasure, queries
from tillhouse.operators.components import components
from tillhouse.sources.scratch import get_shared_folder

SCHEMA = "customer_id bigint, first_name string, last_name string, city string, country string, email string"


def customers(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "CAST(NULL AS string) AS phone"
    )


def find_fuzzy_matches(df, history_rows=()):
    return accounts.lookalikes(
        df.union(customers(df.sparkSession, history_rows)),
        accounts.cluster_customers(df),
    )


def test_connected_components_label_long_chains_and_stars_with_smallest_node(spark):
    nodes = random.Random(6).sample(range(10_000), 400)
    chain, star = nodes[:300], nodes[300:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star[1:])]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert_rows(components(edges_df), expected)


def test_fuzzy_matching_tolerates_typos_but_not_different_locations(spark):
    rows = [
        (1, "Zoë", "Marchbanks", "Lyon", "FR", "zoe@example.test"),
        (2, " zoe", "MARCHBANKS", "lyon ", None, None),
        (3, "Zoe", "Marchbnks", "Lyon", "FR", ""),
        (4, "Zoe", "Marchbanks", "Nice", "FR", None),
        (5, "Ilse", "Quarrington", "Lyon", "FR", "ilse@example.test"),
        (6, "Ilse", "Quarrington", "Lyon", "FR", " ILSE@example.test"),
        (7, "Ilse", "Quarrington", "Lyon", "US", None),
        (8, None, None, "Lyon", "FR", None),
        (9, "", "?", "Lyon", "FR", None),
    ]
    matches = find_fuzzy_matches(customers(spark, rows))
    assert_rows(matches.select("customer_id", "person_id"), [(1, 1), (2, 1), (3, 1)])


def test_account_pairs_with_similar_names_resolve_to_one_person(spark):
    note = "pasted note " * 500
    names = [
        "Marchbanks",
        "Marchbanks",
        "Marchbnks",
        "Marchbnks",
        f"{note}a",
        f"{note[1:]}a",
        f"{note}other",
    ]
    rows = [
        (customer_id, "Zoe", name, "Lyon", "FR", None)
        for customer_id, name in enumerate(names)
    ]
    matches = find_fuzzy_matches(customers(spark, rows))
    expected = [
        *((customer_id, 0, 4) for customer_id in range(4)),
        (4, 4, 2),
        (5, 4, 2),
    ]
    assert_rows(matches.select("customer_id", "person_id", "account_count"), expected)


def test_fuzzy_matching_uses_previous_city_and_excludes_self_matches(spark):
    def make_row(customer_id, last_name, city):
        return customer_id, "Philippa", last_name, city, "FR", None

    rows = [
        make_row(1, "Oakenshaw", "Nice"),
        make_row(2, "Oakenshaw", "Lyon"),
        make_row(3, "Featherstone", "Lyon"),
    ]
    matches = find_fuzzy_matches(
        customers(spark, rows),
        [make_row(1, "Oakenshaw", "Lyon"), make_row(3, "Fetherstone", "Lyon")],
    )
    assert_rows(matches.select("customer_id", "person_id"), [(1, 1), (2, 1)])


def test_fuzzy_matching_agrees_with_all_pairs_comparison(spark, empty_data):
    rng = random.Random(7)

    def add_typo(name):
        pos = rng.randrange(len(name))
        return (
            name[:pos]
            + rng.choice(["", "x", name[pos], name[pos] * 2])
            + name[pos + rng.choice([1, 1, 2]) :]
        )

    rows = [
        (
            customer_id,
            rng.choice(["al", "philippa"]),
            add_typo(rng.choice(["wren", "oakenshaw", "featherstone"])),
            rng.choice(["lyon", "nice", None]),
            rng.choice(["fr", "fr", "be", None]),
            rng.choice(
                [None, "shared@example.test", f"{customer_id // 2}@example.test"]
            ),
        )
        for customer_id in range(200)
    ]
    df = customers(spark, rows)
    all_pairs_sql = """
        WITH named AS (
            SELECT *, first_name || ' ' || last_name AS name,
                   [left(name, i) || name[i + 2:] FOR i IN range(length(name) + 1)] AS shortened
            FROM people
        )
        SELECT a.customer_id, b.customer_id AS partner
        FROM named a JOIN named b USING (city)
        WHERE a.customer_id <> b.customer_id
          AND coalesce(a.country = b.country, true) AND list_has_any(a.shortened, b.shortened)
          AND levenshtein(a.name, b.name) / greatest(length(a.name), length(b.name)) <= 0.15
    """
    pairs = run_sql(empty_data, all_pairs_sql, people=df.toArrow()).values.tolist()
    person_ids = list(range(len(rows)))
    while any(person_ids[left] > person_ids[right] for left, right in pairs):
        for left, right in pairs:
            person_ids[left] = min(person_ids[left], person_ids[right])
    contacts = [
        {row[5] or row[0] for row in rows if person_ids[row[0]] == person_id}
        for person_id in person_ids
    ]
    expected = [
        (i, person_id) for i, person_id in enumerate(person_ids) if len(contacts[i]) > 1
    ]
    assert len(expected) > 30
    assert_rows(find_fuzzy_matches(df).select("customer_id", "person_id"), expected)


def test_erasure_resumes_after_crash_and_is_idempotent(spark, warehouse):
    rows = [
        (1, "Ada", "", "Lyon", "FR", "ada@example.test"),
        (2, "Bo", *[None] * 4),
        (None, "Cy", *[None] * 4),
    ]
    tables = [warehouse.table("layer", name) for name in ("first", "second")]
    for table in [*tables, tables[0]]:
        table.append(customers(spark, rows), "reached")
    keys = spark.createDataFrame([(1,), (1,), (None,)], "customer_id bigint")
    with stopping(after=1), pytest.raises(SimulatedCrash):
        erasure.erase_pii(tables, keys)

    superseded = erasure.erase_pii(tables, keys)
    assert len(superseded) == 4 and erasure.erase_pii(tables, keys) == superseded
    for table, copies in zip(tables, (2, 1)):
        assert table.position() == "reached"
        assert_rows(
            table.read().drop("phone"),
            [(1, None, None, "Lyon", "FR", None), *rows[1:]] * copies,
        )


def test_erased_name_is_absent_from_all_written_files(spark, tmp_path):
    def make_change(change_id, **values):
        return {
            "customer_id": 1,
            "change_id": change_id,
            "load_date": day(change_id).date(),
            **values,
        }

    changes = [
        make_change(n, updated_timestamp=day(n), first_name="Zebedee", is_active=" n")
        for n in (100, 140, 170)
    ]
    data_dir = made_up.write_dataset(
        tmp_path,
        {"bronze_customers": changes, "bronze_orders": [make_change(1, order_id=1)]},
    )
    scratch_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_paths = set(scratch_dir.iterdir())
    assert_rows(
        queries.customer_erasure(spark, data_dir)
        .groupBy()
        .sum("values_before", "values_after"),
        [(8, 0)],
    )
    written_files = [
        file
        for path in set(scratch_dir.iterdir()) - existing_paths
        for file in path.rglob("*.parquet")
    ]
    assert written_files and not any(
        "Zebedee" in str(pq.read_table(file).to_pylist()) for file in written_files
    )
