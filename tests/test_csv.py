"""Test strict CSV parsing. The malformed records are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests import made_up
from tests.comparison import assert_matches_sql, create_duckdb_connection
from tests.support import STRESS_SETTINGS, assert_rows, create_session_with_settings
from tillhouse import catalog
from tillhouse.plans.raw import queries
from tillhouse.sources import archive
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.csv_rules import strict_cast
from tillhouse.sources.deliveries import Delivery
from tillhouse.sources.schema import TableSpec

NOTES = TableSpec(
    "notes", "id", {"id": "bigint", "title": "varchar(20)", "body": "varchar(20)"}
)

PARSING_CASES = {
    "bigint": {
        "-007": -7,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", " 7", "+7", "7.0", "1e3", "7\n", "٧", ""]
        ),
    },
    "decimal(4,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "12.5": Decimal("12.50"),
        "0" * 50 + "1." + "4" * 50: Decimal("1.44"),
        **dict.fromkeys(["99.995", ".5", "5.", "1e1", "NaN"]),
    },
    "timestamp_ntz": {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
        **dict.fromkeys(
            [
                "2026-02-29 00:00:00",
                "0000-01-01 00:00:00",
                "2026-01-01 24:00:00",
                "2026-01-01",
            ]
        ),
        **dict.fromkeys(
            ["2026-01-01 23:59:60", "2026-01-01T00:00:00", "2026-01-01 00:00:00.5"]
        ),
    },
    "varchar(2)": {"🙂🙂": "🙂🙂", " a": " a", "ab ": None, "": None},
}


def read_valid_records(spark, folder, **options):
    return (
        read_csv(spark, str(folder), NOTES, **options)
        .where("is_good")
        .select(*NOTES.columns)
    )


@pytest.mark.parametrize("kind", PARSING_CASES)
def test_strict_cast_accepts_only_exact_formats(spark, kind):
    texts_df = spark.createDataFrame(
        [(text,) for text in PARSING_CASES[kind]], "text string"
    )
    assert (
        dict(texts_df.select("text", strict_cast(col("text"), kind)).collect())
        == PARSING_CASES[kind]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "alphabet", ['a1 é,"\\#', 'a1 é,"\\\n\n'], ids=["single lines", "line breaks"]
)
def test_records_round_trip_across_input_splits(spark, tmp_path, alphabet, line_end):
    rng = random.Random(8)

    def generate_text():
        return "".join(rng.choices(alphabet, k=rng.randrange(9))) or None

    rows = [(row_id, generate_text(), generate_text()) for row_id in range(400)]
    with (tmp_path / "notes.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([NOTES.columns, *rows])
    session = create_session_with_settings(
        spark, STRESS_SETTINGS | {"spark.sql.files.maxPartitionBytes": "1000"}
    )
    assert_rows(read_valid_records(session, tmp_path, multiline=True), rows)


def test_malformed_record_does_not_affect_adjacent_records(spark, tmp_path):
    malformed = [
        '9,"unclosed,x',
        '9,stray"quote,x',
        '9,"closed"early,x',
        "9,short",
        "9,too,many,fields",
        "",
        "x,y,z",
    ]
    valid = {
        "1,plain,text": (1, "plain", "text"),
        '2,"two\nlines",""': (2, "two\nlines", None),
    }
    records = [
        "id,title,body",
        *(record for bad_record in malformed for record in (bad_record, *valid)),
    ]
    (tmp_path / "notes.csv").write_text("\n".join(records))
    actual = (
        read_csv(spark, str(tmp_path), NOTES, multiline=True).drop("file").collect()
    )
    assert sorted(row[:3] for row in actual if row.is_good) == sorted(
        [*valid.values()] * len(malformed)
    )
    assert sum(not row.is_good for row in actual) == len(malformed)


def test_parses_field_with_thousands_of_quotes_and_line_breaks(spark, tmp_path):
    long_text = 'she said "so", twice\n\n' * 20_000
    with (tmp_path / "essays.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [("id", "body"), (1, long_text), (2, "short")]
        )
    spec = TableSpec("essays", "id", {"id": "bigint", "body": "varchar(1000000)"})
    result_df = read_csv(spark, str(tmp_path), spec, multiline=True)
    assert_rows(result_df.drop("file"), [(1, long_text, True), (2, "short", True)])


def test_quoted_line_break_is_invalid_without_multiline(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(
        b'id,title,body\n1,"a\nb",c\n2,"a\rb",c\n3,NULL,c\n'
    )
    assert_rows(read_valid_records(spark, tmp_path), [(3, "NULL", "c")])


def test_files_are_found_by_exact_table_name(spark, tmp_path):
    for name in (
        "orders.csv",
        "stores_2.csv",
        "products/any [1].csv",
        "order_items_old.csv",
        "customers.txt",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("header\n")
    tables = ["orders", "stores", "products", "order_items", "customers"]
    delivery = Delivery(str(tmp_path))
    assert delivery.missing_tables(spark, tables) == ["order_items", "customers"]
    assert_rows(
        delivery.list_files(spark, tables).drop("path"),
        [(table, 7) for table in tables[:3]],
    )


@pytest.mark.parametrize("query", [queries.source_manifest, queries.csv_scan_multiline])
def test_restoring_files_in_chunks_preserves_results(
    spark, awkward_data, monkeypatch, query
):
    monkeypatch.setattr(archive, "PIECE_RECORDS", 4)
    assert_matches_sql(
        query(spark, awkward_data),
        create_duckdb_connection(awkward_data),
        catalog.get_query_sql(query),
    )


def customer(first_name="Al", last_name="Wren", flag="Y"):
    return f"7,{first_name},{last_name},,,,,,2026-01-01 00:00:00,,{flag}"


MALFORMED_RECORDS = {
    "return": customer(flag="Y\r"),
    "quoted_return": customer(flag='"Y"\r'),
    "unclosed": customer(last_name='"Bo'),
    "stray": customer(last_name='Do"'),
    "bare_break": f"{customer()}\n{customer()}",
    "hiding": f'1,"\n{customer()}\n"',
    "long": f"{customer()},",
    "short": "7,Al",
    "blank": "",
    "untyped": f"x{customer()}",
}


@pytest.fixture(scope="module")
def damaged_data(spark, tmp_path_factory):
    """Write a dataset with four deliveries.

    They contain, in order: valid records, a lone carriage return, two stray quotes that balance
    across records, and every pair of malformed records.
    """
    valid = [customer(), customer('"two\nlines"'), customer(flag="\r")]
    all_cases = {
        **{
            name: [customer(), record, customer()]
            for name, record in MALFORMED_RECORDS.items()
        },
        **{
            f"{a}-{b}": [MALFORMED_RECORDS[a], *valid, MALFORMED_RECORDS[b]]
            for a, b in product(MALFORMED_RECORDS, repeat=2)
        },
    }
    paired_quotes = [MALFORMED_RECORDS["unclosed"], MALFORMED_RECORDS["stray"]]
    deliveries = [
        {"a": valid},
        {"a": [MALFORMED_RECORDS["return"]]},
        {"odd name": paired_quotes},
        all_cases,
    ]
    files = {}
    for day, customer_files in enumerate(deliveries, 1):
        files |= {
            (date(2026, 1, day), table, "none.csv"): [] for table in made_up.SOURCES
        }
        files |= {
            (date(2026, 1, day), "customers", f"{name}.csv"): records
            for name, records in customer_files.items()
        }
    return made_up.write_dataset(
        tmp_path_factory.mktemp("damaged"),
        {"csv_records": made_up.build_archive(files)},
    )


@pytest.mark.parametrize(
    "name",
    [
        "csv_scan_multiline",
        "bootstrap_load",
        "bootstrap_load_recreate",
        "schema_enforce",
        "load_refusal_report",
    ],
)
def test_readers_match_reference_sql_on_single_and_paired_malformed_records(
    spark, damaged_data, name
):
    query = getattr(queries, name)
    assert_matches_sql(
        query(spark, damaged_data),
        create_duckdb_connection(damaged_data),
        catalog.get_query_sql(query),
    )


@pytest.mark.parametrize("crlf", [True, False])
def test_record_parsing_is_independent_of_other_records_in_file(spark, tmp_path, crlf):
    rng = random.Random(9)
    fields = [
        "",
        '""',
        " a ",
        '" "',
        '"a,b"',
        '""""',
        "\\",
        '"\\"',
        "#",
        "\ufeff",
        "é",
        "\t",
        "x" * 21,
        "\r",
    ]
    records = [
        ",".join([str(row_id), *rng.choices(fields, k=rng.choice([1, 2, 2, 2, 3]))])
        for row_id in range(120)
    ]
    for folder, extra_line in {"alone": "", "beside_junk": 'junk"\n'}.items():
        (tmp_path / folder).mkdir()
        for row_id, record in enumerate(records):
            (tmp_path / folder / f"{row_id}.csv").write_bytes(
                f"id,title,body\n{record}\n{extra_line}".encode()
            )
    isolated_df, mixed_df = (
        read_valid_records(spark, path, multiline=True, crlf=crlf)
        for path in sorted(tmp_path.iterdir())
    )
    assert isolated_df.count() > 40
    assert_rows(isolated_df, mixed_df.collect())
