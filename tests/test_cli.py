"""Test the CLI end to end, from CSV files to the gold layer, on a small synthetic retail dataset."""

from __future__ import annotations

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from tests.support import assert_rows, day
from tillhouse import cli
from tillhouse.plans.retail import SOURCES
from tillhouse.streaming.ingest import read_bronze

RECORDS = {
    "customers": ["1,Ada,Oakenshaw,ada@example.test,555-0100,Lyon,Rhone,FR"],
    "stores": ["1,Corner Shop,Lyon,Rhone,FR"],
    "products": ['1,"Tea, green",Pantry,Leaf,2.5'],
    "employees": [
        "1,1,Bo,Wren,bo@example.test,Clerk,100",
        "2,1,Cy,Wren,cy@example.test,Clerk,100",
    ],
    "orders": [
        "1,1,1,2026-01-01 00:00:00,card,Completed,5",
        "2,1,1,2026-01-01 00:00:00,cash,Pending,0",
    ],
    "order_items": ["1,1,1,2,2.5,5"],
}


@pytest.fixture
def delivery(tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    for name, records in RECORDS.items():
        lines = [f"{record},{day(1)},{day(1)},Y" for record in records]
        (folder / f"{name}.csv").write_text(
            "\n".join([",".join(SOURCES[name].columns), *lines]) + "\n"
        )
    return folder


@pytest.fixture
def run(warehouse):
    return lambda *args: cli.main([*map(str, args), "--warehouse", warehouse.root])


def get_table_versions(warehouse):
    return {name: table.edition() for (_, name), table in warehouse.tables().items()}


def test_incomplete_delivery_creates_no_tables(run, warehouse, delivery, capsys):
    for name in ("stores", "orders"):
        (delivery / f"{name}.csv").unlink()
    assert run("load", "--input", delivery) == 1
    assert capsys.readouterr().out.count(": missing") == 2
    assert not warehouse.tables()


def test_load_fails_on_malformed_or_empty_table(run, warehouse, delivery):
    assert run("load", "--input", delivery) == 0
    (delivery / "orders.csv").write_text("the,header\nnot,an order\n")
    (delivery / "stores.csv").write_text("header\n")
    assert run("load", "--input", delivery) == 1
    assert [
        warehouse.table("raw", name).read().count() for name in ("orders", "stores")
    ] == [2, 0]


def test_rejected_load_reports_file_column_reason_and_value(
    spark, run, delivery, tmp_path, capsys
):
    (delivery / "products").mkdir()
    (delivery / "products" / "new + old.csv").write_text(
        "header\n2,Jam,Pantry,Leaf,1.5O,,,Y\n" + "3,short\n" * 2
    )
    assert run("load", "--input", delivery) == 1
    assert "1.5O" in capsys.readouterr().out

    assert run("load", "--input", delivery, "--report", tmp_path / "report") == 1
    expected = [
        ("products", "new + old.csv", "price", "bad_decimal", "1.5O", 1),
        ("products", "new + old.csv", "*", "malformed", "3,short", 2),
        ("products", None, None, "empty", None, 0),
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "report")), expected)


def test_query_command_writes_parquet_output(spark, awkward_data, tmp_path):
    output = str(tmp_path / "report")
    assert (
        cli.main(
            [
                "query",
                "revenue_by_store_category",
                "--data",
                awkward_data,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output).where("revenue > 0").count() > 0
