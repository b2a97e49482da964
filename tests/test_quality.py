"""Tests for data quality checks, their severity thresholds, and quality gates."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import assert_rows, day
from tillhouse.operators import quality


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        [(1, 5), (1, 0), (1, -1), (None, None), (None, 3), (2, 1)], "id int, price int"
    )


def test_gate_runs_all_checks_and_fails_on_any_error(spark, rows):
    rules = [
        quality.not_null("id"),
        quality.unique("id"),
        quality.RowCheck("positive", "price", "price > 0"),
        quality.known("id", spark.range(2, 3)),
        quality.not_empty(),
    ]
    report = quality.gate(
        {"full": rows, "void": rows.limit(0)}, {"full": rules, "void": rules}
    )
    expected_failures = {"full": [2, 1, 2, 1, 0], "void": [0, 0, 0, 0, 1]}
    assert_rows(
        report.drop("column_name"),
        (
            (name, rule.name, count, "error" if count else "pass", False)
            for name in expected_failures
            for rule, count in zip(rules, expected_failures[name], strict=True)
        ),
    )


@pytest.mark.parametrize(
    ("grading", "status"),
    [
        ({"warn_above": 2, "error_above": 2}, "pass"),
        ({"warn_above": 1, "error_above": 2}, "warn"),
        ({"warn_above": 1, "error_above": 1}, "error"),
        ({"severity": "warn"}, "warn"),
    ],
)
def test_status_depends_on_thresholds_and_severity(rows, grading, status):
    report = quality.gate({"rows": rows}, {"rows": [quality.not_null("id", **grading)]})
    assert_rows(report.select("status", "may_proceed"), [(status, status != "error")])


def test_rejects_invalid_severity():
    with pytest.raises(ValueError, match="severity"):
        quality.not_null("id", severity="warning")


def test_freshness_is_measured_in_whole_seconds(spark):
    latest = {
        "ahead": day(11),
        "just": day(9) - timedelta(seconds=0.9),
        "old": day(7),
        "stale": day(6),
        "none": None,
    }
    sources = {
        name: spark.createDataFrame([(ts,)], "time timestamp_ntz")
        for name, ts in latest.items()
    }
    report = quality.check_freshness(
        sources, "time", day(10), timedelta(days=1), timedelta(days=3)
    )
    expected = [
        ("ahead", -86_400, "pass"),
        ("just", 86_400, "pass"),
        ("old", 259_200, "warn"),
        ("stale", 345_600, "error"),
        ("none", None, "error"),
    ]
    assert_rows(report.drop("newest"), expected)
