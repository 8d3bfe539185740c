"""Tests for the fact table's primary key check, which runs at the end of every load."""

from __future__ import annotations

from tests.compare import to_tuples
from tripmart.warehouse.constraints import TableRules, count_violations


def test_duplicate_and_null_ids_are_counted_without_a_sort(spark, capsys):
    unique_ids = [*range(-130, 130), 2**32, 2**63 - 1, -(2**63)]
    invalid_ids = [-65, -64, -1, 0, 31, 32, 63, 63, 64, 2**63 - 1, None, None]
    facts_df = spark.createDataFrame(
        [(trip_id,) for trip_id in unique_ids + invalid_ids], "trip_id long"
    )
    report_df = count_violations(
        {"facts": facts_df}, {"facts": TableRules(serial="trip_id")}
    )
    assert to_tuples(report_df) == [
        ("facts", "primary_key", len(unique_ids + invalid_ids), len(invalid_ids))
    ]
    report_df.explain()
    assert "Sort" not in capsys.readouterr().out
