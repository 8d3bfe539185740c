"""Query plan properties required for the jobs to scale to large trip volumes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_matches_crosscheck, to_tuples
from tests.made_up import make_trip
from tripmart.catalogue import JOBS, JOBS_BY_TOPIC
from tripmart.operators import foreign_keys, numbering, sizing
from tripmart.operators.sampling import stratified_sample
from tripmart.sources.scratch import materialize
from tripmart.warehouse import adhoc


@pytest.mark.parametrize(
    "report",
    JOBS_BY_TOPIC["The twelve standard questions"],
    ids=lambda report: report.__name__,
)
def test_standard_report_scans_trips_once_and_aggregates_before_shuffle(
    spark, small_tables, capsys, report
):
    report(spark, small_tables).explain("formatted")
    nodes = re.split(r"\n(?=\(\d+\) )", capsys.readouterr().out)[1:]
    [scan] = [node for node in nodes if "raw_trips.parquet" in node]
    assert re.search(
        r"PushedFilters: .*LessThan\(tpep_pickup_datetime.*LessThan\(fare_amount", scan
    )
    assert "store_and_fwd_flag" not in scan and "tolls_amount" not in scan
    first_shuffle_index = next(
        index for index, node in enumerate(nodes) if re.match(r"\(\d+\) Exchange", node)
    )
    assert "partial_sum" in nodes[first_shuffle_index - 1]
    assert not any(re.search("Cartesian|NestedLoop|Python", node) for node in nodes)


def test_trip_id_generation_is_skipped_when_query_does_not_use_it(
    spark, small_tables, capsys
):
    JOBS["adhoc_star_sql"](spark, small_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("raw_trips.parquet") == 1 and "Window" not in plan


def test_id_generation_spreads_duplicate_trips_across_partitions(
    spark, deliver, monkeypatch
):
    monkeypatch.setattr(adhoc, "ROWS_PER_SLICE", 50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        query = "SELECT trip_id, spark_partition_id() FROM fact_trip"
        partition_by_id = dict(
            to_tuples(adhoc.adhoc_star_sql(spark, deliver([make_trip()] * 1000), query))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        sorted(partition_by_id) == list(range(1, 1001))
        and max(Counter(partition_by_id.values()).values()) < 800
    )


def test_duration_trimming_uses_no_python_udfs(spark, small_tables, capsys):
    JOBS["route_trimmed_duration"](spark, small_tables).explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_stratified_sample_shuffles_only_sampled_rows(spark):
    df = materialize(
        spark.range(20_000).selectExpr(
            "id % 2 AS stratum", "sha2(string(id), 256) AS wide"
        )
    )
    sample = stratified_sample(df, ["stratum"], one_in=100, seed=0)
    assert (
        max(collect_plan_metrics(sample, "Exchange", "shuffleRecordsWritten"))
        <= 200
        == sample.count()
    )


def test_single_month_report_skips_other_months_in_warehouse_scan(
    spark, deliver, output
):
    trips = [
        make_trip(f"2024-0{month}-10", source_file=f"month {month}")
        for month in (1, 2, 3)
    ] * 100
    JOBS["load_warehouse"](spark, deliver(trips), output)
    assert collect_plan_metrics(
        JOBS["january_days"](spark, output), "Scan parquet", "numOutputRows"
    ) == [100]


def collect_plan_metrics(df: DataFrame, node_name: str, metric_name: str) -> list[int]:
    """Execute the query and return the metric's value for each physical plan node with the given name."""
    df.collect()
    values = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().strip() == node_name:
            values.append(node.metrics().apply(metric_name).value())
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return values


@pytest.fixture
def nothing_is_small(spark, monkeypatch) -> Iterator[None]:
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(foreign_keys, "MAX_INLINED_KEYS", 0)
    monkeypatch.setattr(numbering, "MAX_BROADCAST_FILES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_warehouse",
        "orphan_codes",
        "match_fare_reversals",
        "trips_in_progress",
        "fare_outliers",
        "borough_revenue_as_of",
        "stream_daily_top_zones",
    ],
)
def test_job_results_are_unchanged_with_broadcast_disabled(
    spark, awkward_tables, nothing_is_small, name
):
    assert_matches_crosscheck(
        JOBS[name](spark, awkward_tables), JOBS[name], awkward_tables
    )
