"""Test the reusable DataFrame operators, especially the code paths that only large inputs trigger."""

from __future__ import annotations

import random
from itertools import accumulate
from math import ceil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import column, to_tuples
from tripmart.operators import foreign_keys, numbering, sizing
from tripmart.operators.foreign_keys import ForeignKey, build_foreign_key_rules
from tripmart.operators.numbering import RowPositions, with_row_address
from tripmart.operators.quantiles import compute_quantiles
from tripmart.operators.running_totals import with_range_slice, with_running_total
from tripmart.sources.schemas import BIGINT, struct
from tripmart.sources.scratch import create_local_table, materialize


@pytest.mark.parametrize(
    "is_left_out", ["id % 3 = 0", "id < 400", "id >= 990", "id <> 500", "true"]
)
@pytest.mark.parametrize("is_large", [False, True])
def test_retained_rows_are_numbered_from_one_without_gaps(
    spark, monkeypatch, is_left_out, is_large
):
    if is_large:
        monkeypatch.setattr(numbering, "POSITIONS_PER_SLICE", 7)
        monkeypatch.setattr(numbering, "MAX_BROADCAST_FILES", 0)
    df = with_row_address(materialize(spark.range(1000, numPartitions=5)))
    retained_df = df.where(f"NOT ({is_left_out})")
    ids = column(retained_df, "id")
    positions = RowPositions(df)
    renumbered_df = positions.moving(
        retained_df, len(ids), left_out=df.where(is_left_out)
    )
    position_by_id = dict(
        to_tuples(
            positions.staying(retained_df, len(ids))
            .unionByName(renumbered_df)
            .select("id", "position")
        )
    )
    assert sorted(position_by_id) == ids
    assert sorted(position_by_id.values()) == list(range(1, len(ids) + 1))


def test_row_positions_are_independent_of_file_splits(spark, tmp_path):
    pq.write_table(
        pa.table({"id": range(1, 5001)}), tmp_path / "ids.parquet", row_group_size=100
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = with_row_address(spark.read.parquet(str(tmp_path)))
        assert df.selectExpr("spark_partition_id()").distinct().count() > 5
        assert (
            RowPositions(df)
            .placed(df.where("id > 1234"))
            .where("position = id")
            .count()
            == 5000 - 1234
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_running_totals_carry_across_range_partitions_of_skewed_key(spark):
    skewed_df = spark.range(3000).selectExpr(
        "IF(id % 10 < 8, 0, id % 10) AS key", "id", "id % 7 - 2 AS amount"
    )
    partitioned_df = materialize(
        skewed_df.repartitionByRange(9, "key", "id").selectExpr(
            "*", "spark_partition_id() AS slice"
        )
    )
    for df in partitioned_df, with_range_slice(skewed_df, ["key"], ["id"]):
        rows = with_running_total(df, ["key"], ["id"], "amount").orderBy("id").collect()
        for key in 0, 8, 9:
            group = [row for row in rows if row.key == key]
            expected = list(accumulate(row.amount for row in group))
            assert [row.running_total for row in group] == expected
            assert {row.group_total for row in group} == {expected[-1]}


def test_quantiles_use_nearest_rank_method(spark):
    rng = random.Random(0)
    groups = {size: sorted(rng.choices(range(12), k=size)) for size in range(1, 42)}
    rows = [(size, value) for size, values in groups.items() for value in values]
    result_df = compute_quantiles(
        create_local_table(spark, rows, struct(key=BIGINT, value=BIGINT)),
        ["key"],
        "value",
        {"a": 25, "b": 95},
    )
    expected = [
        (n, n, values[ceil(25 * n / 100) - 1], values[ceil(95 * n / 100) - 1])
        for n, values in groups.items()
    ]
    assert sorted(to_tuples(result_df)) == expected


@pytest.mark.parametrize(
    "keys", [[], [1, 2, 3], [2, 2, 4], [-(2**63), 2, None, 2**63 - 1]]
)
@pytest.mark.parametrize("most_inlined", [1, 100])
def test_foreign_key_rules_match_lookup_keys_whether_inlined_or_joined(
    spark, monkeypatch, keys, most_inlined
):
    monkeypatch.setattr(foreign_keys, "MAX_INLINED_KEYS", most_inlined)
    codes = [-(2**63), 0, 1, 2, 3, 4, None]
    tables = {"lookup": create_local_table(spark, zip(keys), struct(id=BIGINT))}
    df = create_local_table(spark, zip(codes), struct(code=BIGINT))
    flagged_df, rules = build_foreign_key_rules(
        df, {"known": ForeignKey("code", "lookup", "id")}, tables
    )
    assert (flagged_df.columns == df.columns) == (len(keys) <= most_inlined)
    assert column(flagged_df.where(rules["known"]), "code") == [
        code for code in codes[:-1] if code in keys
    ]


def test_broadcast_and_prefilter_apply_only_to_tables_of_known_small_size(
    spark, monkeypatch
):
    materialized_df = materialize(spark.range(10))
    unmaterialized_df = spark.range(100)
    assert sizing.broadcast_if_small(materialized_df) is not materialized_df
    assert (
        sizing.prefilter_by_keys(unmaterialized_df, materialized_df, ["id"]).count()
        == 10
    )
    assert sizing.broadcast_if_small(unmaterialized_df) is unmaterialized_df

    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 100)
    assert sizing.broadcast_if_small(materialized_df) is materialized_df
    assert (
        sizing.prefilter_by_keys(unmaterialized_df, materialized_df, ["id"])
        is unmaterialized_df
    )
