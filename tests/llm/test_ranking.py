from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.llm import ranking
from tripmart.sources.scratch import materialize


def test_tied_rows_get_consecutive_ranks_across_partitions(spark, monkeypatch):
    partition_sizes = []

    def materialize_spy(df, **kwargs):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return materialize(df, **kwargs)

    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    skewed_df = spark.range(4000, numPartitions=16).selectExpr(
        "IF(id % 10 = 0, id, 2005) AS value"
    )
    values, ranks = zip(
        *ranking.with_global_rank(skewed_df, "value").orderBy("rank").collect()
    )
    assert ranks == tuple(range(4000)) and list(values) == sorted(
        row.value for row in skewed_df.collect()
    )
    assert max(partition_sizes) < 2000
