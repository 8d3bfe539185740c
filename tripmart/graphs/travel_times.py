"""All-pairs shortest travel times between zones, based on observed routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.exact import hundredths_to_decimal
from tripmart.operators.quantiles import compute_quantiles
from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.scratch import materialize
from tripmart.warehouse.star import ROUTE, Source, Star

CHECKPOINT_INTERVAL = 4

# Path cost is centiminutes * TIME_WEIGHT + hop count, so the fastest path wins and hop count breaks ties.
TIME_WEIGHT = 2**24


def zone_travel_times(
    spark: SparkSession, source: Source, min_trips: int = 3
) -> DataFrame:
    """Find the fastest path from each zone to every reachable zone, including pairs with no direct trips.

    Edges are routes with at least ``min_trips`` trips, weighted by median duration.
    """
    trips = Star.of(spark, source).trips.where(
        "pickup_location_id <> dropoff_location_id"
    )
    edges = materialize(
        compute_quantiles(trips, ROUTE, "centiminutes", {"median": 50})
        .where(f"row_count >= {min_trips}")
        .selectExpr(
            "pickup_location_id AS origin",
            "dropoff_location_id AS destination",
            "median",
        )
    )
    paths = edges.selectExpr(
        "origin",
        "destination",
        f"median * {TIME_WEIGHT} + 1 AS cost",
        "true AS improved",
    )
    # Zero-cost self-loops carry existing paths into the next iteration unchanged.
    self_loops = edges.selectExpr(
        "destination AS via", "destination AS onward", "0L AS added"
    ).distinct()
    transitions = broadcast_if_small(
        materialize(self_loops.union(paths.drop("improved")))
    )
    while not paths.where("improved").isEmpty():
        # A path's origin never changes, so if the transitions are broadcast, the inner loop needs no further shuffle.
        paths = paths.repartition(spark.sparkContext.defaultParallelism, "origin")
        for _ in range(CHECKPOINT_INTERVAL):
            paths = _relax_edges(paths, transitions)
        paths = materialize(paths)
    return paths.join(edges, ["origin", "destination"], "left").select(
        F.col("origin").alias("from_location_id"),
        F.col("destination").alias("to_location_id"),
        hundredths_to_decimal(f"cost DIV {TIME_WEIGHT}").alias("minutes"),
        F.expr(f"CAST(cost % {TIME_WEIGHT} AS INT) AS link_count"),
        hundredths_to_decimal("median", 8).alias("direct_minutes"),
    )


def _relax_edges(paths: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one Bellman-Ford iteration, extending the paths that ``improved`` in the previous one by one edge."""
    return (
        paths.join(
            transitions,
            F.expr(
                "destination = via AND onward <> origin AND (improved OR added = 0)"
            ),
        )
        .groupBy("origin", "onward")
        .agg(
            F.expr("min(cost + added) AS best"),
            F.expr("min(cost) FILTER (WHERE added = 0) AS before"),
        )
        .selectExpr(
            "origin",
            "onward AS destination",
            "best AS cost",
            "best IS DISTINCT FROM before AS improved",
        )
    )
