"""Zone centrality using weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.session import cached
from tripmart.sources.scratch import materialize_with_metrics
from tripmart.warehouse.star import ROUTE, Source, Star

# Convergence threshold on the L1 change in scores over one iteration.
TOLERANCE = 1e-11

CHECKPOINT_INTERVAL = 8


def zone_flow_rank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each zone, with edges weighted by trip count.

    Scores sum to 1. Each power iteration joins the scores to the edges and sums the incoming contributions, until
    convergence. The teleport term is the same for every zone and only scales the solution, so it only needs to be
    updated at each checkpoint.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, not {damping}")
    edges, (zone_count,) = materialize_with_metrics(
        _build_transition_edges(Star.of(spark, source), damping),
        "count_if(origin = destination)",
    )
    zone_count = max(zone_count, 1)
    ranks = edges.where("origin = destination").select(
        "origin", "departures", F.lit(1 / zone_count).alias("score")
    )
    dangling_mass, residual = 0.0, 1.0
    with cached(edges.repartition("origin")) as partitioned_edges:
        while residual >= TOLERANCE:
            for _ in range(CHECKPOINT_INTERVAL):
                ranks = _page_rank_step(
                    partitioned_edges,
                    ranks,
                    afresh=(1 - damping + damping * dangling_mass) / zone_count,
                )
            ranks, (total_score, dangling_mass, residual) = materialize_with_metrics(
                ranks,
                "sum(score)",
                "sum(IF(departures = 0, score, 0)) / sum(score)",
                "coalesce(sum(abs(score - before)) / sum(score), 0)",
            )
            ranks = ranks.withColumn("score", F.col("score") / total_score)
    return ranks.selectExpr("origin AS location_id", "departures", "score")


def _page_rank_step(edges: DataFrame, ranks: DataFrame, afresh: float) -> DataFrame:
    """Run one power iteration, adding ``afresh`` to every score as the teleport term.

    This takes one shuffle: the edges keep their partitioning, and the output is partitioned for the next join.
    """
    contributions = edges.join(
        ranks.select("origin", "score").hint("shuffle_hash"), "origin"
    )
    updated_ranks = contributions.groupBy("destination").agg(
        F.expr("sum(IF(origin = destination, departures, 0)) AS departures"),
        F.expr("sum(IF(origin = destination, score, 0)) AS before"),
        (F.expr("sum(share * score)") + afresh).alias("score"),
    )
    return updated_ranks.withColumnRenamed("destination", "origin")


def _build_transition_edges(star: Star, damping: float) -> DataFrame:
    """Build edges whose ``share`` is the damped transition probability from origin to destination.

    Every zone gets a self-loop, with zero trips if necessary, to carry its state between iterations.
    """
    pickup, dropoff = ROUTE
    with_self_loops = f"stack(3, {pickup}, {dropoff}, trip_count, {pickup}, {pickup}, 0L, {dropoff}, {dropoff}, 0L)"
    return (
        star.totals(*ROUTE)
        .selectExpr(f"{with_self_loops} AS (origin, destination, trips)")
        .groupBy("origin", "destination")
        .agg(F.sum("trips").alias("trips"))
        .withColumn("departures", F.sum("trips").over(Window.partitionBy("origin")))
        .withColumn("share", F.expr("trips / greatest(departures, 1)") * damping)
    )
