"""Community detection: groups of zones whose trips mostly stay within the group.

Based on the Louvain and Leiden algorithms: move nodes, merge communities and split disconnected ones while
modularity improves. Moves are applied in parallel, and selected so that together they can only increase modularity.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators.running_totals import cumulative_sum
from tripmart.operators.sizing import broadcast_if_small
from tripmart.session import cached
from tripmart.sources.scratch import materialize, materialize_with_metrics
from tripmart.warehouse.star import ROUTE, Source, Star

# Convergence threshold: stop when the total modularity gain of all remaining moves is below this value.
TOLERANCE = 0.0005

LABEL_CHECKPOINT_INTERVAL = 4


def zone_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster zones into connected communities by trip volume, as an alternative to boroughs.

    Each community is identified by its lowest zone id. The result is deterministic, and its modularity is at least
    that of grouping by borough.
    """
    star = Star.of(spark, source).where("pickup_location_id <> dropoff_location_id")
    pickup, dropoff = ROUTE
    symmetric_edges = star.totals(*ROUTE).selectExpr(
        f"stack(2, {pickup}, {dropoff}, {dropoff}, {pickup}) AS (node, neighbour)",
        "trip_count AS weight",
    )
    with Graph.of(symmetric_edges) as graph:
        singletons = graph.singletons()
        membership = graph.communities_from(singletons)

        nodes_with_borough = singletons.join(
            star.locations, F.expr("node = location_id")
        )
        borough_membership = _materialize_membership(
            nodes_with_borough.withColumn(
                "community", F.min("node").over(Window.partitionBy("borough"))
            )
        )
        if graph.modularity(membership) < graph.modularity(borough_membership):
            membership = graph.communities_from(borough_membership)
    return membership.selectExpr(
        "node AS location_id", "degree AS linked_trips", "community AS community_id"
    )


@dataclass(frozen=True)
class Graph:
    """An undirected graph: edges (``node``, ``neighbour``, ``weight``) in both directions, and their total weight.

    Community assignments are membership DataFrames with ``node``, ``degree``, ``community`` and ``community_degree``.
    """

    links: DataFrame
    weight: float

    @classmethod
    @contextmanager
    def of(cls, edges: DataFrame) -> Iterator[Graph]:
        """Sum parallel edges, materialize them, and cache them partitioned by node until the context exits."""
        merged_edges = edges.groupBy("node", "neighbour").agg(
            F.sum("weight").alias("weight")
        )
        merged_edges, (total_weight,) = materialize_with_metrics(
            merged_edges, "sum(weight)"
        )
        with cached(merged_edges.repartition("node")) as partitioned_edges:
            yield cls(partitioned_edges, float(total_weight or 1))

    def singletons(self) -> DataFrame:
        """Assign each node to its own community."""
        degrees = self.links.groupBy("node").agg(F.sum("weight").alias("degree"))
        return materialize(
            degrees.selectExpr(
                "node", "degree", "node AS community", "degree AS community_degree"
            )
        )

    def modularity(self, membership: DataFrame) -> float:
        """Compute modularity: the fraction of edge weight within communities, minus the fraction expected at random."""
        observed_terms = (
            self._with_communities(membership)
            .where("community = target")
            .select(F.col("weight") / self.weight)
        )
        null_model_terms = membership.select(
            -F.col("degree") / self.weight * F.col("community_degree") / self.weight
        )
        return (
            observed_terms.union(null_model_terms)
            .toDF("part")
            .select(F.sum("part"))
            .first()[0]
            or 0.0
        )

    def communities_from(self, membership: DataFrame) -> DataFrame:
        """Move, merge and split until the membership converges. Each community is labelled with its lowest node id."""
        while True:
            membership, _ = self._settled(membership)
            membership, has_merged = self._merged(membership)
            if not has_merged:
                components = self._connected_parts(membership)
                if _count_communities(components) == _count_communities(membership):
                    return components
                membership = components

    def _settled(self, membership: DataFrame) -> tuple[DataFrame, bool]:
        """Run the local moving phase to convergence. Return the membership and whether any node moved."""
        has_moved = False
        while True:
            next_membership = _with_community_degree(
                self._after_moves(self._best_moves(membership)), "gain"
            )
            next_membership, (total_gain,) = materialize_with_metrics(
                next_membership, "coalesce(sum(gain), 0)"
            )
            if 2 * total_gain / self.weight < TOLERANCE:
                return membership, has_moved
            membership = next_membership.drop("gain")
            has_moved = True

    def _merged(self, membership: DataFrame) -> tuple[DataFrame, bool]:
        """Merge communities by running local moves on a coarsened graph with one node per community."""
        community_edges = self._with_communities(membership).selectExpr(
            "community AS node", "target AS neighbour", "weight"
        )
        with Graph.of(community_edges) as coarse_graph:
            coarse_membership, has_merged = coarse_graph._settled(
                coarse_graph.singletons()
            )
        if not has_merged:
            return membership, False
        reassigned = membership.join(
            coarse_membership.selectExpr("node AS community", "community AS target"),
            "community",
        )
        return (
            _materialize_membership(
                reassigned.withColumn("community", F.col("target"))
            ),
            True,
        )

    def _best_moves(self, membership: DataFrame) -> DataFrame:
        """Find each node's best ``target`` community and its ``gain`` in weight above expected (0 if no move helps)."""
        degree_fraction = f"degree / {self.weight}D"
        current_score = f"sum(IF(target = community, tie, 0)) - {degree_fraction} * (community_degree - degree)"
        best_candidate = f"max((tie - {degree_fraction} * target_degree AS pull, target)) FILTER (WHERE target <> community)"
        return (
            self._with_communities(membership)
            .groupBy(*membership.columns, "target", "target_degree")
            .agg(F.expr("sum(IF(neighbour = node, 0, weight)) AS tie"))
            .groupBy(*membership.columns)
            .agg(
                F.expr(current_score).alias("at_home"),
                F.expr(best_candidate).alias("best"),
            )
            .selectExpr(
                "node",
                "degree",
                "community",
                "best.target",
                "greatest(best.pull - at_home, 0) AS gain",
            )
        )

    def _after_moves(self, candidate_moves: DataFrame) -> DataFrame:
        """Apply a non-conflicting subset of the candidate moves, always including the one with the highest gain.

        Each community either loses or receives nodes, depending on its best move. Moves then interfere only when
        they leave or join the same community, and a move is applied if its gain stays positive after accounting
        for all higher-ranked moves that interfere with it.
        """
        gain_order = [F.desc("gain"), "node"]
        penalty = f"degree / {self.weight}D * crowd"
        move_endpoints = candidate_moves.selectExpr(
            "*", "stack(2, community, true, target, false) AS (place, gives)"
        )
        scored_endpoints = move_endpoints.withColumns(
            {
                "fits": F.first("gives").over(
                    Window.partitionBy("place").orderBy(*gain_order)
                )
                == F.col("gives"),
                "crowd": cumulative_sum("degree", ["place", "gives"], gain_order)
                - F.col("degree"),
            }
        )
        return (
            scored_endpoints.groupBy(*candidate_moves.columns)
            .agg(F.bool_and("fits").alias("fits"), F.sum("crowd").alias("crowd"))
            .withColumn(
                "community", F.expr(f"IF(fits AND gain > {penalty}, target, community)")
            )
        )

    def _connected_parts(self, membership: DataFrame) -> DataFrame:
        """Split each community into connected components by propagating the minimum node id until convergence."""
        internal_edges = (
            self._with_communities(membership)
            .where("community = target")
            .select("node", "neighbour")
        )
        adjacency = materialize(internal_edges.union(membership.select("node", "node")))
        labels = membership.selectExpr("node", "node AS label", "true AS changed")
        while not labels.where("changed").isEmpty():
            for _ in range(LABEL_CHECKPOINT_INTERVAL):
                neighbour_labels = adjacency.join(
                    labels.withColumnRenamed("node", "neighbour"), "neighbour"
                )
                changed = F.expr(
                    "min(label) < min(label) FILTER (WHERE neighbour = node) AS changed"
                )
                labels = neighbour_labels.groupBy("node").agg(
                    F.min("label").alias("label"), changed
                )
            labels = materialize(labels)
        return _materialize_membership(
            membership.join(labels, "node").withColumn("community", F.col("label"))
        )

    def _with_communities(self, membership: DataFrame) -> DataFrame:
        """Join each edge to its node's membership, and to its neighbour's community as ``target``."""
        membership = broadcast_if_small(membership)
        targets = membership.selectExpr(
            "node AS neighbour",
            "community AS target",
            "community_degree AS target_degree",
        )
        return self.links.join(membership, "node").join(targets, "neighbour")


def _materialize_membership(membership: DataFrame) -> DataFrame:
    """Recompute ``community_degree`` after a reassignment and materialize the result."""
    return materialize(_with_community_degree(membership))


def _with_community_degree(membership: DataFrame, *extra_columns: str) -> DataFrame:
    community_degree = (
        F.sum("degree").over(Window.partitionBy("community")).alias("community_degree")
    )
    return membership.select(
        "node", "degree", "community", community_degree, *extra_columns
    )


def _count_communities(membership: DataFrame) -> int:
    return membership.select("community").distinct().count()
