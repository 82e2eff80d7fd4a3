"""Connected components: a distributed Spark algorithm, and an in-memory union-find for the edges within a tile."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, least, lit

from landfall.llm.scratch import ScratchTables


def connected_components(pairs_df: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for every node except the component roots.

    ``pairs_df`` is an edge list with columns ``id`` and ``other`` of any orderable type. A node's parent is its
    smallest neighbour with a lower id. Each iteration redirects parent edges to the grandparent (pointer jumping)
    and moves all other edges to their endpoints' parents, until every component is a star. The edge count never
    grows, and each iteration halves the length of a chain.
    """
    edges_df = pairs_df.select("id", "other", lit(True).alias("has_moved"))
    while True:
        state_df = scratch.table(_edges_and_parents(edges_df))
        parents_df = state_df.filter(isnull("low"))
        if parents_df.filter("has_moved").isEmpty():
            return parents_df.select(
                col("high").alias("id"), col("parent").alias("component")
            )
        edges_df = (
            state_df.filter(isnotnull("low"))
            .select("high", "low")
            .join(parents_df.selectExpr("high", "parent AS high_parent"), "high")
            .join(
                parents_df.selectExpr("high AS low", "parent AS low_parent"),
                "low",
                "left",
            )
            .selectExpr(
                "IF(low = high_parent, high, high_parent) AS id",
                "coalesce(low_parent, low) AS other",
                "low != high_parent OR low_parent IS NOT NULL AS has_moved",
            )
        )


def _edges_and_parents(edges_df: DataFrame) -> DataFrame:
    """Compute the distinct edges and each node's parent in a single shuffle. Parent rows have a null ``low``."""
    directed_df = edges_df.filter("id != other").select(
        greatest("id", "other").alias("high"),
        least("id", "other").alias("low"),
        "has_moved",
    )
    return directed_df.groupingSets([["high", "low"], ["high"]], "high", "low").agg(
        F.min("low").alias("parent"), F.max("has_moved").alias("has_moved")
    )


class UnionFind:
    """Union-find over the nodes of a tile. Reduces any number of edges to a forest with fewer edges than nodes."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def roots(self) -> np.ndarray:
        """Return each node's root, which is the smallest index in its set."""
        return self._roots(np.arange(len(self._parents)))

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        while True:
            parents = self._parents[nodes]
            grandparents = self._parents[parents]
            if np.array_equal(parents, grandparents):
                return parents
            self._parents[parents] = self._parents[grandparents]
            self._parents[nodes] = self._parents[parents]
