"""Record linkage: group record IDs into visits when refilings connect them through shared admission numbers."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from landfall.functions.numbers import is_present
from landfall.operators.cleaning import fact_columns
from landfall.operators.joins import SkewAwareLookup
from landfall.runtime import stage, staged


def link_visits(raw: DataFrame) -> DataFrame:
    """Map each record ID to its ``visit_id`` (smallest ID in the visit) and ``visit_size`` (number of IDs)."""
    filings = raw.filter(is_present("cicid")).select(fact_columns(raw)["id"], "admnum")
    with_admnum = filings.filter(is_present("admnum") & (col("admnum") != 0))
    # Linking each ID to the smallest ID with the same admission number needs only one edge per filing.
    admissions = with_admnum.groupBy("admnum").agg(
        F.min("id").alias("other"), F.max("id").alias("largest")
    )
    shared_admissions = SkewAwareLookup(
        stage(admissions.filter("other < largest").drop("largest")),
        "admnum",
        with_admnum,
    )
    components = connected_components(
        shared_admissions.join(with_admnum).select("id", "other")
    )
    visits = stage(
        components.groupBy("component").agg(
            F.min("id").alias("visit_id"), count("*").alias("visit_size")
        )
    )
    return (
        filings.select("id")
        .distinct()
        .join(
            SkewAwareLookup(visits, "component", components).join(components),
            "id",
            "left",
        )
        .selectExpr(
            "id",
            "coalesce(visit_id, id) AS visit_id",
            "coalesce(visit_size, 1) AS visit_size",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex in the ``id, other`` edge list with its ``component``, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each vertex is contracted into the
    lowest-hash vertex among itself and its neighbours until no edges remain. The graph shrinks by a
    constant factor per iteration, so even a path converges in O(log n) iterations. High-degree vertices
    are handled with partial aggregation and salted joins, so their neighbours never end up in one task.
    """
    with ExitStack() as exit_stack:

        def stage_intermediate(df: DataFrame) -> DataFrame:
            return exit_stack.enter_context(staged(df))

        mappings = []
        while not (edges := stage_intermediate(_normalize_edges(edges))).isEmpty():
            symmetric_edges = edges.selectExpr(
                "stack(2, id, other, other, id) AS (id, other)"
            )
            # Use each seed twice: a hub first takes its min-hash neighbour's ID, then absorbs its other neighbours.
            mappings.append(
                stage_intermediate(
                    _find_min_hash_neighbours(symmetric_edges, seed=len(mappings) // 2)
                )
            )
            lookup = SkewAwareLookup(mappings[-1], "id", symmetric_edges)
            # Each join relabels the source vertex and reverses the edge.
            for _ in range(2):
                edges = lookup.join(edges).selectExpr(
                    "other AS id", "component AS other"
                )

        # Propagate the final labels back through the mappings of earlier iterations.
        labels = (
            mappings.pop()
            if mappings
            else edges.withColumnRenamed("other", "component")
        )
        while mappings:
            mapping = mappings.pop()
            label_lookup = SkewAwareLookup(
                labels.selectExpr("id AS component", "component AS final"),
                "component",
                mapping,
            )
            labels = label_lookup.join(mapping, "left").selectExpr(
                "id", "coalesce(final, component) AS component"
            )
            if mappings:
                labels = stage_intermediate(labels)
        return stage(labels)


def _find_min_hash_neighbours(symmetric_edges: DataFrame, seed: int) -> DataFrame:
    """Set each vertex's ``component`` to the lowest-hash vertex among itself and its neighbours."""
    candidate = f"if(xxhash64({seed}, other) < xxhash64({seed}, id), other, id)"
    return symmetric_edges.groupBy("id").agg(
        expr(f"min_by({candidate}, xxhash64({seed}, {candidate})) AS component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_edges = edges.filter("id != other").selectExpr(
        "greatest(id, other) AS id", "least(id, other) AS other"
    )
    return canonical_edges.distinct()
