"""K-means clustering for market and visitor segmentation."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, lit

from landfall.operators.cleaning import AIR
from landfall.operators.counting import count_arrivals_by
from landfall.runtime import checkpoint, run_concurrently

MAX_ITERATIONS = 200

# Country clustering features: the share of a country's arrivals that match each condition.
MARKET_SHARES = {
    "work_share": "visa_type = 1",
    "leisure_share": "visa_type = 2",
    "study_share": "visa_type = 3",
    "air_share": f"mode = {AIR}",
}


def cluster_countries(fact: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster countries of residence by travel purpose and mode, weighting all countries equally."""
    shares = [
        F.expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in MARKET_SHARES.items()
    ]
    countries = checkpoint(
        fact.groupBy("arrival_country").agg(count("*").alias("arrivals"), *shares)
    )
    return with_clusters(
        countries, list(MARKET_SHARES), lit(1.0), k, tolerance=1e-4, seed=seed
    )


def segment_visitors(fact: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Cluster all visitors by age and ln(1 + stay), each scaled to unit standard deviation.

    Visitors with the same age and stay are aggregated into one weighted point, so the fact table is scanned once.
    """
    cells = checkpoint(count_arrivals_by(fact, "age", "duration"))
    features = {"x": "double(least(greatest(age, 0), 100))", "y": "log1p(duration)"}
    points = cells.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in features.items())
    )
    stddevs = points.agg(
        *(_weighted_stddev(name).alias(name) for name in features)
    ).first()
    scaled = points.withColumns(
        {name: col(name) / (stddevs[name] or 1) for name in features}
    )
    clustered = with_clusters(
        scaled, list(features), col("arrivals"), k, tolerance=5e-3, seed=seed
    )
    return clustered.selectExpr("age", "duration", "arrivals", "cluster AS segment")


def _weighted_stddev(name: str) -> Column:
    variance = f"sum(arrivals * {name} * {name}) / sum(arrivals) - pow(sum(arrivals * {name}) / sum(arrivals), 2)"
    return F.expr(f"if(min({name}) < max({name}), sqrt(greatest({variance}, 0)), 0)")


def with_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight: Column,
    k: int,
    tolerance: float,
    seed: int,
    n_init: int = 4,
) -> DataFrame:
    """Add a ``cluster`` column. With at most ``k`` distinct points, each gets its own cluster.

    K-means can converge to a poor local optimum or leave a cluster empty, so ``n_init`` initializations
    run concurrently and the best model is used. A run converges when no centroid moves by ``tolerance``.
    """
    distinct_points = points.select(*feature_cols).distinct().take(k + 1)
    if len(distinct_points) <= k:
        centroids = lit([list(point) for point in sorted(distinct_points)]).cast(
            "array<array<double>>"
        )
        return points.withColumn(
            "cluster", (array_position(centroids, array(*feature_cols)) - 1).cast("int")
        )

    vectors = points.withColumns(
        {"features": array_to_vector(array(*feature_cols)), "mass": weight}
    )

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        params = {
            "k": k,
            "seed": seed + seed_offset,
            "tol": tolerance,
            "maxIter": MAX_ITERATIONS,
        }
        return KMeans(weightCol="mass", predictionCol="cluster", **params).fit(vectors)

    models = run_concurrently(
        points.sparkSession,
        [partial(fit_kmeans, seed_offset) for seed_offset in range(n_init)],
    )
    best = max(
        models,
        key=lambda model: (
            sum(map(bool, model.summary.clusterSizes)),
            -model.summary.trainingCost,
        ),
    )
    return best.transform(vectors).drop("features", "mass")
