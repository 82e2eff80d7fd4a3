"""Estimates over the cleaned fact table using sketches and other bounded-size summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from landfall.functions.dates import format_month, month_start
from landfall.operators.cleaning import filter_air_arrivals
from landfall.operators.counting import (
    count_arrivals_by,
    percentile,
    with_running_counts,
    with_share,
)
from landfall.runtime import broadcast_if_small, checkpoint, create_summary_df

# A HyperLogLog sketch of 2**14 registers takes 16 KiB at most and has a standard error of 0.8%.
SKETCH_PRECISION = 14

ROUTE_COLUMNS = ("arrival_country", "airline", "i94port")


def build_visitor_sketches(fact: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the record IDs for each country and month."""
    sketches = (
        fact.filter(isnotnull("id"))
        .groupBy("arrival_country", month_start("arrival_date").alias("month"))
        .agg(hll_sketch_agg("id", SKETCH_PRECISION).alias("sketch"))
    )
    return sketches.select(
        "arrival_country", format_month("month").alias("arrival_month"), "sketch"
    )


def estimate_distinct_visitors(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct record IDs per country and month, per country, per month and overall."""
    level = expr(
        "array('country_month', 'country', 'month', 'all')[int(grouping_id())] AS level"
    )
    estimates = sketches.cube("arrival_country", "arrival_month").agg(
        level, hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors")
    )
    return estimates.select("level", "arrival_country", "arrival_month", "visitors")


def compute_stay_quantiles(fact: DataFrame) -> DataFrame:
    """Compute the median, p90 and p95 length of stay per airline and visit purpose.

    Uses a histogram of whole days, which for stay durations is as small as a quantile sketch, is faster
    to build, and has no rank error.
    """
    group_keys = ["airline", "visa_type"]
    histograms = with_running_counts(
        count_arrivals_by(fact, *group_keys, "duration"), group_keys, "duration"
    )
    return histograms.groupBy(*group_keys).agg(
        F.sum("arrivals").alias("arrivals"),
        *(
            percentile("duration", percent).cast("double").alias(f"p{percent}")
            for percent in (50, 90, 95)
        ),
    )


def find_busiest_routes(
    fact_with_port: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find the (country, airline, port) routes that account for at least ``min_share`` of air arrivals.

    The first pass uses ``2 / min_share`` Misra-Gries counters to find candidate route hashes, with no false
    negatives. The second pass counts only the routes with those hashes to remove false positives.
    """
    routes = filter_air_arrivals(fact_with_port).select(
        struct(*ROUTE_COLUMNS).alias("route"), xxhash64(*ROUTE_COLUMNS).alias("hash")
    )
    (frequent_hashes,) = routes.freqItems(["hash"], min_share / 2).first()
    candidates = broadcast_if_small(
        create_summary_df(routes.sparkSession, zip(frequent_hashes), "frequent bigint")
    )
    flagged_routes = routes.join(candidates, expr("hash = frequent"), "left")
    counts = checkpoint(
        count_arrivals_by(
            flagged_routes, when(isnotnull("frequent"), col("route")).alias("candidate")
        )
    )
    busiest_routes = with_share(counts).filter(
        isnotnull("candidate") & (col("share") >= min_share)
    )
    return busiest_routes.select("candidate.*", "arrivals")
