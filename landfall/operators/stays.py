"""Length-of-stay statistics.

Durations are whole days, so a group's histogram stays small regardless of the group's size. This gives
exact percentiles without sorting a group's arrivals or collecting them in a single task.
"""

from datetime import date

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    least,
    lit,
    product,
)

from landfall.functions.numbers import is_present
from landfall.operators.cleaning import fact_columns, has_valid_date_order
from landfall.operators.counting import (
    count_arrivals_by,
    percentile,
    with_running_counts,
)
from landfall.runtime import broadcast_if_small, checkpoint

MARKET_COLUMNS = ["arrival_country", "visa_type"]

# The last date for which departure data is available.
DEPARTURE_CUTOFF_DATE = date(2017, 3, 31)


def _build_market_histograms(fact: DataFrame) -> GroupedData:
    return with_running_counts(
        count_arrivals_by(fact, *MARKET_COLUMNS, "duration"), MARKET_COLUMNS, "duration"
    ).groupBy(*MARKET_COLUMNS)


def compute_stay_percentiles(fact: DataFrame) -> DataFrame:
    """Compute the quartiles, p95 and maximum length of stay per country and visit purpose, without interpolation."""
    return _build_market_histograms(fact).agg(
        F.sum("arrivals").alias("arrivals"),
        *(
            percentile("duration", percent).alias(f"p{percent}")
            for percent in (25, 50, 75, 95)
        ),
        F.max("duration").alias("max_stay"),
    )


def find_long_stays(fact: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find stays more than ``iqr_multiplier`` interquartile ranges above the upper quartile of their market."""
    q1, q3 = (percentile("duration", percent).cast("bigint") for percent in (25, 75))
    upper_fences = _build_market_histograms(fact).agg(
        (q3 + iqr_multiplier * (q3 - q1)).alias("fence")
    )
    outliers = fact.join(
        broadcast_if_small(checkpoint(upper_fences)), MARKET_COLUMNS
    ).filter("duration > fence")
    return outliers.select("id", "arrival_date", *MARKET_COLUMNS, "duration", "fence")


def compute_survival_curve(
    raw_df: DataFrame, cutoff: date = DEPARTURE_CUTOFF_DATE
) -> DataFrame:
    """Compute the Kaplan-Meier share of visitors still present after each number of days, per visit purpose.

    Takes raw records because cleaning drops open stays, which biases durations downward.
    A stay with no departure by ``cutoff`` is right-censored: it counts as at risk until that date.
    """
    columns = fact_columns(raw_df)
    is_valid = (
        is_present("arrdate")
        & is_present("i94visa")
        & (~is_present("depdate") | has_valid_date_order())
    )
    stays = raw_df.filter(is_valid).select(
        columns["visa_type"], columns["arrival_date"], columns["departure_date"]
    )
    censor_date = lit(cutoff)
    duration_counts = (
        stays.filter(col("arrival_date") <= censor_date)
        .groupBy(
            "visa_type",
            datediff(least("departure_date", censor_date), "arrival_date").alias(
                "days"
            ),
        )
        .agg(
            count("*").alias("stays"),
            count_if(col("departure_date") <= censor_date).alias("ended"),
        )
    )
    purpose_window = Window.partitionBy("visa_type")
    at_risk = F.sum("stays").over(purpose_window.orderBy(desc("days")))
    event_table = duration_counts.select(
        "visa_type", "days", at_risk.alias("at_risk"), "ended"
    ).filter("ended > 0")
    survival_probability = product(expr("1 - ended / at_risk")).over(
        purpose_window.orderBy("days")
    )
    return event_table.withColumn("still_present", survival_probability)
