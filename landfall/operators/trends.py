"""Dashboard metrics. Each function takes enriched documents unless stated otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    month,
    row_number,
    year,
)

from landfall.functions.dates import format_month, month_start
from landfall.operators.counting import (
    count_arrivals_by,
    count_by_attribute,
    aggregate_stays_by,
    with_average_stay,
    with_share,
)
from landfall.operators.documents import FLAG_SCORES

PANELS = ("gender", "visa", "airline", "day", *FLAG_SCORES)
CUBE_DIMENSIONS = ("region", "visa", "mode", "gender")
OLDEST_AGE_BAND = 80


def compute_distribution(documents: DataFrame, column: str) -> DataFrame:
    """Return the arrival count and share for each value of a column, without normalizing the values."""
    return with_share(count_arrivals_by(documents, column))


def compute_average_stay(documents: DataFrame, column: str) -> DataFrame:
    """Return the arrival count and average stay for each value of a column."""
    return aggregate_stays_by(documents, column).drop("total_stay")


def build_monthly_panels(flagged_documents: DataFrame) -> DataFrame:
    """Aggregate the monthly buckets of all panels in a single pass over documents with home flags."""
    with_month = flagged_documents.withColumn("month", month_start("arrival_date"))
    buckets = count_by_attribute(with_month, ["month"], PANELS, total_stay="duration")
    return with_share(with_average_stay(buckets), "month", "attribute").select(
        format_month("month").alias("arrival_month"),
        col("attribute").alias("panel"),
        col("value").alias("bucket"),
        "arrivals",
        "share",
        "avg_stay",
    )


def cube(documents: DataFrame) -> DataFrame:
    """Aggregate arrivals and stays for every combination of the cube dimensions; null means all values.

    Pre-aggregates at the finest grain, so the 16x grouping set expansion only applies to aggregated rows.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("arrivals", "total_stay")]
    cube_totals = (
        aggregate_stays_by(documents, *CUBE_DIMENSIONS)
        .cube(*CUBE_DIMENSIONS)
        .agg(*sum_exprs)
    )
    return with_average_stay(cube_totals)


def compute_region_growth(documents: DataFrame) -> DataFrame:
    """Return arrivals per region and month, with month-over-month growth and year-to-date totals."""
    counts = count_arrivals_by(
        documents, "region", month_start("arrival_date").alias("month")
    )
    month_window = Window.partitionBy("region").orderBy(
        year("month") * 12 + month("month")
    )
    prev_month_arrivals = coalesce(
        F.sum("arrivals").over(month_window.rangeBetween(-1, -1)), lit(0)
    )
    ytd_window = Window.partitionBy("region", year("month")).orderBy("month")
    return (
        with_share(counts, "month")
        .withColumn("previous", prev_month_arrivals)
        .select(
            "region",
            format_month("month").alias("arrival_month"),
            "arrivals",
            "share",
            "previous",
            expr("try_divide(arrivals - previous, previous) AS growth"),
            F.sum("arrivals").over(ytd_window).alias("year_to_date"),
        )
    )


def rank_top_countries(documents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` countries by arrivals per month and purpose, breaking ties by name."""
    counts = count_arrivals_by(
        documents, month_start("arrival_date").alias("month"), "visa", "country"
    )
    rank_window = Window.partitionBy("month", "visa").orderBy(
        desc("arrivals"), "country"
    )
    return (
        with_share(counts, "month", "visa")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            format_month("month").alias("arrival_month"),
            "visa",
            "position",
            "country",
            "arrivals",
            "share",
        )
    )


def build_age_gender_profile(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table by purpose, ten-year age band and gender. Negative ages get a null band."""
    age_band = expr(
        f"CASE WHEN age >= 0 THEN least(int(age DIV 10) * 10, {OLDEST_AGE_BAND}) END AS age_band"
    )
    profile = with_share(
        aggregate_stays_by(fact, "visa_type", age_band, "gender"), "visa_type"
    )
    return profile.select(
        "visa_type", "age_band", "gender", "arrivals", "share", "avg_stay"
    )
