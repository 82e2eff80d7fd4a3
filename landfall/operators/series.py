"""Daily and monthly time series over the cleaned fact table.

Each series starts with a single pass that counts arrivals per day or month. The size of that aggregate is
bounded by the date range, so the cost of later steps does not depend on the number of arrivals.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    expr,
    lag,
    last_day,
    lit,
    month,
    row_number,
    sequence,
    when,
    year,
)

from landfall.functions.dates import format_month, month_start
from landfall.operators.counting import count_arrivals_by
from landfall.runtime import checkpoint

DAYS_PER_WEEK = 7


def get_date_bounds(counts: DataFrame) -> tuple[Column, Column]:
    """Return the earliest and latest ``arrival_date`` in ``counts`` as scalar subqueries."""
    return (
        counts.agg(F.min("arrival_date")).scalar(),
        counts.agg(F.max("arrival_date")).scalar(),
    )


def build_date_spine(
    keys_df: DataFrame, start_date: Column, end_date: Column, name: str = "arrival_date"
) -> DataFrame:
    """Pair each distinct row of ``keys_df`` with every date from ``start_date`` to ``end_date``, inclusive."""
    date_ranges = keys_df.distinct().withColumns(
        {"first": start_date, "last": end_date}
    )
    return date_ranges.select(
        *keys_df.columns, explode(sequence("first", "last")).alias(name)
    )


def compute_daily_trend(fact: DataFrame) -> DataFrame:
    """Count arrivals per visit purpose on every date, with a 7-day moving average, 7-day change and running total."""
    counts = checkpoint(count_arrivals_by(fact, "visa_type", "arrival_date"))
    date_spine = build_date_spine(counts.select("visa_type"), *get_date_bounds(counts))
    series = date_spine.join(counts, ["visa_type", "arrival_date"], "left").fillna(
        0, "arrivals"
    )
    date_window = Window.partitionBy("visa_type").orderBy("arrival_date")
    rolling_window = date_window.rowsBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    return series.withColumns(
        {
            "avg_7d": when(
                row_number().over(date_window) >= DAYS_PER_WEEK,
                avg("arrivals").over(rolling_window),
            ),
            "change_7d": col("arrivals")
            - lag("arrivals", DAYS_PER_WEEK).over(date_window),
            "running_total": F.sum("arrivals").over(date_window),
        }
    )


def count_visitors_present(fact: DataFrame) -> DataFrame:
    """Count visitors in the country each night per visit purpose, as cumulative arrivals minus departures."""
    events = fact.selectExpr(
        "visa_type",
        "stack(2, arrival_date, true, departure_date, false) AS (calendar_date, inward)",
    )
    daily_counts = checkpoint(
        events.groupBy("visa_type", "calendar_date").agg(
            count_if("inward").alias("arrived"),
            count_if(~col("inward")).alias("departed"),
        )
    )
    arrival_dates = daily_counts.filter("arrived > 0").selectExpr(
        "calendar_date AS arrival_date"
    )
    date_spine = build_date_spine(
        daily_counts.select("visa_type"),
        *get_date_bounds(arrival_dates),
        name="calendar_date",
    )
    series = date_spine.join(
        daily_counts, ["visa_type", "calendar_date"], "left"
    ).fillna(0, ["arrived", "departed"])
    cumulative_window = Window.partitionBy("visa_type").orderBy("calendar_date")
    return series.withColumn(
        "present", F.sum(expr("arrived - departed")).over(cumulative_window)
    )


def count_nights_by_month(fact: DataFrame) -> DataFrame:
    """Count nights stayed and visitors per country of residence and calendar month.

    Stays are pre-aggregated by first and last month before being exploded into one row per month.
    Each stay counts for whole months, minus the nights before it began and after it ended.
    """
    last_night = date_sub("departure_date", 1)
    stay_ranges = (
        fact.filter("departure_date > arrival_date")
        .groupBy(
            "arrival_country",
            month_start("arrival_date").alias("first_month"),
            month_start(last_night).alias("last_month"),
        )
        .agg(
            count("*").alias("visitors"),
            F.sum(dayofmonth("arrival_date") - 1).alias("nights_before"),
            F.sum(datediff(last_day(last_night), last_night)).alias("nights_after"),
        )
    )
    month_offsets = stay_ranges.selectExpr(
        "*",
        "explode(sequence(0, int(months_between(last_month, first_month)))) AS step",
    )
    stay_months = month_offsets.withColumn("month", add_months("first_month", "step"))
    nights = expr(
        "visitors * day(last_day(month))"
        " - if(month = first_month, nights_before, 0) - if(month = last_month, nights_after, 0)"
    )
    return stay_months.groupBy(
        "arrival_country", format_month("month").alias("stay_month")
    ).agg(F.sum(nights).alias("nights"), F.sum("visitors").alias("visitors"))


def detect_anomalies(
    fact: DataFrame, baseline_weeks: int = 4, threshold: float = 4.0
) -> DataFrame:
    """Find days on which a country's arrivals are more than double or less than half of the baseline.

    The baseline is the mean for the same weekday over the previous ``baseline_weeks``. ``score`` is the
    difference in Poisson standard deviations, and its magnitude must also exceed ``threshold``. Each daily
    count is exploded onto the later days it is a baseline for, so days with no arrivals are covered too.
    """
    counts = checkpoint(count_arrivals_by(fact, "arrival_country", "arrival_date"))
    start_date, end_date = get_date_bounds(counts)
    daily_scores = (
        counts.selectExpr("*", f"explode(sequence(0, {baseline_weeks})) AS weeks_later")
        .groupBy(
            "arrival_country",
            expr(
                f"date_add(arrival_date, {DAYS_PER_WEEK} * weeks_later) AS arrival_date"
            ),
        )
        .agg(
            expr("sum(if(weeks_later = 0, arrivals, 0)) AS arrivals"),
            expr(
                f"sum(if(weeks_later > 0, arrivals, 0)) / {baseline_weeks} AS expected"
            ),
        )
        .filter(
            col("arrival_date").between(
                date_add(start_date, DAYS_PER_WEEK * baseline_weeks), end_date
            )
        )
        .withColumn(
            "score", expr("(arrivals - expected) / sqrt(greatest(expected, 1))")
        )
    )
    is_spike = (col("score") > threshold) & expr("arrivals > 2 * expected")
    is_drop = (col("score") < -threshold) & expr("arrivals < expected / 2")
    return daily_scores.filter(is_spike | is_drop)


def compute_yoy_growth(history: DataFrame, feeds: Iterable[str]) -> DataFrame:
    """Compute arrivals per ``feed``, total arrivals and year-over-year growth by month and visit purpose."""
    monthly_totals = history.groupBy(
        month_start("arrival_date").alias("month"), "visa_type"
    ).agg(
        *(count_if(col("feed") == feed).alias(f"from_{feed}") for feed in feeds),
        count("*").alias("arrivals"),
        F.sum("duration").alias("total_stay"),
    )
    prior_year_window = (
        Window.partitionBy("visa_type", month("month"))
        .orderBy(year("month"))
        .rangeBetween(-1, -1)
    )
    yoy_df = monthly_totals.withColumn(
        "year_before", coalesce(F.sum("arrivals").over(prior_year_window), lit(0))
    )
    growth = expr("try_divide(arrivals - year_before, year_before) AS growth")
    return yoy_df.select(
        format_month("month").alias("arrival_month"), "*", growth
    ).drop("month")
