"""Backtest of a daily arrivals forecast against historical data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    dayofweek,
    expr,
    floor,
    lit,
    median,
    try_divide,
    when,
)

from landfall.operators.counting import count_arrivals_by, group_total
from landfall.operators.series import DAYS_PER_WEEK, build_date_spine, get_date_bounds
from landfall.runtime import checkpoint


def backtest_daily_arrivals(
    fact: DataFrame, horizon: int = 28, lookback_weeks: int = 12
) -> DataFrame:
    """Return ``forecast`` and ``actual`` arrivals per purpose for each of the last ``horizon`` days.

    The forecast distributes the last training week's total across weekdays. Volume changes quickly with
    the season, so older weeks are excluded from the level estimate. Weekday shares are stable, so each
    is estimated as the median over ``lookback_weeks`` weeks, which is robust to outliers such as surges or storms.
    """
    counts = checkpoint(count_arrivals_by(fact, "visa_type", "arrival_date"))
    _, end_date = get_date_bounds(counts)
    train_end = date_sub(end_date, horizon)
    purposes = counts.filter(col("arrival_date") <= train_end).select("visa_type")
    daily_counts = (
        build_date_spine(
            purposes, date_sub(train_end, DAYS_PER_WEEK * lookback_weeks - 1), end_date
        )
        .join(counts, ["visa_type", "arrival_date"], "left")
        .fillna(0, "arrivals")
        .withColumn(
            "weeks_back", floor(datediff(train_end, "arrival_date") / DAYS_PER_WEEK)
        )
    )
    is_held_out = col("weeks_back") < 0
    share = when(
        ~is_held_out, try_divide("arrivals", group_total("visa_type", "weeks_back"))
    )
    median_share = median("share").over(
        Window.partitionBy("visa_type", dayofweek("arrival_date"))
    )
    last_week_total = group_total(
        "visa_type", of=expr("if(weeks_back = 0, arrivals, 0)")
    )
    return (
        daily_counts.withColumn("share", share)
        .withColumn("forecast", coalesce(last_week_total * median_share, lit(0.0)))
        .filter(is_held_out)
        .selectExpr("visa_type", "arrival_date", "arrivals AS actual", "forecast")
    )
