"""Trend queries for the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from landfall.jobs.publishing import refresh_panels
from landfall.operators import trends
from landfall.operators.counting import count_arrivals_by
from landfall.operators.documents import DEFAULT_HOME
from landfall.plans.common import (
    get_documents,
    get_fact,
    get_flagged_documents,
    get_warehouse,
)
from landfall.plans.common_sql import WITH_DOCUMENTS, WITH_FACT


def _distribution_sql(column: str) -> str:
    return f"""{WITH_DOCUMENTS}
    SELECT {column}, count(*) AS arrivals, count(*) / (SELECT count(*) FROM docs) AS share FROM docs GROUP BY 1"""


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival count and share by gender, without normalizing the values."""
    return trends.compute_distribution(get_documents(spark, data_dir), "gender")


GENDER_SHARE_SQL = _distribution_sql("gender")


def purpose_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival count and share by purpose of visit."""
    return trends.compute_distribution(get_documents(spark, data_dir), "visa")


PURPOSE_SHARE_SQL = _distribution_sql("visa")


def airline_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival count and share by airline. Null airlines are grouped with the real carrier code 'NA'."""
    return trends.compute_distribution(get_documents(spark, data_dir), "airline")


AIRLINE_SHARE_SQL = _distribution_sql("airline")


def traffic_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by day of week (1 = Sunday, 7 = Saturday)."""
    return count_arrivals_by(get_documents(spark, data_dir), "day")


WEEKDAY_TRAFFIC_SQL = (
    f"{WITH_DOCUMENTS} SELECT day, count(*) AS arrivals FROM docs GROUP BY 1"
)


def avg_stay_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average length of stay in days by purpose of visit."""
    return trends.compute_average_stay(get_documents(spark, data_dir), "visa")


AVERAGE_STAY_SQL = f"{WITH_DOCUMENTS} SELECT visa, count(*) AS arrivals, avg(duration) AS avg_stay FROM docs GROUP BY 1"


def arrivals_by_economy(
    spark: SparkSession, data_dir: str, home: str = DEFAULT_HOME
) -> DataFrame:
    """Count arrivals by whether their country's economy score exceeds the home country's."""
    return count_arrivals_by(
        get_flagged_documents(spark, data_dir, home), "is_better_economy"
    )


ARRIVALS_BY_ECONOMY_SQL = f"{WITH_DOCUMENTS} SELECT is_better_economy, count(*) AS arrivals FROM docs GROUP BY 1"


def arrivals_by_happiness(
    spark: SparkSession, data_dir: str, home: str = DEFAULT_HOME
) -> DataFrame:
    """Count arrivals by whether their country's happiness score exceeds the home country's."""
    return count_arrivals_by(
        get_flagged_documents(spark, data_dir, home), "is_more_happy"
    )


ARRIVALS_BY_HAPPINESS_SQL = (
    f"{WITH_DOCUMENTS} SELECT is_more_happy, count(*) AS arrivals FROM docs GROUP BY 1"
)


def dashboard_panels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home: str = DEFAULT_HOME,
) -> DataFrame:
    """Write and return the monthly metrics for all six dashboard panels."""
    return refresh_panels(
        get_flagged_documents(spark, data_dir, home), get_warehouse(spark, output_dir)
    ).read()


PANELS_SQL = WITH_DOCUMENTS + " UNION ALL ".join(
    f"""
    SELECT arrival_month, '{panel}' AS panel, {panel}::VARCHAR AS bucket, count(*) AS arrivals,
        count(*) / sum(count(*)) OVER (PARTITION BY arrival_month) AS share, avg(duration) AS avg_stay
    FROM docs GROUP BY 1, 3"""
    for panel in (
        "gender",
        "visa",
        "airline",
        "day",
        "is_more_happy",
        "is_better_economy",
    )
)


def trend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of arrivals and stays over region, purpose, mode and gender; null means all values."""
    return trends.cube(get_documents(spark, data_dir))


TREND_CUBE_SQL = f"""{WITH_DOCUMENTS}
SELECT region, visa, mode, gender, count(*) AS arrivals, sum(duration)::BIGINT AS total_stay, avg(duration) AS avg_stay
FROM docs GROUP BY CUBE (region, visa, mode, gender) HAVING count(*) > 0"""


def monthly_region_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals per world region and month, with month-over-month growth and year-to-date totals."""
    return trends.compute_region_growth(get_documents(spark, data_dir))


REGION_GROWTH_SQL = f"""{WITH_DOCUMENTS},
months AS (
    SELECT region, arrival_month, date_trunc('month', arrival_date) AS month, count(*) AS arrivals
    FROM docs GROUP BY ALL),
compared AS (
    SELECT *, coalesce((SELECT arrivals FROM months p
        WHERE p.region = m.region AND p.month = m.month - INTERVAL 1 MONTH), 0) AS previous
    FROM months m)
SELECT region, arrival_month, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY month) AS share, previous,
    (arrivals - previous) / nullif(previous, 0) AS growth,
    (sum(arrivals) OVER (PARTITION BY region, year(month) ORDER BY month))::BIGINT AS year_to_date
FROM compared"""


def top_countries_by_purpose(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top countries by arrivals per month and purpose."""
    return trends.rank_top_countries(get_documents(spark, data_dir), top)


TOP_COUNTRIES_SQL = f"""{WITH_DOCUMENTS}
SELECT arrival_month, visa,
    (row_number() OVER (PARTITION BY arrival_month, visa ORDER BY arrivals DESC, country))::INT AS position,
    country, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY arrival_month, visa) AS share
FROM (SELECT arrival_month, visa, country, count(*) AS arrivals FROM docs GROUP BY ALL)
QUALIFY position <= 10"""


def age_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals and average stay by purpose of visit, ten-year age band and gender."""
    return trends.build_age_gender_profile(get_fact(spark, data_dir))


AGE_GENDER_PROFILE_SQL = f"""{WITH_FACT}
SELECT visa_type, CASE WHEN age >= 80 THEN 80 WHEN age >= 0 THEN age // 10 * 10 END AS age_band, gender,
    count(*) AS arrivals, count(*) / sum(count(*)) OVER (PARTITION BY visa_type) AS share, avg(duration) AS avg_stay
FROM fact GROUP BY 1, 2, 3"""
