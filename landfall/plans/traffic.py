"""Reports on traffic over time, length of stay and airline market share."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import markets, series, stays
from landfall.plans.common import get_documents, get_fact, read_raw_arrivals
from landfall.plans.common_sql import WITH_DOCUMENTS, WITH_FACT

_WITH_DATES = f"""{WITH_FACT},
dates AS (
    SELECT unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE AS arrival_date
    FROM fact)"""


def _with_daily_counts(key: str) -> str:
    return f"""{_WITH_DATES},
    daily AS (
        SELECT {key}, arrival_date, count(duration) AS arrivals
        FROM (SELECT * FROM (SELECT DISTINCT {key} FROM fact), dates) LEFT JOIN fact USING ({key}, arrival_date)
        GROUP BY ALL)"""


_WITH_RANKED_STAYS = f"""{WITH_FACT},
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY arrival_country, visa_type ORDER BY duration)
        // count(*) OVER (PARTITION BY arrival_country, visa_type) AS reached
    FROM fact),
markets AS (
    SELECT arrival_country, visa_type, count(*) AS arrivals,
        min(duration) FILTER (reached >= 25) AS p25, min(duration) FILTER (reached >= 50) AS p50,
        min(duration) FILTER (reached >= 75) AS p75, min(duration) FILTER (reached >= 95) AS p95,
        max(duration) AS max_stay
    FROM ranked GROUP BY ALL)"""


def daily_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily arrivals per visa type, with a 7-day moving average and week-over-week change."""
    return series.compute_daily_trend(get_fact(spark, data_dir))


DAILY_TREND_SQL = f"""{_with_daily_counts("visa_type")}
SELECT *, if(count(*) OVER week = 7, avg(arrivals) OVER week, NULL) AS avg_7d,
    arrivals - lag(arrivals, 7) OVER so_far AS change_7d, (sum(arrivals) OVER so_far)::BIGINT AS running_total
FROM daily
WINDOW so_far AS (PARTITION BY visa_type ORDER BY arrival_date),
    week AS (PARTITION BY visa_type ORDER BY arrival_date ROWS 6 PRECEDING)"""


def visitors_present_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors in the country each night, by visa type."""
    return series.count_visitors_present(get_fact(spark, data_dir))


VISITORS_PRESENT_SQL = f"""{_WITH_DATES}
SELECT visa_type, d.arrival_date AS calendar_date,
    coalesce(sum(n) FILTER (s.arrival_date = d.arrival_date), 0)::BIGINT AS arrived,
    coalesce(sum(n) FILTER (departure_date = d.arrival_date), 0)::BIGINT AS departed,
    coalesce(sum(n) FILTER (s.arrival_date <= d.arrival_date AND d.arrival_date < departure_date), 0)::BIGINT AS present
FROM (SELECT visa_type, arrival_date, departure_date, count(*) AS n FROM fact GROUP BY ALL) s, dates d
GROUP BY ALL"""


def visitor_nights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stay across the calendar months it spans and sum the nights per country and month."""
    return series.count_nights_by_month(get_fact(spark, data_dir))


VISITOR_NIGHTS_SQL = f"""{WITH_FACT}
SELECT arrival_country, strftime(arrival_date + night::INT, '%Y-%m') AS stay_month,
    count(*) AS nights, count(DISTINCT visitor) AS visitors
FROM (
    SELECT arrival_country, arrival_date, visitor, unnest(range(departure_date - arrival_date)) AS night
    FROM (SELECT *, row_number() OVER () AS visitor FROM fact))
GROUP BY ALL"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each country's daily arrivals against its trailing four-week same-weekday average."""
    return series.detect_anomalies(get_fact(spark, data_dir))


ANOMALIES_SQL = f"""{_with_daily_counts("arrival_country")}
SELECT *, (arrivals - expected) / sqrt(greatest(expected, 1)) AS score
FROM (
    SELECT *, (lag(arrivals, 7) OVER days + lag(arrivals, 14) OVER days
        + lag(arrivals, 21) OVER days + lag(arrivals, 28) OVER days) / 4 AS expected
    FROM daily WINDOW days AS (PARTITION BY arrival_country ORDER BY arrival_date))
WHERE score > 4 AND arrivals > 2 * expected OR score < -4 AND arrivals < expected / 2"""


def stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact length-of-stay percentiles per country and visa type, since averages can be misleading."""
    return stays.compute_stay_percentiles(get_fact(spark, data_dir))


STAY_PERCENTILES_SQL = f"{_WITH_RANKED_STAYS} SELECT * FROM markets"


def long_stay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier stays longer than Q3 + 3 * IQR for their country and visa type."""
    return stays.find_long_stays(get_fact(spark, data_dir))


LONG_STAYS_SQL = f"""{_WITH_RANKED_STAYS}
SELECT id, arrival_date, arrival_country, visa_type, duration, p75 + 3 * (p75 - p25)::BIGINT AS fence
FROM fact JOIN markets USING (arrival_country, visa_type) WHERE duration > fence"""


def stay_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for length of stay, treating open stays as right-censored."""
    return stays.compute_survival_curve(read_raw_arrivals(spark, data_dir))


SURVIVAL_SQL = f"""{WITH_FACT},
stays AS (
    SELECT visa_type, coalesce(departure_date <= DATE '2017-03-31', false) AS has_ended,
        (if(has_ended, departure_date, DATE '2017-03-31') - arrival_date)::INT AS days
    FROM records
    WHERE visa_type IS NOT NULL AND arrival_date <= DATE '2017-03-31' AND (depdate IS NULL OR depdate >= arrdate)),
steps AS (
    SELECT visa_type, days,
        (SELECT count(*) FROM stays r WHERE r.visa_type = s.visa_type AND r.days >= s.days) AS at_risk,
        count(*) AS ended
    FROM stays s WHERE has_ended GROUP BY 1, 2)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY visa_type ORDER BY days) AS still_present FROM steps"""


def airline_market_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top airline and the airline market concentration (HHI) for each country of residence."""
    return markets.airline_markets(get_fact(spark, data_dir))


_WITH_AIRLINE_COUNTS = f"""{WITH_FACT},
counts AS (
    SELECT arrival_country, airline, count(*) AS n, n / sum(n) OVER country AS share,
        n / sqrt(sum(n * n) OVER country) AS unit
    FROM fact WHERE mode = 1 GROUP BY 1, 2 WINDOW country AS (PARTITION BY arrival_country))"""

AIRLINE_MARKETS_SQL = f"""{_WITH_AIRLINE_COUNTS}
SELECT arrival_country, sum(n)::BIGINT AS air_arrivals, count(*) AS airlines,
    first(airline ORDER BY n DESC, airline) AS top_airline, max(share) AS top_share, sum(share * share) AS concentration
FROM counts GROUP BY 1"""


def similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity between countries based on the airlines that their residents use."""
    return markets.similar_countries(get_fact(spark, data_dir))


SIMILAR_COUNTRIES_SQL = f"""{_WITH_AIRLINE_COUNTS}
SELECT a.arrival_country AS country_a, b.arrival_country AS country_b, count(*) AS shared_airlines,
    sum(a.unit * b.unit) AS similarity
FROM counts a JOIN counts b ON a.airline = b.airline AND a.arrival_country < b.arrival_country GROUP BY ALL"""


def purpose_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association (Cramer's V) of visit purpose with gender, travel mode, airline, region and weekday."""
    return markets.purpose_associations(get_documents(spark, data_dir))


PURPOSE_ASSOCIATIONS_SQL = f"""{WITH_DOCUMENTS},
pairs AS (
    SELECT visa, unnest(['gender', 'mode', 'airline', 'region', 'day']) AS attribute,
        unnest([gender, mode, airline, region, day::VARCHAR]) AS value
    FROM docs),
cells AS (
    SELECT attribute, value, visa, coalesce(observed, 0) AS observed,
        with_value * with_visa / (SELECT count(*) FROM docs) AS expected
    FROM (SELECT attribute, value, count(*) AS with_value FROM pairs GROUP BY ALL)
    JOIN (SELECT attribute, visa, count(*) AS with_visa FROM pairs GROUP BY ALL) USING (attribute)
    LEFT JOIN (SELECT *, count(*) AS observed FROM pairs GROUP BY ALL) USING (attribute, value, visa))
SELECT attribute, count(DISTINCT value) AS categories, sum((observed - expected) ** 2 / expected) AS chi_square,
    sqrt(chi_square / sum(observed) / nullif(least(categories, count(DISTINCT visa)) - 1, 0)) AS cramers_v
FROM cells GROUP BY 1"""
