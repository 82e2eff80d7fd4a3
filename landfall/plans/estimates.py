"""Queries based on sketches, sampling and statistical models."""

from pyspark.sql import DataFrame, SparkSession

from landfall.jobs.publishing import refresh_visitor_sketches
from landfall.models import (
    clustering,
    effects,
    forecast,
    prediction,
    raking,
    regression,
)
from landfall.operators import sketches
from landfall.operators.cleaning import clean
from landfall.operators.sampling import stratified_sample
from landfall.plans.common import (
    get_documents,
    get_fact,
    read_raw_arrivals,
    get_warehouse,
)
from landfall.plans.common_sql import WITH_FACT


def approx_distinct_visitors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct record IDs per country and month, with rollups, from compact stored sketches."""
    sketch_table = refresh_visitor_sketches(
        get_fact(spark, data_dir), get_warehouse(spark, output_dir)
    )
    return sketches.estimate_distinct_visitors(sketch_table.read())


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper percentiles of stay length per airline and purpose."""
    return sketches.compute_stay_quantiles(get_fact(spark, data_dir))


STAY_QUANTILES_SQL = f"""{WITH_FACT}
SELECT airline, visa_type, arrivals, stays[(50 * arrivals + 99) // 100] AS p50,
    stays[(90 * arrivals + 99) // 100] AS p90, stays[(95 * arrivals + 99) // 100] AS p95
FROM (
    SELECT airline, visa_type, count(*) AS arrivals, list(duration::DOUBLE ORDER BY duration) AS stays
    FROM fact GROUP BY ALL)"""


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes (at least 0.1% of air arrivals) without keeping a count for every route."""
    return sketches.find_busiest_routes(
        clean(read_raw_arrivals(spark, data_dir), "i94port")
    )


BUSIEST_ROUTES_SQL = f"""{WITH_FACT}
SELECT arrival_country, airline, i94port, count(*) AS arrivals FROM fact WHERE mode = 1 GROUP BY 1, 2, 3
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()"""


def sample_documents(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a weighted stratified sample of ``size`` documents per region and purpose for quick exploration."""
    documents = get_documents(spark, data_dir).select(
        "region", "visa", "id", "arrival_date", "country", "duration"
    )
    return stratified_sample(documents, ["region", "visa"], size, seed)


def rake_cleaning_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights so cleaned arrivals match the raw marginal totals by country, purpose and mode."""
    return raking.raking_weights(read_raw_arrivals(spark, data_dir))


def stay_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate country, airline and purpose effects on stay length, adjusting for country-airline confounding."""
    return effects.stay_effects(get_fact(spark, data_dir))


def stay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress stay length on age, purpose, travel mode and the country's happiness and economy scores."""
    return regression.stay_regression(get_documents(spark, data_dir))


def predict_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict stay length for the last 60 days of arrivals, training on earlier arrivals."""
    return prediction.predict_stays(get_fact(spark, data_dir))


def predict_visit_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purpose of arrivals with an unknown visa code, and of those in the last 60 days for validation."""
    return prediction.predict_purposes(get_fact(spark, data_dir))


def forecast_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily arrival forecasts per purpose over the last four weeks, returning forecasts and actuals."""
    return forecast.backtest_daily_arrivals(get_fact(spark, data_dir))


def cluster_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries of residence into five market segments by travel purpose and behaviour."""
    return clustering.cluster_countries(get_fact(spark, data_dir))


def segment_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all visitors into six segments by age and length of stay."""
    return clustering.segment_visitors(get_fact(spark, data_dir))
