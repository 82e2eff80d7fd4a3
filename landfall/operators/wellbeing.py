"""Compare visitor metrics with the well-being report. Documents join to the report on ``report_name``."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    when,
)

from landfall.operators.cleaning import AIR
from landfall.operators.counting import (
    most_frequent,
    count_arrivals_by,
    group_total,
    percentile,
    with_running_counts,
)
from landfall.operators.documents import DEFAULT_HOME, FLAG_SCORES, exceeds
from landfall.operators.star import build_country_dimension
from landfall.runtime import create_summary_df
from landfall.schemas import REPORT_SCORES

FACTORS = tuple(score for score in REPORT_SCORES if not score.endswith("_confidence"))
MEASURES = ("arrivals", "avg_stay", "air_share")


def _aggregate_visitor_totals(documents: DataFrame, *group_cols: str) -> DataFrame:
    return documents.groupBy(col("report_name").alias("country"), *group_cols).agg(
        count("*").alias("arrivals"),
        F.sum("duration").alias("total_stay"),
        count_if(col("mode_id") == AIR).alias("by_air"),
    )


def _visitor_measures() -> list[Column]:
    return [
        expr("sum(arrivals) AS arrivals"),
        expr("sum(total_stay) / sum(arrivals) AS avg_stay"),
        expr("sum(by_air) / sum(arrivals) AS air_share"),
    ]


def build_scorecard(documents: DataFrame, report: DataFrame) -> DataFrame:
    """Return the scores, arrival count and visitor profile for every country in the report."""
    visitor_totals = with_running_counts(
        _aggregate_visitor_totals(documents, "visa", "age"), ["country"], "age"
    )
    profiles = (
        visitor_totals.withColumn("with_visa", group_total("country", "visa"))
        .groupBy("country")
        .agg(
            *_visitor_measures(),
            percentile("age", 50).alias("median_age"),
            most_frequent("visa", "with_visa").alias("main_visa"),
        )
    )
    scorecards = report.join(profiles, "country", "left").fillna(0, "arrivals")
    return scorecards.select(
        "country",
        "happiness_score",
        "economy",
        "arrivals",
        "avg_stay",
        "median_age",
        "air_share",
        "main_visa",
    )


def compute_correlations(documents: DataFrame, report: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each well-being factor and visitor measure, weighting countries equally."""
    countries = (
        _aggregate_visitor_totals(documents)
        .groupBy("country")
        .agg(*_visitor_measures())
        .join(report, "country")
    )
    points = countries.unpivot(list(MEASURES), list(FACTORS), "factor", "x").filter(
        isnotnull("x")
    )
    points = points.unpivot(["factor", "x"], list(MEASURES), "measure", "y")
    has_variance = expr("min(x) < max(x) AND min(y) < max(y)")
    pearson = expr(
        "greatest(-1, least(1, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y))))"
    )
    correlations = points.groupBy("factor", "measure").agg(
        count("*").alias("countries"), when(has_variance, pearson).alias("correlation")
    )
    all_pairs = create_summary_df(
        documents.sparkSession,
        product(FACTORS, MEASURES),
        "factor string, measure string",
    )
    return all_pairs.join(correlations, ["factor", "measure"], "left").fillna(
        0, "countries"
    )


def compare_home_countries(documents: DataFrame, report: DataFrame) -> DataFrame:
    """For each possible home country, count the arrivals flagged as coming from happier and richer countries.

    A running sum ordered by score computes all counts at once and avoids a cross join of countries.
    """
    counts = count_arrivals_by(documents, col("report_name").alias("country"))
    countries = report.join(counts, "country", "left").fillna(0, "arrivals")
    scores = countries.unpivot(
        ["country", "arrivals"], list(FLAG_SCORES.values()), "kind", "score"
    )
    running_total = F.sum(expr("if(score IS NULL, 0, arrivals)")).over(
        Window.partitionBy("kind").orderBy("score")
    )
    flag_counts = scores.withColumns(
        {"total": group_total("kind"), "flagged": group_total("kind") - running_total}
    )
    return flag_counts.groupBy(col("country").alias("home")).agg(
        expr("max(total) AS documents"),
        expr("max(flagged) FILTER (WHERE kind = 'happiness_score') AS from_happier"),
        expr("max(flagged) FILTER (WHERE kind = 'economy') AS from_richer"),
    )


def _compute_flags_by_code(
    countries: DataFrame, reports: DataFrame, report_keys: list[str], home: str
) -> DataFrame:
    """Compute the ``value`` of each ``flag`` per country code in a report; ``report_keys`` identify the report."""
    score_cols = [col(score).alias(flag) for flag, score in FLAG_SCORES.items()]
    scores = reports.unpivot([*report_keys, "country"], score_cols, "flag", "score")
    home_scores = scores.filter(col("country") == home).selectExpr(
        *report_keys, "flag", "score AS home_score"
    )
    return (
        build_country_dimension(countries, scores)
        .join(home_scores, [*report_keys, "flag"], "left")
        .groupBy("id", "flag", *report_keys)
        .agg(
            min_by(exceeds(col("score"), col("home_score")), "report_name").alias(
                "value"
            )
        )
    )


def count_edition_flag_changes(
    fact: DataFrame,
    countries: DataFrame,
    report: DataFrame,
    editions: DataFrame,
    home: str = DEFAULT_HOME,
) -> DataFrame:
    """Count arrivals by each flag's value in the current report and in each of the ``editions``.

    The value is 'absent' when the arrival's country is missing from that report.
    """
    current_flags = _compute_flags_by_code(
        countries, report, [], home
    ).withColumnRenamed("value", "current_value")
    edition_flags = _compute_flags_by_code(
        countries, editions, ["edition"], home
    ).withColumnRenamed("value", "edition_value")
    edition_years = editions.agg(collect_set("edition")).scalar()
    return (
        count_arrivals_by(fact, col("arrival_country").alias("id"))
        .select(
            "*",
            edition_years.alias("years"),
            explode(lit(list(FLAG_SCORES))).alias("flag"),
        )
        .join(current_flags, ["id", "flag"], "left")
        .withColumn("edition", explode("years"))
        .join(edition_flags, ["id", "flag", "edition"], "left")
        .fillna("absent", ["current_value", "edition_value"])
        .groupBy("edition", "flag", "current_value", "edition_value")
        .agg(F.sum("arrivals").alias("arrivals"))
    )
