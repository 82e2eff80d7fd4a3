"""Fuzzy matching for country names that fail to join to the well-being report because of their spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, levenshtein, struct

from landfall.functions.text import normalize_name, name_join_key
from landfall.operators.counting import count_arrivals_by


def suggest_name_corrections(
    fact: DataFrame, countries: DataFrame, report: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return the closest unmatched report name and the arrival count for each named country code without a score."""
    report_names = report.selectExpr("country AS suggestion")
    join_condition = name_join_key("country") == name_join_key("suggestion")
    unscored_countries = countries.filter(isnotnull("country")).join(
        report_names, join_condition, "left_anti"
    )
    unmatched_report_names = report_names.join(countries, join_condition, "left_anti")
    fuzzy_matches = find_fuzzy_matches(
        unscored_countries.select("id", normalize_name("country").alias("wanted")),
        unmatched_report_names.select(
            "suggestion", normalize_name("suggestion").alias("offered")
        ),
        max_edits,
    )
    best_matches = fuzzy_matches.groupBy("id").agg(
        F.min(struct("distance", "suggestion")).alias("nearest")
    )
    arrival_counts = count_arrivals_by(fact, col("arrival_country").alias("id"))
    return (
        unscored_countries.join(arrival_counts, "id", "left")
        .fillna(0, "arrivals")
        .join(best_matches, "id", "left")
        .select("id", "country", "arrivals", "nearest.suggestion", "nearest.distance")
    )


def find_fuzzy_matches(
    query_df: DataFrame, reference_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return ``wanted``/``offered`` pairs with an edit ``distance`` of at most ``max_edits``. May contain duplicates.

    To avoid a cross join, each reference string is split into ``max_edits + 1`` segments. The edits leave
    at least one segment intact and shift it by at most ``max_edits``, so an equi-join on the segments finds
    every match (Li et al., "Pass-Join", 2011).
    """
    num_segments = max_edits + 1
    segment_numbers_expr = f"explode(sequence(0, {max_edits})) AS piece_no"
    start_expr = f"size * piece_no DIV {num_segments}"
    length_expr = f"size * (piece_no + 1) DIV {num_segments} - {start_expr}"
    segment_index = reference_df.selectExpr(
        "*", "length(offered) AS size", segment_numbers_expr
    ).selectExpr("*", f"substring(offered, 1 + {start_expr}, {length_expr}) AS piece")
    probe_df = (
        query_df.selectExpr(
            "*",
            f"explode(sequence(length(wanted) - {max_edits}, length(wanted) + {max_edits})) AS size",
        )
        .selectExpr("*", segment_numbers_expr)
        .selectExpr("*", f"explode(sequence(-{max_edits}, {max_edits})) AS shift")
        .filter(f"{start_expr} + shift >= 0")
        .selectExpr(
            *query_df.columns,
            "size",
            "piece_no",
            f"substring(wanted, 1 + {start_expr} + shift, {length_expr}) AS piece",
        )
    )
    candidates = probe_df.join(segment_index, ["size", "piece_no", "piece"]).select(
        *query_df.columns, *reference_df.columns
    )
    return candidates.withColumn(
        "distance", levenshtein("wanted", "offered", max_edits)
    ).filter("distance >= 0")
