"""Airline market metrics by country, and associations between visit purpose and other attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, expr, sqrt

from landfall.operators.cleaning import filter_air_arrivals
from landfall.operators.counting import (
    most_frequent,
    count_arrivals_by,
    count_by_attribute,
    group_total,
)
from landfall.operators.matrices import column_products

PURPOSE_ATTRIBUTES = ("gender", "mode", "airline", "region", "day")


def airline_markets(fact: DataFrame) -> DataFrame:
    """Compute the top airline and the Herfindahl concentration index for each country of residence."""
    return (
        count_arrivals_by(filter_air_arrivals(fact), "arrival_country", "airline")
        .groupBy("arrival_country")
        .agg(
            F.sum("arrivals").alias("air_arrivals"),
            count("*").alias("airlines"),
            most_frequent("airline").alias("top_airline"),
            expr("max(arrivals) / sum(arrivals) AS top_share"),
            expr("sum(pow(arrivals, 2)) / pow(sum(arrivals), 2) AS concentration"),
        )
    )


def similar_countries(fact: DataFrame) -> DataFrame:
    """Compute the cosine similarity of airline counts for each pair of countries that share an airline."""
    counts = count_arrivals_by(filter_air_arrivals(fact), "arrival_country", "airline")
    l2_norm = sqrt(group_total("arrival_country", of=F.pow("arrivals", 2)))
    unit_vectors = counts.select(
        col("airline").alias("row"),
        col("arrival_country").alias("column"),
        (col("arrivals") / l2_norm).alias("value"),
    )
    return column_products(unit_vectors).selectExpr(
        "`left` AS country_a",
        "`right` AS country_b",
        "shared AS shared_airlines",
        "least(product, 1) AS similarity",
    )


def purpose_associations(documents: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between visit purpose and each attribute.

    Empty cells of the contingency table are never materialized. Each contributes its expected count to the
    statistic, so for one attribute value they sum to its arrivals times the share of purposes it never occurs with.
    """
    contingency_table = count_by_attribute(
        documents, ["visa"], PURPOSE_ATTRIBUTES
    ).withColumns(
        {
            "total": group_total("attribute"),
            "purpose_no": dense_rank().over(
                Window.partitionBy("attribute").orderBy("visa")
            ),
            "with_purpose": group_total("attribute", "visa"),
            "with_value": group_total("attribute", "value"),
        }
    )
    chi_square_terms = (
        contingency_table.withColumn(
            "expected", expr("with_value * (with_purpose / total)")
        )
        .groupBy("attribute", "total", "value", "with_value")
        .agg(
            expr("sum(pow(arrivals - expected, 2) / expected) AS filled"),
            expr("with_value * ((total - sum(with_purpose)) / total) AS empty"),
            F.max("purpose_no").alias("purpose_no"),
        )
    )
    return chi_square_terms.groupBy("attribute").agg(
        count("*").alias("categories"),
        expr("sum(filled + empty) AS chi_square"),
        sqrt(
            expr(
                "try_divide(sum(filled + empty) / max(total), least(count(*), max(purpose_no)) - 1)"
            )
        ).alias("cramers_v"),
    )
