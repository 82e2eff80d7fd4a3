"""Queries that clean raw records and load delimited files."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from landfall.jobs import loads, staging
from landfall.plans.common import get_fact, read_raw_arrivals, get_warehouse
from landfall.plans.common_sql import (
    FACT_FIELDS,
    PARSED_EXTRACT_LINES,
    PARSED_FACT_LINES,
    WITH_FACT,
    parsed_lines_sql,
)
from landfall.schemas import HAPPINESS, STAGED_FACT
from landfall.sources.delimited import DAILY_EXTRACTS
from landfall.sources.inputs import read_input


def clean_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed ten-column fact table, one row per valid arrival, without writing it."""
    return get_fact(spark, data_dir)


def clean_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write the cleaned fact table as CSV files and return the data read back from them."""
    output_path = f"{get_warehouse(spark, output_dir).path}/{STAGED_FACT.name}"
    return staging.stage_fact(
        read_raw_arrivals(spark, data_dir), output_path, replace
    ).read()


CLEAN_FACT_SQL = f"{WITH_FACT} SELECT {FACT_FIELDS} FROM fact"


def load_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid lines from all staged fact files into the fact table and quarantine invalid lines."""
    return loads.load_fact(
        read_input(spark, data_dir, "fact_lines"), get_warehouse(spark, output_dir)
    ).read()


LOADED_FACT_SQL = f"SELECT {FACT_FIELDS} FROM {PARSED_FACT_LINES} WHERE good"


def reload_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically reload the fact table from each monthly delivery and report its state after each attempt."""
    return loads.reload_fact(
        read_input(spark, data_dir, "fact_lines"), get_warehouse(spark, output_dir)
    )


RELOAD_REPORT_SQL = f"""
WITH deliveries AS (
    SELECT delivery, count(*) AS lines, count(*) FILTER (NOT good) AS bad_lines, bad_lines = 0 AS accepted,
        coalesce(sum(duration), 0)::BIGINT AS duration
    FROM {PARSED_FACT_LINES} GROUP BY delivery)
SELECT delivery, lines, bad_lines, accepted,
    coalesce(last_value(if(accepted, lines, NULL) IGNORE NULLS) OVER so_far, 0) AS table_rows,
    coalesce(last_value(if(accepted, duration, NULL) IGNORE NULLS) OVER so_far, 0) AS table_duration
FROM deliveries WINDOW so_far AS (ORDER BY delivery)"""


def load_code_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the country, mode and visa files into their lookup tables and return the union of all three."""
    tables = loads.load_code_lists(
        read_input(spark, data_dir, "lookup_lines"), get_warehouse(spark, output_dir)
    )
    code_lists = (
        table.read().selectExpr(f"'{name}'", "id", name)
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, code_lists).toDF("list_name", "id", "label")


CODE_LISTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS list_name, id, {name} AS label FROM {parsed_lines_sql("lookup_lines", layout.columns)}
    WHERE file_name = '{name}.csv' AND line_no > 1 AND good"""
    for name, layout in loads.CODE_LISTS.items()
)


def load_happiness_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the well-being report file into its typed thirteen-column table."""
    return loads.load_happiness(
        read_input(spark, data_dir, "lookup_lines"), get_warehouse(spark, output_dir)
    ).read()


GOOD_REPORT_LINES_SQL = f"""
SELECT * FROM {parsed_lines_sql("lookup_lines", HAPPINESS.columns)}
WHERE file_name = 'happiness.csv' AND line_no > 1 AND good"""
LOADED_REPORT_SQL = (
    f"SELECT {', '.join(HAPPINESS.columns)} FROM ({GOOD_REPORT_LINES_SQL})"
)


def read_arrival_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delimiter: str = DAILY_EXTRACTS.delimiter,
    header_lines: int = DAILY_EXTRACTS.header_lines,
    run_date: date | None = None,
    path_template: str = "exports/{run_date}/*",
) -> DataFrame:
    """Parse daily text extracts into typed raw records with source file and line, quarantining invalid lines.

    Reads all dates by default. If ``run_date`` is set, reads only files matching ``path_template`` for that date.
    """
    lines = read_input(spark, data_dir, "arrival_lines")
    if run_date:
        lines = loads.lines_of_day(lines, path_template, run_date)
    line_format = replace(
        DAILY_EXTRACTS, delimiter=delimiter, header_lines=header_lines
    )
    return loads.read_extracts(lines, get_warehouse(spark, output_dir), line_format)


EXTRACT_RECORDS_SQL = f"""
SELECT {", ".join(loads.EXTRACTS.columns)} FROM {PARSED_EXTRACT_LINES} WHERE line_no > 2 AND good"""
