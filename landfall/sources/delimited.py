"""Parsing of numbered delimited lines into typed rows, and the options for this package's CSV files.

Incoming files are unquoted and validated line by line, so that a malformed line can be quarantined with
its file name and line number. Spark's CSV reader reports neither, skips at most one header line and
parses numbers leniently, so lines are split and cast with column expressions instead.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    split,
    struct,
    to_csv,
    when,
)

from landfall.runtime import broadcast_if_small, stage, staged
from landfall.schemas import (
    FACT,
    LINE_COLUMNS,
    RAW_COLUMNS,
    Columns,
    to_ddl,
    get_varchar_length,
    to_spark_type,
)

# Write null as an empty field and the empty string as "". Escape quotes by doubling, and preserve whitespace.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Use a null sentinel that never occurs in the data, so an empty field reads as null and "" as the empty string.
CSV_READ_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "nullValue": "\0null\0",
    "mode": "FAILFAST",
}

# Regexes that a field of each type must match in full.
_INTEGER = r"-?[0-9]++"
_NUMBER = r"-?[0-9]++(?:[.][0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": _NUMBER,
    "decimal": _NUMBER,
    "date": _DATE,
}


@dataclass(frozen=True)
class LineFormat:
    """A delimited file format. Empty fields parse as null, as does ``missing_number`` in numeric columns."""

    columns: Columns
    delimiter: str = ","
    header_lines: int = 0
    missing_number: str = ""

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in "0123456789.- ":
            raise ValueError(
                "the delimiter must be one character that no number, date or padding contains"
            )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse non-header lines into typed columns by position and add an ``is_good`` validity flag.

        A valid line has one field per column, each either empty or matching the column's type and length.
        The raw text is redundant once parsed, so it is retained only for invalid lines.
        """
        fields, value_cols, is_valid = self._expressions
        typed_df = (
            lines_df.filter(col("line_no") > self.header_lines)
            .select("*", fields)
            .select("*", *value_cols)
        )
        # The generator blocks predicate pushdown, which would otherwise split and cast each line again.
        flagged_df = typed_df.withColumn("is_good", explode(array(is_valid))).drop(
            "fields"
        )
        return flagged_df.withColumn("line", expr("if(is_good, NULL, line)"))

    def bad_lines(self, parsed_df: DataFrame) -> DataFrame:
        """Return the invalid lines with their file name, line number and first validation error (``problem``)."""
        num_columns = len(self.columns)
        error_cases = [
            f"WHEN size(fields) != {num_columns} THEN size(fields) || ' fields instead of {num_columns}'"
        ]
        for index, (name, sql_type) in enumerate(self.columns.items()):
            is_valid = f"get(fields, {index}) RLIKE patterns[{index}] AND {self._has_value(index, name)}"
            error_cases.append(
                f"WHEN NOT ({is_valid}) THEN '{name} is not a valid {sql_type}'"
            )
        patterns = [
            rf"\A{self._pattern(sql_type)}\z" for sql_type in self.columns.values()
        ]
        _, value_cols, _ = self._expressions
        # Invalid lines are sparse across partitions, so rebalance them before diagnosing and writing them.
        invalid_df = (
            parsed_df.filter("NOT is_good").select(*LINE_COLUMNS).hint("rebalance")
        )
        return (
            invalid_df.withColumns(
                {
                    "fields": split("line", re.escape(self.delimiter)),
                    "patterns": lit(patterns),
                }
            )
            .select("*", *value_cols)
            .selectExpr(*LINE_COLUMNS, f"CASE {' '.join(error_cases)} END AS problem")
        )

    @cached_property
    def _expressions(self) -> tuple[Column, list[Column], Column]:
        """Expressions that split a well-formed line into ``fields``, cast them, and check that all are in range."""
        delimiter = re.escape(self.delimiter)
        line_pattern = delimiter.join(map(self._pattern, self.columns.values()))
        fields = when(
            col("line").rlike(rf"\A{line_pattern}\z"), split("line", delimiter)
        ).alias("fields")
        value_cols, checks = [], ["fields IS NOT NULL"]
        for index, (name, sql_type) in enumerate(self.columns.items()):
            field_expr = f"get(fields, {index})"
            max_len = get_varchar_length(sql_type)
            value_expr = (
                f"left({field_expr}, {max_len})"
                if max_len
                else f"try_cast({field_expr} AS {sql_type})"
            )
            value_cols.append(
                expr(
                    f"if({self._is_missing(index, name)}, NULL, {value_expr}) AS `{name}`"
                )
            )
            if to_spark_type(sql_type) not in ("string", "double"):
                checks.append(self._has_value(index, name))
        return fields, value_cols, expr(" AND ".join(checks))

    def _pattern(self, sql_type: str) -> str:
        """Return the regex for a field of this type. Trailing spaces beyond a varchar's length count as padding."""
        char = f"[^{re.escape(self.delimiter)}]"
        if to_spark_type(sql_type) == "string":
            return (
                f"{char}{{0,{max_len}}}+ *+"
                if (max_len := get_varchar_length(sql_type))
                else f"{char}*+"
            )
        return f"(?:{_PATTERNS[sql_type.partition('(')[0]]}|{re.escape(self.missing_number)}|)"

    def _is_missing(self, index: int, name: str) -> str:
        is_numeric = to_spark_type(self.columns[name]) not in ("string", "date")
        null_markers = (
            f"'', r'{self.missing_number}'"
            if is_numeric and self.missing_number
            else "''"
        )
        return f"get(fields, {index}) IN ({null_markers})"

    def _has_value(self, index: int, name: str) -> str:
        return f"(`{name}` IS NOT NULL OR {self._is_missing(index, name)})"


FACT_FILES = LineFormat(FACT.columns)
DAILY_EXTRACTS = LineFormat(
    RAW_COLUMNS, delimiter="|", header_lines=2, missing_number="."
)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files, directories or globs as ``file_name, line_no, line`` rows.

    A large file is split across many tasks. Each task numbers its own block, and the line counts of
    the preceding blocks are then added as an offset, which avoids shuffling the lines.
    """
    lines_df = stage(_read_lines_with_positions(spark, path))
    return _assign_line_numbers(lines_df, stage(_compute_block_offsets(lines_df)))


@contextmanager
def staged_lines(spark: SparkSession, path: str | list[str]) -> Iterator[DataFrame]:
    """Like :func:`read_lines`, but for long-running jobs: delete the staged files when the ``with`` block exits."""
    with staged(_read_lines_with_positions(spark, path)) as lines_df, staged(
        _compute_block_offsets(lines_df)
    ) as offsets_df:
        yield _assign_line_numbers(lines_df, offsets_df)


def _read_lines_with_positions(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    return blocks_df.select(
        "file_name", "block", (last_line_no - col("last_position")).alias("shift")
    )


def _assign_line_numbers(lines_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    joined_df = lines_df.join(broadcast_if_small(offsets_df), ["file_name", "block"])
    return joined_df.selectExpr("file_name", "position + shift AS line_no", "line")


def read_csv(spark: SparkSession, paths: list[str], columns: Columns) -> DataFrame:
    """Read CSV files written by this package with the given schema.

    Dates are read as strings and then cast, which is twice as fast as parsing them in the CSV reader.
    """
    date_casts = {
        name: col(name).cast("date")
        for name, dtype in columns.items()
        if dtype == "date"
    }
    read_schema = {**columns, **dict.fromkeys(date_casts, "string")}
    return spark.read.load(
        paths, "csv", to_ddl(read_schema), **CSV_READ_OPTIONS
    ).withColumns(date_casts)


def ends_inside_quotes(line_col: str) -> Column:
    """Check whether a line of our CSV output has an odd number of quotes, which indicates a multiline record."""
    quote_count = octet_length(line_col) - octet_length(replace(line_col, lit('"')))
    return col(line_col).contains('"') & (quote_count % 2 == 1)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each CSV record into a ``line`` column.

    Records may contain quoted line breaks. If the files are corrupt and the parsed records do not match the
    input's byte count, quoting cannot be trusted, so each physical line is treated as a record.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    lines_df = reader.text(path, lineSep="\n").toDF("line")
    if lines_df.filter(ends_inside_quotes("line")).isEmpty():
        return lines_df
    parsed_df = reader.load(path, "csv", **CSV_READ_OPTIONS | {"mode": "PERMISSIVE"})
    records_df = parsed_df.select(to_csv(struct("*"), CSV_WRITE_OPTIONS).alias("line"))
    line_bytes, record_bytes = (
        df.agg(F.sum(octet_length("line") + 1)).first() for df in (lines_df, records_df)
    )
    return records_df if record_bytes == line_bytes else lines_df
