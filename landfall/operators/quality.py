"""Data quality checks, and reports on where records are dropped between the raw data and the star schema."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    last_day,
    lit,
    unix_micros,
    when,
)

from landfall.functions.dates import format_month, month_start, utc_date
from landfall.functions.numbers import is_present
from landfall.operators import cleaning
from landfall.operators.counting import (
    count_arrivals_by,
    count_by_attribute,
    with_share,
)
from landfall.operators.joins import SkewAwareLookup
from landfall.operators.star import build_country_dimension
from landfall.runtime import create_summary_df, stage
from landfall.schemas import FACT, RAW_COLUMNS
from landfall.sources.inputs import Lookups

# Maps each kind of lookup code to its fact table column.
CODE_COLUMNS = {"visa": "visa_type", "mode": "mode", "country": "arrival_country"}
DRIFT_ATTRIBUTES = (*CODE_COLUMNS, "gender", "airline")
FILING_LAG_DAYS = (0, 1, 3, 7, 14, 30, 60, 90)


def profile(raw_df: DataFrame) -> DataFrame:
    """Profile each raw column: missing values, exact distinct count, value range and string lengths.

    Statistics are computed from per-column value counts. The high-cardinality record IDs are aggregated
    separately, so they do not push the other columns' few values out of each task's hash table.
    """
    value_counts = _value_counts(raw_df, ["cicid"]).union(
        _value_counts(raw_df, [name for name in RAW_COLUMNS if name != "cicid"])
    )
    column_stats = (
        value_counts.withColumn("known", expr("nanvl(number, NULL)"))
        .groupBy("position")
        .agg(
            expr("sum(n) AS records"),
            expr("sum(n) FILTER (WHERE number IS NULL AND text IS NULL) AS nulls"),
            expr("sum(n) FILTER (WHERE isnan(number)) AS nans"),
            expr("count(known) + count(text) AS distinct_values"),
            expr("min(known) AS min_value"),
            expr("max(known) AS max_value"),
            expr("sum(n) FILTER (WHERE known != rint(known)) AS fractional"),
            expr("sum(n) FILTER (WHERE trim(text) = '') AS blanks"),
            expr("max(length(text)) AS longest"),
        )
    )
    schema_df = create_summary_df(
        raw_df.sparkSession,
        [
            (position, name, dtype == "double")
            for position, (name, dtype) in enumerate(RAW_COLUMNS.items())
        ],
        "position int, column_name string, is_number boolean",
    )
    return (
        schema_df.join(column_stats, "position", "left")
        .fillna(
            0, ["records", "nulls", "nans", "distinct_values", "fractional", "blanks"]
        )
        .withColumns(
            {
                "fractional": expr("if(is_number, fractional, NULL)"),
                "blanks": expr("if(is_number, NULL, blanks)"),
            }
        )
        .drop("position", "is_number")
    )


def _value_counts(raw_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count each ``number`` or ``text`` value in the given columns, which are identified by schema ``position``."""
    stack_args = [
        (
            f"{position}, {name}, string(NULL)"
            if dtype == "double"
            else f"{position}, double(NULL), {name}"
        )
        for position, (name, dtype) in enumerate(RAW_COLUMNS.items())
        if name in names
    ]
    unpivoted_df = raw_df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, number, text)"
    )
    return unpivoted_df.groupBy("position", "number", "text").agg(count("*").alias("n"))


def _get_lookup_codes(lookups: Lookups) -> DataFrame:
    """Return each distinct lookup ``kind`` and ``code``, and whether it matches in the star join."""
    countries = build_country_dimension(lookups.countries, lookups.happiness, "left")
    lookup_codes = (
        countries.selectExpr(
            "'country' AS kind", "id AS code", "report_name IS NOT NULL AS joins"
        )
        .union(lookups.modes.selectExpr("'mode'", "id", "true"))
        .union(lookups.visas.selectExpr("'visa'", "id", "true"))
    )
    return lookup_codes.groupBy("kind", "code").agg(bool_or("joins").alias("joins"))


def funnel(raw_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Count raw records by arrival month and outcome: the first rule or lookup they fail, or ``kept``.

    Records are pre-aggregated by code combination, so only the counts are joined to the lookups.
    """
    columns = cleaning.fact_columns(raw_df)
    failed_rule = (
        when(~cleaning.is_complete(), "incomplete")
        .when(~cleaning.is_mode_consistent_with_airline(), "mode_airline")
        .when(~cleaning.has_valid_date_order(), "negative_stay")
    )
    codes = [
        when(isnull("rule"), columns[name]).alias(kind)
        for kind, name in CODE_COLUMNS.items()
    ]
    month = month_start(columns["arrival_date"]).alias("month")
    counts = count_arrivals_by(
        raw_df.withColumn("rule", failed_rule), month, "rule", *codes
    )
    lookup_codes = _get_lookup_codes(lookups)
    outcome = when(isnotnull("rule"), col("rule"))
    for kind in CODE_COLUMNS:
        lookup_df = lookup_codes.filter(col("kind") == kind).selectExpr(
            f"code AS {kind}", f"joins AS {kind}_joins"
        )
        counts = counts.join(lookup_df, kind, "left")
        outcome = outcome.when(isnull(f"{kind}_joins"), f"unknown_{kind}")
    outcome = outcome.when(~col("country_joins"), "unscored_country").otherwise("kept")
    by_outcome = counts.groupBy(
        format_month("month").alias("arrival_month"), outcome.alias("outcome")
    )
    return with_share(
        by_outcome.agg(F.sum("arrivals").alias("records")),
        "arrival_month",
        of="records",
    )


def find_unmatched_codes(fact: DataFrame, lookups: Lookups) -> DataFrame:
    """Find codes that the star join drops: those missing from the lookups, and countries without a score."""
    stack_args = ", ".join(f"'{kind}', {name}" for kind, name in CODE_COLUMNS.items())
    combination_counts = fact.groupBy(*CODE_COLUMNS.values()).agg(
        count("*").alias("n"),
        F.min("arrival_date").alias("first"),
        F.max("arrival_date").alias("last"),
    )
    code_counts = (
        combination_counts.selectExpr(
            f"stack({len(CODE_COLUMNS)}, {stack_args}) AS (kind, code)",
            "n",
            "first",
            "last",
        )
        .groupBy("kind", "code")
        .agg(
            F.sum("n").alias("arrivals"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
    )
    reason = expr(
        "CASE WHEN joins IS NULL THEN 'unlisted' WHEN NOT joins THEN 'unscored' END AS reason"
    )
    return (
        with_share(code_counts, "kind")
        .join(_get_lookup_codes(lookups), ["kind", "code"], "left")
        .select("kind", "code", reason, "arrivals", "share", "first_date", "last_date")
        .filter(isnotnull("reason"))
    )


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Find duplicate record IDs and count the distinct versions of each.

    Duplicates are rare, so they are detected from the ID column alone and only their rows are compared in full.
    Aggregating by version first and by ID second distributes even a hot ID's rows across tasks.
    """
    value_columns = [name for name in RAW_COLUMNS if name != "cicid"]
    records = raw_df.filter(is_present("cicid")).select(
        cleaning.fact_columns(raw_df)["id"],
        *map(cleaning.raw_value, value_columns),
        unix_micros("filed_at").alias("filed"),
    )
    duplicate_ids = stage(
        count_arrivals_by(records, "id").filter("arrivals > 1").select("id")
    )
    versions = (
        SkewAwareLookup(duplicate_ids, "id", records)
        .join(records, "left_semi")
        .groupBy("id", *value_columns)
        .agg(
            count("*").alias("copies"),
            F.min("filed").alias("first"),
            F.max("filed").alias("last"),
        )
    )
    return versions.groupBy("id").agg(
        expr("sum(copies) AS records"),
        expr("count(*) AS versions"),
        expr("count(*) > 1 AS conflicting"),
        expr("(max(last) - min(first)) DIV 1000000 AS filing_span_seconds"),
    )


def _rule_violations() -> dict[str, Column]:
    required_columns = [name for name in FACT.columns if name not in ("id", "airline")]
    return {
        "incomplete": reduce(or_, map(isnull, required_columns)),
        "mode_airline": isnotnull("mode")
        & ~cleaning.is_mode_consistent_with_airline("mode"),
        "negative_stay": expr("duration < 0 OR departure_date < arrival_date"),
    }


def passes_cleaning_rules() -> Column:
    """Return a predicate that checks an already typed row against the cleaning rules."""
    return ~reduce(or_, _rule_violations().values())


def audit_deliveries(parsed_df: DataFrame) -> DataFrame:
    """Count the unloadable lines and rule violations in each delivery of parsed fact lines."""
    violations = _rule_violations()
    violations["wrong_duration"] = expr(
        "datediff(departure_date, arrival_date) - bigint(duration) NOT IN (0, 1)"
    )
    return parsed_df.groupBy("delivery").agg(
        count("*").alias("lines"),
        count_if(~col("is_good")).alias("bad_lines"),
        *(
            count_if(col("is_good") & condition).alias(name)
            for name, condition in violations.items()
        ),
    )


def distribution_drift(fact: DataFrame) -> DataFrame:
    """Compute the total variation distance between each attribute's distributions in consecutive months."""
    with_month_df = fact.withColumn("month", month_start("arrival_date"))
    renamed_df = with_month_df.withColumnsRenamed(
        {name: kind for kind, name in CODE_COLUMNS.items()}
    )
    shares = with_share(
        count_by_attribute(renamed_df, ["month"], DRIFT_ATTRIBUTES),
        "month",
        "attribute",
    )
    # Emit each share twice: as the current value for its own month and as the previous value for the next.
    stacked_shares = shares.selectExpr(
        "attribute",
        "value",
        "stack(2, month, share, 0D, add_months(month, 1), 0D, share) AS (month, now, before)",
    )
    paired_shares = stacked_shares.groupBy("month", "attribute", "value").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    monthly_drift = paired_shares.groupBy(
        format_month("month").alias("arrival_month"), "attribute"
    ).agg(
        expr("least(sum(abs(now - before)) / 2, 1) AS distance"),
        expr("count_if(before = 0) AS new_values"),
        expr("count_if(now = 0) AS lost_values"),
        expr("max(now) > 0 AND max(before) > 0 AS comparable"),
    )
    return monthly_drift.filter("comparable").drop("comparable")


def month_completeness(
    fact_with_filing: DataFrame, lag_days: Sequence[int] = FILING_LAG_DAYS
) -> DataFrame:
    """Compute the count (``on_file``) and ``share`` of each month's arrivals filed within each of ``lag_days``.

    Lags are UTC days after month end. An arrival with a null ``filed_at`` counts as having zero lag.
    """
    filing_lag = greatest(
        datediff(utc_date("filed_at"), last_day("arrival_date")), lit(0)
    )
    histogram = count_arrivals_by(
        fact_with_filing,
        month_start("arrival_date").alias("month"),
        filing_lag.alias("days_after"),
    )
    filed_count = expr("sum(if(days_after <= days_waited, arrivals, 0))")
    return (
        histogram.withColumn("days_waited", explode(lit(sorted(set(lag_days)))))
        .groupBy(format_month("month").alias("arrival_month"), "days_waited")
        .agg(
            filed_count.alias("on_file"),
            (filed_count / F.sum("arrivals")).alias("share"),
        )
    )
