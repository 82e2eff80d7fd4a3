"""Data quality reports for the raw records, deliveries, lookup tables and stored outputs."""

from pyspark.sql import DataFrame, SparkSession

from landfall.jobs import checks
from landfall.jobs.staging import quarantine
from landfall.operators import names, quality, visits
from landfall.operators.cleaning import clean
from landfall.operators.reconciling import SHARED_FIELDS
from landfall.plans.common import get_fact, read_raw_arrivals, get_warehouse
from landfall.plans.common_sql import EXPORTED_LINE, PARSED_FACT_LINES, WITH_FACT
from landfall.schemas import RAW_COLUMNS, RESULT
from landfall.sources.delimited import FACT_FILES
from landfall.sources.inputs import input_path, read_input, read_lookups


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by month and outcome: kept, or the cleaning rule or lookup that dropped them."""
    return quality.funnel(
        read_raw_arrivals(spark, data_dir), read_lookups(spark, data_dir)
    )


_SCORED_IDS = "SELECT id FROM country_codes c JOIN happiness h ON rtrim(c.country, ' ') = rtrim(h.country, ' ')"

FUNNEL_SQL = f"""{WITH_FACT}
SELECT *, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY arrival_month) AS share
FROM (
    SELECT arrival_month, CASE
        WHEN arrdate + depdate + i94res + i94bir + i94visa + i94mode IS NULL OR gender IS NULL THEN 'incomplete'
        WHEN NOT if(airline IS NULL, i94mode IN (2, 3, 9), i94mode = 1) THEN 'mode_airline'
        WHEN depdate < arrdate THEN 'negative_stay'
        WHEN visa_type NOT IN (SELECT id FROM visa_codes) THEN 'unknown_visa'
        WHEN mode NOT IN (SELECT id FROM mode_codes) THEN 'unknown_mode'
        WHEN arrival_country NOT IN (SELECT id FROM country_codes) THEN 'unknown_country'
        WHEN arrival_country NOT IN ({_SCORED_IDS}) THEN 'unscored_country'
        ELSE 'kept' END AS outcome
    FROM records)
GROUP BY arrival_month, outcome"""


def quarantine_rejected_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw records that fail cleaning, with all rejection reasons, so that they can be repaired."""
    return quarantine(
        read_raw_arrivals(spark, data_dir), get_warehouse(spark, output_dir)
    ).read()


QUARANTINE_SQL = f"""{WITH_FACT}
SELECT {", ".join(RAW_COLUMNS)}, concat_ws(',',
    if(arrdate IS NULL, 'null_arrdate', NULL), if(depdate IS NULL, 'null_depdate', NULL),
    if(i94res IS NULL, 'null_i94res', NULL), if(i94bir IS NULL, 'null_i94bir', NULL),
    if(gender IS NULL, 'null_gender', NULL), if(i94visa IS NULL, 'null_i94visa', NULL),
    if(i94mode IS NULL, 'null_i94mode', NULL), if(i94mode NOT IN (1, 2, 3, 9), 'unknown_mode', NULL),
    if(i94mode = 1 AND airline IS NULL, 'missing_airline', NULL),
    if(i94mode IN (2, 3, 9) AND airline IS NOT NULL, 'unexpected_airline', NULL),
    if(depdate < arrdate, 'negative_stay', NULL)) AS reasons
FROM records WHERE reasons <> ''"""


def profile_raw_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine raw columns before cleaning: missing values, distinct counts, ranges and string lengths."""
    return quality.profile(read_raw_arrivals(spark, data_dir))


_NUMBER_PROFILE = """
SELECT '{0}' AS column_name, count(*) AS records, count(*) - count({0}) AS nulls, count({0}) - count(x) AS nans,
    count(DISTINCT x) AS distinct_values, min(x) AS min_value, max(x) AS max_value,
    count(*) FILTER (x <> floor(x)) AS fractional, NULL::BIGINT AS blanks, NULL::INT AS longest
FROM (SELECT {0}, CASE WHEN NOT isnan({0}) THEN {0} END AS x FROM arrivals)"""
_TEXT_PROFILE = """
SELECT '{0}', count(*), count(*) - count({0}), 0, count(DISTINCT {0}), NULL, NULL, NULL,
    count(*) FILTER (trim({0}, ' ') = ''), max(length({0}))::INT
FROM arrivals"""

PROFILE_SQL = " UNION ALL ".join(
    (_NUMBER_PROFILE if dtype == "double" else _TEXT_PROFILE).format(name)
    for name, dtype in RAW_COLUMNS.items()
)


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with no dimension match and count the clean arrivals that the star join silently drops for each."""
    return quality.find_unmatched_codes(
        get_fact(spark, data_dir), read_lookups(spark, data_dir)
    )


UNMATCHED_CODES_SQL = f"""{WITH_FACT},
lost AS (
    SELECT 'visa' AS kind, visa_type AS code, 'unlisted' AS reason, arrival_date
    FROM fact WHERE visa_type NOT IN (SELECT id FROM visa_codes)
    UNION ALL
    SELECT 'mode', mode, 'unlisted', arrival_date FROM fact WHERE mode NOT IN (SELECT id FROM mode_codes)
    UNION ALL
    SELECT 'country', arrival_country, if(arrival_country IN (SELECT id FROM country_codes), 'unscored', 'unlisted'),
        arrival_date
    FROM fact WHERE arrival_country NOT IN ({_SCORED_IDS}))
SELECT kind, code, reason, count(*) AS arrivals, count(*) / (SELECT count(*) FROM fact) AS share,
    min(arrival_date) AS first_date, max(arrival_date) AS last_date
FROM lost GROUP BY 1, 2, 3"""


def repair_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the happiness report's spelling for each unmatched country and count the arrivals it would recover."""
    lookups = read_lookups(spark, data_dir)
    return names.suggest_name_corrections(
        get_fact(spark, data_dir), lookups.countries, lookups.happiness
    )


def repeated_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate record IDs and flag whether their rows are exact duplicates or conflicting versions."""
    return quality.find_duplicate_ids(read_raw_arrivals(spark, data_dir))


REPEATED_IDS_SQL = f"""{WITH_FACT}
SELECT id, count(*) AS records,
    count(DISTINCT (arrdate, depdate, i94res, i94bir, gender, i94visa, i94mode, airline)) AS versions,
    versions > 1 AS conflicting, (epoch_us(max(filed_at)) - epoch_us(min(filed_at))) // 1000000 AS filing_span_seconds
FROM records WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""


def link_refiled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record ID to a visit ID, linking refiled records transitively to avoid double-counting visits."""
    return visits.link_visits(read_raw_arrivals(spark, data_dir))


VISITS_SQL = f"""{WITH_FACT},
filings AS (SELECT DISTINCT id, admnum FROM records WHERE id IS NOT NULL AND admnum <> 0 AND NOT isnan(admnum)),
links AS (SELECT DISTINCT a.id, b.id AS other FROM filings a JOIN filings b USING (admnum) WHERE a.id <> b.id),
reach AS (
    SELECT DISTINCT id, id AS other FROM records WHERE id IS NOT NULL
    UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other)
SELECT id, min(other) AS visit_id, count(*) AS visit_size FROM reach GROUP BY id"""


def audit_fact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged delivery of fact files against the table schema and the cleaning rules."""
    return quality.audit_deliveries(
        FACT_FILES.parse(read_input(spark, data_dir, "fact_lines"))
    )


DELIVERY_AUDIT_SQL = f"""
SELECT delivery, count(*) AS lines, count(*) FILTER (NOT good) AS bad_lines,
    count(*) FILTER (good AND (list_contains(f[2:8], '') OR f[10] = '')) AS incomplete,
    count(*) FILTER (good AND NOT if(airline IS NULL, mode IN (2, 3, 9), mode = 1)) AS mode_airline,
    count(*) FILTER (good AND (duration < 0 OR departure_date < arrival_date)) AS negative_stay,
    count(*) FILTER (good AND departure_date - arrival_date - duration NOT IN (0, 1)) AS wrong_duration
FROM {PARSED_FACT_LINES} GROUP BY delivery"""


def monthly_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for country, visa type, travel mode, gender and airline."""
    return quality.distribution_drift(get_fact(spark, data_dir))


MIX_DRIFT_SQL = f"""{WITH_FACT},
shares AS (
    SELECT month, attribute, value, count(*) / sum(count(*)) OVER (PARTITION BY month, attribute) AS share
    FROM (
        SELECT date_trunc('month', arrival_date) AS month,
            unnest(['country', 'visa', 'mode', 'gender', 'airline']) AS attribute,
            unnest([arrival_country::VARCHAR, visa_type::VARCHAR, mode::VARCHAR, gender, airline]) AS value
        FROM fact)
    GROUP BY 1, 2, 3),
earlier AS (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM shares),
paired AS (
    SELECT coalesce(a.month, b.month) AS month, coalesce(a.attribute, b.attribute) AS attribute,
        a.share AS now, b.share AS before
    FROM shares a FULL JOIN earlier b
        ON a.month = b.month AND a.attribute = b.attribute AND a.value IS NOT DISTINCT FROM b.value)
SELECT strftime(month, '%Y-%m') AS arrival_month, attribute,
    sum(abs(coalesce(now, 0) - coalesce(before, 0))) / 2 AS distance,
    count(*) - count(before) AS new_values, count(*) - count(now) AS lost_values
FROM paired WHERE month IN (SELECT month FROM shares INTERSECT SELECT month FROM earlier) GROUP BY ALL"""


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's records filed within N days of month end, to help schedule the monthly run."""
    return quality.month_completeness(
        clean(read_raw_arrivals(spark, data_dir), "filed_at")
    )


MONTH_COMPLETENESS_SQL = f"""{WITH_FACT}
SELECT arrival_month, days_waited,
    count(*) FILTER (filed IS NULL OR filed < last_day(arrival_date) + days_waited + 1) AS on_file,
    on_file / count(*) AS share
FROM (SELECT *, make_timestamp(epoch_us(filed_at)) AS filed, unnest([0, 1, 3, 7, 14, 30, 60, 90]) AS days_waited
    FROM fact)
GROUP BY 1, 2"""


# Maps each target written by earlier runs to its table name in the input directory.
STORED_TARGETS = {
    "staged_fact": "fact_lines",
    "country": "country_codes",
    "happiness": "happiness",
    "mode_dim": "mode_codes",
    "visa_dim": "visa_codes",
    "result": "stored_result",
    "result_export": "result_lines",
    "documents": "stored_documents",
}


def check_stored_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored target, with two canaries to show that empty and missing targets are detected."""
    canaries = get_warehouse(spark, None)
    targets = {
        name: input_path(data_dir, table) for name, table in STORED_TARGETS.items()
    }
    targets |= {
        "emptied": canaries.table(RESULT).create_if_missing().folder.path,
        "absent": f"{canaries.path}/absent",
    }
    return checks.check_targets(spark, targets)


_STORED_COUNTS = ", ".join(
    f"('{name}', (SELECT count(*) FROM {table}))"
    for name, table in STORED_TARGETS.items()
)
TARGET_STATES_SQL = f"""
SELECT *, CASE WHEN row_count > 0 THEN 'ok' WHEN row_count = 0 THEN 'empty' ELSE 'missing' END AS status
FROM (VALUES {_STORED_COUNTS}, ('emptied', 0), ('absent', NULL)) counts(target, row_count)"""


def reconcile_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per month whether the stored result table, its export and the documents contain the same records."""
    tables = (STORED_TARGETS[name] for name in ("result", "result_export", "documents"))
    return checks.reconcile_outputs(
        spark, *(input_path(data_dir, table) for table in tables)
    )


_DOCUMENT_FIELD_TEMPLATES = {
    "string": "coalesce({}, 'NA')",
    "date": "{} || 'T00:00:00'",
}
_DOCUMENT_FIELDS_SQL = ", ".join(
    _DOCUMENT_FIELD_TEMPLATES.get(dtype, "{}").format(name)
    for name, dtype in SHARED_FIELDS.items()
)
OUTPUT_DIFFERENCES_SQL = f"""
WITH records(output, day, content, expected, found) AS (
    SELECT 'export', arrival_date::VARCHAR, {EXPORTED_LINE}, 1, 0 FROM stored_result
    UNION ALL SELECT 'export', string_split(line, ',')[2], line, 0, 1 FROM result_lines
    UNION ALL SELECT 'store', arrival_date::VARCHAR, json_array({_DOCUMENT_FIELDS_SQL})::VARCHAR, 1, 0 FROM stored_result
    UNION ALL SELECT 'store', arrival_date, json_array({", ".join(SHARED_FIELDS)})::VARCHAR, 0, 1
    FROM stored_documents),
counts AS (
    SELECT nullif(regexp_extract(day, '^[0-9]{{4}}-[0-9]{{2}}'), '') AS arrival_month, content,
        output = 'export' AS is_line, sum(expected) AS expected, sum(found) AS found
    FROM records GROUP BY ALL)
SELECT arrival_month, sum(if(is_line, expected, 0))::BIGINT AS result_rows,
    sum(if(is_line, found, 0))::BIGINT AS export_rows, sum(if(is_line, 0, found))::BIGINT AS documents,
    sum(if(is_line, greatest(expected - found, 0), 0))::BIGINT AS export_missing,
    sum(if(is_line, greatest(found - expected, 0), 0))::BIGINT AS export_surplus,
    sum(if(is_line, 0, greatest(expected - found, 0)))::BIGINT AS documents_missing,
    sum(if(is_line, 0, greatest(found - expected, 0)))::BIGINT AS documents_surplus,
    bool_and(expected = found) AS agree
FROM counts GROUP BY 1"""
