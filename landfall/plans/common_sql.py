"""Shared CTEs and subqueries for the reference SQL: the cleaned fact table, documents and parsed lines."""

from landfall.schemas import FACT, RAW_COLUMNS, RESULT, Columns, get_varchar_length

FACT_FIELDS = ", ".join(FACT.columns)


def typed_records_sql(table: str) -> str:
    """Build SQL that replaces NaN with null in raw records and adds the fact columns and ``is_clean``."""
    double_cols = [
        name for name, sql_type in RAW_COLUMNS.items() if sql_type == "double"
    ]
    nan_to_null = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in double_cols
    )
    return f"""
    SELECT *, trunc(cicid)::BIGINT AS id,
        DATE '1960-01-01' + floor(arrdate)::INT AS arrival_date,
        DATE '1960-01-01' + floor(depdate)::INT AS departure_date,
        strftime(arrival_date, '%Y-%m') AS arrival_month,
        trunc(i94res)::INT AS arrival_country, trunc(i94bir)::INT AS age,
        trunc(i94visa)::INT AS visa_type, trunc(i94mode)::INT AS mode,
        trunc(depdate - arrdate)::INT AS duration,
        coalesce(depdate >= arrdate AND i94res + i94bir + i94visa IS NOT NULL AND gender IS NOT NULL
            AND if(airline IS NULL, i94mode IN (2, 3, 9), i94mode = 1), false) AS is_clean
    FROM (SELECT * REPLACE ({nan_to_null}) FROM {table})"""


WITH_FACT = f"""
WITH RECURSIVE records AS ({typed_records_sql("arrivals")}),
fact AS (SELECT * FROM records WHERE is_clean)"""

WITH_RESULT = f"""{WITH_FACT},
result AS (
    SELECT f.* EXCLUDE (mode), v.visa, m.mode, c.country, h.country AS report_name, h.* EXCLUDE (country)
    FROM fact f
    JOIN visa_codes v ON v.id = f.visa_type
    JOIN mode_codes m ON m.id = f.mode
    JOIN country_codes c ON c.id = f.arrival_country
    JOIN happiness h ON rtrim(h.country, ' ') = rtrim(c.country, ' '))"""

WITH_DOCUMENTS = f"""{WITH_RESULT},
home AS (SELECT * FROM happiness WHERE country = 'United States'),
docs AS (
    SELECT * REPLACE (coalesce(visa, 'NA') AS visa, coalesce(mode, 'NA') AS mode,
            coalesce(airline, 'NA') AS airline, coalesce(region, 'NA') AS region),
        if(happiness_score <= (SELECT happiness_score FROM home), 'False', 'True') AS is_more_happy,
        if(economy <= (SELECT economy FROM home), 'False', 'True') AS is_better_economy,
        (dayofweek(arrival_date) + 1)::INT AS day
    FROM result)"""

EXPORTED_LINE = f"""array_to_string([
    CASE WHEN field IS NULL THEN ''
        WHEN field = '' OR regexp_matches(field, '[,"\\r\\n]') THEN '"' || replace(field, '"', '""') || '"'
        ELSE field END
    FOR field IN [{", ".join(f"{name}::VARCHAR" for name in RESULT.columns)}]], ',')"""

LATEST_REVISIONS_SQL = f"""
    SELECT * FROM ({typed_records_sql("arrival_revisions")})
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revision_id DESC) = 1"""

# Validation predicate and cast expression for each SQL type; {field} is the raw string value.
_IS_INTEGER = "regexp_full_match({field}, '-?[0-9]+')"
_IS_NUMBER = "regexp_full_match({field}, '-?[0-9]+([.][0-9]+)?')"
_CONVERSIONS = {
    "int": (_IS_INTEGER, "try_cast({field} AS INT)"),
    "bigint": (_IS_INTEGER, "try_cast({field} AS BIGINT)"),
    "double": (_IS_NUMBER, "try_cast({field} AS DOUBLE)"),
    "decimal": (
        _IS_NUMBER,
        "try_cast(try_cast({field} AS DECIMAL(38,5)) AS DECIMAL(8,5))",
    ),
    "date": (
        "regexp_full_match({field}, '[0-9]{{4}}(-[0-9]{{2}}){{2}}') AND {field} >= '0001'",
        "try({field}::DATE)",
    ),
    "varchar": (
        "{field} <> '' AND length(rtrim({field}, ' ')) <= {width}",
        "left({field}, {width})",
    ),
    "string": ("{field} <> ''", "{field}"),
}


def parsed_lines_sql(
    table: str, columns: Columns, delimiter: str = ",", missing: str = "''"
) -> str:
    """Build SQL that parses lines into a field list ``f``, the typed ``columns`` and a ``good`` validity flag."""
    select_exprs = []
    checks = [f"len(f) = {len(columns)}"]
    for position, (name, sql_type) in enumerate(columns.items(), 1):
        is_valid, cast_expr = _CONVERSIONS[sql_type.partition("(")[0]]
        template = f"CASE WHEN {is_valid} THEN {cast_expr} END AS {name}"
        select_exprs.append(
            template.format(field=f"f[{position}]", width=get_varchar_length(sql_type))
        )
        checks.append(f"(f[{position}] IN ({missing}) OR {name} IS NOT NULL)")
    return f"""(
    SELECT *, {", ".join(select_exprs)}, {" AND ".join(checks)} AS good
    FROM (SELECT *, string_split(line, '{delimiter}') AS f FROM {table}))"""


PARSED_FACT_LINES = parsed_lines_sql("fact_lines", FACT.columns)
PARSED_EXTRACT_LINES = parsed_lines_sql(
    "arrival_lines", RAW_COLUMNS, "|", missing="'', '.'"
)
