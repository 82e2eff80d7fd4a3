"""Reports relating arrivals to the well-being scores of their countries of residence."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import wellbeing
from landfall.operators.documents import DEFAULT_HOME
from landfall.plans.common import get_documents, get_fact
from landfall.plans.common_sql import WITH_DOCUMENTS, WITH_FACT
from landfall.sources.inputs import read_input


def country_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-being scores, arrival counts and visitor statistics for each country in the happiness report."""
    return wellbeing.build_scorecard(
        get_documents(spark, data_dir), read_input(spark, data_dir, "happiness")
    )


_WITH_VISITORS = f"""{WITH_DOCUMENTS},
visitors AS (
    SELECT report_name AS country, count(*) AS arrivals, avg(duration) AS avg_stay,
        list(age ORDER BY age)[(count(*) + 1) // 2] AS median_age, avg((i94mode = 1)::INT) AS air_share
    FROM docs GROUP BY report_name)"""

SCORECARD_SQL = f"""{_WITH_VISITORS},
purposes AS (
    SELECT report_name AS country, first(visa ORDER BY n DESC, visa) AS main_visa
    FROM (SELECT report_name, visa, count(*) AS n FROM docs GROUP BY ALL) GROUP BY 1)
SELECT country, happiness_score, economy, coalesce(arrivals, 0) AS arrivals, avg_stay, median_age, air_share, main_visa
FROM happiness LEFT JOIN visitors USING (country) LEFT JOIN purposes USING (country)"""


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each well-being factor with arrival count, average stay and air travel share across countries."""
    return wellbeing.compute_correlations(
        get_documents(spark, data_dir), read_input(spark, data_dir, "happiness")
    )


CORRELATIONS_SQL = _WITH_VISITORS + " UNION ALL ".join(
    f"""
    SELECT '{factor}' AS factor, '{measure}' AS measure, count(*) AS countries,
        if(count(DISTINCT {factor}) > 1 AND count(DISTINCT {measure}) > 1,
            corr({factor}, {measure}), NULL) AS correlation
    FROM visitors JOIN happiness USING (country) WHERE {factor} IS NOT NULL"""
    for factor in "happiness_score economy family health freedom trust_on_gov generosity dystopia".split()
    for measure in ("arrivals", "avg_stay", "air_share")
)


def home_country_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals from happier and richer countries, using each scored country in turn as the home country."""
    return wellbeing.compare_home_countries(
        get_documents(spark, data_dir), read_input(spark, data_dir, "happiness")
    )


HOME_SWEEP_SQL = f"""{WITH_DOCUMENTS}
SELECT country AS home, (SELECT count(*) FROM docs) AS documents,
    (SELECT count(*) FROM docs d WHERE (d.happiness_score <= h.happiness_score) IS NOT TRUE) AS from_happier,
    (SELECT count(*) FROM docs d WHERE (d.economy <= h.economy) IS NOT TRUE) AS from_richer
FROM happiness h"""


def edition_flag_changes(
    spark: SparkSession, data_dir: str, home: str = DEFAULT_HOME
) -> DataFrame:
    """Count arrivals that would get different comparison flags or be dropped under another happiness report edition."""
    lookups = (
        read_input(spark, data_dir, name)
        for name in ("country_codes", "happiness", "happiness_editions")
    )
    return wellbeing.count_edition_flag_changes(
        get_fact(spark, data_dir), *lookups, home
    )


FLAG_CHANGES_SQL = f"""{WITH_FACT},
reports AS (
    SELECT report, country, unnest(['is_more_happy', 'is_better_economy']) AS flag,
        unnest([happiness_score, economy]) AS score
    FROM (SELECT edition::VARCHAR AS report, * FROM happiness_editions
        UNION ALL BY NAME SELECT 'current' AS report, * FROM happiness)),
flags AS (
    SELECT r.report, r.flag, c.id, first(if(r.score <= h.score, 'False', 'True') ORDER BY r.country) AS value
    FROM reports r JOIN country_codes c ON rtrim(c.country, ' ') = rtrim(r.country, ' ')
    LEFT JOIN reports h ON h.report = r.report AND h.flag = r.flag AND h.country = 'United States'
    GROUP BY ALL)
SELECT e.report::INT AS edition, e.flag, coalesce(now.value, 'absent') AS current_value,
    coalesce(other.value, 'absent') AS edition_value, count(*) AS arrivals
FROM fact JOIN (SELECT DISTINCT report, flag FROM reports WHERE report <> 'current') e ON true
LEFT JOIN flags now ON now.report = 'current' AND now.flag = e.flag AND now.id = arrival_country
LEFT JOIN flags other ON other.report = e.report AND other.flag = e.flag AND other.id = arrival_country
GROUP BY ALL"""
