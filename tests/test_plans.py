"""Compare each query expressible in SQL with its reference SQL on sample, edge-case and empty tables."""

import re

import pytest

from landfall.plans import (
    dashboard,
    estimates,
    loading,
    maintenance,
    quality,
    streams,
    traffic,
    wellbeing,
)
from landfall.sources.formats import EmptyTableError
from tests.compare import assert_matches_sql, get_physical_plan

EXPECTED_SQL_BY_QUERY = {
    loading.clean_fact: loading.CLEAN_FACT_SQL,
    loading.clean_arrivals: loading.CLEAN_FACT_SQL,
    loading.load_fact_table: loading.LOADED_FACT_SQL,
    loading.reload_fact_table: loading.RELOAD_REPORT_SQL,
    loading.load_code_lists: loading.CODE_LISTS_SQL,
    loading.load_happiness_table: loading.LOADED_REPORT_SQL,
    loading.read_arrival_exports: loading.EXTRACT_RECORDS_SQL,
    dashboard.gender_share: dashboard.GENDER_SHARE_SQL,
    dashboard.purpose_share: dashboard.PURPOSE_SHARE_SQL,
    dashboard.traffic_by_weekday: dashboard.WEEKDAY_TRAFFIC_SQL,
    dashboard.airline_share: dashboard.AIRLINE_SHARE_SQL,
    dashboard.avg_stay_by_purpose: dashboard.AVERAGE_STAY_SQL,
    dashboard.arrivals_by_economy: dashboard.ARRIVALS_BY_ECONOMY_SQL,
    dashboard.arrivals_by_happiness: dashboard.ARRIVALS_BY_HAPPINESS_SQL,
    dashboard.dashboard_panels: dashboard.PANELS_SQL,
    dashboard.trend_cube: dashboard.TREND_CUBE_SQL,
    dashboard.monthly_region_growth: dashboard.REGION_GROWTH_SQL,
    dashboard.top_countries_by_purpose: dashboard.TOP_COUNTRIES_SQL,
    dashboard.age_gender_profile: dashboard.AGE_GENDER_PROFILE_SQL,
    quality.cleaning_funnel: quality.FUNNEL_SQL,
    quality.quarantine_rejected_arrivals: quality.QUARANTINE_SQL,
    quality.profile_raw_arrivals: quality.PROFILE_SQL,
    quality.unmatched_codes: quality.UNMATCHED_CODES_SQL,
    quality.repeated_record_ids: quality.REPEATED_IDS_SQL,
    quality.link_refiled_records: quality.VISITS_SQL,
    quality.audit_fact_files: quality.DELIVERY_AUDIT_SQL,
    quality.monthly_mix_drift: quality.MIX_DRIFT_SQL,
    quality.month_completeness: quality.MONTH_COMPLETENESS_SQL,
    quality.check_stored_targets: quality.TARGET_STATES_SQL,
    quality.reconcile_outputs: quality.OUTPUT_DIFFERENCES_SQL,
    maintenance.partition_fact_by_month: maintenance.STORED_MONTHS_SQL,
    maintenance.daily_morning_load: maintenance.MORNING_LOADS_SQL,
    maintenance.upsert_fact_by_id: maintenance.LATEST_FILINGS_SQL,
    maintenance.merge_arrival_revisions: maintenance.REVISED_FACT_SQL,
    maintenance.preview_revisions: maintenance.REVISION_EFFECTS_SQL,
    maintenance.maintain_trend_summary: maintenance.REVISED_SUMMARY_SQL,
    maintenance.happiness_dim_history: maintenance.COUNTRY_HISTORY_SQL,
    maintenance.backfill_fact_history: maintenance.YEAR_ON_YEAR_SQL,
    maintenance.republish_changed_months: maintenance.PUBLICATIONS_SQL,
    traffic.daily_traffic_trend: traffic.DAILY_TREND_SQL,
    traffic.visitors_present_daily: traffic.VISITORS_PRESENT_SQL,
    traffic.visitor_nights_by_month: traffic.VISITOR_NIGHTS_SQL,
    traffic.traffic_anomalies: traffic.ANOMALIES_SQL,
    traffic.stay_percentiles: traffic.STAY_PERCENTILES_SQL,
    traffic.long_stay_outliers: traffic.LONG_STAYS_SQL,
    traffic.stay_survival_curve: traffic.SURVIVAL_SQL,
    traffic.airline_market_by_country: traffic.AIRLINE_MARKETS_SQL,
    traffic.similar_countries: traffic.SIMILAR_COUNTRIES_SQL,
    traffic.purpose_associations: traffic.PURPOSE_ASSOCIATIONS_SQL,
    wellbeing.country_scorecard: wellbeing.SCORECARD_SQL,
    wellbeing.score_correlations: wellbeing.CORRELATIONS_SQL,
    wellbeing.home_country_sweep: wellbeing.HOME_SWEEP_SQL,
    wellbeing.edition_flag_changes: wellbeing.FLAG_CHANGES_SQL,
    streams.stream_clean_arrivals: loading.CLEAN_FACT_SQL,
    streams.stream_weekly_traffic: streams.WEEKLY_TRAFFIC_SQL,
    streams.stream_dedupe_arrivals: streams.DISTINCT_FACT_SQL,
    streams.stream_quality_monitor: streams.FEED_QUALITY_SQL,
    streams.stream_apply_revisions: streams.REVISED_RECORDS_SQL,
    streams.stream_close_open_stays: streams.CLOSED_STAYS_SQL,
    streams.stream_load_exports: streams.EXTRACT_LOG_SQL,
    estimates.approx_stay_quantiles: estimates.STAY_QUANTILES_SQL,
    estimates.approx_busiest_routes: estimates.BUSIEST_ROUTES_SQL,
}

QUERIES_REQUIRING_ROWS = (
    loading.load_fact_table,
    maintenance.backfill_fact_history,
    maintenance.republish_changed_months,
)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query", EXPECTED_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, EXPECTED_SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("query", EXPECTED_SQL_BY_QUERY)
def test_query_with_empty_input(spark, empty_dir, query):
    if query in QUERIES_REQUIRING_ROWS:
        with pytest.raises(EmptyTableError):
            query(spark, empty_dir)
    else:
        assert_matches_sql(
            query(spark, empty_dir), EXPECTED_SQL_BY_QUERY[query], empty_dir
        )


@pytest.mark.parametrize(
    "query",
    [
        quality.repeated_record_ids,
        quality.link_refiled_records,
        maintenance.upsert_fact_by_id,
        maintenance.merge_arrival_revisions,
        maintenance.preview_revisions,
        maintenance.maintain_trend_summary,
        traffic.long_stay_outliers,
        streams.stream_close_open_stays,
        estimates.approx_busiest_routes,
    ],
)
def test_query_without_broadcast_joins(spark, odd_dir, without_broadcasts, query):
    result_df = query(spark, odd_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, EXPECTED_SQL_BY_QUERY[query], odd_dir)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(traffic.stay_percentiles(spark, small_dir))
    (pushed_filters,), (read_schema,) = re.findall(
        "PushedFilters: .*", plan
    ), re.findall("ReadSchema: .*", plan)
    assert (
        "IsNotNull(depdate)" in pushed_filters
        and "EqualTo(i94mode,1.0)" in pushed_filters
    )
    assert "cicid" not in read_schema and "filed_at" not in read_schema


def test_shares_and_total_use_single_scan(spark, small_dir):
    shares_df = dashboard.airline_share(spark, small_dir)
    shares_df.collect()
    assert "ReusedExchange" in get_physical_plan(shares_df)
