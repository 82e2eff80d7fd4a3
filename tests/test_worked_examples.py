"""Check reports on small inputs against hand-calculated expected values."""

from datetime import date

from landfall.plans import quality, traffic, wellbeing
from tests.compare import assert_same_rows
from tests.data import (
    APRIL_1,
    LOOKUP_ROWS,
    make_arrival,
    to_sas_date,
    write_input_files,
    make_report_row,
)


def make_arrival_on_day(day_offset, **overrides):
    return make_arrival(
        arrdate=APRIL_1 + day_offset, depdate=APRIL_1 + day_offset + 1, **overrides
    )


def test_open_stays_count_as_at_risk_until_cutoff(spark, tmp_path):
    cutoff = to_sas_date(date(2017, 3, 31))
    completed_stays = [make_arrival(depdate=APRIL_1 + days) for days in (2, 2, 5)]
    censored_stays = [
        make_arrival(arrdate=cutoff - 3, depdate=None),
        make_arrival(arrdate=cutoff - 9, depdate=cutoff + 1),
    ]
    curve_df = traffic.stay_survival_curve(
        spark, write_input_files(tmp_path, arrivals=completed_stays + censored_stays)
    )
    assert_same_rows(curve_df, [(1, 2, 5, 2, 3 / 5), (1, 5, 2, 1, 3 / 5 * 1 / 2)])


def test_spike_and_zero_arrival_day_are_anomalies(spark, tmp_path):
    weekly_counts_by_country = {
        10: (4, 4, 4, 4, 13),
        11: (4, 4, 4, 4, 12),
        12: (20, 30, 20, 30, 0),
    }
    records = [
        make_arrival_on_day(7 * week, i94res=country)
        for country, counts in weekly_counts_by_country.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    anomalies_df = traffic.traffic_anomalies(
        spark, write_input_files(tmp_path, arrivals=records)
    )
    assert_same_rows(
        anomalies_df,
        [(10, date(2016, 4, 29), 13, 4.0, 4.5), (12, date(2016, 4, 29), 0, 25.0, -5.0)],
    )


def test_partial_and_perfect_purpose_associations(spark, tmp_path):
    work_arrivals = [make_arrival(gender=gender) for gender in "FFFM"]
    leisure_arrivals = [
        make_arrival(gender=gender, i94visa=2, airline="CD") for gender in "FMMM"
    ]
    result_df = traffic.purpose_associations(
        spark,
        write_input_files(
            tmp_path, arrivals=work_arrivals + leisure_arrivals, **LOOKUP_ROWS
        ),
    )
    constant_attribute_rows = [
        (attribute, 1, 0.0, None) for attribute in ("day", "mode", "region")
    ]
    assert_same_rows(
        result_df,
        [("airline", 2, 8.0, 1.0), ("gender", 2, 2.0, 0.5), *constant_attribute_rows],
    )


def test_drift_is_measured_only_between_consecutive_months(spark, tmp_path):
    april = [make_arrival_on_day(0, i94res=country) for country in (10, 10, 10, 11)]
    may = [
        make_arrival_on_day(30, i94res=10),
        make_arrival_on_day(30, i94res=12, gender="M"),
    ]
    drift_df = quality.monthly_mix_drift(
        spark,
        write_input_files(tmp_path, arrivals=[*april, *may, make_arrival_on_day(100)]),
    )
    unchanged_rows = [
        ("2016-05", attribute, 0.0, 0, 0) for attribute in ("airline", "mode", "visa")
    ]
    assert_same_rows(
        drift_df,
        [
            ("2016-05", "country", 0.5, 1, 1),
            ("2016-05", "gender", 0.5, 1, 0),
            *unchanged_rows,
        ],
    )


def test_flags_change_with_edition_scores(spark, tmp_path):
    editions = [
        make_report_row("United States", "8", "1", edition=2015),
        make_report_row("Aland", "8", "2", edition=2015),
    ]
    records = [make_arrival(i94res=country) for country in (10, 11, 12, 999)]
    data_dir = write_input_files(
        tmp_path, arrivals=records, happiness_editions=editions, **LOOKUP_ROWS
    )
    expected = [
        (2015, "is_more_happy", "True", "False", 2),
        (2015, "is_more_happy", "False", "absent", 1),
        (2015, "is_more_happy", "absent", "absent", 1),
        (2015, "is_better_economy", "False", "True", 2),
        (2015, "is_better_economy", "True", "absent", 1),
        (2015, "is_better_economy", "absent", "absent", 1),
    ]
    assert_same_rows(wellbeing.edition_flag_changes(spark, data_dir), expected)
