from datetime import date

import pytest

from landfall.jobs.staging import stage_fact
from landfall.operators.cleaning import clean, get_rejected_records
from tests.compare import collect_sorted_rows
from tests.data import (
    APRIL_1,
    NAN,
    make_arrival,
    to_sas_date,
    make_input_df,
    make_edge_case_arrivals,
)


def collect_cleaned_rows(spark, records, *columns):
    return collect_sorted_rows(
        clean(make_input_df(spark, "arrivals", records)).select(*columns)
    )


def test_sas_dates_are_floored_and_use_proleptic_calendar(spark):
    expected_dates = {
        -0.5: date(1959, 12, 31),
        0.0: date(1960, 1, 1),
        1.9: date(1960, 1, 2),
        APRIL_1: date(2016, 4, 1),
    }
    expected_dates |= {
        to_sas_date(day): day for day in (date(1582, 10, 10), date(9999, 12, 31))
    }
    records = [
        make_arrival(arrdate=sas_date, depdate=sas_date) for sas_date in expected_dates
    ]
    assert collect_cleaned_rows(spark, records, "arrival_date") == collect_sorted_rows(
        [day] for day in expected_dates.values()
    )


def test_duration_is_computed_from_unrounded_sas_dates(spark):
    records = [
        make_arrival(arrdate=APRIL_1 + 0.5, depdate=APRIL_1 + 1.25),
        make_arrival(arrdate=0.5, depdate=0.25),
    ]
    actual = collect_cleaned_rows(
        spark, records, "arrival_date", "departure_date", "duration"
    )
    assert actual == [(date(2016, 4, 1), date(2016, 4, 2), 0)]


def test_numbers_are_truncated_toward_zero(spark):
    records = [
        make_arrival(cicid=2**53, i94res=10.9, i94bir=-0.9, i94visa=-1.5),
        make_arrival(cicid=NAN, i94bir=-(2**31) - 0.5),
    ]
    actual = collect_cleaned_rows(
        spark, records, "id", "arrival_country", "age", "visa_type"
    )
    assert actual == [(None, 10, -(2**31), 1), (2**53, 10, 0, -1)]


def test_mode_must_be_consistent_with_airline(spark):
    valid_pairs = [(1, ""), (1, "AB"), (2, None), (3, None), (9, None)]
    invalid_pairs = [
        (1, None),
        (2, "AB"),
        (9, ""),
        (5, None),
        (1.5, "AB"),
        (2.5, None),
        (None, None),
    ]
    records = [
        make_arrival(i94mode=mode, airline=airline)
        for mode, airline in valid_pairs + invalid_pairs
    ]
    assert collect_cleaned_rows(spark, records, "mode", "airline") == valid_pairs


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "huge", [{"i94bir": 2.0**31}, {"cicid": 2.0**63}, {"i94res": -(2.0**31) - 1}]
)
def test_integer_overflow_raises_unless_record_is_rejected(spark, settings, ansi, huge):
    settings("spark.sql.ansi.enabled", ansi)
    assert collect_cleaned_rows(spark, [make_arrival(gender=None, **huge)], "*") == []
    expects_ansi_error = ansi == "true" and "cicid" not in huge
    with pytest.raises(
        Exception, match="CAST_OVERFLOW" if expects_ansi_error else "does not fit"
    ):
        collect_cleaned_rows(spark, [make_arrival(**huge)], "*")


def test_rejected_records_list_all_reasons_in_order(spark):
    records = [
        make_arrival(cicid=None),
        make_arrival(
            cicid=2, i94bir=NAN, gender=None, airline=None, depdate=APRIL_1 - 1
        ),
        make_arrival(cicid=3, arrdate=NAN, i94mode=NAN),
        make_arrival(cicid=4, i94mode=1.5),
        make_arrival(cicid=5, i94mode=2, airline=""),
    ]
    assert collect_sorted_rows(
        get_rejected_records(make_input_df(spark, "arrivals", records)).select(
            "cicid", "i94bir", "reasons"
        )
    ) == [
        (2, None, "null_i94bir,null_gender,missing_airline,negative_stay"),
        (3, 30, "null_arrdate,null_i94mode"),
        (4, 30, "unknown_mode"),
        (5, 30, "unexpected_airline"),
    ]


def test_every_record_is_either_clean_or_rejected_with_a_reason(spark):
    raw_df = make_input_df(spark, "arrivals", make_edge_case_arrivals(500))
    assert (
        clean(raw_df).count()
        + get_rejected_records(raw_df).filter("reasons != ''").count()
        == raw_df.count()
    )
