import logging
from datetime import date
from decimal import Decimal

import pytest
from landfall.operators.cleaning import clean
from landfall.operators.documents import (
    HomeCountryError,
    HomeScores,
    home_scores,
    make_documents,
)
from landfall.operators.star import Dimensions
from landfall.schemas import RESULT
from tests.compare import collect_sorted_rows
from tests.data import (
    make_arrival,
    to_sas_date,
    make_input_df,
    lookups,
    make_report_row,
)

HOME = HomeScores(Decimal("7.104"), Decimal("1.5"))


@pytest.fixture
def dimensions(spark):
    return Dimensions.from_lookups(lookups(spark))


def make_fact_df(spark, *records):
    return clean(make_input_df(spark, "arrivals", records))


def test_country_name_join_ignores_only_trailing_spaces(dimensions):
    assert collect_sorted_rows(
        dimensions.countries.select("id", "country", "report_name")
    ) == [
        (0, "United States", "United States"),
        (10, "Aland", "Aland"),
        (11, "Aland  ", "Aland"),
        (12, "Borvia", "Borvia "),
        (15, 'Dun, "Isle" of', 'Dun, "Isle" of'),
        (18, "Twin", "Twin"),
        (18, "Twin", "Twin "),
    ]


def test_flags_are_false_for_equal_scores_and_true_for_null_scores(spark, dimensions):
    fact_df = make_fact_df(
        spark, *(make_arrival(cicid=code, i94res=code) for code in (0, 10, 12, 15))
    )
    flags_df = make_documents(fact_df, dimensions, HOME).select(
        "id", "is_more_happy", "is_better_economy"
    )
    expected = [
        (0, "False", "False"),
        (10, "True", "False"),
        (12, "False", "True"),
        (15, "True", "False"),
    ]
    assert collect_sorted_rows(flags_df) == expected
    null_home_scores_df = make_documents(fact_df, dimensions, HomeScores(None, None))
    assert collect_sorted_rows(
        null_home_scores_df.select("is_more_happy", "is_better_economy").distinct()
    ) == [("True", "True")]


def test_all_document_fields_on_sunday_with_midnight_dst_gap(spark, dimensions):
    sas_date = to_sas_date(date(2016, 10, 16))
    record = make_arrival(
        cicid=None,
        arrdate=sas_date,
        depdate=sas_date + 6,
        i94res=12,
        i94mode=3,
        airline=None,
        gender="",
    )
    dates = ("2016-10-16T00:00:00", "2016-10-22T00:00:00")
    assert collect_sorted_rows(
        make_documents(make_fact_df(spark, record), dimensions, HOME)
    ) == [
        (
            None,
            *dates,
            30,
            "",
            "Work",
            "NA",
            "NA",
            6,
            "Borvia",
            "NA",
            7.104,
            1.6,
            "False",
            "True",
            1,
        )
    ]


def test_home_country_requires_exact_unambiguous_match(spark):
    rows = [
        make_report_row("A ", "1", "1"),
        make_report_row("B", "1", "1"),
        make_report_row("B", "2", "1"),
    ]
    report_df = make_input_df(
        spark, "happiness", rows + [make_report_row("C", "3", None)] * 2
    )
    assert home_scores(report_df, "C") == (3, None)
    for home_country in ("A", "B", "c"):
        with pytest.raises(HomeCountryError):
            home_scores(report_df, home_country)
