"""Compare model fits with row-level NumPy references, and predictions with baselines on holdout data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from landfall.models import (
    clustering,
    effects,
    forecast,
    prediction,
    raking,
    regression,
)
from landfall.models.levels import with_summed_weights
from landfall.operators.cleaning import filter_air_arrivals, clean
from landfall.plans import estimates
from landfall.plans.common import get_documents, get_fact, read_raw_arrivals
from landfall.plans.common_sql import WITH_DOCUMENTS, WITH_FACT
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.data import APRIL_1, make_arrival, make_input_df


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_dir", "medium_dir"])
def given_dir(request):
    return request.getfixturevalue(request.param)


def query_records(data_dir, source="fact"):
    columns = "id, arrival_date, arrival_country, age, visa_type, mode, airline, duration, is_clean"
    return run_sql(f"{WITH_FACT} SELECT {columns} FROM {source}", data_dir).to_pandas()


def to_tuples(pdf: pd.DataFrame):
    return pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)


def reference_raking(data_dir, iterations):
    records = query_records(data_dir, "records")
    margins = list(raking.MARGINS)
    sample = records[records.is_clean].assign(weight=1.0)
    population = records[
        np.logical_and.reduce(
            [records[margin].isin(sample[margin]) for margin in margins]
        )
    ]
    for margin in margins * iterations:
        targets = sample[margin].map(population[margin].value_counts())
        sample["weight"] *= targets / sample.groupby(margin).weight.transform("sum")
    return to_tuples(
        sample.groupby(margins).weight.agg(["size", "first"]).reset_index()
    )


def test_raking(spark, data_dir):
    assert_same_rows(
        estimates.rake_cleaning_weights(spark, data_dir), reference_raking(data_dir, 20)
    )


def test_raking_with_fewer_iterations(spark, odd_dir):
    weights_df = raking.raking_weights(read_raw_arrivals(spark, odd_dir), sweeps=7)
    assert_same_rows(weights_df, reference_raking(odd_dir, 7))


def test_stay_effects(spark, data_dir):
    factors = ["arrival_country", "airline", "visa_type"]
    air_pdf = query_records(data_dir).query("mode == 1")
    design = pd.get_dummies(air_pdf[factors].astype(str)).to_numpy(float)
    target = np.log1p(air_pdf.duration.to_numpy(float))
    air_pdf = air_pdf.assign(
        observed=target, fitted=design @ np.linalg.lstsq(design, target, rcond=None)[0]
    )
    cells = air_pdf.groupby(factors)
    expected = np.exp(cells[["observed", "fitted"]].mean())
    expected.insert(0, "arrivals", cells.size())
    assert_same_rows(
        estimates.stay_effects_fit(spark, data_dir),
        to_tuples(expected.reset_index()),
        tolerance=1e-8,
    )


@pytest.mark.parametrize("penalty", [0.0, 500.0])
def test_effects_match_ridge_regression(spark, odd_dir, penalty):
    factors = ["arrival_country", "airline"]
    cells_df = effects.log_stay_cells(get_fact(spark, odd_dir), factors)
    fit_df = with_summed_weights(
        cells_df, effects.fit_effects(cells_df, factors, penalty), factors
    )
    fit_pdf = fit_df.toArrow().to_pandas()
    design = pd.get_dummies(fit_pdf[factors].map(repr)).to_numpy(float)
    weighted = design.T * fit_pdf.arrivals.to_numpy()
    ridge = np.linalg.lstsq(
        weighted @ design + penalty * np.eye(len(weighted)),
        weighted @ fit_pdf.target,
        rcond=None,
    )[0]
    assert fit_pdf.effect.to_numpy() == pytest.approx(design @ ridge, rel=1e-8)


@pytest.mark.parametrize(
    "count",
    ["arrivals", "if(arrivals > 1, arrivals * 10000000, 1)", "pow(arrivals, 3)"],
)
def test_effects_have_zero_mean_residual_per_level_with_large_skewed_counts(
    spark, large_dir, count
):
    factors = ["arrival_country", "airline", "visa_type"]
    cells_df = effects.log_stay_cells(
        filter_air_arrivals(get_fact(spark, large_dir)), factors
    ).withColumn("arrivals", expr(count))
    fit_pdf = (
        with_summed_weights(cells_df, effects.fit_effects(cells_df, factors), factors)
        .toArrow()
        .to_pandas()
    )
    fit_pdf["missed"] = fit_pdf.arrivals * (fit_pdf.target - fit_pdf.effect)
    for factor in factors:
        level_totals = fit_pdf.groupby(factor)[["missed", "arrivals"]].sum()
        assert (level_totals.missed / level_totals.arrivals).abs().max() < 1e-8


def test_regression(spark, given_dir):
    sql = f"""{WITH_DOCUMENTS}
    SELECT ln(1 + duration), 1, age, i94mode = 1, visa_type = 2, visa_type = 3, happiness_score, economy
    FROM docs WHERE happiness_score + economy IS NOT NULL"""
    rows = np.array(collect_sorted_rows(run_sql(sql, given_dir)), dtype=float)
    target, design = rows[:, 0], rows[:, 1:]
    coefficients, (squared_error,), _, _ = np.linalg.lstsq(design, target, rcond=None)
    std_errors = np.sqrt(
        squared_error / (len(rows) - 7) * np.linalg.inv(design.T @ design).diagonal()
    )
    expected = zip(
        regression.TERMS, coefficients, std_errors, [len(rows)] * 7, strict=True
    )
    assert_same_rows(
        estimates.stay_regression(spark, given_dir), expected, tolerance=1e-8
    )


def test_regression_returns_nulls_for_collinear_terms_or_too_few_rows(
    spark, small_dir, empty_dir
):
    documents_df = get_documents(spark, small_dir)
    collinear_df = documents_df.withColumn("economy", expr("happiness_score - 0.00001"))
    for df in (
        collinear_df,
        documents_df.where("visa_type != 3"),
        documents_df.limit(7),
        get_documents(spark, empty_dir),
    ):
        fit = collect_sorted_rows(
            regression.stay_regression(df).select("coefficient", "std_error")
        )
        assert fit == [(None, None)] * 7


def split_by_date(fact_pdf: pd.DataFrame, holdout_days: int):
    is_holdout = fact_pdf.arrival_date > fact_pdf.arrival_date.max() - timedelta(
        holdout_days
    )
    return fact_pdf[~is_holdout], fact_pdf[is_holdout]


def test_stay_predictions_beat_median_by_purpose_baseline(spark, given_dir):
    training, holdout = split_by_date(query_records(given_dir), 60)
    result_df = estimates.predict_stay_length(spark, given_dir)
    assert_same_rows(
        result_df.drop("predicted_stay"), to_tuples(holdout[result_df.columns[:-1]])
    )
    medians = holdout.visa_type.map(
        training.groupby("visa_type").duration.median()
    ).fillna(training.duration.median())
    scored = result_df.toArrow().to_pandas()
    assert (
        np.isfinite(scored.predicted_stay).all() and (scored.predicted_stay >= 0).all()
    )
    assert (scored.predicted_stay - scored.duration).abs().mean() < (
        medians - holdout.duration
    ).abs().mean()


def test_purpose_predictions_beat_majority_class_and_are_calibrated(spark, given_dir):
    training, holdout = split_by_date(query_records(given_dir), 60)
    is_labeled = training.visa_type.isin([1, 2, 3])
    result_df = estimates.predict_visit_purpose(spark, given_dir)
    expected = pd.concat([holdout, training[~is_labeled]])[result_df.columns[:3]]
    assert_same_rows(result_df.select(result_df.columns[:3]), to_tuples(expected))
    scored = result_df.toArrow().to_pandas()
    assert (
        scored.predicted_type.isin([1, 2, 3]).all()
        and scored.confidence.between(1 / 3, 1).all()
    )
    labeled = scored[scored.visa_type.isin([1, 2, 3])]
    accuracy = (labeled.predicted_type == labeled.visa_type).mean()
    assert (
        accuracy
        > (labeled.visa_type == training[is_labeled].visa_type.mode()[0]).mean()
    )
    assert labeled.confidence.mean() == pytest.approx(accuracy, abs=0.1)


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, given_dir):
    training, holdout = split_by_date(query_records(given_dir), 28)
    days = [
        holdout.arrival_date.max() - timedelta(offset) for offset in reversed(range(35))
    ]
    counts = (
        pd.concat([training, holdout])
        .groupby(["visa_type", "arrival_date"])
        .size()
        .unstack(fill_value=0)
    )
    counts = counts.reindex(
        index=sorted(set(training.visa_type)), columns=days, fill_value=0
    )
    actual = counts.iloc[:, 7:]
    result = collect_sorted_rows(estimates.forecast_daily_arrivals(spark, given_dir))
    assert [row[:3] for row in result] == collect_sorted_rows(
        to_tuples(actual.stack().reset_index())
    )
    naive_error = np.abs(np.tile(counts.iloc[:, :7], 4) - actual.to_numpy()).sum()
    assert (
        all(row[3] >= 0 for row in result)
        and sum(abs(row[3] - row[2]) for row in result) <= naive_error
    )


def test_holdout_data_does_not_leak_into_training(spark, small_dir):
    fact_df = get_fact(spark, small_dir)
    is_holdout = "arrival_date >= DATE '2016-12-10'"
    for model, label_col, value in (
        (prediction.predict_stays, "duration", 999),
        (prediction.predict_purposes, "visa_type", 3),
    ):
        modified_df = fact_df.withColumn(
            label_col, expr(f"if({is_holdout}, {value}, {label_col})")
        )
        assert_same_rows(
            model(modified_df).drop(label_col), model(fact_df).drop(label_col)
        )
    doubled_df, baseline_df = (
        forecast.backtest_daily_arrivals(df)
        for df in (fact_df.union(fact_df.where(is_holdout)), fact_df)
    )
    assert_same_rows(doubled_df.drop("actual"), baseline_df.drop("actual"))


def test_predictions_handle_unseen_levels_and_empty_training_set(spark):
    unseen_arrival = make_arrival(
        i94res=99,
        airline="ZZ",
        i94visa=7,
        i94bir=-3,
        arrdate=APRIL_1 + 100,
        depdate=APRIL_1 + 100,
    )
    for training_records, expected_stay in (([make_arrival()] * 3, 5.0), ([], 0.0)):
        fact_df = clean(
            make_input_df(spark, "arrivals", [*training_records, unseen_arrival])
        )
        assert prediction.predict_stays(
            fact_df
        ).first().predicted_stay == pytest.approx(expected_stay)
        assert prediction.predict_purposes(fact_df).first().predicted_type == 1


def test_predicts_stays_for_arrivals_without_departure(spark):
    fact_df = clean(
        make_input_df(
            spark,
            "arrivals",
            [make_arrival(), make_arrival(i94visa=3, depdate=APRIL_1 + 90)] * 500,
        )
    )
    scored_df = prediction.StayModel.fit(fact_df).predict(
        fact_df.drop("departure_date", "duration").distinct()
    )
    assert dict(
        collect_sorted_rows(scored_df.select("visa_type", "predicted_stay"))
    ) == pytest.approx({1: 5, 3: 90}, rel=0.05)


def cluster_quality(points, weights, labels):
    """Return the weighted share of points assigned to their nearest centroid, and the unexplained variance ratio."""
    centroids = np.array(
        [
            np.average(points[labels == label], 0, weights[labels == label])
            for label in np.unique(labels)
        ]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
    within_sq = sq_distances[np.arange(len(points)), labels]
    total_sq = ((points - np.average(points, 0, weights)) ** 2).sum(1)
    return np.average(
        within_sq <= sq_distances.min(1) + 1e-12, weights=weights
    ), weights @ within_sq / (weights @ total_sq)


def test_country_clusters(spark, given_dir):
    sql = f"""{WITH_FACT}
    SELECT arrival_country, count(*), avg((visa_type = 1)::INT), avg((visa_type = 2)::INT),
        avg((visa_type = 3)::INT), avg((mode = 1)::INT)
    FROM fact GROUP BY 1"""
    rows = collect_sorted_rows(estimates.cluster_countries(spark, given_dir))
    assert_same_rows((row[:-1] for row in rows), run_sql(sql, given_dir))
    matrix = np.array(rows)
    labels = matrix[:, -1].astype(int)
    nearest_share, unexplained_ratio = cluster_quality(
        matrix[:, 2:-1], np.ones(len(matrix)), labels
    )
    assert (
        set(labels) == set(range(5))
        and nearest_share >= 0.98
        and unexplained_ratio <= 0.4
    )


def test_visitor_segments(spark, given_dir):
    rows = collect_sorted_rows(estimates.segment_visitors(spark, given_dir))
    expected = run_sql(
        f"{WITH_FACT} SELECT age, duration, count(*) FROM fact GROUP BY ALL", given_dir
    )
    assert_same_rows((row[:-1] for row in rows), expected)
    age, duration, weights, labels = np.array(rows).T
    points = np.column_stack([age.clip(0, 100), np.log1p(duration)])
    nearest_share, unexplained_ratio = cluster_quality(
        points / points.repeat(weights, 0).std(0), weights, labels
    )
    assert (
        set(labels) == set(range(6))
        and nearest_share >= 0.98
        and unexplained_ratio <= 0.3
    )


@pytest.mark.parametrize(
    ("ages", "used"),
    [([30], 1), ([-3, 0, 100, 999], 2), (range(6), 6), ([*range(6), 90], 6)],
)
def test_uses_as_many_segments_as_distinct_points_allow(spark, ages, used):
    visitors = [make_arrival(i94bir=age) for age in ages]
    segments_df = clustering.segment_visitors(
        clean(make_input_df(spark, "arrivals", visitors + visitors[:1] * 500))
    )
    assert {row.segment for row in segments_df.collect()} == set(range(used))


@pytest.mark.parametrize(
    "query",
    [
        estimates.rake_cleaning_weights,
        estimates.stay_effects_fit,
        estimates.predict_stay_length,
        estimates.predict_visit_purpose,
        estimates.forecast_daily_arrivals,
        estimates.cluster_countries,
        estimates.segment_visitors,
    ],
)
def test_models_handle_edge_case_and_empty_input(spark, odd_dir, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []
    values = [row[-1] for row in collect_sorted_rows(query(spark, odd_dir))]
    assert values and np.isfinite(values).all() and min(values) >= 0
