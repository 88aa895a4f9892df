"""Tests for models using synthetic series with known ground truth."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import assert_rows, make_df, series_rows
from tests.comparison import assert_same_rows
from yearline.models import effects, forecasts, quality, trends
from yearline.schemas import OUTPUT, SILVER_SCHEMA, VALUE
from yearline.sources.exports import FLAGGED_OBSERVATIONS, SILVER_OBSERVATIONS

YEARS = np.arange(2000, 2024)


@pytest.fixture(scope="module")
def truth() -> np.ndarray:
    return 100 * np.exp(
        np.random.default_rng(0).normal(0.03, 0.01, len(YEARS)).cumsum()
    )


@pytest.fixture
def silver(spark, truth):
    series = {
        "clean": truth,
        "rebased": truth
        * np.where(YEARS < 2008, 0.5, 1)
        * np.where(YEARS < 2016, 1000, 1),
        "wrong unit": truth * np.where(YEARS == 2010, 0.001, 1),
        "rating": np.where(YEARS < 2010, 1.0, 3.0),
        "net flow": truth * np.where(YEARS < 2010, -1, 10),
    }
    rows = [
        row
        for name, values in series.items()
        for row in series_rows(name, 2000, values.tolist())
    ]
    return make_df(
        spark, SILVER_SCHEMA, rows + series_rows("empty", 2000, [None, np.nan])
    )


def test_splice_series_adjusts_only_structural_breaks(silver, truth):
    spliced_pdf = trends.splice_series(silver).toPandas().sort_values("year")
    is_rebased = spliced_pdf["country_code"] == "rebased"
    assert spliced_pdf["year"][spliced_pdf["is_break"]].tolist() == [2008, 2016]
    assert spliced_pdf["spliced_value"][is_rebased].tolist() == pytest.approx(
        truth, rel=0.03
    )
    assert (spliced_pdf["splice_factor"][~is_rebased] == 1).all()


def test_only_isolated_unit_errors_are_corrected(silver, truth):
    (error,) = trends.find_unit_errors(silver).collect()
    assert (error["country_code"], error["year"], error["power_of_ten"]) == (
        "wrong unit",
        2010,
        3,
    )
    assert error["corrected_value"] == pytest.approx(truth[10])


def test_structural_break_is_detected_despite_single_sign_error(spark, truth):
    values = truth * np.where(YEARS < 2015, 1, 5) * np.where(YEARS == 2005, -1, 1)
    spliced_df = trends.splice_series(
        make_df(spark, SILVER_SCHEMA, series_rows("AA", 2000, values.tolist()))
    )
    assert_rows(spliced_df.where("is_break").select("year"), [(2015,)])


def test_corrects_tenfold_and_negative_series_errors_but_not_real_fluctuations(spark):
    series = {
        "tenfold": [101, 1020, 103],
        "negative": [-101, -102_000, -103],
        "changing sign": [101, -102_000, 103],
        "rating": [1, 6, 1],
    }
    rows = [
        row
        for name, values in series.items()
        for row in series_rows(name, 2000, values)
    ]
    errors_df = trends.find_unit_errors(make_df(spark, SILVER_SCHEMA, rows))
    actual_df = errors_df.select(
        "country_code", "power_of_ten", F.round("corrected_value", 6)
    )
    assert_rows(actual_df, [("tenfold", -1, 102), ("negative", -3, -102)])


def test_constant_growth_has_no_cycle_and_is_forecast_exactly(spark):
    series_df = make_df(
        spark, SILVER_SCHEMA, series_rows("AA", 2014, [1.1**step for step in range(10)])
    )
    cycle_ratios = [
        row["cycle_ratio"] for row in trends.decompose_trend_cycle(series_df).collect()
    ]
    forecast_values = sorted(
        row["forecast"] for row in forecasts.forecast_trends(series_df, 2023).collect()
    )
    assert cycle_ratios == pytest.approx([1] * 10)
    assert forecast_values == pytest.approx([1.1**10, 1.1**11, 1.1**12])


def test_trend_decomposition_handles_very_long_series(spark):
    single_row_df = make_df(spark, SILVER_SCHEMA, series_rows("AA", 0, [5.0]))
    long_series_df = single_row_df.withColumn(
        "year", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    cycle_ratios = trends.decompose_trend_cycle(long_series_df).toArrow()["cycle_ratio"]
    np.testing.assert_allclose(cycle_ratios, np.ones(100_000))


def test_backtest_has_no_leakage_from_current_or_future_years(spark, sample_dir):
    def backtest_through_2021(df):
        backtest_df = forecasts.backtest(df, OUTPUT, train_until=2018)
        return (
            backtest_df.where("year <= 2021")
            .select("country_code", "year", "forecast")
            .toArrow()
        )

    silver_df = SILVER_OBSERVATIONS.read(spark, sample_dir)
    scale = F.when(F.col("year") >= 2021, 1.1).otherwise(1)
    assert_same_rows(
        backtest_through_2021(silver_df.withColumn(VALUE, F.col(VALUE) * scale)),
        backtest_through_2021(silver_df),
    )


def test_risk_does_not_depend_on_held_out_flags(spark, sample_dir):
    def predict_risk(df):
        scored_df = quality.predict_rejection_risk(
            df, SILVER_OBSERVATIONS.read(spark, sample_dir)
        )
        return scored_df.drop("dq_flag", "usage").toArrow()

    flagged_df = FLAGGED_OBSERVATIONS.read(spark, sample_dir)
    modified_flag = F.when(F.col("year") % 2 == 0, F.col("dq_flag")).otherwise(
        "on_hold"
    )
    assert_same_rows(
        predict_risk(flagged_df.withColumn("dq_flag", modified_flag)),
        predict_risk(flagged_df),
    )


def test_two_way_effects_satisfy_normal_equations_over_thousands_of_years(spark):
    series = np.exp(np.random.default_rng(0).normal(0, 0.1, (1000, 6))).tolist()
    rows = [
        row
        for n, values in enumerate(series)
        for row in series_rows(f"C{n}", 3 * n - 900, values)
    ]
    constant_rows = series_rows("flat", 2000, [1.0, 1.0], indicator_code="constant")
    fit_pdf = effects.fit_two_way_effects(
        make_df(spark, SILVER_SCHEMA, rows + constant_rows)
    ).toPandas()
    assert len(fit_pdf) == 5001
    residual = np.log(
        fit_pdf["growth_factor"] / fit_pdf["country_factor"] / fit_pdf["year_factor"]
    )
    country_effects = np.log(fit_pdf.groupby("country_code")["country_factor"].first())
    # At the minimum, the gradient of the loss with respect to every effect is zero.
    assert residual.notna().all()
    assert np.allclose(residual.groupby(fit_pdf["year"]).sum(), 0, atol=1e-12)
    assert np.allclose(
        residual.groupby(fit_pdf["country_code"]).sum() - 5 * country_effects,
        0,
        atol=1e-12,
    )
