"""Forecasts and nowcasts of values that have not been reported yet."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearline.functions.numbers import FLOAT_TOLERANCE, log_ratio
from yearline.operators.joins import broadcast_if_small, lookup_join
from yearline.operators.observations import (
    series_window,
    log_growths,
    get_observations,
    get_positive_observations,
    cumulative_series_window,
    with_log_growth,
    lead_one_year,
)
from yearline.schemas import KEY_COLUMNS, OUTPUT, SERIES_KEY, VALUE
from yearline.session import checkpoint_rows

# Annual log growth beyond this is treated as a unit or basis change and excluded from training.
_MAX_ABS_LOG_GROWTH = 0.3

# Weight of the prior, in years, when shrinking a country's mean growth towards the global mean.
_PRIOR_YEARS = 3
_RECENT_YEARS = 5


def forecast_trends(
    silver: DataFrame,
    last_year: int,
    lookback: int = 10,
    horizon: int = 3,
    min_years: int = 5,
) -> DataFrame:
    """Fit a log-linear trend to each series' recent years and extrapolate past `last_year`."""
    recent = silver.filter(F.col("year").between(last_year - lookback + 1, last_year))
    log_value = F.log(VALUE)
    year_offset = F.col("year") - last_year
    fits = (
        get_positive_observations(recent)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("fitted_years"),
            F.regr_slope(log_value, year_offset).alias("slope"),
            F.regr_intercept(log_value, year_offset).alias("intercept"),
        )
    )
    years_ahead = F.col("ahead")
    return (
        fits.filter(F.col("fitted_years") >= min_years)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            *SERIES_KEY,
            (years_ahead + last_year).alias("year"),
            "fitted_years",
            F.exp("slope").alias("yearly_factor"),
            F.exp(F.col("intercept") + F.col("slope") * years_ahead).alias("forecast"),
        )
    )


def nowcasts(
    silver: DataFrame, predictor: str = OUTPUT, min_points: int = 10
) -> DataFrame:
    """Estimate values missing in the year after a positive observation from `predictor` growth.

    Each indicator's log growth is regressed separately on the predictor's, by least squares.
    """
    join_keys = ["country_code", "year"]
    predictor_growth = log_growths(get_observations(silver, predictor)).select(
        *join_keys, F.col("log_growth").alias("guide")
    )
    targets = get_observations(silver.filter(F.col("indicator_code") != predictor))
    fits = (
        log_growths(targets)
        .join(predictor_growth, join_keys)
        .groupBy("indicator_code")
        .agg(
            F.count("*").alias("training_rows"),
            F.regr_slope("log_growth", "guide").alias("slope"),
            F.regr_intercept("log_growth", "guide").alias("intercept"),
            (F.max("guide") - F.min("guide")).alias("guide_range"),
        )
        .filter(
            (F.col("training_rows") >= min_points)
            & (F.col("guide_range") >= FLOAT_TOLERANCE)
        )
    )
    missing = (
        targets.withColumn("following", lead_one_year(VALUE))
        .filter(F.col("following").isNull() & (F.col(VALUE) > 0))
        .withColumn("year", F.try_add("year", F.lit(1)))
        .join(predictor_growth, join_keys)
    )
    estimate = F.col(VALUE) * F.exp(
        F.col("intercept") + F.col("slope") * F.col("guide")
    )
    return lookup_join(missing, broadcast_if_small(fits), ["indicator_code"]).select(
        *KEY_COLUMNS, "training_rows", estimate.alias("estimate")
    )


def _mask_growth_outliers(log_growth: Column) -> Column:
    return F.when(F.abs(log_growth) <= _MAX_ABS_LOG_GROWTH, log_growth)


def _build_growth_features(observations: DataFrame) -> DataFrame:
    """Build one example per pair of consecutive years, with `features` as of the earlier year."""
    growth = F.col("log_growth")
    history = with_log_growth(observations).withColumn(
        "log_growth", _mask_growth_outliers(growth)
    )
    common_growth = history.groupBy("year").agg(F.avg(growth).alias("common_growth"))
    effective_count = F.count(growth).over(cumulative_series_window()) + _PRIOR_YEARS
    country_features = {
        "lasting_growth": F.sum(growth).over(cumulative_series_window())
        / effective_count,
        "prior_weight": _PRIOR_YEARS / effective_count,
        "recent_growth": F.avg(growth).over(
            series_window().rowsBetween(1 - _RECENT_YEARS, 0)
        ),
        "last_growth": growth,
        "last_unknown": growth.isNull().cast("double"),
    }
    features = (
        F.coalesce(name, F.lit(0.0)) for name in (*country_features, "common_growth")
    )
    examples = history.withColumns({**country_features, "actual": lead_one_year(VALUE)})
    return lookup_join(
        examples.dropna(subset="actual"), common_growth, ["year"]
    ).select(
        "country_code",
        (F.col("year") + 1).alias("year"),
        "actual",
        F.col(VALUE).alias("previous"),
        array_to_vector(F.array(*features)).alias("features"),
        _mask_growth_outliers(log_ratio(F.col("actual"), F.col(VALUE))).alias("label"),
    )


def backtest(silver: DataFrame, indicator: str, train_until: int) -> DataFrame:
    """Return one-year-ahead forecasts after `train_until` from a regression pooled over countries.

    Features are the country's long-run, recent and latest growth, plus the previous year's mean
    growth across countries, which separates common shocks from country-specific momentum.
    """
    examples = checkpoint_rows(
        _build_growth_features(get_positive_observations(silver, indicator))
    )
    training = examples.filter(F.col("year") <= train_until).dropna(subset="label")
    holdout = examples.filter(F.col("year") > train_until)
    if training.isEmpty():
        predicted = holdout.withColumn("prediction", F.lit(0.0))
    else:
        predicted = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(training)
            .transform(holdout)
        )
    growth = F.greatest(
        F.least("prediction", F.lit(_MAX_ABS_LOG_GROWTH)), F.lit(-_MAX_ABS_LOG_GROWTH)
    )
    forecast = (F.col("previous") * F.exp(growth)).alias("forecast")
    return predicted.select("country_code", "year", "actual", "previous", forecast)
