"""Trend-cycle decomposition, level break splicing and unit error detection for each series."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearline.functions.numbers import MAD_TO_SIGMA, FLOAT_TOLERANCE
from yearline.operators.observations import (
    series_window,
    get_observations,
    get_positive_observations,
    cumulative_series_window,
    lag_one_year,
)
from yearline.schemas import KEY_COLUMNS, SERIES_KEY, VALUE
from yearline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Products of the second-difference weights (1, -2, 1) at lags of 0, 1 and 2 years.
_SECOND_DIFF_PRODUCTS = ([1, 4, 1], [-2, -2], [1])


def _solve_trends(levels: np.ndarray, smoothing: float) -> np.ndarray:
    """Solve the pentadiagonal Hodrick-Prescott system for the trend of each column.

    Gaussian elimination stays within the band, so the cost is linear in the length of the run.
    """
    length = len(levels)
    penalties = np.full(len(levels) - 2, smoothing)
    band = np.zeros((length + 2, 3))
    for lag, weights in enumerate(_SECOND_DIFF_PRODUCTS):
        band[: length - lag, lag] = np.convolve(penalties, weights)
    band[:, 0] += 1
    trends = np.pad(levels, [(0, 2), (0, 0)])
    for row in range(length):
        for offset in (1, 2):
            factor = band[row, offset] / band[row, 0]
            band[row + offset, : 3 - offset] -= factor * band[row, offset:]
            trends[row + offset] -= factor * trends[row]
    for row in reversed(range(length)):
        trends[row] = (trends[row] - band[row, 1:] @ trends[row + 1 : row + 3]) / band[
            row, 0
        ]
    return trends[:length]


def _hp_filter(values: Column, smoothing: float) -> Column:
    """Return the Hodrick-Prescott trend of each array of positive values, fitted in log space."""

    @F.arrow_udf("array<double>")
    def smooth(runs: pa.Array) -> pa.Array:
        lengths = runs.value_lengths().to_numpy()
        offsets = np.append(0, lengths.cumsum())
        levels = np.log(runs.flatten().to_numpy())
        # Runs of equal length share a coefficient matrix, so solve them together.
        for length in np.unique(lengths[lengths > 2]):
            indices = offsets[:-1][lengths == length] + np.arange(length)[:, None]
            levels[indices] = _solve_trends(levels[indices], smoothing)
        return pa.ListArray.from_arrays(offsets, np.exp(levels))

    return smooth(values)


def decompose_trend_cycle(silver: DataFrame, smoothing: float = 100) -> DataFrame:
    """Return each positive observation's trend and cycle ratio, per run of consecutive years."""
    run_start = F.when(lag_one_year("year").isNull(), F.col("year"))
    runs = (
        get_positive_observations(silver)
        .withColumn("run_start", run_start)
        .withColumn("run_start", F.max("run_start").over(cumulative_series_window()))
        .groupBy(*SERIES_KEY, "run_start")
        .agg(
            F.sort_array(F.collect_list(F.struct("year", VALUE)))[VALUE].alias("values")
        )
        .withColumn("trend", _hp_filter(F.col("values"), smoothing))
    )
    step = F.col("step")
    return runs.select("*", F.posexplode("trend").alias("step", "trend_value")).select(
        *SERIES_KEY,
        (F.col("run_start") + step).alias("year"),
        "run_start",
        "trend_value",
        (F.col("values")[step] / F.col("trend_value")).alias("cycle_ratio"),
    )


def _with_jump_stats(observations: DataFrame) -> DataFrame:
    """Add the detrended log `level`, its first difference `jump` and a robust `noise` estimate.

    A non-positive value has a null level, and the jumps to and from it are null too.
    """
    window = Window.partitionBy(*SERIES_KEY)
    year = F.col("year").cast("double")
    level, jump, year_gap, drift = map(F.col, ("level", "jump", "years", "drift"))
    return (
        observations.withColumn("level", F.when(F.col(VALUE) > 0, F.log(VALUE)))
        .withColumns(
            {
                "jump": level - F.lag(level).over(series_window()),
                "years": year - F.lag(year).over(series_window()),
            }
        )
        .withColumn("drift", F.median(jump / year_gap).over(window))
        .withColumns({"jump": jump - drift * year_gap, "level": level - drift * year})
        .withColumn("noise", F.median(F.abs(jump) / F.sqrt(year_gap)).over(window))
        .withColumn("noise", F.col("noise") * MAD_TO_SIGMA * F.sqrt(year_gap))
    )


def splice_series(
    silver: DataFrame,
    min_ratio: float = 1.3,
    min_sigmas: float = 5,
    window_size: int = 3,
) -> DataFrame:
    """Detect level breaks and rescale every observation to the latest basis of its series.

    A break is a detrended jump of at least `min_ratio` in either direction and at least
    `min_sigmas` times the series' noise. It must also persist: the `window_size` observations on
    each side (fewer if unavailable, but at least two) must be separated by at least half the jump.
    Isolated unit errors are not breaks, nor are steps in mostly constant series such as ratings.
    Earlier values are scaled by the detrended jump, preserving typical growth across the break.
    """
    level, jump = F.col("level"), F.col("jump")
    pre_window = series_window().rowsBetween(-window_size, -1)
    post_window = series_window().rowsBetween(0, window_size - 1)
    upward_gap = F.min(level).over(post_window) - F.max(level).over(pre_window)
    downward_gap = F.min(level).over(pre_window) - F.max(level).over(post_window)
    is_break = (
        (
            F.abs(jump)
            >= F.greatest(F.lit(math.log(min_ratio)), min_sigmas * F.col("noise"))
        )
        & ((F.col("noise") > 0) | (F.col("drift") != 0))
        & (
            F.least(F.count(level).over(pre_window), F.count(level).over(post_window))
            >= 2
        )
        & (F.when(jump > 0, upward_gap).otherwise(downward_gap) >= F.abs(jump) / 2)
    )
    descending_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("year"))
    later_jumps = F.sum(F.when(F.col("is_break"), jump)).over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_jump_stats(get_observations(silver))
        .withColumn("is_break", F.coalesce(is_break, F.lit(False)))
        .withColumn("splice_factor", F.coalesce(F.exp(later_jumps), F.lit(1.0)))
        .withColumn("spliced_value", F.col(VALUE) * F.col("splice_factor"))
        .select(*KEY_COLUMNS, VALUE, "is_break", "splice_factor", "spliced_value")
    )


def find_unit_errors(silver: DataFrame, tolerance: float = 2) -> DataFrame:
    """Return isolated observations that are off by a power of ten, with their corrected values.

    Both adjacent observations must share the value's sign and agree within a factor of `tolerance`,
    which distinguishes a unit error from a level break. Log-linear interpolation between them gives
    `expected_value`, and the corrected value must be within the same factor of it. A tenfold change
    can be genuine, so a one-digit shift must match within the square root of `tolerance`.
    """
    year = F.col("year").cast("double")
    level = F.log10(F.abs(VALUE))
    sign = F.signum(VALUE)
    neighbour_columns = {
        "before": F.lag(level).over(series_window()),
        "after": F.lead(level).over(series_window()),
        "first_year": F.lag(year).over(series_window()),
        "last_year": F.lead(year).over(series_window()),
        "signs": F.lag(sign).over(series_window()) + F.lead(sign).over(series_window()),
    }
    prev_level, next_level, prev_year, next_year, sign_sum = map(
        F.col, neighbour_columns
    )
    interpolated = prev_level + (next_level - prev_level) * (year - prev_year) / (
        next_year - prev_year
    )
    expected = F.col("expected")
    exponent = F.round(expected - level)
    max_log_error = (
        math.log10(tolerance) * F.least(F.abs(exponent) / 2, F.lit(1)) + FLOAT_TOLERANCE
    )
    log_error = F.greatest(
        F.abs(next_level - prev_level), F.abs(expected - level - exponent)
    )
    # Scale in two steps, since the full power of ten can overflow or underflow a double.
    half_exponent = F.floor(exponent / 2)
    corrected = (
        F.col(VALUE) * F.pow(10, half_exponent) * F.pow(10, exponent - half_exponent)
    )
    return (
        get_observations(silver)
        .withColumns(neighbour_columns)
        .withColumn("expected", F.when(sign_sum == 2 * sign, interpolated))
        .filter((exponent != 0) & (log_error <= max_log_error))
        .select(
            *KEY_COLUMNS,
            VALUE,
            (sign * F.pow(10, expected)).alias("expected_value"),
            exponent.cast("int").alias("power_of_ten"),
            corrected.alias("corrected_value"),
        )
    )
