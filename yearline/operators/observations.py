"""Cleaned panel data used as the input to reports and models.

`get_observations` deduplicates each series to at most one row per calendar year, so per-series
windows and arrays are small. Cross-sections grow with the number of countries and need the
operators in `ordered` instead.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yearline.functions.numbers import is_finite, log_ratio, percent_change
from yearline.operators.cleaning import all_not_null
from yearline.operators.latest import keep_latest
from yearline.schemas import FETCHED_AT, KEY_COLUMNS, SERIES_KEY, VALUE


def get_observations(silver: DataFrame, *indicators: str) -> DataFrame:
    """Return the latest finite value for each complete key, optionally filtered to `indicators`."""
    valid_df = silver.filter(all_not_null(KEY_COLUMNS) & is_finite(VALUE))
    if indicators:
        valid_df = valid_df.filter(F.col("indicator_code").isin(*indicators))
    return keep_latest(valid_df, KEY_COLUMNS, [FETCHED_AT, VALUE]).select(
        *KEY_COLUMNS, VALUE
    )


def get_positive_observations(silver: DataFrame, *indicators: str) -> DataFrame:
    """Return the latest observations that are positive, without falling back to older values."""
    return get_observations(silver, *indicators).filter(F.col(VALUE) > 0)


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by year."""
    return Window.partitionBy(*SERIES_KEY).orderBy("year")


def cumulative_series_window() -> WindowSpec:
    """Return a window from the start of each series up to and including the current row."""
    return series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def lag_one_year(column: Column | str) -> Column:
    """Return the value exactly one year earlier in the series, or null if that year is missing."""
    is_consecutive = F.lag("year").over(series_window()) + 1 == F.col("year")
    return F.when(is_consecutive, F.lag(column).over(series_window()))


def lead_one_year(column: Column | str) -> Column:
    """Return the value exactly one year later in the series, or null if that year is missing."""
    is_consecutive = F.lead("year").over(series_window()) - 1 == F.col("year")
    return F.when(is_consecutive, F.lead(column).over(series_window()))


def growth_rates(observations_df: DataFrame) -> DataFrame:
    """Compute year-over-year `growth_pct` for observations with a non-zero prior-year value."""
    lagged_df = observations_df.withColumn("base", lag_one_year(VALUE))
    growth_pct = percent_change(F.col(VALUE), F.col("base"))
    return lagged_df.filter(F.col("base") != 0).select(
        *KEY_COLUMNS, growth_pct.alias("growth_pct")
    )


def with_log_growth(observations_df: DataFrame) -> DataFrame:
    """Add year-over-year `log_growth`, which is null unless both values are positive."""
    lagged_df = observations_df.withColumn("base", lag_one_year(VALUE))
    return lagged_df.withColumn(
        "log_growth", log_ratio(F.col(VALUE), F.col("base"))
    ).drop("base")


def log_growths(observations_df: DataFrame) -> DataFrame:
    """Return the key columns and `log_growth`, dropping rows where it is undefined."""
    return (
        with_log_growth(observations_df)
        .select(*KEY_COLUMNS, "log_growth")
        .dropna(subset="log_growth")
    )
