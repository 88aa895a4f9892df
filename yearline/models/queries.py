"""Entry points that run the models on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from yearline.models import (
    correlations,
    effects,
    forecasts,
    quality,
    similarity,
    trends,
)
from yearline.schemas import OUTPUT
from yearline.sources.exports import FLAGGED_OBSERVATIONS, SILVER_OBSERVATIONS

LAST_COMPLETE_YEAR = 2023


def country_and_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose growth into a time-invariant country effect and a common year effect."""
    return effects.fit_two_way_effects(SILVER_OBSERVATIONS.read(spark, data_dir))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth correlation for each pair of indicators."""
    return correlations.growth_correlations(SILVER_OBSERVATIONS.read(spark, data_dir))


def trend_cycle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend and cycle components."""
    return trends.decompose_trend_cycle(SILVER_OBSERVATIONS.read(spark, data_dir))


def splice_level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale the years before each level break so that growth stays comparable."""
    return trends.splice_series(SILVER_OBSERVATIONS.read(spark, data_dir))


def repair_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return isolated values reported in the wrong unit, with their corrections."""
    return trends.find_unit_errors(SILVER_OBSERVATIONS.read(spark, data_dir))


def approx_growth_peers(
    spark: SparkSession, data_dir: str, last_year: int = LAST_COMPLETE_YEAR
) -> DataFrame:
    """Find each country's five nearest neighbours by output growth over ten years."""
    return similarity.find_growth_peers(
        SILVER_OBSERVATIONS.read(spark, data_dir), OUTPUT, last_year
    )


def growth_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into four regimes by the rate and volatility of their output growth."""
    return similarity.cluster_growth_regimes(
        SILVER_OBSERVATIONS.read(spark, data_dir), OUTPUT
    )


def series_trend_forecast(
    spark: SparkSession, data_dir: str, last_year: int = LAST_COMPLETE_YEAR
) -> DataFrame:
    """Forecast each series three years ahead from its growth trend over the last ten years."""
    return forecasts.forecast_trends(
        SILVER_OBSERVATIONS.read(spark, data_dir), last_year
    )


def output_forecast_backtest(
    spark: SparkSession, data_dir: str, train_until: int = 2018
) -> DataFrame:
    """Backtest a pooled one-year-ahead output model on the years after `train_until`."""
    return forecasts.backtest(
        SILVER_OBSERVATIONS.read(spark, data_dir), OUTPUT, train_until
    )


def nowcast_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate values not yet reported from the country's output growth."""
    return forecasts.nowcasts(SILVER_OBSERVATIONS.read(spark, data_dir))


def quality_flag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each incoming row, reviewed or not, should be quarantined."""
    return quality.predict_rejection_risk(
        FLAGGED_OBSERVATIONS.read(spark, data_dir),
        SILVER_OBSERVATIONS.read(spark, data_dir),
    )
