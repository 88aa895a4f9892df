"""Query entry points that run the reports on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from yearline.analytics import cross_sections, series
from yearline.schemas import OUTPUT
from yearline.sources.exports import SILVER_OBSERVATIONS


def sorted_ranking_report(
    spark: SparkSession, data_dir: str, indicator: str = OUTPUT
) -> DataFrame:
    """Return the ranking for an indicator (total output by default), sorted by year and rank."""
    return cross_sections.ranking_report(
        SILVER_OBSERVATIONS.read(spark, data_dir), indicator
    )


def sorted_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth for all series, sorted by country and year."""
    return series.growth_report(SILVER_OBSERVATIONS.read(spark, data_dir))


def rank_within_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rows within each indicator and year, so values are never summed across indicators."""
    return cross_sections.ranks_by_indicator(SILVER_OBSERVATIONS.read(spark, data_dir))


def rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's year-over-year rank change for every indicator."""
    return cross_sections.year_over_year_rank_changes(
        SILVER_OBSERVATIONS.read(spark, data_dir)
    )


def top_economies_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by output in each year, with their share of the total."""
    return cross_sections.top_countries(
        SILVER_OBSERVATIONS.read(spark, data_dir), OUTPUT
    )


def growth_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each indicator's total growth by country, for countries that report both years."""
    return cross_sections.contributions_to_growth(
        SILVER_OBSERVATIONS.read(spark, data_dir)
    )


def concentration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-country concentration metrics for each indicator and year."""
    return cross_sections.concentration_metrics(
        SILVER_OBSERVATIONS.read(spark, data_dir)
    )


def growth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find growth rates that are outliers relative to other countries and likely data errors."""
    return cross_sections.find_growth_outliers(
        SILVER_OBSERVATIONS.read(spark, data_dir)
    )


def approx_growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate growth quantiles across countries for each indicator and year."""
    return cross_sections.growth_quantiles(SILVER_OBSERVATIONS.read(spark, data_dir))


def approx_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each observation's percentile rank, for use when an exact rank is not needed."""
    return cross_sections.percentile_ranks(SILVER_OBSERVATIONS.read(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the year range, gaps and unreported years of each series."""
    return series.coverage(SILVER_OBSERVATIONS.read(spark, data_dir))


def latest_value_snapshot(
    spark: SparkSession, data_dir: str, as_of: int = 2024
) -> DataFrame:
    """Return each series' latest value as of a given year and its growth since the previous value."""
    return series.latest_values(SILVER_OBSERVATIONS.read(spark, data_dir), as_of)


def compound_growth_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compound annual growth rate (CAGR) of each series by decade."""
    return series.growth_by_decade(SILVER_OBSERVATIONS.read(spark, data_dir))


def rolling_growth_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten-year moving average and volatility of growth for each series."""
    return series.rolling_volatility(SILVER_OBSERVATIONS.read(spark, data_dir))


def contraction_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive annual declines in a series, with its depth and recovery year."""
    return series.find_contractions(SILVER_OBSERVATIONS.read(spark, data_dir))


def rebase_to_index(
    spark: SparkSession, data_dir: str, base_year: int = 2015
) -> DataFrame:
    """Index each series to a common base year so countries of different sizes can be compared."""
    return series.rebase_series(SILVER_OBSERVATIONS.read(spark, data_dir), base_year)


def interpolate_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate short gaps in each series so growth is computed between consecutive years."""
    return series.interpolate_gaps(SILVER_OBSERVATIONS.read(spark, data_dir))


def indicator_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot silver to one row per country and year, with a column for each main indicator."""
    return series.pivot_main_indicators(SILVER_OBSERVATIONS.read(spark, data_dir))


def output_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per capita output in current and constant prices."""
    return series.per_capita_output(SILVER_OBSERVATIONS.read(spark, data_dir))
