"""Transformations for the gold ranking and growth marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearline.functions.numbers import percent_change
from yearline.operators.ordered import with_previous_value, rank_within_groups
from yearline.operators.skew import reduce_by_group
from yearline.operators.summaries import sum_by
from yearline.schemas import FETCHED_AT, SERIES_KEY, VALUE

COUNTRY_COLUMNS = ("country_code", "country_name", "countryiso3code")

# Silver may contain duplicate years, so tiebreaker columns keep the result deterministic.
SERIES_ORDER = (
    "year",
    FETCHED_AT,
    VALUE,
    "country_name",
    "countryiso3code",
    "indicator_name",
)


def ranking_mart(
    silver: DataFrame,
    entity: Sequence[str] = COUNTRY_COLUMNS,
    period: str = "year",
    measure: str = VALUE,
) -> DataFrame:
    """The total of each entity and period, and its `gdp_rank_in_year` among that period's totals.

    All given rows are added up, so filter to one indicator first if that is what should be ranked.
    """
    keys = [*entity, period]
    totals_df = reduce_by_group(silver, keys, lambda df: sum_by(df, keys, measure))
    return rank_within_groups(
        totals_df, [period], measure, "gdp_rank_in_year", sized_by=silver
    )


def _with_growth(df: DataFrame, measure: str) -> DataFrame:
    return df.withColumn(
        "yoy_growth_pct", percent_change(F.col(measure), F.col("prev_year_gdp"))
    )


def growth_mart(
    silver: DataFrame,
    series: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = SERIES_ORDER,
    measure: str = VALUE,
) -> DataFrame:
    """Add `prev_year_gdp` and `yoy_growth_pct` to every row.

    The previous year is the preceding row of the series, even across a gap or if its value is null.
    """
    return _with_growth(
        with_previous_value(silver, series, order, measure, "prev_year_gdp"), measure
    )


def growth_mart_from_unique_keys(df: DataFrame) -> DataFrame:
    """Compute `growth_mart` for deduplicated input, where a series is bounded to one row per year."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    return _with_growth(
        df.withColumn("prev_year_gdp", F.lag(VALUE).over(window)), VALUE
    )
