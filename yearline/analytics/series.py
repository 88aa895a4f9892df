"""Time series reports. Each takes the silver table and shuffles by key, then by series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearline import schemas
from yearline.functions.numbers import annual_growth_pct, is_finite, snap_to_zero
from yearline.operators.cleaning import all_not_null, with_pushdown_barrier
from yearline.operators.latest import keep_latest
from yearline.operators.marts import growth_mart_from_unique_keys
from yearline.operators.observations import (
    series_window,
    growth_rates,
    get_observations,
    get_positive_observations,
    cumulative_series_window,
    lag_one_year,
    lead_one_year,
)
from yearline.operators.ordered import sort_with_position
from yearline.schemas import GROWTH_COLUMNS, KEY_COLUMNS, DEDUP_ORDER, SERIES_KEY, VALUE

# Maps each column of the pivoted table to its indicator code.
MAIN_INDICATORS = {
    "total_output": schemas.OUTPUT,
    "people": schemas.POPULATION,
    "exports": schemas.EXPORTS,
    "imports": schemas.IMPORTS,
    "price_level": schemas.PRICE_LEVEL,
}


def _years_between(earlier: Column | str, later: Column | str) -> Column:
    """Subtract years as longs to avoid overflow, as a mistyped year may be any 32-bit integer."""
    earlier, later = (
        F.col(year) if isinstance(year, str) else year for year in (earlier, later)
    )
    return later.cast("long") - earlier


def _indicator_value(indicator: str) -> Column:
    return F.max(F.when(F.col("indicator_code") == indicator, F.col(VALUE)))


def growth_report(silver: DataFrame) -> DataFrame:
    """Compute growth for each key's latest row, sorted and numbered by country, year, indicator."""
    latest_df = keep_latest(
        silver.select(*KEY_COLUMNS, *DEDUP_ORDER), KEY_COLUMNS, DEDUP_ORDER
    )
    growth_df = growth_mart_from_unique_keys(latest_df).select(*GROWTH_COLUMNS)
    return sort_with_position(growth_df, ["country_code", "year", "indicator_code"])


def coverage(silver: DataFrame) -> DataFrame:
    """Report each series' year range, counts of stored and populated years, and longest gap.

    A gap is a run of consecutive years in the range with no finite value, whether stored or not.
    """
    years_df = (
        silver.filter(all_not_null(KEY_COLUMNS))
        .groupBy(*KEY_COLUMNS)
        .agg((F.count_if(is_finite(VALUE)) > 0).alias("valued"))
    )
    year = F.col("year").cast("long")
    has_value = F.col("valued")
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    gap_start = F.coalesce(
        F.max(F.when(has_value, year)).over(preceding_window) + 1,
        F.min(year).over(cumulative_series_window()),
    )
    gap_end = F.when(has_value, year).otherwise(year + 1)
    return (
        years_df.withColumn("gap", gap_end - gap_start)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("stored_years"),
            F.count_if(has_value).alias("valued_years"),
            (F.max(year) - F.min(year) + 1 - F.count("*")).alias("absent_years"),
            F.max("gap").alias("longest_gap"),
        )
    )


def latest_values(silver: DataFrame, as_of: int) -> DataFrame:
    """Return each series' last two observations up to `as_of` and their annualized growth."""
    observations_df = get_observations(silver).filter(F.col("year") <= as_of)
    window_columns = {
        "previous_year": F.lag("year").over(series_window()),
        "previous_value": F.lag(VALUE).over(series_window()),
        "is_last": F.lead("year").over(series_window()).isNull(),
    }
    elapsed_years = _years_between("previous_year", "year")
    growth = snap_to_zero(
        annual_growth_pct(F.col(VALUE), F.col("previous_value"), elapsed_years)
    )
    latest_df = (
        observations_df.withColumns(window_columns).filter("is_last").drop("is_last")
    )
    return latest_df.withColumn("annual_growth_pct", growth)


def growth_by_decade(silver: DataFrame) -> DataFrame:
    """Compute compound annual growth between each decade's first and last positive observation."""
    decade = F.try_subtract("year", F.pmod("year", F.lit(10))).alias("decade")
    elapsed_years = F.max("year") - F.min("year")
    growth = annual_growth_pct(
        F.max_by(VALUE, "year"), F.min_by(VALUE, "year"), elapsed_years
    )
    return (
        get_positive_observations(silver)
        .groupBy(*SERIES_KEY, decade)
        .agg(
            F.count("*").cast("int").alias("observed_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            snap_to_zero(growth).alias("annual_growth_pct"),
        )
        .filter(F.col("observed_years") >= 2)
    )


def rolling_volatility(
    silver: DataFrame, window_years: int = 10, min_rates: int = 3
) -> DataFrame:
    """Compute the mean and standard deviation of growth over a trailing calendar-year window."""
    year_window = Window.partitionBy(*SERIES_KEY).orderBy(F.col("year").cast("long"))
    rolling_window = year_window.rangeBetween(1 - window_years, Window.currentRow)
    statistics = {"count": F.count, "mean": F.avg, "deviation": F.stddev_samp}
    rolling_df = growth_rates(get_observations(silver)).withColumns(
        {
            name: statistic("growth_pct").over(rolling_window)
            for name, statistic in statistics.items()
        }
    )
    stddev = F.when(F.col("count") >= min_rates, F.col("deviation"))
    # The square root in the standard deviation magnifies rounding errors.
    tolerance = 1e-6
    return rolling_df.select(
        *KEY_COLUMNS,
        snap_to_zero(F.col("growth_pct"), tolerance).alias("growth_pct"),
        F.col("count").cast("int").alias("rate_count"),
        snap_to_zero(F.col("mean"), tolerance).alias("mean_growth_pct"),
        snap_to_zero(stddev, tolerance).alias("volatility"),
    )


def _chunk_points(points: Column) -> Column:
    """Index n year-sorted points as about sqrt(n) chunks, each with its max year and max value."""
    chunk_size = F.sqrt(F.size(points)).cast("int") + 1

    def summarize_chunk(start: Column) -> Column:
        chunk = F.slice(points, start, chunk_size)
        max_fields = (F.array_max(chunk[name]).alias(name) for name in ("year", VALUE))
        return F.struct(start.alias("start"), chunk_size.alias("width"), *max_fields)

    return F.transform(
        F.sequence(F.lit(1), F.size(points), chunk_size), summarize_chunk
    )


def _find_recovery_year(
    points: Column, chunks: Column, after_year: Column, threshold: Column
) -> Column:
    """Return the first year after `after_year` with a value of at least `threshold`, or null."""

    def is_recovered(point: Column) -> Column:
        return (point["year"] > after_year) & (point[VALUE] >= threshold)

    # Two chunks are enough: the first match may reach the threshold too early, but the second
    # lies entirely after `after_year`.
    candidate_chunks = F.slice(F.filter(chunks, is_recovered), 1, 2)
    candidate_points = F.transform(
        candidate_chunks, lambda chunk: F.slice(points, chunk["start"], chunk["width"])
    )
    return F.array_min(F.filter(F.flatten(candidate_points), is_recovered)["year"])


def find_contractions(silver: DataFrame) -> DataFrame:
    """Find each run of consecutive declining years, its peak-to-trough depth and recovery year."""
    value = F.col(VALUE)
    previous_value = F.col("before")
    next_value = F.col("after")
    is_decline = F.coalesce(value < previous_value, F.lit(False))
    next_is_decline = F.coalesce(next_value < value, F.lit(False))
    point = F.struct("year", VALUE)
    trough = F.struct("peak", "year", VALUE)
    # A contraction's peak is the last observation that did not decline.
    last_peak = F.last(F.when(~is_decline, point), ignorenulls=True).over(
        cumulative_series_window()
    )
    series_df = (
        get_observations(silver)
        .withColumns({"before": lag_one_year(VALUE), "after": lead_one_year(VALUE)})
        .withColumn("peak", last_peak)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.when(~is_decline, point))).alias("rises"),
            F.collect_list(F.when(is_decline & ~next_is_decline, trough)).alias("ends"),
        )
        .withColumn("stretches", _chunk_points(F.col("rises")))
    )

    def with_recovery_year(contraction: Column) -> Column:
        year = _find_recovery_year(
            F.col("rises"),
            F.col("stretches"),
            contraction["year"],
            contraction["peak"][VALUE],
        )
        return contraction.withField("recovery_year", year)

    peak = F.col("peak")[VALUE]
    contractions_df = with_pushdown_barrier(series_df).select(
        *SERIES_KEY, F.inline(F.transform("ends", with_recovery_year))
    )
    return contractions_df.select(
        *SERIES_KEY,
        (F.col("peak.year") + 1).alias("start_year"),
        F.col("year").alias("end_year"),
        peak.alias("peak_value"),
        value.alias("trough_value"),
        F.when(peak > 0, (peak - value) / peak * 100).alias("depth_pct"),
        "recovery_year",
    )


def rebase_series(silver: DataFrame, base_year: int) -> DataFrame:
    """Rebase each series to 100 at the positive observation nearest to `base_year`."""
    distance = F.abs(_years_between(F.lit(base_year), "year"))
    candidate = F.when(F.col(VALUE) > 0, F.struct(distance, "year", VALUE))
    with_base_df = get_observations(silver).withColumn(
        "base", F.min(candidate).over(Window.partitionBy(*SERIES_KEY))
    )
    base = F.col("base")
    index = F.col(VALUE) / base[VALUE] * 100
    return with_base_df.select(
        *KEY_COLUMNS, base["year"].alias("base_year"), index.alias("index_value")
    )


def interpolate_gaps(silver: DataFrame, max_gap: int = 5) -> DataFrame:
    """Return all observations, filling gaps of up to `max_gap` years by linear interpolation."""
    lag_columns = {
        "start_year": F.lag("year").over(series_window()),
        "start_value": F.lag(VALUE).over(series_window()),
    }
    intervals_df = (
        get_observations(silver)
        .withColumns(lag_columns)
        .withColumnRenamed("year", "end_year")
    )
    interval_years = _years_between("start_year", "end_year")
    first_year = F.when(
        interval_years <= max_gap + 1, F.col("start_year") + 1
    ).otherwise(F.col("end_year"))
    is_filled = F.col("year") < F.col("end_year")
    start, end = F.col("start_value"), F.col(VALUE)
    interpolated = snap_to_zero(
        start + (end - start) * _years_between("start_year", "year") / interval_years
    )
    return intervals_df.withColumn(
        "year", F.explode(F.sequence(first_year, "end_year"))
    ).select(
        *KEY_COLUMNS,
        F.when(is_filled, interpolated).otherwise(end).alias(VALUE),
        is_filled.alias("is_filled"),
    )


def pivot_main_indicators(silver: DataFrame) -> DataFrame:
    """Pivot the main indicators to one row per country and year, and count the other indicators."""
    is_other = ~F.col("indicator_code").isin(*MAIN_INDICATORS.values())
    pivot_columns = [
        _indicator_value(indicator).alias(name)
        for name, indicator in MAIN_INDICATORS.items()
    ]
    by_country_year = get_observations(silver).groupBy("country_code", "year")
    return by_country_year.agg(
        *pivot_columns, F.count_if(is_other).alias("other_indicators")
    )


def per_capita_output(silver: DataFrame, max_fill_years: int = 5) -> DataFrame:
    """Compute per capita output in current and constant prices.

    The latest positive population is forward-filled for up to `max_fill_years` years.
    """
    column_names = ("total_output", "people", "price_level")
    yearly_df = (
        get_observations(silver, *(MAIN_INDICATORS[name] for name in column_names))
        .repartition("country_code")
        .groupBy("country_code", "year")
        .agg(
            *(
                _indicator_value(MAIN_INDICATORS[name]).alias(name)
                for name in column_names
            )
        )
    )
    cumulative_window = Window.partitionBy("country_code").orderBy("year")
    valid_population = F.when(F.col("people") > 0, F.struct("year", "people"))
    latest_population = F.last(valid_population, ignorenulls=True).over(
        cumulative_window
    )
    recent_population = F.when(
        _years_between("census.year", "year") <= max_fill_years, F.col("census")
    )
    nominal = F.col("total_output") / recent_population["people"]
    price_level = F.col("price_level")
    return (
        yearly_df.withColumn("census", latest_population)
        .filter(F.col("total_output").isNotNull())
        .select(
            "country_code",
            "year",
            "total_output",
            recent_population["people"].alias("people"),
            recent_population["year"].alias("people_year"),
            nominal.alias("per_person"),
            F.when(price_level > 0, nominal * 100 / price_level).alias(
                "real_per_person"
            ),
        )
    )
