"""Reports that compare countries within one indicator and year. All take the silver table.

Cross-section size is unbounded, so a cross-section is never sorted or collected in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearline.functions.numbers import MAD_TO_SIGMA, FLOAT_TOLERANCE, snap_to_zero
from yearline.operators import ordered
from yearline.operators.cleaning import filter_equals
from yearline.operators.joins import broadcast_if_small, lookup_join
from yearline.operators.latest import top_ranked_values
from yearline.operators.marts import COUNTRY_COLUMNS, ranking_mart
from yearline.operators.observations import (
    growth_rates,
    get_observations,
    get_positive_observations,
    cumulative_series_window,
    lag_one_year,
)
from yearline.schemas import CROSS_SECTION_KEY, KEY_COLUMNS, VALUE
from yearline.session import checkpoint_rows

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile sketch is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


def ranking_report(silver_df: DataFrame, indicator: str) -> DataFrame:
    """Return the ranking for one indicator, sorted and numbered by year, rank and country."""
    ranking_df = ranking_mart(filter_equals(silver_df, "indicator_code", indicator))
    return ordered.sort_with_position(
        ranking_df, ["year", "gdp_rank_in_year", *COUNTRY_COLUMNS]
    )


def ranks_by_indicator(silver_df: DataFrame) -> DataFrame:
    """Rank every silver row within its indicator and year, and add the group's row count."""
    window_functions = {
        "rank_in_year": ordered.rank(VALUE),
        "rows_in_year": ordered.group_size(),
    }
    values_df = silver_df.select(*KEY_COLUMNS, VALUE)
    return ordered.apply_window_functions(
        values_df, CROSS_SECTION_KEY, [F.desc_nulls_last(VALUE)], window_functions
    )


def year_over_year_rank_changes(silver_df: DataFrame) -> DataFrame:
    """Return each observation's rank, year-over-year rank change and best series rank to date."""
    ranked_df = ordered.rank_within_groups(
        get_observations(silver_df),
        CROSS_SECTION_KEY,
        VALUE,
        "rank_in_year",
        sized_by=silver_df,
    )
    history_columns = {
        "previous_rank": lag_one_year("rank_in_year"),
        "best_rank_so_far": F.min("rank_in_year").over(cumulative_series_window()),
    }
    rank_gain = F.col("previous_rank") - F.col("rank_in_year")
    return ranked_df.withColumns(history_columns).select(
        *KEY_COLUMNS,
        "rank_in_year",
        "previous_rank",
        rank_gain.alias("places_gained"),
        "best_rank_so_far",
    )


def top_countries(silver_df: DataFrame, indicator: str, top_n: int = 10) -> DataFrame:
    """Return each year's top countries for one indicator, with individual and cumulative shares."""
    values_df = get_positive_observations(silver_df, indicator)
    join_keys = ["year", VALUE]
    ranks_df = top_ranked_values(values_df, ["year"], VALUE, top_n, "rank_in_year")
    # Aggregate each year to one sum per top rank, plus one for all other countries.
    rank_totals_df = (
        lookup_join(values_df, ranks_df, join_keys, "left")
        .groupBy("year", "rank_in_year")
        .agg(F.sum(VALUE).alias("sum"), F.max(VALUE).alias(VALUE))
    )
    year_window = Window.partitionBy("year")
    sums = {
        "total": F.sum("sum").over(year_window),
        "cumulative": F.sum("sum").over(year_window.orderBy(F.desc(VALUE))),
    }
    return lookup_join(
        values_df,
        rank_totals_df.withColumns(sums).dropna(subset="rank_in_year"),
        join_keys,
    ).select(
        "year",
        "country_code",
        VALUE,
        "rank_in_year",
        (F.col(VALUE) / F.col("total") * 100).alias("share_pct"),
        (F.col("cumulative") / F.col("total") * 100).alias("cumulative_share_pct"),
    )


def contributions_to_growth(silver_df: DataFrame) -> DataFrame:
    """Compute contributions to total growth among countries with positive values in both years."""
    matched_df = checkpoint_rows(
        get_positive_observations(silver_df)
        .withColumn("earlier", lag_one_year(VALUE))
        .filter(F.col("earlier").isNotNull())
        .withColumn("change", F.col(VALUE) - F.col("earlier"))
    )
    totals_df = matched_df.groupBy(*CROSS_SECTION_KEY).agg(
        F.count("*").alias("matched_countries"),
        F.sum("earlier").alias("base"),
        F.sum("change").alias("total_change"),
    )
    return lookup_join(
        matched_df, broadcast_if_small(totals_df), CROSS_SECTION_KEY
    ).select(
        *KEY_COLUMNS,
        "matched_countries",
        snap_to_zero(F.col("change") / F.col("base") * 100).alias("contribution_pct"),
        snap_to_zero(F.col("total_change") / F.col("base") * 100).alias(
            "total_growth_pct"
        ),
    )


def concentration_metrics(silver_df: DataFrame) -> DataFrame:
    """Compute the Gini index, Herfindahl index and top-decile share of each cross-section.

    The k-th largest of n values ranks above n - k values and below k - 1, so the sum of all
    pairwise differences reduces to a weighted sum over the sorted values, avoiding a self-join.
    """
    ranked_df = ordered.apply_window_functions(
        get_positive_observations(silver_df).select(*CROSS_SECTION_KEY, VALUE),
        CROSS_SECTION_KEY,
        [F.desc(VALUE)],
        {"k": ordered.position(), "n": ordered.group_size()},
        sized_by=silver_df,
    )
    value, k, n = F.col(VALUE), F.col("k"), F.col("n")

    def compute_indices(scale: float) -> Column:
        scaled = value * scale
        total = F.sum(scaled)
        numerators = {
            "gini": F.sum((n + 1 - 2 * k) * scaled) / F.count("*"),
            "herfindahl": F.try_divide(F.sum(scaled * scaled), total),
            "top_tenth_share": F.sum(F.when(k <= F.ceil(n / 10), scaled)),
        }
        return F.struct(
            *(
                F.try_divide(expr, total).alias(name)
                for name, expr in numerators.items()
            )
        )

    # The indices are scale-invariant, so rescale to avoid double overflow or underflow when squaring.
    stable_indices = (
        F.when(F.max(value) > 1e100, compute_indices(2.0**-600))
        .when(F.max(value) < 1e-100, compute_indices(2.0**600))
        .otherwise(compute_indices(1.0))
    )
    metrics_df = ranked_df.groupBy(*CROSS_SECTION_KEY).agg(
        F.count("*").alias("country_count"),
        F.sum(value).alias("total"),
        stable_indices.alias("indices"),
    )
    return (
        metrics_df.select("*", "indices.*")
        .withColumns(
            {name: snap_to_zero(F.col(name)) for name in ("gini", "herfindahl")}
        )
        .drop("indices")
    )


def find_growth_outliers(
    silver_df: DataFrame, threshold: float = 3.5, min_group_size: int = 5
) -> DataFrame:
    """Return growth rates whose absolute robust z-score in their cross-section exceeds `threshold`."""
    rates_df = checkpoint_rows(growth_rates(get_observations(silver_df)))
    medians_df = ordered.exact_medians(
        rates_df, CROSS_SECTION_KEY, "growth_pct", "median_pct"
    )
    valid_medians_df = broadcast_if_small(
        medians_df.filter(F.col("value_count") >= min_group_size)
    )
    deviation = F.col("growth_pct") - F.col("median_pct")
    deviations_df = lookup_join(
        rates_df, valid_medians_df, CROSS_SECTION_KEY
    ).withColumn("distance", F.abs(deviation))
    mad_df = ordered.exact_medians(
        deviations_df, CROSS_SECTION_KEY, "distance", "spread", sized_by=rates_df
    )
    nonzero_mad_df = broadcast_if_small(
        mad_df.filter(F.col("spread") >= FLOAT_TOLERANCE).drop("value_count")
    )
    z_score = F.try_divide(deviation, MAD_TO_SIGMA * F.col("spread"))
    return (
        lookup_join(deviations_df, nonzero_mad_df, CROSS_SECTION_KEY)
        .filter(F.abs(z_score) > threshold)
        .select(
            *KEY_COLUMNS,
            snap_to_zero(F.col("growth_pct")).alias("growth_pct"),
            snap_to_zero(F.col("median_pct")).alias("median_pct"),
            z_score.alias("score"),
        )
    )


def growth_quantiles(silver_df: DataFrame) -> DataFrame:
    """Estimate growth quantiles for each cross-section using mergeable, bounded-size sketches."""
    quantiles = F.percentile_approx(
        "growth_pct", list(QUANTILES.values()), _SKETCH_ACCURACY
    )
    quantile_columns = (
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    rates_df = growth_rates(get_observations(silver_df))
    return rates_df.groupBy(*CROSS_SECTION_KEY).agg(
        F.count("*").alias("rate_count"), *quantile_columns
    )


def percentile_ranks(silver_df: DataFrame, search_depth: int = 7) -> DataFrame:
    """Estimate each observation's percentile rank within its cross-section, without sorting.

    A quantile sketch splits the cross-section into 2 ** `search_depth` equal-frequency buckets, and
    binary search assigns each value to one. At the default depth, the error is at most half a
    percentile point.
    """
    num_buckets = 2**search_depth
    observations_df = checkpoint_rows(get_observations(silver_df))
    lower_bounds = F.percentile_approx(
        VALUE, [bucket / num_buckets for bucket in range(num_buckets)], _SKETCH_ACCURACY
    )
    bounds_df = broadcast_if_small(
        observations_df.groupBy(*CROSS_SECTION_KEY).agg(lower_bounds.alias("starts"))
    )
    bucketed_df = lookup_join(observations_df, bounds_df, CROSS_SECTION_KEY).withColumn(
        "band", F.lit(0)
    )
    bucket = F.col("band")
    for bit in reversed(range(search_depth)):
        candidate = bucket + 2**bit
        meets_lower_bound = F.col("starts")[candidate] <= F.col(VALUE)
        bucketed_df = bucketed_df.withColumn(
            "band", F.when(meets_lower_bound, candidate).otherwise(bucket)
        )
    return bucketed_df.select(
        *KEY_COLUMNS, VALUE, ((bucket + 0.5) / num_buckets * 100).alias("percentile")
    )
