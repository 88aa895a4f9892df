"""Entity resolution for countries with changed or missing names and codes."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearline.functions.json_text import parse_code_and_label
from yearline.functions.numbers import is_finite, percent_change
from yearline.functions.text import trimmed_or_null
from yearline.operators.cleaning import all_not_null, with_pushdown_barrier
from yearline.operators.components import connected_components
from yearline.operators.conform import get_latest_values
from yearline.operators.joins import broadcast_if_small, lookup_join, salted_lookup_join
from yearline.operators.latest import keep_latest
from yearline.operators.observations import lag_one_year
from yearline.operators.skew import reduce_by_group
from yearline.operators.summaries import row_count
from yearline.schemas import (
    FETCHED_AT,
    GROWTH_COLUMNS,
    KEY_COLUMNS,
    DEDUP_ORDER,
    SERIES_KEY,
    SILVER_SCHEMA,
    VALUE,
)
from yearline.session import checkpoint_rows

CODE = "country_code"
SECOND_CODE = "countryiso3code"


def _raw_code() -> Column:
    code, _ = parse_code_and_label(F.col("country"))
    return code


def _code_pairs(df: DataFrame, code: Column | str) -> DataFrame:
    cleaned = [
        trimmed_or_null(code).alias(CODE),
        trimmed_or_null(SECOND_CODE).alias(SECOND_CODE),
    ]
    return with_pushdown_barrier(df.select(cleaned)).filter(F.col(CODE).isNotNull())


def build_dimension(bronze: DataFrame) -> DataFrame:
    """Build the country dimension: the latest name and ISO3 code, with variant counts for each."""
    # A fetch repeats its country JSON for every year, so pre-aggregating avoids most parsing.
    variant_counts = row_count(bronze, ["country", SECOND_CODE, FETCHED_AT])
    code, name = parse_code_and_label(F.col("country"))
    cleaned = variant_counts.select(
        trimmed_or_null(code).alias(CODE),
        trimmed_or_null(name).alias("country_name"),
        trimmed_or_null(SECOND_CODE).alias(SECOND_CODE),
        FETCHED_AT,
        "row_count",
    )

    def get_latest_non_null(column: str) -> Column:
        candidate = F.when(F.col(column).isNotNull(), F.struct(FETCHED_AT, column))
        return F.max(candidate)[column].alias(column)

    return (
        with_pushdown_barrier(cleaned)
        .filter(F.col(CODE).isNotNull())
        .groupBy(CODE, "country_name", SECOND_CODE)
        .agg(F.max(FETCHED_AT).alias(FETCHED_AT), F.sum("row_count").alias("row_count"))
        .groupBy(CODE)
        .agg(
            get_latest_non_null("country_name"),
            get_latest_non_null(SECOND_CODE),
            F.count_distinct("country_name").alias("name_variants"),
            F.count_distinct(SECOND_CODE).alias("code_variants"),
            F.sum("row_count").alias("row_count"),
        )
    )


def suggest_country_codes(silver: DataFrame) -> DataFrame:
    """Count the country code `candidates` per ISO3 code in silver, with the code if unique."""
    return (
        _code_pairs(silver, CODE)
        .dropna()
        .distinct()
        .groupBy(SECOND_CODE)
        .agg(
            F.count("*").alias("candidates"),
            F.when(F.count("*") == 1, F.min(CODE)).alias(CODE),
        )
    )


def repair_missing_codes(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return bronze rows missing a country code, filling it where silver has a unique match."""
    missing_code = bronze.filter(trimmed_or_null(_raw_code()).isNull()).select(
        "_batch_id", "date", "value", trimmed_or_null(SECOND_CODE).alias(SECOND_CODE)
    )
    repaired = salted_lookup_join(
        checkpoint_rows(missing_code),
        suggest_country_codes(silver),
        [SECOND_CODE],
        "left",
    )
    return repaired.fillna({"candidates": 0})


def find_recoverable_rows(quarantine: DataFrame, silver: DataFrame) -> DataFrame:
    """Return quarantined rows whose key is complete after filling the country code from silver.

    A row that also lacks the country name takes the one stored for its key, or else the country's
    latest, so that it neither overwrites a name with null nor splits the country in the ranking.
    """
    missing_code = quarantine.filter(F.col(CODE).isNull()).drop(CODE)
    repaired = salted_lookup_join(
        missing_code, suggest_country_codes(silver), [SECOND_CODE]
    )
    repaired = checkpoint_rows(
        repaired.filter(all_not_null(KEY_COLUMNS)).select(SILVER_SCHEMA.names)
    )
    countries = broadcast_if_small(repaired.select(CODE).distinct())
    with_name = silver.filter(F.col("country_name").isNotNull()).withColumn(
        CODE, F.trim(CODE)
    )
    with_name = lookup_join(with_name, countries, [CODE], "left_semi")
    missing_name = repaired.filter(F.col("country_name").isNull())
    for keys in (KEY_COLUMNS, (CODE,)):
        matched = salted_lookup_join(
            with_name, missing_name.select(*keys).distinct(), keys, "left_semi"
        )
        keep_latest_name = partial(
            keep_latest, keys=keys, order=[FETCHED_AT, "country_name"]
        )
        latest = reduce_by_group(matched, keys, keep_latest_name)
        name_lookup = latest.select(*keys, F.col("country_name").alias("known_name"))
        filled_name = F.coalesce("country_name", "known_name")
        repaired = lookup_join(repaired, name_lookup, keys, "left").withColumn(
            "country_name", filled_name
        )
        repaired = repaired.drop("known_name")
    return repaired


def group_linked_codes(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Group country codes into connected components, linked by shared ISO3 codes."""
    bronze_pairs = _code_pairs(
        bronze.select("country", SECOND_CODE).distinct(), _raw_code()
    )
    pairs = checkpoint_rows(
        bronze_pairs.unionByName(_code_pairs(silver, CODE)).distinct()
    )
    # Link each code to the minimum code with the same ISO3 code to avoid generating all pairs.
    min_codes = pairs.dropna().groupBy(SECOND_CODE).agg(F.min(CODE).alias("linked_to"))
    edges = lookup_join(pairs, min_codes, [SECOND_CODE]).select(CODE, "linked_to")
    components = checkpoint_rows(connected_components(edges)).toDF(CODE, "group_code")
    members = (
        pairs.select(CODE)
        .distinct()
        .join(components, CODE, "left")
        .withColumn("group_code", F.coalesce("group_code", CODE))
    )
    non_root_counts = row_count(components, ["group_code"], "others")
    group_size = F.coalesce("others", F.lit(0)) + 1
    with_counts = lookup_join(members, non_root_counts, ["group_code"], "left")
    return with_counts.select(CODE, "group_code", group_size.alias("group_size"))


def growth_by_code_group(silver: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute year-over-year growth per code group, so a code change does not break a series.

    Both series key columns are trimmed. If several codes in a group report the same year, the
    latest finite value is used; `reported_as` is the code it is stored under. Growth is null unless
    the immediately preceding year has a value.
    """
    trimmed = silver.withColumns({name: F.trim(name) for name in SERIES_KEY})
    latest_finite = get_latest_values(trimmed.filter(is_finite(VALUE)))
    remapped = lookup_join(
        latest_finite, groups.select(CODE, "group_code"), [CODE]
    ).withColumns({"reported_as": F.col(CODE), CODE: F.col("group_code")})
    return (
        keep_latest(remapped, KEY_COLUMNS, [*DEDUP_ORDER, "reported_as"])
        .withColumn("prev_year_gdp", lag_one_year(VALUE))
        .withColumn(
            "yoy_growth_pct", percent_change(F.col(VALUE), F.col("prev_year_gdp"))
        )
        .select(*GROWTH_COLUMNS, "reported_as")
        .withColumnRenamed(CODE, "group_code")
    )
