"""Value revisions across fetches. Fetches are ordered lexicographically by timestamp string."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearline.functions.numbers import percent_change
from yearline.functions.times import month_start
from yearline.operators import ordered
from yearline.operators.conform import keyed_values, select_record_keys
from yearline.operators.latest import keep_latest
from yearline.schemas import (
    CROSS_SECTION_KEY,
    FETCHED_AT,
    KEY_COLUMNS,
    LOADED_AT,
    DEDUP_ORDER,
    VALUE,
)


def build_version_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and run of fetches with an unchanged value."""
    timestamped = keyed_values(bronze, (FETCHED_AT, VALUE)).filter(
        F.col(FETCHED_AT).isNotNull()
    )
    fetches = timestamped.groupBy(
        *KEY_COLUMNS, F.col(FETCHED_AT).alias("valid_from")
    ).agg(F.max(VALUE).alias(VALUE))
    fetch_window_functions = {
        "fetch_number": ordered.position(),
        "fetches": ordered.group_size(),
        "earlier_value": ordered.lag(VALUE),
    }
    record_keys = select_record_keys(bronze)
    version_starts = ordered.apply_window_functions(
        fetches, KEY_COLUMNS, ["valid_from"], fetch_window_functions, record_keys
    ).filter((F.col("fetch_number") == 1) | ~F.equal_null(VALUE, "earlier_value"))
    # In descending order, lag returns the next version, which closes the current one.
    version_window_functions = {
        "from_last": ordered.position(),
        "versions": ordered.group_size(),
        "valid_to": ordered.lag("valid_from"),
        "next_start": ordered.lag("fetch_number"),
    }
    version_end = F.coalesce("next_start", F.col("fetches") + 1)
    return ordered.apply_window_functions(
        version_starts,
        KEY_COLUMNS,
        [F.desc("fetch_number")],
        version_window_functions,
        record_keys,
    ).select(
        *KEY_COLUMNS,
        (F.col("versions") - F.col("from_last") + 1).cast("int").alias("version"),
        VALUE,
        "valid_from",
        "valid_to",
        (version_end - F.col("fetch_number")).alias("fetch_count"),
    )


def revision_sizes(bronze: DataFrame) -> DataFrame:
    """Aggregate the count and size of first-to-last-fetch revisions per indicator and year."""
    first, last = F.col("first"), F.col("last")
    first_last_values = (
        keyed_values(bronze, (FETCHED_AT, VALUE))
        .dropna()
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.min_by(VALUE, F.struct(FETCHED_AT, -F.col(VALUE))).alias("first"),
            F.max_by(VALUE, F.struct(FETCHED_AT, VALUE)).alias("last"),
        )
    )
    revision_pct = F.when(last != first, F.abs(percent_change(last, first)))
    return first_last_values.groupBy(*CROSS_SECTION_KEY).agg(
        F.count("*").alias("key_count"),
        F.count_if(last != first).alias("revised_keys"),
        F.count_if(last > first).alias("upward_keys"),
        F.avg(revision_pct).alias("mean_revision_pct"),
        F.max(revision_pct).alias("max_revision_pct"),
    )


def month_end_snapshots(bronze: DataFrame) -> DataFrame:
    """Return each key's latest value as of the end of every month that had a load."""
    month = month_start(LOADED_AT)
    monthly = keep_latest(
        keyed_values(bronze).withColumn("month", month),
        [*KEY_COLUMNS, "month"],
        DEDUP_ORDER,
    )
    month_window = Window.partitionBy(*KEY_COLUMNS).orderBy("month")
    intervals = monthly.select(
        *KEY_COLUMNS,
        "month",
        F.lead("month").over(month_window).alias("until"),
        F.max(F.struct(*DEDUP_ORDER)).over(month_window).alias("newest"),
        bronze.agg(F.collect_set(month)).scalar().alias("load_months"),
    )
    valid_from = F.col("month")
    valid_to = F.col("until")
    months = F.filter(
        "load_months",
        lambda m: (m >= valid_from) & (valid_to.isNull() | (m < valid_to)),
    )
    return intervals.select(
        F.explode(months).alias("vintage"),
        *KEY_COLUMNS,
        f"newest.{VALUE}",
        f"newest.{FETCHED_AT}",
    )
