"""Tests for reports, histories and audits on small synthetic inputs with hand-computed results."""

from datetime import date

from tests.builders import (
    assert_rows,
    bronze_row,
    load_time,
    fetch_time,
    make_df,
    series_rows,
    silver_row,
)
from yearline.analytics import cross_sections, series
from yearline.audits.bronze import late_records
from yearline.audits.silver import reconcile_daily_loads
from yearline.history import countries, revisions
from yearline.schemas import (
    BRONZE_SCHEMA,
    KEY_COLUMNS,
    SERIES_KEY,
    SILVER_SCHEMA,
    VALUE,
)


def test_gap_ends_contraction_but_not_recovery_search(spark):
    silver_df = make_df(
        spark,
        SILVER_SCHEMA,
        series_rows("AA", 2000, [100, 80, 50, None, 40, 30, 100, 75]),
    )
    assert_rows(
        series.find_contractions(silver_df).drop(*SERIES_KEY),
        [
            (2001, 2002, 100, 50, 50, 2006),
            (2005, 2005, 40, 30, 25, 2006),
            (2007, 2007, 100, 75, 25, None),
        ],
    )


def test_finds_distant_recovery_years_in_long_series(spark):
    # Peaks fall and then rise symmetrically, so each in the first half recovers at the mirrored index.
    peaks = [*range(3000, 0, -1), *range(1, 3001)]
    values = [value for peak in peaks for value in (peak, 0)]
    contractions_df = series.find_contractions(
        make_df(spark, SILVER_SCHEMA, series_rows("AA", 0, values))
    )
    expected_years = [
        *(2 * (5999 - i) for i in range(3000)),
        *range(6002, 12000, 2),
        None,
    ]
    assert [
        row.recovery_year for row in contractions_df.orderBy("start_year").collect()
    ] == expected_years


def test_interpolates_only_short_gaps(spark):
    rows = [*series_rows("AA", 2000, [10, None, None, 40]), silver_row("AA", 2010, 0)]
    assert_rows(
        series.interpolate_gaps(make_df(spark, SILVER_SCHEMA, rows))
        .filter("is_filled")
        .select("year", VALUE),
        [(2001, 20), (2002, 30)],
    )


def test_min_int_years_do_not_overflow(spark):
    silver_df = make_df(spark, SILVER_SCHEMA, series_rows("AA", -(2**31), [100, 200]))
    assert_rows(
        series.rolling_volatility(silver_df).select("mean_growth_pct"), [(100,)]
    )
    assert_rows(
        series.growth_by_decade(silver_df).select("annual_growth_pct"), [(100,)]
    )


def test_concentration_counts_positive_values_only(spark):
    rows = [
        silver_row(f"C{n}", 2020, value)
        for n, value in enumerate([1, 1, 2, 4, 0, -3, None])
    ]
    assert_rows(
        cross_sections.concentration_metrics(make_df(spark, SILVER_SCHEMA, rows)),
        [("I1", 2020, 4, 8, 10 / 32, 22 / 64, 4 / 8)],
    )


def test_reverted_value_starts_new_version(spark):
    fetches = [
        bronze_row("AA", 2020, value, n)
        for n, value in enumerate([5, 5, None, 5], start=1)
    ]
    assert_rows(
        revisions.build_version_history(
            make_df(spark, BRONZE_SCHEMA, fetches * 2)
        ).drop(*KEY_COLUMNS),
        [
            (1, 5, fetch_time(1), fetch_time(3), 2),
            (2, None, fetch_time(3), fetch_time(4), 1),
            (3, 5, fetch_time(4), None, 1),
        ],
    )


def test_late_arriving_record_is_reported_and_does_not_change_snapshot_values(spark):
    late_row = bronze_row(
        "AA", 2020, 1, fetched=1, ingestion_timestamp=load_time(1, month=3)
    )
    bronze_df = make_df(
        spark, BRONZE_SCHEMA, [bronze_row("AA", 2020, 2, fetched=2), late_row]
    )
    assert_rows(
        late_records(bronze_df).select(VALUE, "newer_fetch"), [(1, fetch_time(2))]
    )
    assert_rows(
        revisions.month_end_snapshots(bronze_df).select("vintage", VALUE),
        [(date(2025, 1, 1), 2), (date(2025, 3, 1), 2)],
    )


def test_reconciliation_counts_each_loaded_row_once(spark):
    loads = [("AA", 1), ("BB", 1), ("BB", 1), (None, 1), ("BB", 2)]
    bronze_df = make_df(
        spark, BRONZE_SCHEMA, [bronze_row(code, 2020, 1, day) for code, day in loads]
    )
    assert_rows(
        reconcile_daily_loads(
            bronze_df, make_df(spark, SILVER_SCHEMA, [silver_row("AA", 2020, 1)] * 2)
        ),
        [(date(2025, 1, 1), 4, 1, 1, 1, 1), (date(2025, 1, 2), 1, 0, 0, 0, 1)],
    )


def test_growth_continues_across_country_code_change(spark):
    silver_df = make_df(
        spark,
        SILVER_SCHEMA,
        [silver_row("OLD", 2019, 100), silver_row("NEW", 2020, 150)],
    )
    groups_df = make_df(
        spark, "country_code string, group_code string", [("OLD", "X"), ("NEW", "X")]
    )
    growth_df = countries.growth_by_code_group(silver_df, groups_df)
    assert_rows(
        growth_df.select("reported_as", "yoy_growth_pct"), [("OLD", None), ("NEW", 50)]
    )
