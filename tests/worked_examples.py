"""Small synthetic inputs for named queries, with hand-computed expected results.

Each example targets its query's handling of ties, nulls and boundary values. Tests compare the
listed `columns`, or all columns by default.
"""

import math
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from tests.builders import (
    bronze_row,
    load_time,
    response_body,
    fetch_time,
    response_row,
    series_rows,
    silver_row,
)
from yearline.plans.gold import GROWTH, RANKING
from yearline.schemas import (
    EXPORTS,
    FETCHED_AT,
    LOADED_AT,
    OUTPUT,
    POPULATION,
    PRICE_LEVEL,
)


@dataclass(frozen=True)
class Example:
    """Input rows for the exported tables and the expected query output."""

    expected: list[tuple]
    columns: str = "*"
    feed_pages: list[dict] = field(default_factory=list)
    landing_lines: list[dict] = field(default_factory=list)
    bronze_records: list[dict] = field(default_factory=list)
    silver_observations: list[dict] = field(default_factory=list)
    flagged_observations: list[dict] = field(default_factory=list)
    refresh_log: list[dict] = field(default_factory=list)


def _panel_rows(start: int, indicator: str = "I1", **series: list) -> list[dict]:
    return [
        row
        for country, values in series.items()
        for row in series_rows(country, start, values, indicator_code=indicator)
    ]


def _landing_file_rows(file_name: str, landed_day: int, *lines: str) -> list[dict]:
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "landed_at": load_time(landed_day),
            "line": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def _refresh_log_row(
    table_name: str, refreshed_at: datetime, watermark: datetime | None
) -> dict:
    return {
        "table_name": table_name,
        "last_refreshed_at": refreshed_at,
        "silver_max_last_updated": watermark,
    }


def _bronze_row_fetched_at(text: str | None, **more) -> dict:
    return bronze_row("AA", 2020, 1) | {FETCHED_AT: text} | more


_KEY_VALUE_COLUMNS = "country_code year gdp_value"
_NULL_FETCH_TIME = {FETCHED_AT: None}

JOB_EXAMPLES = {
    "refine_bronze_to_silver": Example(
        silver_observations=[
            *[silver_row("AA", 2020, 1, loaded=9)] * 2,
            silver_row(" BB", 2020, 2),
            silver_row("CC", 2020, 3),
            silver_row("CC", 2020, 4),
            silver_row(None, 2020, 5),
        ],
        bronze_records=[
            bronze_row(" AA ", " 2020", None, fetched=2),
            bronze_row("AA", 2020, 6),
            bronze_row("DD", "2020Q1", 7),
            bronze_row("DD", "FY", 8),
        ],
        columns=_KEY_VALUE_COLUMNS,
        expected=[
            *[("AA", 2020, None), ("CC", 2020, 4), (None, 2020, 5)] * 2,
            (" BB", 2020, 2),
            ("BB", 2020, 2),
            ("DD", None, 8),
        ],
    ),
    "upsert_accepted_rows": Example(
        silver_observations=[
            *[silver_row("AA", 2020, 1, loaded=9)] * 2,
            silver_row("AA", None, 2),
        ],
        flagged_observations=[
            silver_row("AA", 2020, 3, dq_flag="ok"),
            silver_row("AA", 2020, None, dq_flag="ok"),
            *(
                silver_row("AA", 2020, 4, loaded=2, dq_flag=flag)
                for flag in ("OK", "ok ", None)
            ),
            silver_row("AA ", 2020, 5, dq_flag="ok"),
            silver_row("AA", None, 6, dq_flag="ok"),
        ],
        columns=_KEY_VALUE_COLUMNS,
        expected=[
            *[("AA", 2020, 3)] * 2,
            ("AA ", 2020, 5),
            ("AA", None, 2),
            ("AA", None, 6),
        ],
    ),
    "reclean_and_republish": Example(
        silver_observations=[
            *_panel_rows(2019, AA=[1, 5], BB=[7]),
            silver_row("AA", 2019, 2),
        ],
        expected=[
            ("AA", "I1", 2019, 1, None, 1, 0),
            ("AA", "I1", 2019, 2, 1, 1, 0),
            ("AA", "I1", 2019, 2, None, 0, 1),
            ("AA", "I1", 2019, 2, 2, 0, 1),
        ],
    ),
    "reconcile_announced_totals": Example(
        feed_pages=[
            response_row(1, "whole", response_body([{}])),
            response_row(2, "gaps", response_body([{}], pages=11), page=2),
            response_row(3, "more", response_body([{}, {}], total=1)),
            response_row(4, "silent", "[{}, [{}]]"),
            response_row(5, "down", None, page=3, http_status=None),
        ],
        expected=[
            ("whole", 1, 1, 1, "", "whole"),
            ("gaps", 11, 1, 1, "1,3,4,5,6,7,8,9,10,11", "short"),
            ("more", 1, 1, 2, "", "surplus"),
            ("silent", None, None, 1, "", "unannounced"),
            ("down", None, None, 0, "3", "failed"),
        ],
    ),
}

REPORT_EXAMPLES = {
    "sorted_ranking_report": Example(
        silver_observations=[
            *_panel_rows(2020, OUTPUT, a=[4], B=[2], C=[None], D=[1]),
            *_panel_rows(2020, OUTPUT, B=[2]),
            silver_row("Z", None, 1, indicator_code=OUTPUT),
            silver_row("D", 2020, 9),
        ],
        columns=f"position {_KEY_VALUE_COLUMNS} gdp_rank_in_year",
        expected=[
            (1, "Z", None, 1, 1),
            (2, "B", 2020, 4, 1),
            (3, "a", 2020, 4, 1),
            (4, "D", 2020, 1, 3),
            (5, "C", 2020, None, 4),
        ],
    ),
    "sorted_growth_report": Example(
        silver_observations=[
            silver_row("AA", None, 0),
            silver_row("AA", 2000, 999),
            silver_row("AA", 2000, 100, loaded=2),
            silver_row("AA", 2020, 150),
            silver_row("AA", 2020, 7, indicator_code="I0"),
        ],
        expected=[
            (1, "AA", "I1", None, 0, None, None),
            (2, "AA", "I1", 2000, 100, 0, None),
            (3, "AA", "I0", 2020, 7, None, None),
            (4, "AA", "I1", 2020, 150, 100, 50),
        ],
    ),
    "rank_within_indicator": Example(
        silver_observations=_panel_rows(
            2020, A=[5, 1], B=[5], C=[1], D=[None], E=[None], F=[math.nan]
        ),
        columns="country_code year rank_in_year rows_in_year",
        expected=[
            *(
                (country, 2020, rank, 6)
                for country, rank in zip("FABCDE", [1, 2, 2, 4, 5, 5])
            ),
            ("A", 2021, 1, 1),
        ],
    ),
    "rank_movements": Example(
        silver_observations=_panel_rows(2020, A=[9, 1, 2], B=[5, None, 2], C=[5, 3]),
        expected=[
            ("A", "I1", 2020, 1, None, None, 1),
            ("A", "I1", 2021, 2, 1, -1, 1),
            ("A", "I1", 2022, 1, 2, 1, 1),
            ("B", "I1", 2020, 2, None, None, 2),
            ("B", "I1", 2022, 1, None, None, 1),
            ("C", "I1", 2020, 2, None, None, 2),
            ("C", "I1", 2021, 1, 2, 1, 1),
        ],
    ),
    "top_economies_by_year": Example(
        silver_observations=_panel_rows(
            2020,
            OUTPUT,
            **dict.fromkeys("ABCDEFGHI", [10]),
            J=[4],
            K=[4],
            L=[2],
            M=[-50],
        ),
        expected=[
            *((2020, country, 10, 1, 10, 90) for country in "ABCDEFGHI"),
            *((2020, country, 4, 10, 4, 98) for country in "JK"),
        ],
    ),
    "growth_contributions": Example(
        silver_observations=_panel_rows(
            2020, A=[150, 180], B=[50, 40], C=[None, 900], D=[10, 0]
        ),
        expected=[("A", "I1", 2021, 2, 15, 10), ("B", "I1", 2021, 2, -5, 10)],
    ),
    "growth_outliers": Example(
        silver_observations=_panel_rows(
            2020,
            A=[100, 101, 1],
            B=[100, 102, 102],
            C=[100, 103, 104],
            D=[100, 104, 106],
            E=[100, 150],
        ),
        expected=[("E", "I1", 2021, 50, 3, 47 / 1.4826)],
    ),
    "concentration_by_year": Example(
        silver_observations=_panel_rows(
            2020, A=[3, 1e160, 1e-170, 1.5e308], B=[1, 1e160, 1e-170, 5e307]
        ),
        columns="year gini herfindahl top_tenth_share",
        expected=[
            *((year, 0.25, 0.625, 0.75) for year in (2020, 2023)),
            *((year, 0, 0.5, 0.5) for year in (2021, 2022)),
        ],
    ),
    "series_coverage": Example(
        silver_observations=[
            *_panel_rows(2000, A=[1, None], B=[1]),
            *_panel_rows(2004, A=[math.inf, 1, None]) * 2,
        ],
        expected=[
            ("A", "I1", 2000, 2006, 5, 2, 2, 4),
            ("B", "I1", 2000, 2000, 1, 1, 0, 0),
        ],
    ),
    "latest_value_snapshot": Example(
        silver_observations=_panel_rows(
            2022, A=[100, None, 121, 5], B=[-1, 2], C=[3], D=[None] * 3 + [1]
        ),
        expected=[
            ("A", "I1", 2024, 121, 2022, 100, 10),
            ("B", "I1", 2023, 2, 2022, -1, None),
            ("C", "I1", 2022, 3, None, None, None),
        ],
    ),
    "rebase_to_index": Example(
        silver_observations=_panel_rows(2014, A=[50, -5, 75], B=[0]),
        expected=[
            ("A", "I1", 2014, 2014, 100),
            ("A", "I1", 2015, 2014, -10),
            ("A", "I1", 2016, 2014, 150),
            ("B", "I1", 2014, None, None),
        ],
    ),
    "indicator_wide_table": Example(
        silver_observations=[
            *_panel_rows(2020, OUTPUT, A=[1], B=[None]),
            *_panel_rows(2020, OUTPUT, A=[2]),
            *_panel_rows(2020, EXPORTS, A=[3]),
            *_panel_rows(2020, OUTPUT.lower(), A=[4, 5]),
        ],
        expected=[("A", 2020, 2, None, 3, None, None, 1), ("A", 2021, *[None] * 5, 1)],
    ),
    "output_per_person": Example(
        silver_observations=[
            *_panel_rows(2014, OUTPUT, A=[80, 120, 160]),
            *_panel_rows(2010, POPULATION, A=[4, 0]),
            *_panel_rows(2014, PRICE_LEVEL, A=[0, 150, 100]),
        ],
        expected=[
            ("A", 2014, 80, 4, 2010, 20, None),
            ("A", 2015, 120, 4, 2010, 30, 20),
            ("A", 2016, 160, None, None, None, None),
        ],
    ),
}

AUDIT_EXAMPLES = {
    "strict_cast_failures": Example(
        bronze_records=[
            bronze_row("AA", "2020Q1", ""),
            bronze_row("AA", "1999Q4", " NaN ", _batch_id=None),
            bronze_row("AA", 2**31, None),
            bronze_row("AA", f" {2**31 - 1}", "-1.5e3"),
        ],
        expected=[
            ("date", "9Q9", 2, 1, "1999Q4"),
            ("date", "9", 1, 1, "2147483648"),
            ("value", "", 1, 1, ""),
        ],
    ),
    "bronze_column_profile": Example(
        bronze_records=[
            {"date": text, "source": "s", LOADED_AT: load_time(1)}
            for text in (None, "", "  ", "a", "a", "A ", "\t😀😀")
        ],
        expected=[
            ("date", 7, 1, 2, 1, 5, 3),
            ("source", 7, 0, 0, 0, 1, 1),
            *(
                (name, 7, 7, 0, 0, 0, None)
                for name in "country indicator countryiso3code value decimal".split()
                + [FETCHED_AT, "_source", "_indicator", "_batch_id"]
            ),
        ],
    ),
    "batch_lineage_audit": Example(
        bronze_records=[
            *(
                bronze_row("AA", 2020, None, _indicator=code)
                for code in (None, " ", " I1", "i1")
            ),
            bronze_row(
                "AA",
                2020,
                1,
                _indicator="I2",
                indicator="{",
                ingestion_timestamp=load_time(3),
            ),
            bronze_row("AA", 2020, 1, _batch_id=None),
        ],
        expected=[
            ("fetch-1", 5, 2, 2, load_time(1), load_time(3), 2, 1),
            (None, 1, 1, 1, load_time(1), load_time(1), 0, 0),
        ],
    ),
    "load_lag_by_day": Example(
        bronze_records=[
            _bronze_row_fetched_at("2025-01-01T01:00:00.5+01:00"),
            _bronze_row_fetched_at("2025-01-01T00:00:00.5Z"),
            _bronze_row_fetched_at(" 2024-12-30T00:00:00Z"),
            _bronze_row_fetched_at("2024-12-29T23:59:59Z"),
            _bronze_row_fetched_at("2024-12-29"),
            _bronze_row_fetched_at(None, ingestion_timestamp=load_time(2)),
        ],
        expected=[
            (date(2025, 1, 1), 5, 1, 1, -1, 172_801, 172_801),
            (date(2025, 1, 2), 1, 1, 0, None, None, None),
        ],
    ),
    "fetch_order_conflicts": Example(
        bronze_records=[
            *map(
                _bronze_row_fetched_at,
                ["2025-01-01T12:00:00+05:00", "2025-01-01T07:00:01Z", "later"],
            ),
            _bronze_row_fetched_at("2025-01-01T12:00:00+05:00", date="2021"),
            _bronze_row_fetched_at("2025-01-01T07:00:00Z", date="2021"),
        ],
        expected=[
            (
                "AA",
                "I1",
                2020,
                "2025-01-01T12:00:00+05:00",
                "2025-01-01T07:00:01Z",
                10**6,
            )
        ],
    ),
    "discover_landing_schema": Example(
        landing_lines=[
            *_landing_file_rows(
                "a",
                2,
                '{"date": "1", "Date": 1, "Date": null}',
                '{"cut": 1',
                '[{"x": 1}]',
            ),
            *_landing_file_rows("b", 1, '{"date": 1}', '{"date": null}'),
        ],
        expected=[
            ("date", 3, 2, load_time(1), "number,string", False),
            ("Date", 1, 0, load_time(2), "", True),
        ],
    ),
    "landing_file_audit": Example(
        landing_lines=[
            *_landing_file_rows("a", 2, "{}", " ", "{}", "{"),
            *_landing_file_rows("b", 1, "{}", " ", "{}", "{"),
            *_landing_file_rows("c", 1, "{}", " ", "{}", "{"),
            *_landing_file_rows("d", 1, " ", "{}", "{}", "{"),
        ],
        expected=[
            ("a", load_time(2), 4, 1, 1, 1, "b"),
            ("b", load_time(1), 4, 1, 1, 1, None),
            ("c", load_time(1), 4, 1, 1, 1, "b"),
            ("d", load_time(1), 4, 1, 1, 1, None),
        ],
    ),
    "stale_marts": Example(
        silver_observations=[
            *(silver_row("AA", 2020, 1, load_day) for load_day in (1, 3, 3)),
            silver_row("AA", 2020, 1, ingestion_timestamp=None),
        ],
        refresh_log=[
            _refresh_log_row(RANKING.name, load_time(4), load_time(3)),
            _refresh_log_row(RANKING.name, load_time(5), load_time(1)),
            _refresh_log_row(GROWTH.name.upper(), load_time(5), load_time(1)),
            _refresh_log_row("ahead", load_time(5), load_time(9)),
            _refresh_log_row("unmarked", load_time(5), None),
        ],
        expected=[
            (RANKING.name, load_time(3), load_time(3), False, 0),
            (GROWTH.name, load_time(3), None, True, 3),
            (GROWTH.name.upper(), load_time(3), load_time(1), True, 2),
            ("ahead", load_time(3), load_time(9), False, 0),
            ("unmarked", load_time(3), None, True, 3),
        ],
    ),
    "mart_publication_delay": Example(
        silver_observations=[
            silver_row("AA", 2020, 1, load_day) for load_day in (1, 3, 5)
        ],
        refresh_log=[
            _refresh_log_row(
                "mart", load_time(1) + timedelta(seconds=10.9), load_time(1)
            ),
            _refresh_log_row("mart", load_time(2), load_time(3)),
            _refresh_log_row("unmarked", load_time(9), None),
        ],
        expected=[
            ("mart", date(2025, 1, 1), 3, 1, 5, 10),
            ("unmarked", date(2025, 1, 1), 3, 3, None, None),
        ],
    ),
    "silver_key_violations": Example(
        silver_observations=[
            *(
                silver_row(code, 2020, value)
                for code, value in [("A", 1), (" A", 2), ("A", None)]
            ),
            *(silver_row(code, 2020, 1) for code in ("a", "\tA", " ", None)),
        ],
        expected=[
            ("A", "I1", 2020, 3, 1, 2, False),
            ("", "I1", 2020, 1, 1, 1, True),
            (None, "I1", 2020, 1, 0, 1, True),
        ],
    ),
    "layer_counts_and_marks": Example(
        bronze_records=[
            *(
                bronze_row("AA", 2020, 1, fetched=2, _indicator=code)
                for code in (None, " I1", " ")
            ),
            bronze_row("AA", 2020, 1, fetched=2, _indicator=None, indicator="{"),
        ],
        silver_observations=[
            silver_row("AA", 2020, 1, loaded=2),
            *(silver_row("AA", 2020, 1, indicator_code=code) for code in (None, "i1")),
        ],
        expected=[
            ("I1", 2, 1, load_time(2), load_time(2), False),
            ("", 1, 0, load_time(2), None, True),
            (None, 1, 1, load_time(2), load_time(1), True),
            ("i1", 0, 1, None, load_time(1), False),
        ],
    ),
}

HISTORY_EXAMPLES = {
    "country_dimension": Example(
        bronze_records=[
            bronze_row("AA", 2020, 1, country='{"id": "AA", "value": "B"}'),
            bronze_row("AA", 2020, 1, country='{"id": " AA", "value": "a "}'),
            bronze_row(
                "AA",
                2020,
                1,
                2,
                country='{"id": "AA", "value": ""}',
                countryiso3code="A2",
            ),
            bronze_row(
                "AA", 2020, 1, country='{"id": "AA", "value": "z"}', **_NULL_FETCH_TIME
            ),
            bronze_row("", 2020, 1),
        ],
        expected=[("AA", "a", "A2", 3, 2, 4)],
    ),
    "repair_missing_country_codes": Example(
        silver_observations=[
            silver_row(code, 2020, 1, countryiso3code=iso3)
            for code, iso3 in zip(
                ["A", " A", "", "B", "b", "C"], ["X", "X ", "X", "Y", "Y", ""]
            )
        ],
        bronze_records=[
            *(
                bronze_row(None, 2020, 1, countryiso3code=iso3)
                for iso3 in (" X", "Y", "Z", "")
            ),
            bronze_row("D", 2020, 1, countryiso3code="X"),
        ],
        columns="countryiso3code candidates country_code",
        expected=[("X", 1, "A"), ("Y", 2, None), ("Z", 0, None), (None, 0, None)],
    ),
    "country_identity_groups": Example(
        silver_observations=[
            silver_row(code, 2020, 1, countryiso3code=iso3)
            for code, iso3 in [
                ("a", "X"),
                ("C", "X"),
                ("C ", "Y"),
                ("X", ""),
                ("D", ""),
            ]
        ],
        bronze_records=[
            bronze_row("B", 2020, 1, countryiso3code=" Y"),
            bronze_row(None, 2020, 1),
        ],
        expected=[
            ("a", "B", 3),
            ("B", "B", 3),
            ("C", "B", 3),
            ("X", "X", 1),
            ("D", "D", 1),
        ],
    ),
    "growth_across_code_changes": Example(
        silver_observations=[
            *series_rows("A", 2018, [100, None, 121], countryiso3code="X"),
            silver_row("B", 2021, 242, countryiso3code="X", indicator_code="I1 "),
        ],
        expected=[
            ("A", "I1", 2018, 100, None, None, "A"),
            ("A", "I1", 2020, 121, None, None, "A"),
            ("A", "I1", 2021, 242, 121, 100, "B"),
        ],
    ),
    "merge_change_feed": Example(
        silver_observations=[
            *series_rows("A", 2000, [None, 1, None, 1], loaded=2),
            silver_row(" A", 2004, 1),
        ],
        bronze_records=[
            *(
                bronze_row("A", year, value, 2)
                for year, value in enumerate([None, "NaN", 2], 2000)
            ),
            *(
                bronze_row("A", year, value)
                for year, value in [(2003, 2), (2003, 3), (2004, 1)]
            ),
        ],
        columns="year change_type old_value new_value older_than_stored",
        expected=[
            (2000, "unchanged", None, None, False),
            (2001, "nulled", 1, None, False),
            (2002, "filled", None, 2, False),
            (2003, "revised", 1, 3, True),
            (2004, "insert", None, 1, False),
        ],
    ),
    "rank_changes_after_merge": Example(
        silver_observations=_panel_rows(2020, A=[9], B=[5], C=[3], D=[None]),
        bronze_records=[
            bronze_row("A", 2020, None, **_NULL_FETCH_TIME),
            bronze_row("E", 2020, 5),
        ],
        columns="country_code rank_before rank_after",
        expected=[("A", 1, None), ("B", 2, 1), ("E", None, 1)],
    ),
    "rollback_recent_loads": Example(
        silver_observations=[
            silver_row(code, 2020, 1, loaded=9) for code in ("A", "B", " C")
        ],
        bronze_records=[
            *(
                bronze_row(code, 2020, 7, ingestion_timestamp=load_time(15, 4))
                for code in "AABC"
            ),
            *(
                bronze_row(code, 2020, None, ingestion_timestamp=load_time(14, 4))
                for code in "AD"
            ),
        ],
        expected=[
            ("A", "I1", 2020, "from_bronze", None, fetch_time(1), 2),
            ("B", "I1", 2020, "from_silver", 1, fetch_time(9), 1),
            ("C", "I1", 2020, "delete", None, None, 1),
        ],
    ),
    "withdrawn_observations": Example(
        silver_observations=[
            *_panel_rows(2000, A=[1] * 5, B=[1] * 5),
            silver_row("A", 2002, None),
        ],
        bronze_records=[
            *(bronze_row("A", year, None, fetched=2) for year in (2001, 2003)),
            bronze_row("A", 2002, 1),
            *(bronze_row("B", year, 1, **_NULL_FETCH_TIME) for year in (2001, 2003)),
        ],
        expected=[("A", "I1", 2002, fetch_time(2), 2)],
    ),
    "revision_statistics": Example(
        bronze_records=[
            *(
                bronze_row(country, 2020, value, fetch_day)
                for country, values in [
                    ("A", [100, 110]),
                    ("B", [-10, -13]),
                    ("C", [0, 5]),
                    ("D", [1, 9, 1, None]),
                ]
                for fetch_day, value in enumerate(values, start=1)
            ),
            bronze_row("A", 2020, 50),
        ],
        expected=[("I1", 2020, 4, 3, 2, 20, 30)],
    ),
}

MODEL_EXAMPLES = {
    "indicator_correlations": Example(
        silver_observations=[
            *_panel_rows(2000, "a", X=[1, 2, 8, 64]),
            *_panel_rows(2000, "B", X=[64, 32, 8, 1]),
            *_panel_rows(2000, "steady", X=[1, 3, 9, 27]),
            *_panel_rows(2000, "short", X=[1, 2, 5, -1]),
        ],
        expected=[
            ("B", "a", 3, -1),
            ("B", "steady", 3, None),
            ("a", "steady", 3, None),
        ],
    ),
    "nowcast_missing_values": Example(
        silver_observations=[
            *_panel_rows(2000, OUTPUT, A=[1, 2] * 5 + [1, 3, 4]),
            *_panel_rows(2000, "squared", A=[5, 20] * 5 + [5]),
            *_panel_rows(2001, "too short", A=[20, 5] * 5),
        ],
        expected=[("A", "squared", 2011, 10, 45)],
    ),
}

STREAMING_EXAMPLES = {
    "stream_newest_wins_upsert": Example(
        bronze_records=[
            bronze_row("A", 2020, "Infinity", fetched=2),
            bronze_row(" A", 2020, 1, ingestion_timestamp=load_time(9)),
            *(
                bronze_row("B", 2020, value, **_NULL_FETCH_TIME)
                for value in (None, 3, 2)
            ),
            bronze_row("C", "", 1),
        ],
        expected=[
            ("A", "I1", 2020, None, fetch_time(2), load_time(2)),
            ("B", "I1", 2020, 3, None, load_time(1)),
        ],
    ),
    "stream_drop_redelivered": Example(
        bronze_records=[
            bronze_row("A", 2020, None),
            bronze_row(
                "A", 2020, None, ingestion_timestamp=load_time(1, 12), decimal="9"
            ),
            bronze_row("A", " 2020", None),
            *[bronze_row("A", 2020, None, _batch_id=None)] * 2,
        ],
        columns="_batch_id date value",
        expected=[
            ("fetch-1", "2020", None),
            ("fetch-1", " 2020", None),
            (None, "2020", None),
        ],
    ),
    "stream_daily_fetch_volumes": Example(
        bronze_records=[
            _bronze_row_fetched_at("2025-01-02T00:59:59+01:00", value=None),
            _bronze_row_fetched_at(
                "2025-01-01T00:00:00Z", value="", ingestion_timestamp=load_time(1, 9)
            ),
            _bronze_row_fetched_at("2025-01-01T23:00:00-01:00", _indicator=None),
            _bronze_row_fetched_at("2025-01-01T00:00:00"),
        ],
        expected=[
            (date(2025, 1, 1), "I1", 2, 1, load_time(1, 9)),
            (date(2025, 1, 2), None, 1, 0, load_time(1)),
        ],
    ),
    "stream_fetch_completion": Example(
        feed_pages=[
            response_row(1, "retried", response_body([{}] * 3, pages=9)),
            response_row(2, "retried", response_body([{}])),
            response_row(3, "retried", "[{}, [", http_status=200),
            *(
                response_row(page + 3, "shifted", response_body([{}], 2, 2), page)
                for page in (2, 3)
            ),
            response_row(7, "down", response_body([{}]), http_status=400),
        ],
        expected=[
            ("retried", 3, 1, 1, 1, 1, True),
            ("shifted", 2, 2, 2, 2, 2, False),
            ("down", 1, 0, 0, None, None, False),
        ],
    ),
    "stream_revision_alerts": Example(
        silver_observations=_panel_rows(2020, A=[-100], B=[None], C=[0]),
        bronze_records=[
            *(bronze_row("A", 2020, value) for value in (-101, -101.5, "..", "..")),
            *(
                bronze_row(code, 2020, value)
                for code, value in [("B", 1), ("C", 0), ("D", None)]
            ),
        ],
        columns="country_code gdp_value stored_value alert",
        expected=[("A", -101.5, -100, "moved"), *[("A", None, -100, "erased")] * 2],
    ),
}

EXAMPLES = (
    JOB_EXAMPLES
    | REPORT_EXAMPLES
    | AUDIT_EXAMPLES
    | HISTORY_EXAMPLES
    | MODEL_EXAMPLES
    | STREAMING_EXAMPLES
)
