"""Synthetic exported tables with deliberately corrupted test data.

Nulls, duplicates, ties, padding, malformed JSON and non-finite numbers are all frequent. Bronze and
silver are skewed, with one hot key holding a third of the rows.
"""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import write_parquet
from yearline import schemas
from yearline.plans.gold import GROWTH, RANKING

COUNTRY_CODES = [
    "AA",
    "BB",
    "CC",
    "DD",
    "EE",
    "FF",
    "GG",
    "HH",
    "II",
    "JJ",
    "KK",
    "Zé",
    "\U0001f30d",
]
INDICATORS = [schemas.OUTPUT, schemas.POPULATION, schemas.PRICE_LEVEL, "SEC.FLOW"]
YEARS = range(2008, 2024)
HOT_KEY = ("AA", schemas.OUTPUT, 2020)

EDGE_CASE_CODES = [None, "", " ", " AA", "AA ", "aa", "\tAA", "AA ", "Ａ"]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -4.0, 128.0]
EDGE_CASE_DATES = [
    None,
    "",
    "2020Q1",
    "2020.5",
    " 2020 ",
    "+2019",
    "\t2020",
    "9999",
    "99999999999",
]
EDGE_CASE_VALUES = [
    None,
    "",
    "..",
    "1,234.5",
    " 12 ",
    "1.5E3",
    "NaN",
    "-Infinity",
    "1d",
    "0",
    "-7",
]
EDGE_CASE_LABELS = [
    None,
    "",
    "{bad",
    '{"id":"AA","value":"Al',
    '{"value":"x","id":"BB"}',
    '{"id":null}',
]
EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    "not json",
    "[1]",
    "null",
    "{}",
    '{"date":"20',
    '{"a":1} {"a":2}',
]
EDGE_CASE_BODIES = [
    None,
    "",
    "<html>",
    '[{"message":"no"}]',
    '[{"pages":1},null]',
    '[{"pages":1},[{"da',
]
FETCH_TIMES = [
    "2025-01-05T10:00:00+00:00",
    "2025-01-05T10:00:00.000001+00:00",
    "2025-01-05T12:00:00+05:30",
    "2025-01-05T09:00:00-08:00",
    "2025-02-28T23:59:59.5Z",
    "2025-04-16T01:00:00+02:00",
]
BRONZE_LOAD_TIMES = [
    datetime(2025, 1, 5, 9),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 15),
]
SILVER_LOAD_TIMES = [
    datetime(2024, 7, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 15),
]


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def mostly(self, default, edge_cases: list, rate: float = 0.06):
        return (
            self.random.choice(edge_cases) if self.random.random() < rate else default
        )

    def key(self) -> tuple:
        if self.random.random() < 1 / 3:
            return HOT_KEY
        return tuple(
            map(self.random.choice, (COUNTRY_CODES, INDICATORS[:2], YEARS[-6:]))
        )

    def value(self, country: str, indicator: str, year: int) -> float:
        """Generate a multiple of 1/8, so floating-point sums are exact in any order."""
        if indicator == "SEC.FLOW":
            return float(self.random.randint(-2, 4))
        trend = (1 + COUNTRY_CODES.index(country) % 5) * 100 * 1.03 ** (year - YEARS[0])
        return (
            round(trend * self.random.uniform(0.95, 1.05) * 8)
            / 8
            * self.mostly(1, [1000], 0.02)
        )

    def second_code(self, country: str) -> str | None:
        return self.mostly(f"{country}X", [None, "", f" {country}X", "AAX"], 0.03)

    def typed_row(self, country: str, indicator: str, year: int) -> dict:
        load_times = (
            SILVER_LOAD_TIMES
            if year > 2021 and country < "DD"
            else SILVER_LOAD_TIMES[:-1]
        )
        return {
            "country_code": self.mostly(country, EDGE_CASE_CODES, 0.03),
            "country_name": self.mostly(f"Land {country}", [None, " Land ", "Renamed"]),
            "countryiso3code": self.second_code(country),
            "indicator_code": self.mostly(indicator, [None, "", f"{indicator} "], 0.02),
            "indicator_name": self.mostly(indicator.lower(), [None, " padded "]),
            "year": self.mostly(year, [None, 9999, -5], 0.02),
            "gdp_value": self.mostly(
                self.value(country, indicator, year), EDGE_CASE_NUMBERS
            ),
            "_batch_id": self.random.choice([None, "a", "b", " b"]),
            "_ingestion_timestamp": self.mostly(
                self.random.choice(FETCH_TIMES), [None]
            ),
            "ingestion_timestamp": self.mostly(self.random.choice(load_times), [None]),
        }

    def record(self) -> dict:
        country, indicator, year = self.key()
        name = self.mostly(f"Land {country}", [None, "", 'The "Old" Land\\'])
        extras = [
            {"note": "a\nb"},
            {"unit": None},
            {"unit": "kg"},
            {"tags": [1]},
            {"tags": True},
        ]
        return {
            "country": self.mostly(
                {"id": self.mostly(country, EDGE_CASE_CODES), "value": name}, [None]
            ),
            "indicator": {
                "id": self.mostly(indicator, [None, " X "]),
                "value": "Some indicator ",
            },
            "countryiso3code": self.second_code(country),
            "date": self.mostly(str(year), EDGE_CASE_DATES),
            "value": self.mostly(
                self.value(country, indicator, year), EDGE_CASE_VALUES, 0.3
            ),
            "decimal": self.random.choice([None, 0, 2]),
            **self.mostly({}, extras, 0.2),
        }

    def stamps(self, record: dict) -> dict:
        return {
            "_ingestion_timestamp": self.mostly(
                self.random.choice(FETCH_TIMES),
                [None, "yesterday", f" {FETCH_TIMES[-1]} "],
            ),
            "_source": "stats_api",
            "_indicator": self.mostly(record["indicator"]["id"], [None, "  ", "OTHER"]),
            "_batch_id": self.random.choice([None, "a", "b", " b"]),
        }

    def raw_row(self) -> dict:
        record = self.record()
        separators = self.mostly((",", ":"), [(", ", ": ")], 0.3)
        json_fields = {
            name: json.dumps(
                field, separators=separators, ensure_ascii=self.mostly(False, [True])
            )
            for name, field in record.items()
            if not isinstance(field, str | None)
        }
        row = {**record, **json_fields, **self.stamps(record)}
        return row | {
            "country": self.mostly(row["country"], EDGE_CASE_LABELS),
            "indicator": self.mostly(row["indicator"], EDGE_CASE_LABELS),
            "ingestion_timestamp": self.random.choice(BRONZE_LOAD_TIMES),
            "source": "stats_feed",
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def silver(self) -> list[dict]:
        keys = [
            (code, indicator, year)
            for code in COUNTRY_CODES
            for indicator in INDICATORS
            for year in YEARS
        ]
        keys += [HOT_KEY] * (len(keys) // 2)
        return self.with_repeats([self.typed_row(*key) for key in keys])

    def flagged(self) -> list[dict]:
        flags = [None, "", "OK", "ok ", "wrong_scale"]
        return self.with_repeats(
            [
                self.typed_row(*self.key()) | {"dq_flag": self.mostly("ok", flags, 0.4)}
                for _ in range(200)
            ]
        )

    def bronze(self) -> list[dict]:
        return self.with_repeats([self.raw_row() for _ in range(900)])

    def landed_lines(self) -> list[dict]:
        def generate_line() -> str:
            record = self.record() | {"decimal": self.random.choice([None, "0"])}
            return self.mostly(
                json.dumps(record | self.stamps(record)), EDGE_CASE_LINES, 0.25
            )

        lines = [generate_line() for _ in range(120)]
        files = {
            ("large", 5): lines + lines[:5],
            ("small", 5): lines[:3],
            ("small copy", 5): lines[:3],
            ("small reversed", 5): lines[2::-1],
            ("nothing usable", 7): EDGE_CASE_LINES,
        }
        return [
            dict(
                file_name=name,
                line_no=line_no,
                landed_at=datetime(2025, month, 1),
                line=text,
            )
            for (name, month), file_lines in files.items()
            for line_no, text in enumerate(file_lines, start=1)
        ]

    def responses(self) -> list[dict]:
        rows = []
        for fetch in range(14):
            pages = self.random.randint(1, 3)
            batch_fields = {
                "batch_id": (
                    ["", "A/b=c", "a/B=c"][fetch] if fetch < 3 else f"fetch-{fetch}"
                ),
                "fetched_at": self.random.choice(FETCH_TIMES),
                "indicator_code": self.mostly(
                    schemas.OUTPUT, ["", " DEM.PEOPLE "], 0.3
                ),
            }
            requested_pages = [
                self.mostly(page, [page + 1], 0.1) for page in range(1, pages + 1)
            ]
            for page in requested_pages + self.random.choices(
                requested_pages, k=fetch % 3
            ):
                records = [self.record() for _ in range(self.mostly(6, [0]))]
                body = json.dumps(
                    [{"page": page, "pages": pages, "total": 6 * pages}, records]
                )
                response = {
                    "http_status": self.mostly(200, [None, 304, 400, 503], 0.15),
                    "body": self.mostly(body, EDGE_CASE_BODIES, 0.15),
                }
                rows.append(
                    {"response_id": len(rows), "page": page, **batch_fields, **response}
                )
        return rows


def _refresh_log_rows() -> list[dict]:
    first, second, last = SILVER_LOAD_TIMES
    hour = timedelta(hours=1)
    entries = [
        (RANKING.name, second + hour, second),
        (RANKING.name, second + hour, second),
        (RANKING.name, last, first),
        (GROWTH.name, first - hour, first),
        (GROWTH.name, last, None),
        (GROWTH.name.upper(), last, last),
        ("gold.ahead", last + hour, last + hour),
        ("gold.unmarked", last, None),
    ]
    return [
        dict(zip(schemas.REFRESH_LOG_SCHEMA.names, entry, strict=True))
        for entry in entries
    ]


def write_edge_case_tables(
    output_dir: Path, seed: int = 0, empty: bool = False
) -> None:
    """Write all six tables with edge-case rows, or with no rows if `empty` is set."""
    generator = _TableGenerator(seed)
    tables = {
        "feed_pages": (schemas.RESPONSES_SCHEMA, generator.responses()),
        "landing_lines": (schemas.LANDED_LINES_SCHEMA, generator.landed_lines()),
        "bronze_records": (
            schemas.build_schema(*schemas.BRONZE_SCHEMA, note=schemas.STRING),
            generator.bronze(),
        ),
        "silver_observations": (schemas.SILVER_SCHEMA, generator.silver()),
        "flagged_observations": (schemas.QUARANTINE_SCHEMA, generator.flagged()),
        "refresh_log": (schemas.REFRESH_LOG_SCHEMA, _refresh_log_rows()),
    }
    for name, (schema, rows) in tables.items():
        write_parquet(output_dir / f"{name}.parquet", schema, [] if empty else rows)
