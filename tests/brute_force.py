"""Brute-force checks for named queries whose results cannot be expressed in SQL.

Each check takes the query result, the input data directory, and a flag indicating whether the data
is realistic enough to assert model accuracy.
"""

import json
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tests.comparison import assert_same_rows, run_sql
from yearline.definitions import with_shared_relations
from yearline.schemas import (
    CROSS_SECTION_KEY,
    KEY_COLUMNS,
    LANDED_RECORD_SCHEMA,
    OUTPUT,
    SERIES_KEY,
    VALUE,
)

CHECKS = {}


def check(function):
    CHECKS[function.__name__] = function
    return function


def _run_query(data_dir: str, statement: str) -> pa.Table:
    return run_sql(data_dir, with_shared_relations(statement))


def _row_counts(table: pa.Table) -> Counter:
    return Counter(tuple(row.values()) for row in table.to_pylist())


def _assert_equals_records(result: pa.Table, records: list[dict]) -> None:
    assert_same_rows(result, pa.Table.from_pylist(records, result.schema))


def _json_object(text: str) -> dict:
    try:
        parsed = json.loads(text)
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}


def _extract_code(field) -> str | None:
    return field.get("id") if isinstance(field, dict) else None


def _parse_number(field) -> float | None:
    match = re.fullmatch(r" *(-?\d[\d.]*([eE][+-]?\d+)?|-?Infinity|NaN) *", str(field))
    return float(field) if match else None


@check
def load_landing_into_bronze(result, data_dir, _):
    lines = _run_query(data_dir, "SELECT line FROM landed WHERE NOT blank")[
        "line"
    ].to_pylist()
    expected = []
    for record in map(_json_object, lines):
        non_null_fields = {name for name, field in record.items() if field is not None}
        derived = {
            "country_id": _extract_code(record.get("country")),
            "indicator_id": _extract_code(record.get("indicator")),
            "value": _parse_number(record.get("value")),
            "extra_fields": ",".join(
                sorted(non_null_fields - set(LANDED_RECORD_SCHEMA.names))
            ),
            "source": "stats_feed",
        }
        expected.append(record | derived)
    assert result["ingestion_timestamp"].null_count == 0
    _assert_equals_records(result.drop_columns("ingestion_timestamp"), expected)


@check
def preview_bronze_rows(result, data_dir, _):
    bronze = _run_query(
        data_dir,
        """SELECT _indicator, count(*) OVER (PARTITION BY _indicator),
             country, date, value, _batch_id, ingestion_timestamp FROM bronze_records""",
    )
    group_sizes = Counter(bronze["_indicator"].to_pylist())
    assert _row_counts(result) <= _row_counts(bronze)
    assert Counter(result["_indicator"].to_pylist()) == {
        indicator: min(size, 10) for indicator, size in group_sizes.items()
    }


@check
def approx_distinct_coverage(result, data_dir, _):
    exact = _run_query(
        data_dir,
        """SELECT indicator_code, load_month, count(*), count(DISTINCT country_code),
             count(DISTINCT (country_code, indicator_code, year))
           FROM keyed GROUP BY ROLLUP (indicator_code, load_month)""",
    )
    exact_counts = {row[:3]: row[3:] for row in _row_counts(exact)}
    assert result.num_rows == len(exact_counts)
    for row in _row_counts(result):
        for estimate, count in zip(row[3:], exact_counts.pop(row[:3]), strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)


@check
def approx_growth_quantiles(result, data_dir, _):
    rates = (
        _run_query(data_dir, "FROM rates")
        .to_pandas()
        .groupby(list(CROSS_SECTION_KEY))["growth_pct"]
    )
    assert result.num_rows == rates.ngroups
    for indicator, year, count, *estimates in _row_counts(result):
        sorted_rates = np.sort(rates.get_group((indicator, year)))
        assert count == len(sorted_rates)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.1, 0.5, 0.9, 0.99], estimates, strict=True):
            ranks = [
                np.floor((quantile - 0.01) * count),
                np.ceil((quantile + 0.01) * count + 1),
            ]
            low, high = sorted_rates[np.clip(ranks, 1, count).astype(int) - 1]
            assert low - 1e-9 <= estimate <= high + 1e-9


@check
def approx_percentile_ranks(result, data_dir, _):
    assert_same_rows(
        result.drop_columns("percentile"), _run_query(data_dir, "FROM observations")
    )
    pdf = result.to_pandas().sort_values(VALUE)
    groups = pdf.groupby(list(CROSS_SECTION_KEY))
    size = groups[VALUE].transform("size")
    low_rank = groups[VALUE].rank(method="min") - 1
    high_rank = groups[VALUE].rank(method="max")
    assert (
        pdf["percentile"]
        .between(low_rank / size * 100 - 1, high_rank / size * 100 + 1)
        .all()
    )
    assert pdf["percentile"].between(0, 100).all()
    diffs = groups[[VALUE, "percentile"]].diff().dropna()
    assert (diffs["percentile"] >= 0).all()
    assert (diffs["percentile"][diffs[VALUE] == 0] == 0).all()


@check
def country_and_year_effects(result, data_dir, _):
    expected = []
    for _, group in (
        _run_query(data_dir, "FROM log_growths").to_pandas().groupby("indicator_code")
    ):
        countries = pd.get_dummies(group["country_code"]).to_numpy(float)
        years = pd.get_dummies(group["year"]).to_numpy(float)
        design = np.hstack([countries, years])
        penalty = np.diag([5] * countries.shape[1] + [0] * years.shape[1])
        effects = np.linalg.solve(
            design.T @ design + penalty, design.T @ group["log_growth"]
        )
        expected += group.assign(
            growth_factor=group[VALUE] / group["base"],
            country_factor=np.exp(countries @ effects[: countries.shape[1]]),
            year_factor=np.exp(years @ effects[countries.shape[1] :]),
        ).to_dict("records")
    _assert_equals_records(result, expected)


@check
def trend_cycle_split(result, data_dir, _):
    positive_pdf = _run_query(
        data_dir, "FROM observations WHERE gdp_value > 0 ORDER BY year"
    ).to_pandas()
    run_id = positive_pdf["year"] - positive_pdf.groupby(list(SERIES_KEY)).cumcount()
    expected = []
    for _, group in positive_pdf.groupby([*SERIES_KEY, run_id]):
        identity = np.eye(len(group))
        curvature_penalty = 10 * (identity[:-2] - 2 * identity[1:-1] + identity[2:])
        target = np.append(np.log(group[VALUE]), np.zeros(len(curvature_penalty)))
        trend = np.exp(
            np.linalg.lstsq(np.vstack([identity, curvature_penalty]), target)[0]
        )
        expected += group.assign(
            run_start=group["year"].min(),
            trend_value=trend,
            cycle_ratio=group[VALUE] / trend,
        ).to_dict("records")
    _assert_equals_records(result, expected)


@check
def splice_level_breaks(result, data_dir, realistic):
    assert_same_rows(
        result.select([*KEY_COLUMNS, VALUE]), _run_query(data_dir, "FROM observations")
    )
    pdf = result.to_pandas().sort_values("year")
    factors = pdf.groupby(list(SERIES_KEY))["splice_factor"]
    assert (factors.last() == 1).all()
    assert ((factors.diff().fillna(0) != 0) == pdf["is_break"]).all()
    np.testing.assert_allclose(pdf["spliced_value"], pdf[VALUE] * pdf["splice_factor"])
    if realistic:
        assert 0 < pdf["is_break"].mean() < 0.01


@check
def approx_growth_peers(result, data_dir, _):
    profiles = _run_query(
        data_dir,
        f"""SELECT country_code, list(log_growth ORDER BY year) AS path FROM log_growths
            WHERE indicator_code = '{OUTPUT}' AND year BETWEEN 2014 AND 2023
            GROUP BY 1 HAVING count(*) = 10""",
    )
    vectors = {
        row["country_code"]: np.array(row["path"]) for row in profiles.to_pylist()
    }
    expected = []
    for country, vector in vectors.items():
        peers = vectors.keys() - {country}
        ranked_peers = sorted(
            (np.linalg.norm(vector - vectors[peer]), peer) for peer in peers
        )
        expected += [
            {
                "country_code": country,
                "peer_rank": rank,
                "peer_code": peer,
                "distance": distance,
            }
            for rank, (distance, peer) in enumerate(ranked_peers[:5], start=1)
        ]
    _assert_equals_records(result, expected)


@check
def growth_regime_clusters(result, data_dir, realistic):
    expected = _run_query(
        data_dir,
        f"""SELECT country_code, median(log_growth) AS pace, mad(log_growth) AS swing
            FROM log_growths WHERE indicator_code = '{OUTPUT}' AND abs(log_growth) <= 1
            GROUP BY 1 HAVING count(*) >= 5""",
    )
    assert_same_rows(result.drop_columns("cluster"), expected)
    assert set(result["cluster"].to_pylist()) <= {0, 1, 2, 3}
    if realistic:
        pdf = result.to_pandas()
        points = pdf[["pace", "swing"]]
        centroids = points.groupby(pdf["cluster"]).mean().to_numpy()
        squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assert len(centroids) == 4
        assert (squared_distances.argmin(axis=1) == pdf["cluster"]).mean() >= 0.98
        inertia = squared_distances[np.arange(len(pdf)), pdf["cluster"]].sum()
        assert inertia <= 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()


@check
def output_forecast_backtest(result, data_dir, realistic):
    expected = _run_query(
        data_dir,
        f"""SELECT country_code, year, gdp_value AS actual, base AS previous FROM log_growths
            WHERE indicator_code = '{OUTPUT}' AND year > 2018""",
    )
    assert_same_rows(result.drop_columns("forecast"), expected)
    pdf = result.to_pandas()
    assert pdf["forecast"].between(0, np.inf, inclusive="neither").all()
    if realistic:
        errors = (
            np.log(pdf[["forecast", "previous"]].div(pdf["actual"], axis=0))
            .abs()
            .median()
        )
        assert errors["forecast"] <= 0.8 * errors["previous"]


@check
def quality_flag_classifier(result, data_dir, realistic):
    expected = _run_query(
        data_dir,
        """SELECT country_code, indicator_code, year, gdp_value, dq_flag,
             CASE WHEN dq_flag IS NULL THEN 'unreviewed' WHEN year % 2 = 0 THEN 'train'
               ELSE 'held_out' END AS usage
           FROM flagged_observations""",
    )
    assert_same_rows(result.drop_columns("risk"), expected)
    assert result["risk"].to_pandas().between(0, 1).all()
    if realistic:
        held_out = result.filter(pc.field("usage") == "held_out").to_pandas()
        is_ok = held_out["dq_flag"] == "ok"
        risk_diffs = np.subtract.outer(
            held_out["risk"][~is_ok].values, held_out["risk"][is_ok].values
        )
        assert (np.sign(risk_diffs).mean() + 1) / 2 >= 0.75
