"""Pairwise correlations of indicator growth, over the country-years where both are present.

Observation pairs are never materialized as rows. Each task aggregates its country-years into one
set of centred moments per indicator pair. Merging these partial aggregates is numerically stable.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearline.functions.numbers import FLOAT_TOLERANCE, snap_to_zero
from yearline.models.matrices import to_dense_matrix
from yearline.operators.observations import log_growths, get_observations
from yearline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PAIR_COLUMNS = ["indicator_a", "indicator_b"]
_MOMENTS_SCHEMA = """
    indicator_a string, indicator_b string, point_count long,
    mean_a double, squares_a double, min_a double, max_a double,
    mean_b double, squares_b double, min_b double, max_b double,
    products double
"""


def _compute_batch_moments(points: pa.ListArray) -> Iterator[pd.DataFrame]:
    """Yield each indicator's moments with every co-occurring indicator that sorts after it."""
    indicators, growth, present = to_dense_matrix(points)
    for index, indicator in enumerate(indicators):
        row_mask = present[:, index]
        other_indices = (
            index + 1 + np.flatnonzero(present[row_mask, index + 1 :].any(axis=0))
        )
        if not len(other_indices):
            continue
        both_present = present[row_mask][:, other_indices]
        moments = {
            "indicator_a": indicator,
            "indicator_b": indicators[other_indices],
            "point_count": both_present.sum(axis=0),
        }
        centred = {}
        for side, columns in {"a": [index], "b": other_indices}.items():
            paired = np.where(both_present, growth[row_mask][:, columns], np.nan)
            moments[f"mean_{side}"] = np.nanmean(paired, axis=0)
            centred[side] = paired - moments[f"mean_{side}"]
            moments[f"squares_{side}"] = np.nansum(centred[side] ** 2, axis=0)
            moments[f"min_{side}"] = np.nanmin(paired, axis=0)
            moments[f"max_{side}"] = np.nanmax(paired, axis=0)
        yield pd.DataFrame(
            {**moments, "products": np.nansum(centred["a"] * centred["b"], axis=0)}
        )


def _merge_moments(parts: pd.DataFrame) -> pd.DataFrame:
    """Merge partial moments into one row per pair, re-centring on the pair's overall means."""
    parts = parts.reset_index(drop=True)
    pair_id = parts.groupby(_PAIR_COLUMNS).ngroup()
    count = parts["point_count"]
    weight = count / count.groupby(pair_id).transform("sum")
    delta = {}
    aggregations = {"point_count": "sum", "products": "sum"}
    for side in "ab":
        mean = (parts[f"mean_{side}"] * weight).groupby(pair_id).transform("sum")
        delta[side] = parts[f"mean_{side}"] - mean
        parts[f"mean_{side}"] = mean
        parts[f"squares_{side}"] = parts[f"squares_{side}"] + count * delta[side] ** 2
        aggregations |= {f"mean_{side}": "first", f"squares_{side}": "sum"}
        aggregations |= {f"min_{side}": "min", f"max_{side}": "max"}
    parts["products"] = parts["products"] + count * delta["a"] * delta["b"]
    return parts.groupby(_PAIR_COLUMNS, as_index=False).agg(aggregations)[parts.columns]


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    accumulated = []
    for batch in batches:
        if parts := list(_compute_batch_moments(batch["points"])):
            accumulated = [_merge_moments(pd.concat(accumulated + parts))]
    for moments in accumulated:
        yield pa.RecordBatch.from_pandas(moments, preserve_index=False)


def growth_correlations(silver: DataFrame, min_points: int = 3) -> DataFrame:
    """Return the correlation of log growth per indicator pair, or null if either is constant."""
    points = F.collect_list(F.struct("indicator_code", "log_growth")).alias("points")
    moments = (
        log_growths(get_observations(silver))
        .repartition("country_code", "year")
        .groupBy("country_code", "year")
        .agg(points)
        .select("points")
        .mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
        .groupBy("indicator_a")
        .applyInPandas(_merge_moments, _MOMENTS_SCHEMA)
    )
    a_varies, b_varies = (
        F.col(f"max_{side}") - F.col(f"min_{side}") >= FLOAT_TOLERANCE for side in "ab"
    )
    correlation = F.try_divide(
        "products", F.sqrt(F.col("squares_a") * F.col("squares_b"))
    )
    return moments.where(F.col("point_count") >= min_points).select(
        *_PAIR_COLUMNS,
        "point_count",
        F.when(a_varies & b_varies, snap_to_zero(correlation)).alias("correlation"),
    )
