"""Two-way effects model: log growth as a country effect plus a year effect, fitted per indicator.

Given the year effects, a country's effect is the shrunken mean of its residuals. Substituting that
back leaves one small year-by-year linear system per indicator, whose terms are sums over countries.
Tasks compute partial sums and Spark aggregates them, so the fit takes one pass over the data for
any number of countries. The system is sparse: only years that co-occur in a series share a term.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearline.models.matrices import to_dense_matrix
from yearline.operators.joins import broadcast_if_small, lookup_join
from yearline.operators.observations import log_growths, get_observations
from yearline.schemas import KEY_COLUMNS, SERIES_KEY
from yearline.session import checkpoint_rows, register_pickle_by_value

register_pickle_by_value(__name__)

_TERMS_SCHEMA = (
    "indicator_code string, year int, other_year int, coefficient double, target double"
)

# Series that together cover at most this many distinct years are processed as one dense matrix.
_BLOCK_YEARS = 256
_TOLERANCE = 1e-15


def _split_into_blocks(series: pa.ListArray) -> Iterator[pa.ListArray]:
    """Recursively bisect a batch until the series in each block cover mostly the same years."""
    year_count = len(series.flatten().field("year").unique())
    if year_count <= max(_BLOCK_YEARS, 2 * pc.max(series.value_lengths()).as_py()):
        yield series
    else:
        yield from _split_into_blocks(series[: len(series) // 2])
        yield from _split_into_blocks(series[len(series) // 2 :])


def _compute_system_terms(
    indicator: pa.Scalar, series: pa.ListArray, penalty: float
) -> pa.RecordBatch:
    """Compute a block's contribution to the upper triangle of its indicator's linear system."""
    years, growth, present = to_dense_matrix(series)
    shrinkage_weights = present / (present.sum(axis=1, keepdims=True) + penalty)
    matrix = np.diag(present.sum(axis=0)) - shrinkage_weights.T @ present
    target = growth.sum(axis=0) - shrinkage_weights.T @ growth.sum(axis=1)
    row, column = np.nonzero(np.triu(matrix))
    return pa.record_batch(
        {
            "indicator_code": pa.repeat(indicator, len(row)),
            "year": years[row],
            "other_year": years[column],
            "coefficient": matrix[row, column],
            "target": np.where(row == column, target[row], 0),
        }
    )


def _build_partial_systems(
    penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for indicator in batch["indicator_code"].unique():
            series = batch["points"].filter(
                pc.equal(batch["indicator_code"], indicator)
            )
            yield from (
                _compute_system_terms(indicator, block, penalty)
                for block in _split_into_blocks(series)
            )


def _solve_system(terms: pd.DataFrame) -> pd.DataFrame:
    """Solve one indicator's system by conjugate gradients, without building a dense matrix.

    With Jacobi preconditioning, the condition number is at most 1 + (longest series / penalty), so
    the iteration count does not depend on the number of countries or years.
    """
    is_diagonal = terms["year"] == terms["other_year"]
    years = terms[is_diagonal].sort_values("year")
    pairs = terms[~is_diagonal]
    row, column = (
        years["year"].searchsorted(pairs[side]) for side in ("year", "other_year")
    )
    diagonal = years["coefficient"].to_numpy()
    off_diagonal = pairs["coefficient"].to_numpy()

    def matvec(vector: np.ndarray) -> np.ndarray:
        upper = np.bincount(row, off_diagonal * vector[column], len(vector))
        lower = np.bincount(column, off_diagonal * vector[row], len(vector))
        return diagonal * vector + upper + lower

    effects = np.zeros(len(years))
    residual = years["target"].to_numpy()
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > _TOLERANCE**2 * initial_error:
        product = matvec(direction)
        step = error / (direction @ product)
        effects = effects + step * direction
        residual = residual - step * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return years[["indicator_code", "year"]].assign(effect=effects)


def _fit_year_effects(series: DataFrame, penalty: float) -> DataFrame:
    """Fit the year effects and return one `year_effects` map per indicator."""
    return (
        series.sortWithinPartitions("indicator_code", F.array_min("points.year"))
        .mapInArrow(partial(_build_partial_systems, penalty), _TERMS_SCHEMA)
        .groupBy("indicator_code", "year", "other_year")
        .agg(F.sum("coefficient").alias("coefficient"), F.sum("target").alias("target"))
        .groupBy("indicator_code")
        .applyInPandas(_solve_system, "indicator_code string, year int, effect double")
        .groupBy("indicator_code")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year", "effect"))).alias(
                "year_effects"
            )
        )
    )


def fit_two_way_effects(silver: DataFrame, penalty: float = 5) -> DataFrame:
    """Return each annual growth factor with its country and year factors, fitted by least squares.

    The L2 `penalty` on country effects must be positive for the solution to be unique.
    """
    series = checkpoint_rows(
        log_growths(get_observations(silver))
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("year", "log_growth")).alias("points"))
    )

    def add_residual(total: Column, point: Column) -> Column:
        return total + point["log_growth"] - F.col("year_effects")[point["year"]]

    country_effect = F.aggregate("points", F.lit(0.0), add_residual) / (
        F.size("points") + penalty
    )
    return (
        lookup_join(
            series,
            broadcast_if_small(_fit_year_effects(series, penalty)),
            ["indicator_code"],
        )
        .withColumn("country_factor", F.exp(country_effect))
        .select("*", F.inline("points"))
        .select(
            *KEY_COLUMNS,
            F.exp("log_growth").alias("growth_factor"),
            "country_factor",
            F.exp(F.col("year_effects")[F.col("year")]).alias("year_factor"),
        )
    )
