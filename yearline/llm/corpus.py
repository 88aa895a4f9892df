"""Shared Spark helpers for reading tables, batching text and deduplicating rows by ID."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearline.functions.text import named
from yearline.operators.joins import lookup_join

SLICE_SIZE = 2**19

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory.

    Text rows are wide, so this also lowers the session's Arrow batch size limit, unless it has
    already been set explicitly.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _split_by_size(column: pa.Array, size: int) -> list[slice]:
    """Split a string or list column into balanced row slices of about `size` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(column).fill_null(0).to_numpy() + 1)
    if len(ends) == 0:
        return [slice(0, 0)]
    num_slices = -(-ends[-1] // size)
    bounds = np.searchsorted(
        ends, np.arange(num_slices + 1) * ends[-1] // num_slices, side="right"
    )
    return [slice(start, end) for start, end in pairwise(np.unique(bounds).tolist())]


def _release_memory() -> None:
    """Release unused Arrow memory, which reused Python workers would otherwise hold across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield rows in batches of about `size` bytes of `text`. Oversized rows are never split."""
    for batch in batches:
        for row_slice in _split_by_size(batch["text"], size):
            yield batch[row_slice]
        _release_memory()


def batched_arrow_udf(
    kernel: Callable[..., pa.Array], return_type: str, size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Create a UDF that applies `kernel` to slices of Arrow arrays.

    The kernel receives about `size` bytes or elements of its first argument per call, so its memory
    usage does not depend on Spark's batch size.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = _split_by_size(columns[0], size)
        results = [
            kernel(*(column[row_slice] for column in columns)) for row_slice in slices
        ]
        _release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    Uses a generator expression so that downstream filters on a field do not recompute the struct.
    """
    fields = F.inline(F.array(struct_col))
    other_cols = df.drop(*df.select(fields).columns).columns
    return df.select(*map(named, other_cols), fields)


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per ID, for operators that compare rows with each other.

    Rows with a null ID are dropped because results cannot reference them. Among duplicates, the row
    with the greatest `content_col` value is kept. The duplicate check scans only the ID column.
    """
    df = df.filter(F.col(id_col).isNotNull())
    duplicate_ids_df = df.groupBy(id_col).count().filter("count > 1").select(id_col)
    if duplicate_ids_df.isEmpty():
        return df
    wrapped_df = df.select(id_col, F.struct("*").alias("row"))
    window = Window.partitionBy(id_col).orderBy(
        F.desc(f"row.{content_col}"), F.to_json("row")
    )
    deduplicated_df = (
        lookup_join(wrapped_df, duplicate_ids_df, [id_col], "left_semi")
        .withColumn("place", F.row_number().over(window))
        .filter("place = 1")
    )
    unique_df = lookup_join(wrapped_df, duplicate_ids_df, [id_col], "left_anti")
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))
