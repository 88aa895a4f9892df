"""Exact top-k search by integer inner product over a sharded, impact-ordered index.

Vectors are hash-partitioned into shards by id and indexed once. Queries are grouped into blocks,
each (shard, block) pair is searched in a task of bounded size, and the per-shard results are merged
for each query.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearline.llm.arrays import flatten_lists, list_array, parent_indices, concat_ranges
from yearline.llm.corpus import deduplicate_by_id
from yearline.llm.impact_index import BLOCK_SIZE, ImpactIndex
from yearline.session import checkpoint_rows

MAX_SHARD_ELEMENTS = 2**19
MAX_BLOCK_ELEMENTS = 2**16

# Below this squared norm, the inner product of any two vectors fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18

_SHARD_SCHEMA = """
    shard long, vec_ids array<long>, vectors array<long>, postings array<int>, segments array<long>
"""


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantized to the integer `vector` floor(scale * x).

    A vector is dropped if it is null, contains a null or non-finite element, or is so large that
    its squared norm would overflow 64 bits. Null and duplicate ids are handled by
    `deduplicate_by_id`; other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = deduplicate_by_id(embeddings, "vec_id", "embedding").filter(
        squared_norm < _MAX_SQUARED_NORM
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _compute_num_buckets(vectors: DataFrame, elements_per_bucket: int) -> int:
    """Return the bucket count that gives each bucket's matrix about `elements_per_bucket` cells."""
    total_elements = vectors.agg(
        F.count("*") * F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()[0]
    return max(1, -(-total_elements // elements_per_bucket))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `width` (default: the maximum length)."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[parent_indices(offsets), concat_ranges(0, lengths)] = values
    return matrix[:, :width]


def _index_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    index = ImpactIndex.build(_to_matrix(rows["vector"].combine_chunks()))
    arrays = {
        "vec_ids": rows["vec_id"].to_numpy(),
        "vectors": index.vectors,
        "postings": index.postings.astype(np.int32),
        "segments": index.segments,
    }
    list_columns = {
        name: list_array(array.ravel(), [0, array.size])
        for name, array in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1]} | list_columns)


def build_index(
    vectors: DataFrame, elements_per_shard: int = MAX_SHARD_ELEMENTS
) -> DataFrame:
    """Index the output of `quantize`, returning one row per shard that can be stored as Parquet."""
    sharded = vectors.withColumn(
        "shard", _hash_bucket(_compute_num_buckets(vectors, elements_per_shard))
    )
    return checkpoint_rows(
        sharded.groupBy("shard").applyInArrow(_index_shard, _SHARD_SCHEMA)
    )


def _search_shard(shard_block_pair: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return the top `k` matches in one shard for each query in one block."""
    index_columns = ("vec_ids", "vectors", "postings", "segments")
    vec_ids, vectors, postings, segments = (
        shard_block_pair[name].flatten().to_numpy() for name in index_columns
    )
    vectors = vectors.reshape(len(vec_ids), -1)
    posting_blocks = postings.astype(np.intp).reshape(-1, BLOCK_SIZE)
    index = ImpactIndex(vectors, posting_blocks, segments.reshape(-1, 5))
    query_ids, queries = shard_block_pair["queries"].flatten().flatten()
    results = [
        index.search(query, k) for query in _to_matrix(queries, vectors.shape[1])
    ]
    rows, scores, _ = zip(*results, strict=True)
    return pa.record_batch(
        {
            "query_id": np.repeat(query_ids.to_numpy(), len(rows[0])),
            "vec_id": vec_ids[np.concatenate(rows)],
            "score": np.concatenate(scores),
        }
    )


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    elements_per_block: int = MAX_BLOCK_ELEMENTS,
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Queries must come from `quantize`. Ties are broken by ascending id, and the vector with the
    query's own id is excluded. A query has fewer than `k` matches only if the index has too few
    other vectors. Vectors may differ in length; missing elements are treated as zero.
    """
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = _compute_num_buckets(queries, elements_per_block)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1).cast("long")))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                # Fetch one extra result, since the query may match itself.
                yield _search_shard(batch.slice(row, 1), k + 1)

    query_blocks = (
        queries.groupBy(_hash_bucket(num_blocks).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
        .withColumn("shard", explode_range(num_shards))
    )
    # Each (shard, block) pair is small but CPU-heavy, so AQE must not coalesce the partitions.
    num_partitions = min(
        num_shards * num_blocks,
        int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    join_inputs = (index.withColumn("block", explode_range(num_blocks)), query_blocks)
    index_shards, query_blocks = (
        df.repartition(num_partitions, "shard", "block") for df in join_inputs
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        index_shards.join(query_blocks, ["shard", "block"])
        .mapInArrow(search_batches, "query_id long, vec_id long, score long")
        .filter("query_id != vec_id")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
