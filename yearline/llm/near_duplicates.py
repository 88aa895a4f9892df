"""Near-duplicate clustering with HyperMinHash LSH and exact Jaccard verification.

1. Sketch every text in one scan. Among documents with identical shingle sets, only the one with
   the smallest id proceeds to candidate generation.
2. Bucket documents by LSH band. Buckets with the same smallest document id (the pivot) form a
   *neighbourhood*. Candidate pairs are never materialized.
3. Within each neighbourhood, select candidates by collision-corrected Jaccard estimates. Only
   their texts are fetched and compared, and a task emits at most one edge per document.
4. Split neighbourhoods too large for one task into tiles, which connects most of a large cluster
   in linear time. An exact prefix filter then recovers any edges missed by tiling.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearline.llm import hyperminhash
from yearline.llm.arrays import (
    flatten_texts,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    struct_array,
)
from yearline.llm.corpus import batched_arrow_udf, deduplicate_by_id, expand_struct
from yearline.llm.words import Words, window_hashes
from yearline.operators.components import connected_components
from yearline.operators.joins import broadcast_if_small, lookup_join
from yearline.session import checkpoint_rows

TILE_BYTES = 2 * 2**20

# Per-document overhead added to the text size, which bounds the number of documents in a tile.
_ROW_BYTES = 1024
# Prune a pair only if its estimate is more than this many standard errors below the threshold.
_MARGIN = 6

_SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, registers binary, bands array<long>"
)
_TILE_KEYS = ("pivot", "probe_block", "block")


@dataclass(frozen=True)
class SimilarityConfig:
    """Match documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    `miss_rate` is the approximate LSH false negative rate for a pair exactly at the threshold.
    More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    # Pad each text so that one with fewer than `width` words still yields a single shingle.
    padded_offsets = lengths_to_offsets(words.per_text + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.per_text)] = words.hashes()
    sizes = np.maximum(words.per_text - width + 1, words.per_text > 0)
    shingles = window_hashes(padded, width)[concat_ranges(padded_offsets[:-1], sizes)]
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = shingles[1:] != shingles[:-1]
    is_distinct[offsets[:-1][sizes > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def _sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, offsets = shingle_sets(texts, similarity.shingle_words)
    registers = hyperminhash.sketch(shingles, offsets)
    num_bands, band_width = hyperminhash.choose_band_params(
        similarity.percent / 100, similarity.miss_rate
    )
    band_keys = hyperminhash.band_keys(registers, num_bands, band_width)
    shingles_per_text = (
        shingles[start:end] for start, end in pairwise(offsets.tolist())
    )
    return struct_array(
        n_shingles=np.diff(offsets),
        fingerprint=pa.array(
            map(xxhash.xxh3_128_digest, shingles_per_text), pa.binary()
        ),
        registers=pa.array((row.tobytes() for row in registers), pa.binary()),
        bands=list_array(band_keys.ravel(), np.arange(len(texts) + 1) * num_bands),
    )


def _list_shingles(width: int, texts: pa.Array) -> pa.Array:
    shingles, offsets = shingle_sets(texts, width)
    return list_array(shingles.view(np.int64), offsets)


def _label_components(
    num_rows: int, has_edge: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each row with the smallest index in its component. Visited rows are not retested."""
    roots = np.arange(num_rows)
    unvisited = np.arange(num_rows)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_adjacent = has_edge(frontier.pop(), unvisited)
            roots[unvisited[is_adjacent]] = root
            frontier.extend(unvisited[is_adjacent])
            unvisited = unvisited[~is_adjacent]
    return roots


def _screen_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Split a tile into candidate groups by estimated Jaccard similarity, dropping singletons."""
    tile = tile.sort_by("doc_id")
    sizes = tile["n_shingles"].to_numpy()
    register_bytes, _ = flatten_texts(tile["registers"].combine_chunks())
    registers = register_bytes.view(np.uint16).reshape(len(tile), -1)
    threshold = similarity.percent / 100

    def is_candidate(row: int, other_rows: np.ndarray) -> np.ndarray:
        estimate, num_buckets = hyperminhash.estimate_jaccard(
            registers[row], sizes[row], registers[other_rows], sizes[other_rows]
        )
        return estimate >= threshold - _MARGIN * np.sqrt(
            threshold * (1 - threshold) / num_buckets
        )

    group_ids = _label_components(len(tile), is_candidate)
    grouped = tile.select([*_TILE_KEYS, "doc_id"]).append_column(
        "group", pa.array(group_ids)
    )
    return grouped.filter(np.bincount(group_ids)[group_ids] > 1)


def _verify_candidates(similarity: SimilarityConfig, group: pa.Table) -> pa.Table:
    """Link each document to the smallest id in its component, using exact Jaccard similarity."""
    group = group.sort_by("doc_id")
    shingles, offsets = shingle_sets(
        group["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = np.diff(offsets)
    # Only shingles in two or more documents need a bit; the rest affect only the union size.
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    bit_index = np.cumsum(doc_freqs > 1, dtype=np.uint64)[shingle_ids[is_shared]]
    bitsets = np.zeros(
        (len(group), np.count_nonzero(doc_freqs > 1) // 64 + 1), np.uint64
    )
    np.bitwise_or.at(
        bitsets,
        (parent_indices(offsets)[is_shared], bit_index // 64),
        np.uint64(1) << bit_index % 64,
    )

    def is_similar(row: int, other_rows: np.ndarray) -> np.ndarray:
        overlap = np.bitwise_count(bitsets[other_rows] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        return 100 * overlap >= similarity.percent * (
            sizes[row] + sizes[other_rows] - overlap
        )

    doc_ids = group["doc_id"].to_numpy()
    root_ids = doc_ids[_label_components(len(group), is_similar)]
    return pa.table({"doc_id": doc_ids, "linked_id": root_ids}).filter(
        doc_ids != root_ids
    )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Link each document to the smallest id with the same shingle set, excluding self-loops."""
    fingerprints = sketches.select("doc_id", "fingerprint")
    canonical_ids = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("linked_id"), F.count("*").alias("size")
    )
    duplicates = lookup_join(
        fingerprints, canonical_ids.filter("size > 1"), ["fingerprint"]
    )
    return duplicates.filter("doc_id != linked_id").select("doc_id", "linked_id")


def _band_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return members of non-singleton LSH buckets, keyed by pivot. Only the pivot is a probe."""
    doc_bands = sketches.select("doc_id", "weight", F.explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    members = lookup_join(doc_bands, buckets.filter("size > 1"), ["band"])
    is_probe = F.col("doc_id") == F.col("pivot")
    return members.select(
        "pivot", "doc_id", "weight", is_probe.alias("is_probe")
    ).distinct()


def _with_block_counts(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Add each neighbourhood's block counts: `blocks` for members, `probe_blocks` for probes."""

    def count_blocks(weight: Column) -> Column:
        return F.least(F.ceil(F.sum(weight) / tile_bytes), F.count(weight))

    members = checkpoint_rows(members)
    block_counts = members.groupBy("pivot").agg(
        count_blocks(F.col("weight")).alias("blocks"),
        count_blocks(F.when(F.col("is_probe"), F.col("weight"))).alias("probe_blocks"),
    )
    return lookup_join(members, block_counts, ["pivot"])


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Split neighbourhoods into tiles of bounded size so every probe-member pair shares a tile."""
    member_hash = F.xxhash64("pivot", "doc_id")
    num_blocks = F.col("blocks")
    num_probe_blocks = F.col("probe_blocks")

    def make_tile_key(probe_block, block):
        return F.struct(probe_block.alias("probe_block"), block.alias("block"))

    member_tiles = F.transform(
        F.sequence(F.lit(0), num_probe_blocks - 1),
        lambda i: make_tile_key(i, F.pmod(member_hash, num_blocks)),
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), num_blocks - 1),
        lambda i: make_tile_key(F.pmod(member_hash, num_probe_blocks), i),
    )
    tiles = F.when(F.col("is_probe"), F.concat(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    return members.select("pivot", "doc_id", F.inline(tiles))


def _find_candidate_groups(
    members: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find groups of candidate duplicates within each tile by comparing sketches."""
    return (
        _assign_tiles(members)
        .repartition("doc_id")
        .distinct()
        .join(sketches.select("doc_id", "n_shingles", "registers"), "doc_id")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _screen_tile(similarity, tile),
            "pivot long, probe_block long, block long, doc_id long, group long",
        )
    )


def _verified_edges(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each candidate group and return edges that span its connected components."""
    return (
        texts.join(candidates, "doc_id")
        .groupBy(*_TILE_KEYS, "group")
        .applyInArrow(
            lambda group: _verify_candidates(similarity, group),
            "doc_id long, linked_id long",
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _unresolved_documents(members: DataFrame) -> DataFrame:
    """Return the documents in neighbourhoods that still span multiple components."""
    has_multiple_components = F.min("component_id") != F.max("component_id")
    pivots = (
        members.groupBy("pivot")
        .agg(has_multiple_components.alias("mixed"))
        .filter("mixed")
    )
    return (
        lookup_join(members, pivots, ["pivot"])
        .select("doc_id", "weight", "component_id")
        .distinct()
    )


def _prefix_neighbourhoods(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build neighbourhoods by prefix filtering so every cross-component edge includes a probe.

    With shingles ordered by ascending document frequency, the overlap of two documents is bounded
    by either one's `reach`: the length of its suffix starting at their first shared shingle (Xiao
    et al., 2008). Shingles common to a large cluster sort last, so they generate candidates only
    among documents with little unique content.
    """
    percent = similarity.percent
    size = F.col("size")
    suffix_length = F.col("reach")
    shingles = batched_arrow_udf(
        partial(_list_shingles, similarity.shingle_words), "array<long>"
    )("text")
    postings = docs.withColumn("shingle", F.explode(shingles)).drop("text")
    doc_window = Window.partitionBy("doc_id")
    prefixes = checkpoint_rows(
        lookup_join(postings, postings.groupBy("shingle").count(), ["shingle"])
        .withColumn(
            "reach", F.row_number().over(doc_window.orderBy(F.desc("count"), "shingle"))
        )
        .withColumn("size", F.count("*").over(doc_window))
        .filter(
            (F.col("count") > 1) & (100 * suffix_length.cast("long") >= percent * size)
        )
    )
    min_sizes = prefixes.groupBy("shingle").agg(F.min("size").alias("smallest"))
    candidate_postings = lookup_join(prefixes, min_sizes, ["shingle"]).filter(
        (100 + percent) * suffix_length.cast("long")
        >= percent * (size + F.col("smallest"))
    )
    buckets = (
        candidate_postings.groupBy("shingle", "component_id")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("members"))
        .groupBy("shingle")
        .agg(
            F.min("first").alias("pivot"),
            F.max(F.struct("members", "component_id"))["component_id"].alias("largest"),
            F.count("*").alias("components"),
        )
    )
    return (
        lookup_join(candidate_postings, buckets.filter("components > 1"), ["shingle"])
        .groupBy("pivot", "doc_id", "weight")
        .agg(F.max(F.col("component_id") != F.col("largest")).alias("is_probe"))
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = expand_struct(
        texts,
        batched_arrow_udf(partial(_sketch_texts, similarity), _SKETCH_SCHEMA)("text"),
    )
    weight = F.octet_length("text").cast("long") + _ROW_BYTES
    sketches = checkpoint_rows(sketched.withColumn("weight", weight).drop("text"))

    non_empty = sketches.filter("n_shingles > 0")
    exact_edges = checkpoint_rows(_exact_duplicate_edges(non_empty))
    # Below this size, a shingle set can only reach the threshold with an identical set.
    has_min_size = (100 - similarity.percent) * F.col(
        "n_shingles"
    ) >= similarity.percent
    unique_sketches = non_empty.filter(has_min_size).join(
        exact_edges, "doc_id", "left_anti"
    )
    members = _with_block_counts(_band_neighbourhoods(unique_sketches), tile_bytes)
    candidates = checkpoint_rows(_find_candidate_groups(members, sketches, similarity))
    multi_block_members = members.filter("blocks > 1")
    # This is the only join against the full corpus.
    required_ids = (
        candidates.select("doc_id")
        .union(multi_block_members.select("doc_id"))
        .distinct()
    )
    texts = checkpoint_rows(
        texts.join(broadcast_if_small(required_ids), "doc_id", "left_semi")
    )
    components = connected_components(
        _verified_edges(candidates, texts, similarity).union(exact_edges)
    )

    if not multi_block_members.isEmpty():
        components = checkpoint_rows(components)
        unresolved = _unresolved_documents(
            _with_component(multi_block_members, components)
        )
        prefix_members = _prefix_neighbourhoods(
            texts.join(unresolved, "doc_id"), similarity
        )
        candidates = _find_candidate_groups(
            _with_block_counts(prefix_members, tile_bytes), sketches, similarity
        )
        missed_edges = _verified_edges(candidates, texts, similarity)
        components = connected_components(components.union(missed_edges))

    groups = _with_component(sketches.select("doc_id", "n_shingles"), components)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    There is one row per document. `component_id` is the smallest id in the connected component,
    and that document is kept. Only ASCII letters are lower-cased. A text shorter than one shingle
    counts as a single shingle; a null or blank text has none and matches nothing. Texts are never
    truncated. Null and duplicate ids are handled by `deduplicate_by_id`; other columns are ignored.
    `tile_bytes` bounds the text that a task compares at once and does not affect the result.
    """
    return _cluster_documents(deduplicate_by_id(docs), similarity, tile_bytes)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by `near_duplicate_groups`, preserving all input columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _cluster_documents(docs, similarity, TILE_BYTES)
        .filter("NOT kept")
        .select("doc_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids).alias("dropped")
    return docs.alias("docs").join(
        duplicate_ids, F.expr("docs.doc_id = dropped.doc_id"), "left_anti"
    )
