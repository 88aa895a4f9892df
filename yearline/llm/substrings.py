"""Exact substring deduplication across a corpus, using difference-cover anchors.

For any shift, a difference cover modulo a period contains two residues that differ by that shift.
So if a window occurs twice, there is an offset within one period of its start whose document
position is on the cover in *both* occurrences. It is therefore enough to hash the short anchors
that start on the cover: a quarter of all positions for 35-word windows.

Duplicate anchors are then expanded to the windows that contain them. Windows are grouped by 96-bit
fingerprint rather than compared pairwise, so a passage in a million documents generates no pairs.
The texts are shuffled once, by id, and every later step reuses that partitioning.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearline.llm.arrays import (
    SPANS_SCHEMA,
    count_true_per_list,
    spans_to_mask,
    flatten_lists,
    hash_pairs,
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    concat_ranges,
    find_true_runs,
    mask_to_span_lists,
    struct_array,
    text_array,
)
from yearline.llm.corpus import (
    batched_arrow_udf,
    deduplicate_by_id,
    rebatch_by_text_size,
)
from yearline.llm.words import Words, window_hashes
from yearline.operators.joins import lookup_join

# Perfect difference sets by period: the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Number of fingerprints a task buffers and checks for duplicates before the shuffle.
_LOCAL_DEDUP_ROWS = 2**18

_REMOVAL_SCHEMA = (
    f"text string, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}"
)


@dataclass(frozen=True)
class AnchorConfig:
    """Difference-cover period and anchor length for a given window length."""

    window: int

    @property
    def period(self) -> int:
        """The longest period that keeps anchors selective (at least a third of the window)."""
        return max(p for p in DIFFERENCE_COVERS if 3 * (p - 1) <= 2 * self.window)

    @property
    def anchor(self) -> int:
        """Anchor length in words: the longest that fits in the window at any start offset."""
        return self.window - self.period + 1


def _build_fingerprint_table(
    docs: pa.RecordBatch, words: Words, indices: np.ndarray, **keys: np.ndarray
) -> pa.Table:
    """Build one row per selected word with its document id, position and fingerprints."""
    doc_indices = parent_indices_at(indices, words.offsets)
    columns = {name: hashes[indices].view(np.int64) for name, hashes in keys.items()}
    start = (indices - words.offsets[doc_indices]).astype(np.int32)
    return pa.table(
        columns | {"start": start, "doc_id": docs["doc_id"].take(doc_indices)}
    )


def _count_remaining_words(words: Words) -> np.ndarray:
    """Count the words from each word to the end of its text, inclusive."""
    return np.repeat(words.offsets[1:], words.per_text) - np.arange(len(words))


def _to_batch_positions(words: Words, positions: pa.Array) -> np.ndarray:
    """Convert per-text word positions to word indices within the batch."""
    starts, offsets = flatten_lists(positions)
    return words.offsets[parent_indices(offsets)] + starts


def _fingerprint_anchors(anchoring: AnchorConfig, docs: pa.RecordBatch) -> pa.Table:
    words = Words.of(docs["text"])
    cover = np.isin(np.arange(anchoring.period), DIFFERENCE_COVERS[anchoring.period])
    on_cover = cover[concat_ranges(0, words.per_text) % anchoring.period]
    has_window = np.repeat(words.per_text >= anchoring.window, words.per_text)
    indices = np.flatnonzero(
        on_cover & has_window & (_count_remaining_words(words) >= anchoring.anchor)
    )
    return _build_fingerprint_table(
        docs, words, indices, anchor=window_hashes(words.hashes(), anchoring.anchor)
    )


def _fingerprint_candidate_windows(
    anchoring: AnchorConfig, docs: pa.RecordBatch
) -> pa.Table:
    """Fingerprint the windows that contain one of the duplicate anchors listed in `starts`."""
    words = Words.of(docs["text"])
    anchors = _to_batch_positions(words, docs["starts"])
    is_candidate = spans_to_mask(
        np.maximum(anchors - anchoring.period + 1, 0), anchors + 1, len(words)
    )
    indices = np.flatnonzero(
        is_candidate & (_count_remaining_words(words) >= anchoring.window)
    )
    hashes = words.hashes()
    high, low = (
        window_hashes(hash_pairs(hashes, seed), anchoring.window) for seed in (1, 2)
    )
    return _build_fingerprint_table(docs, words, indices, high=high << 32, low=low)


def _mark_local_duplicates(table: pa.Table, keys: list[str]) -> pa.Table:
    """Set `settled` on rows whose fingerprint is duplicated within this table.

    One representative row keeps the fingerprint so that rows from other tasks can match it. The
    rest are rekeyed by document id, which spreads hot keys across partitions to avoid skew.
    """
    table = table.take(np.argsort(table[keys[-1]].to_numpy(), kind="stable"))
    columns = {name: table[name].to_numpy() for name in table.column_names}
    matches_prev = np.zeros(len(table) + 1, bool)
    matches_prev[1:-1] = np.all(
        [columns[key][1:] == columns[key][:-1] for key in keys], axis=0
    )
    rekeyed = {
        key: np.where(matches_prev[:-1], columns["doc_id"], columns[key])
        for key in keys
    }
    marked = pa.table(
        columns | rekeyed | {"settled": matches_prev[:-1] | matches_prev[1:]}
    )
    # Rows compress much better when sorted in document order.
    return marked.sort_by([("doc_id", "ascending"), ("start", "ascending")])


def _rebatch_tables(tables: Iterable[pa.Table], min_rows: int) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for table in tables:
        buffer.append(table)
        num_rows += len(table)
        if num_rows >= min_rows:
            yield pa.concat_tables(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_tables(buffer)


def _find_duplicate_positions(
    docs: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], pa.Table],
    keys: list[str],
) -> DataFrame:
    """Return each document's `starts` of fingerprints that occur more than once in `docs`."""

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_tables(
            map(fingerprint_fn, rebatch_by_text_size(batches)), _LOCAL_DEDUP_ROWS
        ):
            yield from _mark_local_duplicates(table, keys).to_batches(2**16)

    # This column order keeps incompressible bytes adjacent, which reduces the shuffle size.
    fields = [
        *(f"{key} long" for key in keys),
        "start int",
        "doc_id long",
        "settled boolean",
    ]
    # Sort so that a task retried after executor loss picks the same representative rows.
    return (
        docs.sortWithinPartitions("doc_id")
        .mapInArrow(fingerprint_partition, ", ".join(fields))
        .withColumn("occurrences", F.count("*").over(Window.partitionBy(*keys)))
        .filter("settled OR occurrences > 1")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
    )


def _find_duplicate_docs(texts: DataFrame) -> DataFrame:
    """Find documents with identical text, flagging the lowest id in each group as `is_first`."""
    digests = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    duplicates = lookup_join(digests, groups.filter("size > 1"), ["digest"])
    return duplicates.select(
        "doc_id", (F.col("doc_id") == F.col("first")).alias("is_first")
    )


def _remove_spans(
    window: int, texts: pa.Array, positions: pa.Array, is_copy: pa.Array
) -> pa.Array:
    words = Words.of(texts)
    starts = _to_batch_positions(words, positions)
    remove_all = is_copy.to_numpy(zero_copy_only=False) & (words.per_text >= window)
    removed_words = spans_to_mask(starts, starts + window, len(words)) | np.repeat(
        remove_all, words.per_text
    )

    # Remove each passage together with its trailing whitespace.
    run_starts, run_ends = find_true_runs(removed_words, words.offsets)
    text_ends = words.byte_offsets[parent_indices_at(run_starts, words.offsets) + 1]
    span_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_ends], text_ends
    )
    removed_bytes = np.zeros(len(words.data), bool)
    removed_bytes[
        concat_ranges(words.starts[run_starts], span_ends - words.starts[run_starts])
    ] = True
    lengths = np.diff(words.byte_offsets) - count_true_per_list(
        removed_bytes, words.byte_offsets
    )
    cleaned = text_array(words.data[~removed_bytes], lengths_to_offsets(lengths)).cast(
        texts.type
    )
    return struct_array(
        text=pc.if_else(texts.is_valid(), cleaned, texts),
        n_words=words.per_text,
        n_removed=count_true_per_list(removed_words, words.offsets),
        removed_spans=mask_to_span_lists(removed_words, words.offsets),
    )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from `text` every run of `window` consecutive words that occurs more than once.

    Duplicates are detected on the original input and all occurrences are removed, including those
    within one document. The remaining text keeps its whitespace. Adds or overwrites `n_words`
    (before removal), `n_removed` and `removed_spans` (word ranges); other columns are preserved.

    Null texts stay null, texts shorter than the window are unchanged, and a text that loses all its
    words is kept as a blank row. Long texts are not truncated. Null and duplicate ids are handled
    by `deduplicate_by_id`, so a row delivered twice does not count as a repeat of itself.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    anchoring = AnchorConfig(window)
    docs = deduplicate_by_id(docs)
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    source_texts = docs.select(doc_id, F.col("text").cast("string"))
    # Exact duplicates can skip the search, but one per group is needed for other documents to match.
    texts = source_texts.join(_find_duplicate_docs(source_texts), "doc_id", "left")
    unique_texts = texts.filter(F.coalesce("is_first", F.lit(True)))

    anchors = _find_duplicate_positions(
        unique_texts, partial(_fingerprint_anchors, anchoring), ["anchor"]
    )
    candidates = source_texts.join(anchors, "doc_id")
    windows = _find_duplicate_positions(
        candidates, partial(_fingerprint_candidate_windows, anchoring), ["high", "low"]
    )

    passthrough = docs.drop("text", "n_words", "n_removed", "removed_spans")
    result_col = batched_arrow_udf(partial(_remove_spans, window), _REMOVAL_SCHEMA)(
        "text", "starts", F.col("is_first").isNotNull()
    )
    return (
        texts.join(windows, "doc_id", "left")
        .join(passthrough.select(doc_id, F.struct("*").alias("row")), "doc_id")
        .select("row.*", F.inline(F.array(result_col)))
    )
