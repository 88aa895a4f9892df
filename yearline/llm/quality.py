"""Document quality filters, with repetition measured on a word-level suffix array per document."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearline.llm.arrays import (
    SPANS_SCHEMA,
    count_true_per_list,
    spans_to_mask,
    parent_indices_at,
    mask_to_span_lists,
    struct_array,
    totals,
)
from yearline.llm.corpus import batched_arrow_udf, expand_struct
from yearline.llm.suffix_arrays import find_maximal_repeats
from yearline.llm.words import Words

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

_METRICS_SCHEMA = f"""
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    repeat_chars long, longest_repeat long, repeat_spans {SPANS_SCHEMA}
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. All bounds are inclusive."""

    # Minimum length of a repeated passage, in words. Every occurrence counts as repeated.
    repeat_words: int = 8
    # Base rules: minimum word count and maximum percentage of words in repeated passages.
    min_words: int = 20
    max_repeat_word_percent: int = 30
    # Maximum percentage of word characters in repeated passages, and maximum repeat length (words).
    max_covered_percent: int = 25
    max_longest_repeat: int = 200


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {"text": pc.list_parent_indices(line_lists), "line": line_lists.flatten()}
    )
    lines = lines.filter(pc.match_substring_regex(lines["line"], r"[^\x20\x09-\x0D]"))
    distinct_lines = lines.group_by(["text", "line"], use_threads=False).aggregate([])
    total_counts, distinct_counts = (
        np.bincount(table["text"].to_numpy(), minlength=len(texts))
        for table in (lines, distinct_lines)
    )
    return total_counts - distinct_counts


def _compute_metrics(repeat_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    is_continuation = (words.data & 0xC0) == 0x80
    chars_per_word = (
        words.ends
        - words.starts
        - count_true_per_list(is_continuation, np.append(0, words.ends))
    )

    starts, lengths = find_maximal_repeats(words.numbered()[0], words.offsets)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, parent_indices_at(starts, words.offsets), lengths)
    has_min_length = lengths >= repeat_words
    is_repeated = spans_to_mask(
        starts[has_min_length], (starts + lengths)[has_min_length], len(words)
    )
    return struct_array(
        n_words=words.per_text,
        word_chars=totals(chars_per_word, words.offsets),
        n_symbols=count_true_per_list(_IS_SYMBOL[words.data], words.byte_offsets),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=count_true_per_list(is_repeated, words.offsets),
        repeat_chars=totals(chars_per_word * is_repeated, words.offsets),
        longest_repeat=longest_repeat,
        repeat_spans=mask_to_span_lists(is_repeated, words.offsets),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each row's full `text`, plus the `base_failed` and `kept` flags.

    `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`) and
    `n_dup_lines` describe the text. `repeat_spans` are the word ranges covered by repeated
    passages, `n_repeat_words` and `repeat_chars` give their size, and `longest_repeat` is in words.

    A null text is treated as empty: all metrics are 0 and it fails the minimum word count. Rows are
    evaluated independently, regardless of id and without a shuffle, so duplicate rows get identical
    results. Input columns are preserved unless they share a name with an output column.
    """
    metrics_udf = batched_arrow_udf(
        partial(_compute_metrics, rules.repeat_words), _METRICS_SCHEMA
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_word_percent * F.col("n_words")
    )
    is_repetitive = (F.col("longest_repeat") > rules.max_longest_repeat) | (
        100 * F.col("repeat_chars") > rules.max_covered_percent * F.col("word_chars")
    )
    with_metrics = expand_struct(docs, metrics_udf(F.col("text").cast("string")))
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass `evaluate_quality`, unchanged."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    return evaluate_quality(wrapped, rules).filter("kept").select("row.*")
