"""Tests for the utilities shared by all corpus operators."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import collect_sorted_by_id, make_documents_df, split_words
from yearline.llm.corpus import deduplicate_by_id, rebatch_by_text_size, expand_struct
from yearline.llm.words import Words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c abé😀", max_size=12), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    word_ids, vocabulary = words.numbered()
    assert vocabulary.take(word_ids).to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.per_text.tolist() == [len(split_words(text)) for text in texts]


@given(TEXTS_STRATEGY, st.integers(1, 30))
@settings(deadline=None)
def test_rebatching_preserves_rows_and_order(texts, size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = rebatch_by_text_size([batch], size)
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_deduplicates_documents_by_id(spark):
    docs = make_documents_df(
        spark, ["a", "b", None, "c", "c", "d", "e"], [1, 1, 1, 2, 2, None, 3], row="x"
    )
    assert collect_sorted_by_id(deduplicate_by_id(docs)) == [
        {"doc_id": doc_id, "text": text, "row": "x"}
        for doc_id, text in enumerate("bce", start=1)
    ]


def test_expand_struct_replaces_matching_columns_and_preserves_dotted_names(spark):
    docs = make_documents_df(spark, ["a"], **{"SCORE": "old", "a.b": "kept"})
    result = expand_struct(docs, F.struct(F.lit(1).alias("score")))
    assert collect_sorted_by_id(result) == [
        {"doc_id": 0, "text": "a", "a.b": "kept", "score": 1}
    ]
