"""Tests for learning sentence-level toxicity from document labels, using synthetic toxic words."""

import random

import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
)
from yearline.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)


def _make_text(seed: int, toxic_word: str | None = None, sentences: int = 6) -> str:
    sentence_words = [generate_words(1000 * seed + i, 8) for i in range(sentences)]
    if toxic_word:
        random.Random(seed).choice(sentence_words).insert(3, toxic_word)
    return " ".join(" ".join(words) + "." for words in sentence_words)


def _make_labels_df(spark, ids, labels):
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "toxic": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def model(spark):
    toxic_words = [
        *["zogg"] * 20,
        *(f"blarfy{suffix}" for suffix in generate_words(0, 20)),
        *[None] * 200,
    ]
    texts = [
        _make_text(seed, toxic_word) for seed, toxic_word in enumerate(toxic_words)
    ] + EDGE_CASE_TEXTS
    labels = [int(toxic_word is not None) for toxic_word in toxic_words] + [
        1,
        0,
        None,
        0,
        0,
        0,
    ]
    labels_df = _make_labels_df(
        spark, [*range(len(texts)), 0, None, 999], [*labels, 0, 1, 1]
    )
    docs_df = make_documents_df(spark, texts, toxic="x", bytes="x")
    return train_toxicity(docs_df, labels_df, TrainingConfig(max_documents=120))


def test_toxic_sentence_spans_use_code_point_offsets(spark, model):
    text = "Très calme ici. You ZOGG, really!\nAll is well\nSuch blarfyness here"
    (row,) = collect_sorted_by_id(
        score_toxicity(make_documents_df(spark, [text]), model)
    )
    toxic_sentences = [
        text[span["start"] : span["end"]] for span in row["offending_sentences"]
    ]
    assert toxic_sentences == ["You ZOGG, really!", "Such blarfyness here"]
    first_score, second_score = (span["score"] for span in row["offending_sentences"])
    assert row["score"] == pytest.approx(1 - (1 - first_score) * (1 - second_score))


def test_predictions_are_robust_to_document_length(spark, model):
    long_text = _make_text(7000, sentences=20_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} zogg.", "zogg", "zogg"]
    docs_df = make_documents_df(spark, texts, score="mine", predicted="mine")
    rows = collect_sorted_by_id(score_toxicity(docs_df, model))
    assert [row["predicted"] for row in rows] == [0] * 7 + [1] * 3
    assert [row["score"] for row in rows[:3]] == [0, 0, 0]
    assert collect_sorted_by_id(drop_toxic(docs_df, model)) == collect_sorted_by_id(
        docs_df.filter("doc_id < 7")
    )


@pytest.mark.parametrize("toxic", [[], [0, 0], [1, 1], [None, 1]])
def test_missing_or_single_class_labels_produce_zero_scores(spark, toxic):
    docs_df = make_documents_df(spark, ["some words.", None])
    model = train_toxicity(docs_df, _make_labels_df(spark, range(len(toxic)), toxic))
    assert [
        row["score"] for row in collect_sorted_by_id(score_toxicity(docs_df, model))
    ] == [0, 0]


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        score_toxicity(
            docs_df, train_toxicity(docs_df, _make_labels_df(spark, [1], [1]))
        ).collect()
        == []
    )
