"""Pipeline tests on a synthetic corpus that exercises all five stages."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.test_packing import assert_packed
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
)

SHARED_PASSAGE = generate_words(900, 60)
CLEAN_DOCS = {doc_id: generate_words(doc_id, 80) for doc_id in range(100)} | {
    100: generate_words(100, 30_000)
}
# "zogg" is a placeholder for a toxic word.
TOXIC_DOCS = {
    doc_id: [*generate_words(doc_id, 40), "zogg"] for doc_id in range(200, 230)
}
EDGE_CASE_DOCS = {
    300: generate_words(300, 10) * 9,
    301: CLEAN_DOCS[0],
    302: CLEAN_DOCS[1][:-1],
    303: generate_words(303, 70) + SHARED_PASSAGE,
    304: SHARED_PASSAGE + generate_words(304, 70),
}


def _write_corpus(output_dir, texts: dict[int, str | None]) -> str:
    ids = pa.array(texts, pa.int64())
    columns = {
        "doc_id": ids,
        "text": pa.array(texts.values(), pa.string()),
        "lang": pa.nulls(len(ids), pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for text in texts.values()], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    labels = pa.array([int(doc_id in TOXIC_DOCS) for doc_id in texts], pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": labels}), output_dir / "labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    texts = {
        doc_id: " ".join(words)
        for doc_id, words in (CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS).items()
    }
    return _write_corpus(
        tmp_path_factory.mktemp("corpus"), texts | dict(enumerate(EDGE_CASE_TEXTS, 400))
    )


def test_pipeline_packs_only_clean_text_and_skips_completed_stages(
    spark, corpus_dir, tmp_path
):
    expected = {doc_id: " ".join(words) for doc_id, words in CLEAN_DOCS.items()}
    expected |= {doc_id: " ".join(generate_words(doc_id, 70)) for doc_id in (303, 304)}
    corpus_pipeline.main([corpus_dir, str(tmp_path)])
    first_run_paths = set(tmp_path.rglob("*"))
    placements_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    assert_packed(placements_df.toArrow().to_pylist(), expected, 2048)
    assert set(tmp_path.rglob("*")) == first_run_paths


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_clean_rows(spark, corpus_dir, stage):
    conflicting_columns = dict.fromkeys(
        ["score", "kept", "n_words", "n_removed", "component_id", "row"], "x"
    )
    texts = [CLEAN_DOCS[0], *[CLEAN_DOCS[1]] * 2, None, "no id"]
    docs_df = make_documents_df(spark, texts, [0, 1, 1, 2, None], **conflicting_columns)
    result_df = stage(spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_by_id(result_df)[:2] == collect_sorted_by_id(docs_df)[:2]


def test_substring_dedup_updates_n_chars(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").filter(
        "doc_id IN (303, 304)"
    )
    for row in collect_sorted_by_id(
        corpus_pipeline.substring_dedup(spark, docs_df, corpus_dir)
    ):
        assert (len(row["text"].split()), row["n_chars"]) == (70, len(row["text"]))


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write_corpus(tmp_path, {})).collect() == []
