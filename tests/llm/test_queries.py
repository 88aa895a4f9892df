"""Tests for named queries on the sample corpus against SQL, the tokenizers library or labels."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import physical_plan
from tests.comparison import assert_matches_definition
from tests.llm.test_packing import assert_packed
from tests.llm.test_tokens import reference_token_ids
from tests.llm.texts import collect_sorted_by_id
from yearline.llm import queries


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.repetition_quality,
        queries.repeated_passage_removal,
        queries.nearest_embeddings,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    assert_matches_definition(result_df, query, sample_dir)
    plan = physical_plan(result_df)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


def test_token_counts_and_digests_match_reference_tokenizer(spark, sample_dir, texts):
    count_rows = collect_sorted_by_id(queries.document_token_counts(spark, sample_dir))
    digest_rows = collect_sorted_by_id(queries.bpe_round_trip(spark, sample_dir))
    expected = reference_token_ids(queries.BYTE_VOCABULARY, list(texts.values()))
    for text, ids, count_row, digest_row in zip(
        texts.values(), expected, count_rows, digest_rows, strict=True
    ):
        assert tuple(count_row.values())[1:] == (
            len(text.encode()),
            len(ids),
            len(ids) > 512,
        )
        payloads = (np.array(ids, "<u4"), text.encode())
        hashes = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        assert tuple(digest_row.values())[1:] == (len(ids), *hashes)


def test_detects_toxicity_in_held_out_documents(spark, sample_dir):
    # The smaller sample has only six toxic documents in its holdout set, too few to measure recall.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert (
        scores.held_out
        == [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id]
    ).all()
    assert (scores.predicted == (scores.score >= 0.5)).all() and scores.score.between(
        0, 1
    ).all()
    holdout = scores[scores.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    assert holdout[holdout.toxic == 1].predicted.mean() >= 0.85
    assert holdout[holdout.toxic == 0].predicted.mean() <= 0.01


def test_packing_uses_minimum_number_of_sequences(spark, sample_dir, texts):
    rows = queries.packed_pieces(spark, sample_dir).toArrow().to_pylist()
    assert assert_packed(rows, texts, 2048) == 0
