"""Named queries that run each corpus operator over a full table with production parameters.

Large outputs such as texts and token ids are reduced to digests, so that runs can be compared.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearline.llm import bpe, search
from yearline.llm.arrays import flatten_lists
from yearline.llm.corpus import batched_arrow_udf, read_table
from yearline.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from yearline.llm.packing import SequenceConfig, pack_documents
from yearline.llm.quality import evaluate_quality
from yearline.llm.substrings import remove_repeated_passages
from yearline.llm.token_counts import count_tokens
from yearline.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from yearline.llm.vocabulary import load_vocabulary

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and an 85% Jaccard threshold."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=3, percent=85))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, symbol and repetition metrics, and its quality flags."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeat_chars",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages and return word counts and a digest per document."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = count_tokens(docs, load_vocabulary(BYTE_VOCABULARY))
    over_limit = (F.col("n_tokens") > 512).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def _ids_sha256(id_lists: pa.Array) -> pa.Array:
    token_ids, offsets = flatten_lists(id_lists)
    ids_per_doc = np.split(token_ids.astype("<u4"), offsets[1:])[:-1]
    return pa.array(
        [hashlib.sha256(ids).hexdigest() for ids in ids_per_doc], pa.string()
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        batched_arrow_udf(_ids_sha256, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, holding out 20% for testing."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of offending sentences."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.size("offending_sentences").alias("n_offending_sentences"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of every piece."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, SequenceConfig(load_vocabulary(WORD_VOCABULARY)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for every fiftieth `vec_id`."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"))
    return search.top_k(
        search.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )
