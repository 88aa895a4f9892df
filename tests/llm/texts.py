"""Synthetic test data and brute-force reference implementations of the corpus operators."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "Ünï cödé   😀 \x00", "a\r\nb\x0bc\x0cd"]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, length: int) -> list[str]:
    """Generate reproducible random words. In practice, different seeds share no passages."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeiouklmnprst", k=rng.randint(2, 8)))
        for _ in range(length)
    ]


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: str
) -> DataFrame:
    """Build a DataFrame from texts or word lists, plus constant columns. IDs default to 0..n-1."""
    joined_texts = [
        " ".join(text) if isinstance(text, list) else text for text in texts
    ]
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(joined_texts, pa.string()),
    }
    constant_columns = {
        name: pa.array([value] * len(texts), pa.string())
        for name, value in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns | constant_columns))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by doc_id."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def split_words(text: str | list | None) -> list[str]:
    """Split text on ASCII whitespace. Word lists are returned unchanged."""
    return (
        text if isinstance(text, list) else re.findall(r"[^\x20\x09-\x0D]+", text or "")
    )


def word_ngrams(words: list, ngram_size: int) -> list[tuple]:
    """Return all word n-grams of the given size."""
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def duplicate_positions(word_lists: list[list], ngram_size: int) -> list[set[int]]:
    """Return each word list's positions covered by n-grams occurring more than once in the corpus."""
    ngram_counts = Counter(
        ngram for words in word_lists for ngram in word_ngrams(words, ngram_size)
    )
    return [
        {
            pos
            for start, ngram in enumerate(word_ngrams(words, ngram_size))
            if ngram_counts[ngram] > 1
            for pos in range(start, start + ngram_size)
        }
        for words in word_lists
    ]


def span_positions(spans: list[dict]) -> set[int]:
    """Return the positions covered by the given half-open spans."""
    return {pos for span in spans for pos in range(span["start"], span["end"])}


def shingles(text: str | list | None, shingle_size: int) -> set[tuple]:
    """Return the text's set of word shingles after ASCII lowercasing."""
    words = [word.translate(_ASCII_LOWER) for word in split_words(text)]
    return set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()


def brute_force_components(
    texts: list, shingle_size: int, threshold_percent: int
) -> list[int]:
    """Return the lowest index in each text's connected component, using all-pairs Jaccard similarity."""
    shingle_sets, labels = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = (
                labels
                if low == high
                else [low if label == high else label for label in labels]
            )
    return labels
