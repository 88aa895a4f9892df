"""Toxicity classification by multiple-instance learning: a document is toxic if any sentence is.

Each sentence gets a logistic score from its words and word stems, and a document's score is the
noisy-OR of its sentence scores. Only documents are labelled, but the fitted sentence scores locate
the toxic content. Weights are non-negative, so non-toxic text cannot offset an insult.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearline.llm.arrays import (
    flatten_lists,
    flatten_texts,
    list_array,
    hash_pairs,
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    struct_array,
)
from yearline.llm.corpus import (
    SLICE_SIZE,
    batched_arrow_udf,
    deduplicate_by_id,
    rebatch_by_text_size,
    expand_struct,
)
from yearline.llm.words import Words, text_hashes
from yearline.session import checkpoint_rows

THRESHOLD = 0.5

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿‘’“”„…"
_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
_STEM_BYTES = range(3, 9)

# A feature is a candidate if it is at least this many times as frequent in toxic documents as in
# others, and its likelihood-ratio statistic reaches the critical value for p = 0.001.
_MIN_ENRICHMENT = 4
_MIN_ASSOCIATION = 10.8
# Additive smoothing: the pseudocount of typical documents added to each feature.
_SMOOTHING = 1.0
# A feature is common if it occurs in at least this fraction and this number of toxic documents.
_COMMON_FEATURE_RATIO = 0.05
_MIN_SUPPORT = 4
_TRAINING_STEPS = 300

_BAG_SCHEMA = "sentences long, holders array<int>, held array<int>"
_SCORES_SCHEMA = """
    score double, predicted int,
    offending_sentences array<struct<start: bigint, end: bigint, score: double>>
"""


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for fitting the model on a sample of labelled, untruncated documents.

    Each class is sampled by id hash, up to `max_documents` and `max_bytes` of text. `shrinkage` is
    the L2 penalty that pulls each weight towards its feature's univariate prior; without it, an
    insult that only ever co-occurs with others would be explained away.
    """

    max_documents: int = 4000
    max_bytes: int = 12 * 2**20
    max_features: int = 20_000
    shrinkage: float = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic model: baseline sentence log-odds plus a weight for each feature hash."""

    bias: float
    features: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class _Sentences:
    """The sentences in a batch of texts, stored as word offsets."""

    words: Words
    word_offsets: np.ndarray
    # Each word's row index in `features`. A row holds a distinct word's hash and stem hashes, or 0.
    numbers: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        words = Words.of(texts)
        is_start = np.zeros(len(words) + 1, bool)
        is_start[1:] = _IS_SENTENCE_END[words.data[words.ends - 1]]
        is_start[
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        ] = True
        is_start[words.offsets] = True
        word_ids, distinct_words = words.numbered()
        return cls(
            words,
            np.flatnonzero(is_start),
            word_ids,
            _hash_word_features(distinct_words),
        )

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each sentence."""
        return parent_indices_at(self.word_offsets[:-1], self.words.offsets)

    def holding(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) matches as two parallel arrays."""
        lookup = (
            pc.index_in(self.features.ravel(), pa.array(features))
            .fill_null(-1)
            .to_numpy()
        )
        lookup = lookup.reshape(self.features.shape)
        matched_words = np.flatnonzero((lookup >= 0).any(axis=1)[self.numbers])
        feature_indices = lookup[self.numbers[matched_words]]
        pairs = (
            parent_indices_at(matched_words, self.word_offsets)[:, None] * len(features)
            + feature_indices
        )
        return np.divmod(np.unique(pairs[feature_indices >= 0]), max(len(features), 1))


def _hash_word_features(distinct_words: pa.Array) -> np.ndarray:
    normalized = pc.utf8_lower(pc.utf8_trim(distinct_words, _PUNCTUATION))
    data, offsets = flatten_texts(normalized)
    data = np.append(data, np.zeros(_STEM_BYTES.stop, np.uint8))
    lengths = np.diff(offsets)
    prefixes = (
        np.lib.stride_tricks.sliding_window_view(data, 8)[offsets[:-1]]
        .view("<u8")
        .ravel()
    )
    stems = (
        hash_pairs(prefixes << (64 - 8 * size), size) * (lengths >= size)
        for size in _STEM_BYTES
    )
    return np.stack([text_hashes(normalized) * (lengths > 0), *stems], axis=1).view(
        np.int64
    )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Return a bounded stratified sample with `doc_id`, `toxic` and sample weight `stands_for`."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sizes = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
    )
    labelled = checkpoint_rows(sizes.join(doc_labels.dropna(), "doc_id"))
    class_counts = dict(labelled.groupBy("toxic").count().collect())

    def sample_class(toxic: bool) -> pa.Table:
        eligible = labelled.filter(f"toxic = {toxic} AND bytes <= {config.max_bytes}")
        candidates = (
            eligible.orderBy(F.xxhash64("doc_id")).limit(config.max_documents).toArrow()
        )
        sample = candidates.filter(
            np.cumsum(candidates["bytes"].to_numpy()) <= config.max_bytes
        )
        sample_weights = np.full(
            len(sample), class_counts.get(toxic, 0) / max(len(sample), 1)
        )
        return sample.append_column("stands_for", pa.array(sample_weights))

    return pa.concat_tables([sample_class(False), sample_class(True)])


def _count_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's total and toxic document frequencies, per batch."""
    for batch in rebatch_by_text_size(batches, SLICE_SIZE // 2):
        sentences = _Sentences.of(batch["text"])
        features = sentences.features[sentences.numbers]
        text_indices = np.repeat(
            parent_indices(sentences.words.offsets), features.shape[1]
        )
        pairs = pa.table({"feature": features.ravel(), "text": text_indices}).filter(
            features.ravel() != 0
        )
        pairs = pairs.group_by(["feature", "text"], use_threads=False).aggregate([])
        pairs = pairs.append_column(
            "toxic", batch["toxic"].cast(pa.int64()).take(pairs["text"])
        )
        by_feature = pairs.group_by("feature", use_threads=False)
        yield from by_feature.aggregate(
            [("text", "count"), ("toxic", "sum")]
        ).to_batches()


def _log_likelihood(successes: Column, trials: int) -> Column:
    success_term, failure_term = (
        F.when(count > 0, count * F.log(count / trials)).otherwise(0)
        for count in (successes, trials - successes)
    )
    return success_term + failure_term


def _select_features(
    examples: DataFrame, num_toxic: int, num_docs: int, limit: int
) -> pa.Table:
    """Return each `feature` significantly enriched in toxic documents, with its `prior` weight.

    The prior is the smoothed log-odds that a document with the feature is toxic, floored at 0.
    A rare feature's odds may be due to chance or to duplicates of one document, so its prior is 0
    and its weight must be learned in training.
    """
    doc_freq = F.sum("text_count")
    toxic_freq = F.sum("toxic_sum")
    association = 2 * (
        _log_likelihood(toxic_freq, num_toxic)
        + _log_likelihood(doc_freq - toxic_freq, num_docs - num_toxic)
        - _log_likelihood(doc_freq, num_docs)
    )
    odds = (toxic_freq + _SMOOTHING * num_toxic / num_docs) / (
        doc_freq - toxic_freq + _SMOOTHING
    )
    is_enriched = (
        toxic_freq * (num_docs - num_toxic)
        >= _MIN_ENRICHMENT * (doc_freq - toxic_freq) * num_toxic
    )
    is_common = (toxic_freq >= _COMMON_FEATURE_RATIO * num_toxic) & (
        toxic_freq >= _MIN_SUPPORT
    )
    return (
        examples.mapInArrow(
            _count_doc_frequencies, "feature long, text_count long, toxic_sum long"
        )
        .groupBy("feature")
        .agg(
            F.when(is_enriched, association).alias("association"),
            F.greatest(F.when(is_common, F.log(odds)), F.lit(0.0)).alias("prior"),
        )
        .filter(F.col("association") >= _MIN_ASSOCIATION)
        .orderBy(F.desc("association"), "feature")
        .limit(limit)
        .toArrow()
    )


def _build_feature_bags(features: np.ndarray, texts: pa.Array) -> pa.Array:
    """Encode each text as its sentence count and its (sentence index, feature index) pairs."""
    sentences = _Sentences.of(texts)
    sentence_offsets = np.searchsorted(sentences.word_offsets, sentences.words.offsets)
    sentence_indices, feature_indices = sentences.holding(features)
    pair_offsets = np.searchsorted(sentence_indices, sentence_offsets)
    return struct_array(
        sentences=np.diff(sentence_offsets),
        holders=list_array(
            (sentence_indices - sentence_offsets[parent_indices(pair_offsets)]).astype(
                np.int32
            ),
            pair_offsets,
        ),
        held=list_array(feature_indices.astype(np.int32), pair_offsets),
    )


def _fit_noisy_or(
    bags: pa.Table, priors: np.ndarray, shrinkage: float
) -> tuple[float, np.ndarray]:
    """Fit the bias and weights by maximizing the regularized likelihood with projected Adam."""
    sentence_offsets = lengths_to_offsets(bags["sentences"].to_numpy())
    text_indices = parent_indices(sentence_offsets)
    (local_indices, pair_offsets), (feature_indices, _) = (
        flatten_lists(bags[name].combine_chunks()) for name in ("holders", "held")
    )
    sentence_indices = local_indices + sentence_offsets[parent_indices(pair_offsets)]
    is_toxic = bags["toxic"].to_numpy()
    sample_weights = bags["stands_for"].to_numpy()
    sample_weights = sample_weights / sample_weights.mean()

    # The last parameter is the bias.
    parameters = np.append(priors + 1, -7.0)
    exp_avg = np.zeros_like(parameters)
    exp_avg_sq = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        logits = parameters[-1] + np.bincount(
            sentence_indices, parameters[feature_indices], len(text_indices)
        )
        hazards = np.logaddexp(0, logits)
        text_hazards = np.bincount(text_indices, hazards, len(bags)).clip(1e-12, 50)
        text_grad = sample_weights * np.where(is_toxic, -1 / np.expm1(text_hazards), 1)
        sentence_grad = text_grad[text_indices] * -np.expm1(-hazards)
        feature_grad = np.bincount(
            feature_indices, sentence_grad[sentence_indices], len(priors)
        )
        gradient = np.append(
            feature_grad + shrinkage * (parameters[:-1] - priors), sentence_grad.sum()
        )

        exp_avg = 0.9 * exp_avg + 0.1 * gradient
        exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * gradient**2
        direction = (
            exp_avg / (1 - 0.9**step) / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-9)
        )
        parameters -= 0.5 * (1 - step / _TRAINING_STEPS) * direction
        parameters[:-1] = parameters[:-1].clip(min=0)
    return float(parameters[-1]), parameters[:-1]


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents that have a row in `labels` (`doc_id`, `toxic`).

    Sampled texts are processed on the executors; only the positions of selected features are
    collected for fitting. Null labels are ignored, and a document is toxic if any of its labels is.
    If either class is missing, there is nothing to learn and the model never predicts toxic.
    """
    texts = deduplicate_by_id(docs).select("doc_id", F.col("text").cast("string"))
    sample = _sample_training_docs(texts, labels, config)
    num_toxic = int(sample["toxic"].to_numpy().sum())
    if num_toxic in (0, len(sample)):
        return ToxicityModel(-np.inf, np.empty(0, np.int64), np.empty(0))
    sample_df = F.broadcast(docs.sparkSession.createDataFrame(sample))
    examples = checkpoint_rows(texts.join(sample_df, "doc_id").repartition("doc_id"))

    selected = _select_features(examples, num_toxic, len(sample), config.max_features)
    features = selected["feature"].to_numpy()
    priors = selected["prior"].to_numpy()
    bags = expand_struct(
        examples,
        batched_arrow_udf(partial(_build_feature_bags, features), _BAG_SCHEMA)("text"),
    ).drop("text")
    bias, weights = _fit_noisy_or(
        bags.toArrow().sort_by("doc_id"), priors, config.shrinkage
    )
    return ToxicityModel(bias, features[weights > 0], weights[weights > 0])


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    sentences = _Sentences.of(texts)
    words = sentences.words
    text_indices = sentences.texts
    sentence_indices, feature_indices = sentences.holding(model.features)
    hazards = np.logaddexp(
        0,
        model.bias
        + np.bincount(
            sentence_indices, model.weights[feature_indices], len(text_indices)
        ),
    )
    # Ignore sentences with no matching features, so length alone cannot make a text toxic.
    hazards *= np.bincount(sentence_indices, minlength=len(text_indices)) > 0
    scores = -np.expm1(-np.bincount(text_indices, hazards, len(texts)))
    predicted = scores >= THRESHOLD

    max_hazards = np.zeros(len(texts))
    np.maximum.at(max_hazards, text_indices, hazards)
    sentence_scores = -np.expm1(-hazards)
    flagged = np.flatnonzero(
        (sentence_scores >= THRESHOLD)
        | (predicted[text_indices] & (hazards == max_hazards[text_indices]))
    )
    utf8_continuations = np.flatnonzero((words.data & 0xC0) == 0x80)
    text_start, start, end = (
        byte_offset - np.searchsorted(utf8_continuations, byte_offset)
        for byte_offset in (
            words.byte_offsets[text_indices[flagged]],
            words.starts[sentences.word_offsets[flagged]],
            words.ends[sentences.word_offsets[flagged + 1] - 1],
        )
    )
    spans = struct_array(
        start=start - text_start, end=end - text_start, score=sentence_scores[flagged]
    )
    span_offsets = np.searchsorted(text_indices[flagged], np.arange(len(texts) + 1))
    return struct_array(
        score=scores,
        predicted=predicted.astype(np.int32),
        offending_sentences=list_array(spans, span_offsets),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite `score`, `predicted` (1 if score >= 0.5) and `offending_sentences`.

    `offending_sentences` lists the code point ranges and scores of individually toxic sentences,
    and always includes the highest-scoring sentence of a toxic text. The full `text` is the only
    input, and null or blank text scores 0. Rows are scored without a shuffle, regardless of id, and
    duplicate rows get identical results. Other columns are preserved.
    """
    score_udf = batched_arrow_udf(partial(_score_texts, model), _SCORES_SCHEMA)
    return expand_struct(docs, score_udf(F.col("text").cast("string")))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that `score_toxicity` classifies as toxic and return the rest unchanged."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    return score_toxicity(wrapped, model).filter("predicted = 0").select("row.*")
