"""Toxicity classifier using averaged subword embeddings and a linear softmax (Joulin et al., 2017).

A word embedding is the mean of its *subword* embeddings: the word itself and its character n-grams.
A text embedding is the mean of its word embeddings. The embeddings and softmax are trained jointly.
An unseen misspelling shares many n-grams with the original word, so it gets a similar embedding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.functions.draws import SEED, seeded_hash
from mailclock.llm.columns import document_key
from mailclock.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    SPACE_BYTE,
    TokenizedTexts,
    lengths_to_offsets,
    mix,
    to_binary_array,
    polynomial_hashes,
    ranges,
    segment_sums,
    split_batches,
)

CHAR_NGRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 21

# Shorter texts are zero-padded to this length, so one unusual word cannot dominate the score.
MIN_WORDS = 64

# The initial update scale for zero-initialised embeddings, and the number of standard errors a
# subword's gradient must reach for a full step.
_INIT_SCALE = 1e-4
_FULL_EVIDENCE = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and hyperparameters.

    Labelled documents are sampled by hash, without truncation, until either limit is reached.
    """

    max_examples: int = 20_000
    max_bytes: int = 32 << 20
    dimensions: int = 8
    steps: int = 60
    vector_rate: float = 0.7
    softmax_rate: float = 0.14
    # Assumed fraction of incorrect labels.
    label_noise: float = 0.03
    # A subword's embedding decays unless it correlates with the errors by at least this much.
    min_correlation: float = 0.004
    seed: int = SEED


class ToxicityModel(NamedTuple):
    """Embedding ``vectors`` for the hash ``buckets`` seen in training, and the softmax layer."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


class _Bags(NamedTuple):
    """Embedding bags: bag ``i`` holds the table row indices ``members[bounds[i]:bounds[i + 1]]``."""

    members: np.ndarray
    bounds: np.ndarray
    min_size: int = 1

    def mean(self, table: np.ndarray) -> np.ndarray:
        """Return the mean of each bag's values, zero-padding bags to ``min_size``."""
        sizes = np.diff(self.bounds)
        return segment_sums(table.take(self.members), self.bounds) / np.maximum(
            sizes, self.min_size
        )

    def backward(self, gradient: np.ndarray, n_rows: int) -> np.ndarray:
        """Backpropagate ``gradient`` through :meth:`mean` and return the table's gradient."""
        sizes = np.diff(self.bounds)
        member_gradients = np.repeat(gradient / np.maximum(sizes, self.min_size), sizes)
        return np.bincount(self.members, member_gradients, n_rows)


def _build_word_bags(batches: Iterable[pa.Array]) -> tuple[_Bags, pa.Array]:
    """Return each text as a bag of word indices, along with the vocabulary."""
    word_arrays = [pa.array([], pa.binary())]
    counts = [np.empty(0, np.int64)]
    for texts in batches:
        words = TokenizedTexts(texts, PUNCTUATION_SPLIT_TABLE)
        word_arrays.append(
            to_binary_array(
                words.data[words.data != SPACE_BYTE],
                lengths_to_offsets(words.ends - words.starts),
            )
        )
        counts.append(words.counts)
    dict_encoded = pa.concat_arrays(word_arrays).dictionary_encode()
    word_indices = dict_encoded.indices.to_numpy().astype(np.int64)
    return (
        _Bags(word_indices, lengths_to_offsets(np.concatenate(counts)), MIN_WORDS),
        dict_encoded.dictionary,
    )


def _build_subword_bags(words: pa.Array) -> _Bags:
    """Return each word as a bag of subword hash buckets, with ``<`` and ``>`` as boundary markers."""
    delimited = b"".join(
        pc.binary_join_element_wise(b"<", words, b">", b"").to_pylist()
    )
    chars = np.frombuffer(
        delimited.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
    )
    starts = np.flatnonzero(chars == ord("<"))
    lengths = np.diff(starts, append=len(chars))
    # One column per subword type: the whole word, then each n-gram size.
    widths = np.column_stack(
        [lengths, *(np.full_like(lengths, n) for n in CHAR_NGRAM_SIZES)]
    )
    counts = np.maximum(lengths[:, None] - widths + 1, 0)
    subword_starts = ranges(np.repeat(starts, widths.shape[1]), counts.ravel())
    subword_widths = np.repeat(widths.ravel(), counts.ravel())
    hashes = polynomial_hashes(
        mix(chars.astype(np.uint64)), subword_starts, subword_widths
    )
    return _Bags(
        (hashes >> 64 - BUCKET_BITS).view(np.int64),
        lengths_to_offsets(counts.sum(axis=1)),
    )


def _predict_toxic_probability(
    word_bags: _Bags, subword_bags: _Bags, model: ToxicityModel
) -> np.ndarray:
    """Return the probability that each text is toxic.

    A two-class softmax depends only on the difference of the logits. That difference is linear, so
    the embeddings are projected to scalars first and then averaged.
    """
    projected = model.vectors @ np.diff(model.weights).ravel()
    return (
        1
        + np.tanh(
            (word_bags.mean(subword_bags.mean(projected)) + np.diff(model.bias)) / 2
        )
    ) / 2


def _logit_gradients(
    probs: np.ndarray, labels: np.ndarray, label_noise: float
) -> np.ndarray:
    """Return the logit gradient of the cross-entropy, which vanishes for clearly wrong labels."""
    noisy_probs = label_noise + (1 - 2 * label_noise) * probs
    return (
        (noisy_probs - labels)
        * probs
        * (1 - probs)
        / np.maximum(noisy_probs * (1 - noisy_probs), 1e-12)
    )


class _GradientMoments:
    """Exponential moving average of a gradient, normalised by the running RMS of its noise."""

    def __init__(self, decay_rate: float):
        self._memory = decay_rate
        self._mean = 0.0
        self._square = 0.0
        self._weight = 0.0

    def add(self, gradient: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Update the moments with one step and return the normalised gradient."""
        self._mean = 0.7 * self._mean + 0.3 * gradient
        self._square = self._memory * self._square + noise * noise
        self._weight = self._memory * self._weight + 1
        return (self._mean / (np.sqrt(self._square / self._weight) + 1e-12)).astype(
            np.float32
        )


def _fit(
    word_bags: _Bags, subword_bags: _Bags, labels: np.ndarray, settings: TrainingConfig
) -> ToxicityModel:
    """Train the embeddings and softmax jointly by full-batch gradient descent on cross-entropy.

    There are far more subwords than examples, so plain gradient descent would overfit. Instead,
    each embedding update is scaled by the embedding's magnitude and its gradient's signal-to-noise
    ratio. Subwords with a consistent signal grow exponentially, and the others stay near zero.
    """
    rng = np.random.default_rng(settings.seed)
    signs = np.array([-1, 1], np.float32)
    buckets, row_indices = np.unique(subword_bags.members, return_inverse=True)
    subword_bags = _Bags(row_indices, subword_bags.bounds)
    vectors = np.zeros((len(buckets), settings.dimensions), np.float32)
    weights = rng.standard_normal((settings.dimensions, 2), np.float32)
    bias = np.log(np.bincount(labels, minlength=2) + 1).astype(np.float32)
    model = ToxicityModel(buckets, vectors, weights, bias)

    def backprop_to_buckets(errors: np.ndarray) -> np.ndarray:
        word_gradients = word_bags.backward(errors, len(subword_bags.bounds) - 1)
        return subword_bags.backward(word_gradients, len(buckets)).astype(np.float32)

    bucket_moments = _GradientMoments(0.9)
    softmax_params = [(weights, _GradientMoments(0.99)), (bias, _GradientMoments(0.99))]
    weight_decay = settings.min_correlation * len(labels) ** 0.5 / _FULL_EVIDENCE
    for step in range(settings.steps if len(labels) else 0):
        lr_scale = min(2 * (1 - step / settings.steps), 1)
        errors = _logit_gradients(
            _predict_toxic_probability(word_bags, subword_bags, model),
            labels,
            settings.label_noise,
        )
        # Centre the errors, since the bias absorbs their mean. Random sign flips estimate the noise.
        bucket_gradients = backprop_to_buckets(errors - errors.mean())
        noise = backprop_to_buckets(errors * rng.choice(signs, len(errors)))
        clipped_snr = np.clip(
            bucket_moments.add(bucket_gradients, noise) / _FULL_EVIDENCE, -1, 1
        )
        softmax_gradients = (
            np.outer(bucket_gradients @ vectors, signs),
            errors.sum() * signs,
        )
        update = np.outer(clipped_snr, np.sign(weights @ signs)) * (
            np.abs(vectors) + _INIT_SCALE
        )
        vectors -= lr_scale * settings.vector_rate * (update + weight_decay * vectors)
        for (param, moments), gradient in zip(softmax_params, softmax_gradients):
            param -= lr_scale * settings.softmax_rate * moments.add(gradient, gradient)
    return model


def _train(
    batches: Iterable[pa.RecordBatch], settings: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    batches = list(split_batches(batches))
    word_bags, vocabulary = _build_word_bags(batch["text"] for batch in batches)
    labels = np.array(
        [label for batch in batches for label in batch["toxic"].to_pylist()], np.int64
    )
    model = _fit(word_bags, _build_subword_bags(vocabulary), labels, settings)
    yield pa.record_batch(
        {name: [values.ravel()] for name, values in model._asdict().items()}
    )


def _sample_training_documents(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig
) -> DataFrame:
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    keyed_docs = docs.select("doc_id", document_key().alias("document"), "text")
    doc_sizes = keyed_docs.select(
        "doc_id", "document", F.zeroifnull(F.octet_length("text")).alias("size")
    )
    labelled = (
        doc_sizes.filter(F.col("size") <= settings.max_bytes)
        .distinct()
        .join(valid_labels, "doc_id")
    )
    candidates = labelled.orderBy(
        seeded_hash("toxicity", "document", seed=settings.seed)
    )
    candidates = candidates.limit(settings.max_examples).toArrow()
    sample = candidates.filter(
        np.cumsum(candidates["size"].to_numpy()) <= settings.max_bytes
    )
    sample = docs.sparkSession.createDataFrame(sample.select(["document", "toxic"]))
    return keyed_docs.join(F.broadcast(sample), "document").distinct()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents with ``toxic`` 0 or 1 in ``labels``.

    Other labels, including null, are ignored. A document with conflicting labels is treated as
    toxic, and duplicate rows count once. With no training examples, every text scores 0.5.
    """
    # The sample is bounded, so it fits in a single task.
    sample = (
        _sample_training_documents(docs, labels, settings)
        .repartition(1)
        .sortWithinPartitions("document")
    )
    model_table = sample.mapInArrow(
        partial(_train, settings=settings),
        "buckets array<long>, vectors array<float>, weights array<float>, bias array<float>",
    ).toArrow()
    batch = (
        model_table.to_batches()[0]
        if model_table.num_rows
        else next(_train([], settings))
    )
    buckets, vectors, weights, bias = (
        column.flatten().to_numpy() for column in batch.columns
    )
    n_dims = settings.dimensions
    return ToxicityModel(
        buckets, vectors.reshape(-1, n_dims), weights.reshape(n_dims, 2), bias
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    # Buckets unseen in training map to an extra all-zero row at the end.
    bucket_to_row = np.full(1 << BUCKET_BITS, len(model.buckets), np.int32)
    bucket_to_row[model.buckets] = np.arange(len(model.buckets))
    model = model._replace(vectors=np.pad(model.vectors, [(0, 1), (0, 0)]))
    for batch in split_batches(batches):
        word_bags, vocabulary = _build_word_bags([batch["text"]])
        buckets, offsets, _ = _build_subword_bags(vocabulary)
        scores = _predict_toxic_probability(
            word_bags, _Bags(bucket_to_row[buckets], offsets), model
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the full text's toxicity ``score`` (0 to 1) and ``predicted`` per row.

    ``predicted`` is 1 if the score is at least 0.5. The text is the only feature. A text that is
    null or has no words is scored from the softmax bias alone. Other columns are dropped, and no
    shuffle is needed.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    scored = texts.mapInArrow(
        partial(_score_batches, model=model), "doc_id long, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
