"""Toxicity classification based on compression distance.

Each window of a text is compressed with a toxic and a non-toxic zstandard dictionary. A window is a hit if the
toxic dictionary saves enough bytes. A logistic regression, calibrated on held-out texts, converts the hit counts
of the span with the most hits into a score. Only training uses a sample; scoring reads every text in full and
requires no shuffle.
"""

import heapq
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import apply_kernel
from tallyhouse.llm.dictionaries import DictionaryPair, DictionaryTrainer, normalise
from tallyhouse.llm.rows import with_struct_fields
from tallyhouse.llm.words import utf8_bytes
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.scratch import materialize, release

SAMPLE_ROWS = 8000
SAMPLE_BYTES = 24 << 20
# The sample is mostly non-toxic, because training must establish that a stem is rare in non-toxic text.
TOXIC_SAMPLE_FRACTION = 1 / 8
# Minimum byte savings for a window to count as a hit. Calibration learns a weight for each threshold.
THRESHOLDS = (1, 2, 3, 5)
# Use the maximum hit count over spans of this many windows, so text length neither dilutes nor inflates it.
WINDOWS_PER_SPAN = 128
FOLDS = 3
_RIDGE = 0.1
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries of at most 16 KB each, and the calibrated feature weights."""

    dictionaries: DictionaryPair
    weights: tuple[float, ...]


def _extract_features(savings: np.ndarray) -> np.ndarray:
    """Return an intercept, the log of the capped text length, and log1p of the maximum hits per span at each threshold."""
    hits = np.cumsum(np.append(0, savings)[:, None] >= THRESHOLDS, axis=0)
    span_size = min(WINDOWS_PER_SPAN, len(savings))
    return np.array(
        [
            1,
            np.log(span_size),
            *np.log1p((hits[span_size:] - hits[:-span_size]).max(axis=0)),
        ]
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(features @ weights)
        gradient = features.T @ (probs - labels) + _RIDGE * weights
        hessian = (features.T * probs * (1 - probs)) @ features + _RIDGE * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _non_duplicate_indices(texts: Sequence[bytes]) -> list[int]:
    """Return the indices of texts that are not near-duplicates of an earlier text.

    Duplicates would make all their rare words appear predictive.
    """
    seen, unique_indices = set(), []
    for i, text in enumerate(texts):
        words = text.split()
        shingles = map(
            b" ".join, zip(*[words[offset:] for offset in range(min(5, len(words)))])
        )
        signature = heapq.nsmallest(4, set(map(zlib.crc32, shingles)))
        if 2 * len(seen.intersection(signature)) <= len(signature):
            unique_indices.append(i)
        seen.update(signature)
    return unique_indices


def _stratified_sample(
    docs: DataFrame, doc_labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample `text` and `toxic` by id hash, limiting each label to its fraction of `max_rows` and `max_bytes`."""
    fractions = {True: TOXIC_SAMPLE_FRACTION, False: 1 - TOXIC_SAMPLE_FRACTION}
    id_hash = F.xxhash64("doc_id")
    size = F.length("text")

    def lookup_by_label(values: Mapping[bool, float]) -> Column:
        return F.when(F.col("toxic"), values.get(True)).otherwise(values.get(False))

    sampled_labels = union_all(
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(id_hash)
        .limit(int(fraction * max_rows))
        for label, fraction in fractions.items()
    )
    # Keep one text per id so that duplicate ids cannot push this table past `max_rows`.
    texts = materialize(
        docs.select("doc_id", utf8_bytes("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(size <= max_bytes * lookup_by_label(fractions) / 2)
        .groupBy("toxic", id_hash.alias("draw"))
        .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    )
    used_bytes, hash_cutoffs = Counter(), {}
    for label, hash_value, length in sorted(
        texts.select("toxic", "draw", size).collect()
    ):
        used_bytes[label] += length
        if used_bytes[label] <= max_bytes * fractions[label]:
            hash_cutoffs[label] = hash_value
    sample = texts.filter(F.col("draw") <= lookup_by_label(hash_cutoffs)).toArrow()
    release(texts)
    return sample.sort_by([("toxic", "descending"), ("draw", "ascending")])


def _log_odds(n_toxic: int, n_total: int) -> float:
    return np.log((n_toxic + 1) / (n_total - n_toxic + 1))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on at most `sample_rows` documents and `sample_bytes` of text, labelled by `doc_id` and `toxic`.

    Null labels, null ids and labels with no matching document are ignored. A document with multiple labels is toxic
    if any of them is. If several texts share an id, the one with the smallest hash is used. The dictionaries are
    empty unless both classes have examples. With no examples at all, every score is 0.5.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample = _stratified_sample(docs, doc_labels, sample_rows, sample_bytes)
    population_counts = doc_labels.agg(F.count_if("toxic"), F.count("*")).first()
    release(doc_labels)

    texts = [normalise(text.as_py()) for text in sample["text"]]
    unique_indices = _non_duplicate_indices(texts)
    texts, is_toxic = [texts[i] for i in unique_indices], sample[
        "toxic"
    ].to_numpy().astype(bool)[unique_indices]
    trainer = DictionaryTrainer(texts, is_toxic)
    fold_ids = np.arange(len(texts)) % FOLDS
    features = np.zeros((len(texts), 2 + len(THRESHOLDS)))
    for held_out in range(FOLDS):
        compute_savings = trainer.train(fold_ids != held_out).gauge()
        for i in np.flatnonzero(fold_ids == held_out):
            features[i] = _extract_features(compute_savings(texts[i]))

    weights = _fit_logistic_regression(features, is_toxic)
    # Correct the intercept so that scores reflect the class balance of all labels rather than that of the sample.
    weights[0] += _log_odds(*population_counts) - _log_odds(
        is_toxic.sum(), len(is_toxic)
    )
    return ToxicityModel(
        trainer.train(np.ones(len(texts), bool)), tuple(weights.tolist())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability (0 to 1) that the full `text` would be labelled toxic. No other column is read.

    Null or empty text is scored as a short text with no hits. Rows are scored independently, so identical texts get
    identical scores. No rows are dropped, and empty input gives empty output.
    """

    def make_kernel():
        compute_savings = model.dictionaries.gauge()

        def kernel(texts: pa.Array) -> pa.Array:
            features = np.array(
                [
                    _extract_features(compute_savings(normalise(text)))
                    for text in texts.to_pylist()
                ]
            )
            return pa.array(_logistic((features * model.weights).sum(axis=1)))

        return kernel

    return with_struct_fields(
        docs,
        F.struct(
            apply_kernel(make_kernel, "double", utf8_bytes("text")).alias("score")
        ),
    )
