"""Soft domain classification: train on labelled documents and predict posteriors for every document."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from starvault.llm.corpus import with_document_key
from starvault.llm.samples import sample_labels, fetch_examples, get_valid_labels
from starvault.llm.words import splitmix64
from starvault.llm.workers import make_text_udf

UNKNOWN_DOMAIN = "unknown"
PAIR_BUCKETS = 1024

_BYTE_PAIR_BUCKET_LOOKUP = (
    splitmix64(np.arange(1 << 16, dtype=np.uint64)) % PAIR_BUCKETS
).astype(np.uint16)
_FITTING_STEPS = 80
_RIDGE_PENALTY = 10.0


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on byte bigram frequencies and text length."""

    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: list[bytes]) -> np.ndarray:
        return _softmax(_extract_features(texts) @ self.weights + self.bias)


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_bytes: int = 32 << 20,
) -> DomainClassifier:
    """Fit a domain classifier on the document texts and their ``labels`` (``doc_id``, ``domain``).

    Training uses a uniform sample of at most ``max_examples`` full texts and ``max_bytes`` of text.
    Null labels and labels without a matching document are ignored. If there are no labels, every
    text is classified as ``UNKNOWN_DOMAIN``.
    """
    valid_labels = get_valid_labels(
        docs, labels.select("doc_id", col("domain").cast("string")), "domain"
    )
    texts, text_labels = fetch_examples(
        docs, sample_labels(valid_labels, max_examples), max_bytes
    )
    texts = texts or [b""]
    text_labels = text_labels or [UNKNOWN_DOMAIN]
    domains, class_indices = np.unique(text_labels, return_inverse=True)
    features = _extract_features(texts)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    inputs = np.hstack(
        [(features - mean) / scale, np.ones((len(texts), 1))], dtype=np.float32
    )
    coefficients = _fit_softmax(
        inputs, np.eye(len(domains), dtype=np.float32)[class_indices]
    ).astype(np.float64)
    weights = coefficients[:-1] / scale[:, None]
    return DomainClassifier(
        tuple(domains.tolist()), weights, coefficients[-1] - mean @ weights
    )


def predict_domains(
    docs: DataFrame, classifier: DomainClassifier, *extra_columns: Column
) -> DataFrame:
    """Return ``DOC_KEY``, ``extra_columns``, ``n_tokens`` and a domain-to-posterior ``memberships`` map per row.

    Tokens are whitespace-separated words. Null or empty text has no tokens but still gets posteriors.
    """

    def predict_batch(texts: list[bytes]) -> list[tuple]:
        posteriors = classifier.posteriors(texts).round(9).tolist()
        return [
            (len(text.split()), probabilities)
            for text, probabilities in zip(texts, posteriors)
        ]

    predict_udf = make_text_udf(
        predict_batch, "n_tokens bigint, posteriors array<double>"
    )
    memberships = map_from_arrays(lit(list(classifier.domains)), "result.posteriors")
    return (
        with_document_key(docs, *extra_columns)
        .withColumn("result", predict_udf(col("text")))
        .withColumns({"n_tokens": col("result.n_tokens"), "memberships": memberships})
        .drop("text", "result")
    )


def _extract_features(texts: list[bytes]) -> np.ndarray:
    """Return hashed byte bigram frequencies (square-rooted to stabilise variance) and the log length."""
    counts = np.zeros((len(texts), PAIR_BUCKETS))
    for row, text in zip(counts, texts):
        if len(text) > 1:
            bigrams = np.ndarray(len(text) - 1, "<u2", text, strides=1)
            row += np.bincount(
                _BYTE_PAIR_BUCKET_LOOKUP.take(bigrams), minlength=PAIR_BUCKETS
            )
    totals = counts.sum(axis=1, keepdims=True)
    return np.hstack([np.sqrt(counts / np.maximum(totals, 1)), np.log1p(totals)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularised softmax regression using Nesterov acceleration and Böhning's Hessian bound."""
    preconditioner = np.linalg.inv(
        inputs.T @ inputs / 2 + _RIDGE_PENALTY * np.eye(inputs.shape[1])
    ).astype(np.float32)
    weights = previous_weights = np.zeros(
        (inputs.shape[1], targets.shape[1]), np.float32
    )
    for step in range(_FITTING_STEPS):
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
        gradient = (
            inputs.T @ (_softmax(inputs @ lookahead) - targets)
            + _RIDGE_PENALTY * lookahead
        )
        previous_weights = weights
        weights = lookahead - preconditioner @ gradient
    return weights
