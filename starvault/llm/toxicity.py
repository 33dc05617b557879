"""Score documents for toxicity with a convolutional classifier and per-language thresholds."""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from io import BytesIO
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
)

from starvault.llm.corpus import attach
from starvault.llm.languages import detect_languages
from starvault.llm.samples import sample_labels, fetch_examples, get_valid_labels
from starvault.llm.text_cnn import TextCnn, encode, sigmoid, train_cnn
from starvault.llm.words import HashedWords
from starvault.llm.workers import make_text_udf
from starvault.sources.scratch import materialize

REJECT_SCORE = 0.3

_NEUTRAL_THRESHOLD = math.log(REJECT_SCORE / (1 - REJECT_SCORE))
# Thresholds are chosen by grid search over logits around the neutral threshold.
_GRID_STEP, _GRID_REACH = 0.1, 120
# Regularisation cost per logit of threshold shift, which prevents overfitting to a few rows.
_THRESHOLD_SHIFT_PENALTY = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with a logit decision threshold per detected language."""

    network: TextCnn
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def assess(self, texts: list[bytes]) -> list[tuple[str, float, float]]:
        """Return each text's language, logit and score. A logit at the threshold scores ``REJECT_SCORE``."""
        words = HashedWords(texts)
        languages = detect_languages(words)
        logits = self.network.logits(encode(words))
        thresholds = np.array(
            [
                self.thresholds.get(language, _NEUTRAL_THRESHOLD)
                for language in languages
            ]
        )
        scores = sigmoid(logits - thresholds + _NEUTRAL_THRESHOLD)
        return list(zip(languages, logits.tolist(), scores.tolist()))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_bytes: int = 32 << 20,
    folds: int = 1,
) -> ToxicityModel:
    """Train a toxicity model from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The training sample is limited to ``max_examples`` full texts, up to half from each class,
    and ``max_bytes`` of text. The thresholds are then calibrated on all labelled documents. Null
    labels and labels without a matching document are ignored; a document with conflicting labels
    counts as toxic. With no labels, the model classifies nothing as toxic.

    With two or more ``folds``, calibration uses out-of-fold logits from :func:`cross_fit` for the
    sampled texts. This costs one training run per fold, and helps when most labelled documents
    are in the sample.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    )
    valid_labels = materialize(get_valid_labels(docs, binary_labels, "toxic"))
    toxic, clean = (
        sample_labels(valid_labels.filter(cond), max_examples // 2)
        for cond in ("label", "NOT label")
    )
    texts, targets = fetch_examples(docs, toxic.union(clean), max_bytes)
    network = train_cnn([encode(HashedWords([text]))[0] for text in texts], targets)
    labelled = attach(docs.select("doc_id", "text"), valid_labels, ["doc_id"], "inner")
    predictions = labelled.withColumn(
        "result", _build_prediction_column(labelled, ToxicityModel(network))
    )
    predictions = predictions.select("label", "text", "result.*")
    if folds > 1:
        oof_logits = broadcast(
            docs.sparkSession.createDataFrame(cross_fit(texts, targets, folds))
        )
        predictions = predictions.join(
            oof_logits, expr("sha2(coalesce(text, ''), 256) = digest"), "left"
        )
        predictions = predictions.withColumn("logit", coalesce("unseen_logit", "logit"))
    return ToxicityModel(network, calibrate(predictions))


def cross_fit(texts: Sequence[bytes], labels: Sequence[int], folds: int) -> pa.Table:
    """Return each distinct text's ``digest`` and out-of-fold logit (``unseen_logit``).

    A network separates its training data almost perfectly, so in-sample logits are unsuitable for
    threshold calibration. Each of the ``folds`` is therefore scored by a network trained on the
    others. Duplicate texts are assigned to the same fold.
    """
    encoded = [encode(HashedWords([text]))[0] for text in texts]
    digests = [sha256(text).hexdigest() for text in texts]
    fold_ids = np.array([int(digest, 16) % folds for digest in digests])

    def score_fold(holdout_mask: np.ndarray) -> Iterator[tuple[str, float]]:
        network = train_cnn(
            list(compress(encoded, ~holdout_mask)),
            list(compress(labels, ~holdout_mask)),
        )
        return zip(
            compress(digests, holdout_mask),
            network.logits(list(compress(encoded, holdout_mask))),
        )

    oof_logits = {
        digest: logit
        for fold in np.unique(fold_ids)
        for digest, logit in score_fold(fold_ids == fold)
    }
    columns = [
        pa.array(oof_logits.keys(), pa.string()),
        pa.array(oof_logits.values(), pa.float64()),
    ]
    return pa.table(columns, ["digest", "unseen_logit"])


def calibrate(predictions: DataFrame) -> dict[str, float]:
    """Find the lowest-cost ``logit`` threshold per ``language`` for predicting the boolean ``label``.

    A false positive costs ``REJECT_SCORE`` and a false negative ``1 - REJECT_SCORE``, which makes
    ``REJECT_SCORE`` the break-even probability. Only a fixed-size histogram is collected to the driver.
    """
    bucket_col = floor((col("logit") - _NEUTRAL_THRESHOLD) / _GRID_STEP)
    bucket_col = greatest(least(bucket_col, lit(_GRID_REACH)), lit(-_GRID_REACH - 1))
    grid = np.arange(-_GRID_REACH, _GRID_REACH + 1)
    costs: dict[str, np.ndarray] = {}
    for language, is_toxic, bucket, count in sorted(
        predictions.groupBy("language", "label", bucket_col).count().collect()
    ):
        errors = (
            (bucket < grid) * (1 - REJECT_SCORE)
            if is_toxic
            else (bucket >= grid) * REJECT_SCORE
        )
        costs[language] = (
            costs.get(language, _THRESHOLD_SHIFT_PENALTY * _GRID_STEP * abs(grid))
            + count * errors
        )
    return {
        language: _NEUTRAL_THRESHOLD + _GRID_STEP * int(grid[cost.argmin()])
        for language, cost in costs.items()
    }


def save_toxicity(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save a model to a new ``folder``, so later batches can be scored with the same model."""
    weights = BytesIO()
    np.savez_compressed(weights, **vars(model.network))
    table = pa.table(
        {
            "weights": [weights.getvalue()],
            "thresholds": [json.dumps(dict(model.thresholds))],
        }
    )
    spark.createDataFrame(table).write.parquet(folder)


def load_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a model saved by :func:`save_toxicity`."""
    row = spark.read.parquet(folder).first()
    return ToxicityModel(
        TextCnn(**np.load(BytesIO(row.weights))), json.loads(row.thresholds)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``toxic`` and ``detected_language`` for each row.

    Both the score and the detected language depend only on the text. Texts without words,
    including null and empty ones, all get the same score. No shuffle is required.
    """
    return docs.select(
        "doc_id", _build_prediction_column(docs, model).alias("result")
    ).select(
        "doc_id",
        "result.score",
        (col("result.score") >= REJECT_SCORE).alias("toxic"),
        col("result.language").alias("detected_language"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop rows that :func:`score_toxicity` flags as toxic. Other rows, including duplicates, are unchanged."""
    return docs.filter(_build_prediction_column(docs, model)["score"] < REJECT_SCORE)


def _build_prediction_column(docs: DataFrame, model: ToxicityModel) -> Column:
    """Broadcast the model and apply it to ``text``. The architecture fixes its size at 17 MB for any data."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return_type = "language string, logit double, score double"
    return make_text_udf(
        lambda texts: broadcast_model.value.assess(texts), return_type
    )(docs["text"])
