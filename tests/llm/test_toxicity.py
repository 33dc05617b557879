"""Tests for toxicity filtering. The "toxic" words are harmless, synthetic placeholders."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from starvault.llm import text_cnn, toxicity
from starvault.llm.corpus import read_table
from starvault.llm.languages import detect_languages
from starvault.llm.queries import toxicity_scores
from starvault.llm.recipe import held_out
from starvault.llm.text_cnn import TextCnn, encode, train_cnn
from starvault.llm.toxicity import (
    REJECT_SCORE,
    ToxicityModel,
    calibrate,
    cross_fit,
    drop_toxic,
    fit_toxicity,
    load_toxicity,
    save_toxicity,
    score_toxicity,
)
from starvault.llm.words import HashedWords
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text

TOXIC_WORDS = "grobnak snivelpot blorgish vrendle".split()


def example(number: int) -> tuple[int, str]:
    """Return a (doc_id, text) row, inserting three toxic words when `number` is a multiple of 4."""
    rng = random.Random(number)
    words = generate_text(number, 120, rng.choice(["en", "de"])).split()
    for toxic_word in rng.sample(TOXIC_WORDS, 3 * (number % 4 == 0)):
        words.insert(rng.randrange(len(words)), toxic_word)
    return number, " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    labels = [
        *((i, int(i % 4 == 0)) for i in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    docs = create_documents_df(
        spark, [*map(example, range(400)), *make_edge_case_rows()]
    )
    return fit_toxicity(
        docs,
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        max_examples=300,
    )


def test_classifies_unseen_texts_without_truncation(spark, model):
    toxic_suffix_row = (
        800,
        f"{generate_text(800, 50_000)} Grobnak, «BLORGISH» vrendles!",
    )
    docs = create_documents_df(
        spark,
        [*map(example, range(400, 600)), toxic_suffix_row, *make_edge_case_rows()],
    )
    scores = score_toxicity(docs, model).collect()
    assert {row.doc_id for row in scores if row.toxic} == {*range(400, 600, 4), 800}
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (900, 901, 902)}) == 1
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert [row.doc_id for row in non_toxic_df.collect()] == [
        row.doc_id for row in scores if not row.toxic
    ]


def test_model_save_and_load_preserves_scores(spark, tmp_path):
    texts = [example(i)[1].encode() for i in range(8)]
    model = ToxicityModel(
        train_cnn(encode(HashedWords(texts)), [1, 0, 0, 0] * 2, steps=5), {"de": 1.5}
    )
    save_toxicity(spark, model, f"{tmp_path}/model")
    assert load_toxicity(spark, f"{tmp_path}/model").assess(texts) == model.assess(
        texts
    )


def test_logits_do_not_depend_on_pooling_block_size(model, monkeypatch):
    texts = encode(HashedWords([example(i)[1].encode() for i in range(8)]))
    expected = model.network.logits(texts)
    monkeypatch.setattr(text_cnn, "_BLOCK_WORDS", 7)
    assert model.network.logits(texts) == pytest.approx(expected, abs=1e-4)


def test_gradients_match_finite_differences():
    texts = encode(HashedWords([example(i)[1].encode() for i in range(4)]))
    labels = np.array([0, 1, 0, 1])
    initial_network = train_cnn(texts, labels[::-1], steps=5, embedding_rate=1.0)
    network = TextCnn(
        **{
            name: weights.astype(np.float64)
            for name, weights in vars(initial_network).items()
        }
    )
    dense_grads, embedding_indices, embedding_grads = network.gradients(texts, labels)
    dense_grads["embeddings"] = np.zeros_like(network.embeddings)
    np.add.at(dense_grads["embeddings"], embedding_indices, embedding_grads)

    def compute_loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels) * network.logits(texts)).sum()

    for name, gradient in dense_grads.items():
        max_grad_index = np.unravel_index(abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        getattr(network, name)[max_grad_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient[max_grad_index], rel=1e-3
        )


def test_calibrates_a_separating_threshold_per_language(spark):
    class_logits = {"en": (-6.0, 6.0), "de": (2.0, 5.0), "fr": (-9.0, -4.0)}
    rows = [
        (lang, toxic, logits[toxic])
        for lang, logits in class_logits.items()
        for toxic in (False, True)
    ] * 20
    scored_df = spark.createDataFrame(
        [*rows, ("es", False, 99.0)], "language string, label boolean, logit double"
    )
    thresholds = calibrate(scored_df)
    assert all(
        low < thresholds[lang] <= high for lang, (low, high) in class_logits.items()
    )
    assert (
        thresholds["en"]
        == thresholds["es"]
        == math.log(REJECT_SCORE / (1 - REJECT_SCORE))
    )


def test_out_of_fold_logits_have_no_label_leakage():
    texts = [generate_text(i, 30).encode() for i in range(200)]
    labels = np.arange(200) % 2 == 1
    network = train_cnn(encode(HashedWords(texts)), labels)
    out_of_fold = cross_fit(texts * 2, [*labels] * 2, folds=3)
    logit_by_digest = dict(zip(*out_of_fold.to_pydict().values()))
    logits = np.array([logit_by_digest[sha256(text).hexdigest()] for text in texts])
    assert out_of_fold.num_rows == 200
    assert ((network.logits(encode(HashedWords(texts))) > 0) == labels).mean() > 0.95
    assert ((logits > 0) == labels).mean() < 0.65


def test_calibration_uses_all_labels_and_out_of_fold_logits_for_training_texts(
    spark, monkeypatch
):
    def fake_train_cnn(texts, labels):
        """Return a network whose logit is always the number of training examples."""
        network = train_cnn([], [])
        network.output_bias[:] = len(texts)
        return network

    calibration_rows = []
    monkeypatch.setattr(toxicity, "train_cnn", fake_train_cnn)
    monkeypatch.setattr(
        toxicity,
        "calibrate",
        lambda scored_df: calibration_rows.extend(scored_df.collect()) or {},
    )
    labels_df = spark.range(50).selectExpr("id AS doc_id", "id % 2 AS toxic")
    docs = create_documents_df(spark, [(0, None), *map(example, range(1, 50))])
    fit_toxicity(docs, labels_df, max_examples=20, folds=3)
    assert (
        len(calibration_rows) == 50
        and sum(row.logit < 20 for row in calibration_rows) == 20
    )


def test_threshold_affects_only_scores_of_its_detected_language(model):
    texts = [
        generate_text(1, 50, language).encode() for language in ("en", "de", "fr")
    ] + [b"", b"xyz"]
    assert detect_languages(HashedWords(texts)) == [
        "en",
        "de",
        "fr",
        "unknown",
        "unknown",
    ]
    english, german, *_ = ToxicityModel(model.network).assess(texts)
    calibrated = ToxicityModel(model.network, {"de": german[1]}).assess(texts)
    assert calibrated[0] == english and calibrated[1][2] == pytest.approx(REJECT_SCORE)


def test_held_out_predictions_are_accurate_and_independent_of_their_labels_and_metadata(
    spark, sample_dir, tmp_path
):
    labels_df = read_table(spark, sample_dir, "labels")
    scores = sorted(toxicity_scores(spark, sample_dir).collect())
    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) > 0.85

    flipped_df = labels_df.withColumn(
        "toxic", when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    text_only_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == scores
