from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from starvault.llm import recipe
from starvault.llm.corpus import with_document_key
from starvault.llm.domains import fit_domains, predict_domains
from starvault.llm.mixing import (
    count_domain_tokens,
    sample_copy_counts,
    fit_rates,
    resample,
    allocate_token_budget,
)
from starvault.llm.queries import mixture_rates
from starvault.llm.recipe import (
    LOW_QUALITY,
    POOL_PREFIX,
    SOURCE_PREFIX,
    compute_mixture_targets,
)
from starvault.llm.samples import sample_labels, fetch_examples
from starvault.sources.scratch import materialize
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text

MEMBERSHIP_SCHEMA = "doc_id bigint, n_tokens bigint, memberships map<string, double>"
LANGUAGES = ("en", "de", "fr")


def expected_tokens(rows, rate=lambda row: row.rate) -> Counter:
    totals = Counter()
    for row in rows:
        for domain, weight in (row.memberships or {}).items():
            totals[domain] += (row.n_tokens or 0) * rate(row) * (weight or 0)
    return totals


def test_posteriors_are_confident_on_single_domain_texts_and_split_on_mixed_texts(
    spark,
):
    rows = [(i, generate_text(i, 80, LANGUAGES[i % 3])) for i in range(240)]
    docs = create_documents_df(
        spark,
        [
            *rows,
            (500, f"{generate_text(1, 40, 'en')} {generate_text(2, 36, 'de')}"),
            *make_edge_case_rows(),
        ],
    )
    labels = [*((i, LANGUAGES[i % 3]) for i in range(150)), (151, None), (777, "gone")]
    classifier = fit_domains(
        docs, spark.createDataFrame(labels, "doc_id bigint, domain string")
    )
    predictions = {
        row.doc_id: row for row in predict_domains(docs, classifier).collect()
    }
    assert classifier.domains == ("de", "en", "fr")
    assert all(
        predictions[i].memberships[LANGUAGES[i % 3]] > 0.9 for i in range(150, 240)
    )
    assert (
        min(predictions[500].memberships["en"], predictions[500].memberships["de"])
        > 0.1
    )
    assert all(
        sum(row.memberships.values()) == pytest.approx(1)
        for row in predictions.values()
    )
    assert [predictions[doc_id].n_tokens for doc_id in (0, 900, 902, 903)] == [
        80,
        0,
        0,
        60_000,
    ]


def test_training_samples_respect_row_and_byte_limits(spark):
    docs = create_documents_df(spark, [(i, f"{i:010}") for i in range(100)])
    sampled_labels = sample_labels(docs.selectExpr("doc_id", "1 AS label"), 30)
    assert [
        len(fetch_examples(docs, sampled_labels, max_bytes)[0])
        for max_bytes in (10_000, 125)
    ] == [30, 12]


def test_redistributes_budget_that_a_small_domain_cannot_fill():
    targets = allocate_token_budget(
        {"a": 10, "b": 500, "c": 500}, {"a": 1, "b": 1, "c": 2, "d": 0, "e": 1}, 320, 2
    )
    assert targets == pytest.approx({"a": 20, "b": 100, "c": 200, "d": 0, "e": 0})


def test_soft_memberships_meet_targets_with_minimal_rate_change(spark):
    rng = np.random.default_rng(1)
    weights = rng.dirichlet([1.2, 0.5, 0.3], 600)
    token_counts = rng.integers(1, 900, 600)
    rows = [
        (i, int(token_counts[i]), dict(zip("abc", weights[i].tolist())))
        for i in range(600)
    ]
    edge_case_rows = [
        (700, None, {"a": 1.0}),
        (701, 50, None),
        (702, 50, {}),
        (None, 50, {"free": 1.0, "a": None}),
    ]
    memberships_df = materialize(
        create_documents_df(spark, rows + edge_case_rows, MEMBERSHIP_SCHEMA)
    )
    available = token_counts @ weights
    assert count_domain_tokens(memberships_df) == pytest.approx(
        dict(zip("abc", available)) | {"free": 50}
    )
    with pytest.raises(ValueError, match="more than 3 domains"):
        count_domain_tokens(memberships_df, max_domains=3)

    targets = dict(zip("abc", available * [0.9, 1.1, 1.3]))
    mixture = fit_rates(memberships_df, targets)
    rate_rows = mixture.rates.collect()
    assert expected_tokens(rate_rows) == pytest.approx(
        targets | {"free": 50}, rel=0.002
    )
    assert mixture.expected_tokens == pytest.approx(targets, rel=0.002)
    multipliers = np.linalg.solve(
        weights.T * token_counts @ weights, list(targets.values()) - available
    )
    rates = {row.doc_id: row.rate for row in rate_rows}
    assert [rates[i] for i in range(600)] == pytest.approx(
        1 + weights @ multipliers, abs=0.02
    )
    assert rates[701] == rates[702] == rates[None] == 1


def test_infeasible_targets_give_closest_rates_within_bounds(spark, caplog):
    memberships_df = spark.createDataFrame(
        [(1, 10, {"a": 1.0}), (2, 10, {"b": 1.0})], MEMBERSHIP_SCHEMA
    ).coalesce(1)
    mixture = fit_rates(memberships_df, {"a": 100, "b": 0, "absent": 5}, max_rate=3)
    assert [row.rate for row in mixture.rates.collect()] == [3, 0]
    assert mixture.steps < 5 and "a, absent" in caplog.text


def test_resampled_row_counts_match_sampling_rates(spark):
    docs = create_documents_df(
        spark, [*((i, "text") for i in range(1000, 5000)), *make_edge_case_rows()]
    )
    rate = expr(
        "CASE WHEN doc_id >= 3000 THEN 2.25 WHEN doc_id >= 1000 THEN 0.3 ELSE 1 END"
    )
    resampled_df = resample(
        docs, sample_copy_counts(with_document_key(docs).withColumn("rate", rate))
    )
    assert resampled_df.columns == docs.columns
    copy_counts = Counter(row.doc_id for row in resampled_df.collect())
    downsampled, upsampled = (
        [copy_counts.pop(i, 0) for i in range(start, start + 2000)]
        for start in (1000, 3000)
    )
    assert (set(downsampled), set(upsampled)) == ({0, 1}, {2, 3})
    assert (np.mean(downsampled), np.mean(upsampled)) == pytest.approx(
        (0.3, 2.25), abs=0.03
    )
    assert copy_counts == Counter(doc_id for doc_id, _ in make_edge_case_rows())


def test_sample_meets_content_and_source_targets(spark, sample_dir):
    rows = mixture_rates(spark, sample_dir).collect()
    available = expected_tokens(rows, rate=lambda row: 1)
    targets = compute_mixture_targets(available)
    assert expected_tokens(rows) == pytest.approx(targets, rel=0.002)
    assert all(0 <= row.rate <= 1 for row in rows)
    assert (
        targets[LOW_QUALITY] / available[LOW_QUALITY] < targets["es"] / available["es"]
    )


def test_pooled_sources_match_per_source_targets(spark, tmp_path):
    sizes = {
        "hot": 300,
        None: 100,
        **{f"mid{i}": 20 for i in range(5)},
        **{f"low{i}": 2 for i in range(40)},
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (doc_id, generate_text(doc_id, 10), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    docs = create_documents_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    rate_rows = recipe.build_mixture(
        spark, docs, str(tmp_path), own_targets=3
    ).collect()
    pools = {f"{POOL_PREFIX}{bits}" for bits in (5, 8)}
    assert set(expected_tokens(rate_rows)) == {
        "en",
        f"{SOURCE_PREFIX}hot",
        SOURCE_PREFIX,
        *pools,
    }
    available, sampled = Counter(), Counter()
    for row in rate_rows:
        available[SOURCE_PREFIX + (row.source or "")] += row.n_tokens
        sampled[SOURCE_PREFIX + (row.source or "")] += row.n_tokens * row.rate
    assert sampled == pytest.approx(compute_mixture_targets(available), rel=0.002)
