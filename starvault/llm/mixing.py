"""Resample a corpus to target domain weights when domain membership is probabilistic.

Sampling document i at rate r[i] contributes an expected r[i] * tokens[i] * membership[i, k] tokens
to domain k. A single rate per domain cannot control the totals, because every document contributes
to several domains. Per-document rates are therefore fitted by least squares on all domain totals.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starvault.llm.corpus import DOC_KEY, document_join_condition, materialise_lookup
from starvault.llm.workers import make_arrow_udf, map_batches

MAX_DOMAINS = 10_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fit result: the input rows with a ``rate`` column, expected tokens per domain, and the step count."""

    rates: DataFrame
    expected_tokens: Mapping[str, float]
    steps: int


def count_domain_tokens(
    memberships_df: DataFrame, max_domains: int = MAX_DOMAINS
) -> dict[str, float]:
    """Return the expected token count of each non-empty domain, summed over all rows.

    Raises ``ValueError`` above ``max_domains`` domains, as fitting holds one value per domain in memory.
    """
    shares = memberships_df.select(
        "n_tokens", explode("memberships").alias("domain", "share")
    )
    totals = (
        shares.groupBy("domain")
        .agg(expr("sum(n_tokens * share) AS tokens"))
        .filter("tokens > 0")
    )
    rows = totals.orderBy("domain").take(max_domains + 1)
    if len(rows) > max_domains:
        raise ValueError(
            f"there are more than {max_domains} domains; pool the small ones first"
        )
    return dict(rows)


def allocate_token_budget(
    available: Mapping[str, float],
    weights: Mapping[str, float],
    budget: float,
    max_rate: float,
) -> dict[str, float]:
    """Allocate ``budget`` tokens by weight, capping each domain at ``max_rate`` times its ``available`` tokens.

    A capped domain's shortfall is redistributed to the others in proportion to their weights.
    """
    targets = dict.fromkeys(weights, 0.0)
    domains = [name for name, weight in weights.items() if weight > 0]
    domains.sort(key=lambda name: available.get(name, 0.0) / weights[name])
    for index, name in enumerate(domains):
        share = weights[name] / sum(weights[other] for other in domains[index:])
        targets[name] = min(budget * share, max_rate * available.get(name, 0.0))
        budget -= targets[name]
    return targets


def fit_rates(
    memberships_df: DataFrame,
    targets: Mapping[str, float],
    max_rate: float = 4.0,
    tolerance: float = 0.002,
    max_steps: int = 100,
) -> Mixture:
    """Fit a per-row ``rate`` in [0, ``max_rate``] so that expected tokens per domain match ``targets``.

    ``memberships_df`` has ``n_tokens`` and ``memberships``, a map from domain to share. It is scanned
    once per step, so materialize it first. Shares may sum to more than 1, which lets one fit balance
    several groupings, such as language and source. Domains without a target are unconstrained. Null
    counts, maps and shares are treated as zero. Rows that affect no target keep the initial rate of 1.

    Uses accelerated projected gradient descent (Beck and Teboulle, 2009) on the squared residuals,
    each divided by its domain's size. Each step is one pass that aggregates a total per domain. The
    fit stops once every total is within ``tolerance`` of its target or the totals stop changing.
    For infeasible targets, it logs a warning and returns the closest mixture.
    """
    domains = sorted(targets)
    target_totals = np.array([targets[name] for name in domains], np.float64)
    if (target_totals < 0).any() or max_rate <= 0:
        raise ValueError("targets must not be negative, and max_rate must be positive")
    available, overlap = _aggregate_fit_statistics(
        memberships_df, _Descent(domains, 1.0)
    )
    # Each domain's overlap with all domains bounds the curvature, so steps of this size cannot overshoot.
    sizes = np.maximum(available, 1e-9)
    step_size = 1 / sizes / (overlap / sizes).max(initial=1.0) * (available > 0)
    max_error = tolerance * np.maximum(target_totals, tolerance * target_totals.sum())

    descent = _Descent(domains, max_rate)
    totals = previous = available * min(1.0, max_rate)
    steps_since_restart = 0
    while (
        len(descent.steps) < max_steps
        and (abs(totals - target_totals) > max_error).any()
    ):
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = totals + momentum * (totals - previous)
        descent = descent.then(momentum, step_size * (lookahead - target_totals))
        previous, (totals, _) = totals, _aggregate_fit_statistics(
            memberships_df, descent
        )
        if (abs(totals - previous) <= max_error / 100).all():
            break
        improved = (
            step_size @ (totals - target_totals) ** 2
            <= step_size @ (previous - target_totals) ** 2
        )
        steps_since_restart = steps_since_restart + 1 if improved else 0

    if unmet := [
        name
        for name, is_unmet in zip(domains, abs(totals - target_totals) > max_error)
        if is_unmet
    ]:
        _log.warning("the closest mixture misses the targets of %s", ", ".join(unmet))
    rates = memberships_df.withColumn(
        "rate", make_arrow_udf(descent.rates, "double")("memberships")
    )
    return Mixture(rates, dict(zip(domains, totals.tolist())), len(descent.steps))


@dataclass(frozen=True)
class _Descent:
    """Gradient descent history: a momentum and a per-domain gradient for each step.

    The history determines every row's rate, so tasks replay it instead of storing rates. Nothing
    has to be written between steps, and no state is lost when an executor fails.
    """

    domains: Sequence[str]
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def then(self, momentum: float, gradient: np.ndarray) -> "_Descent":
        return _Descent(
            self.domains, self.max_rate, (*self.steps, (momentum, gradient))
        )

    def rates(self, memberships: pa.Array) -> pa.Array:
        return pa.array(
            self._replay(len(memberships), *self._entries(memberships)).round(9)
        )

    def totals(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Sum expected tokens per domain, both unweighted and weighted by each row's total share."""
        rows, domains, shares = self._entries(batch["memberships"])
        n_tokens = batch["n_tokens"].fill_null(0).to_numpy()
        tokens = (n_tokens * self._replay(len(batch), rows, domains, shares))[
            rows
        ] * shares
        overlap = tokens * np.bincount(rows, shares)[rows]
        sums = [
            np.bincount(domains, values, len(self.domains)).astype(float)
            for values in (tokens, overlap)
        ]
        return pa.record_batch(
            [np.arange(len(self.domains)), *sums], ["domain", "tokens", "overlap"]
        )

    def _entries(
        self, memberships: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, domain index and share of each membership whose domain has a target."""
        maps = memberships.view(pa.list_(memberships.type.field(0)))
        names, shares = maps.flatten().flatten()
        domains = (
            pc.index_in(names, pa.array(self.domains, names.type))
            .fill_null(-1)
            .to_numpy()
        )
        rows = np.repeat(
            np.arange(len(maps)), maps.value_lengths().fill_null(0).to_numpy()
        )
        return (
            rows[domains >= 0],
            domains[domains >= 0],
            shares.fill_null(0).to_numpy()[domains >= 0],
        )

    def _replay(
        self, n_rows: int, rows: np.ndarray, domains: np.ndarray, shares: np.ndarray
    ) -> np.ndarray:
        rates = previous = np.full(n_rows, min(1.0, self.max_rate), float)
        for momentum, gradient in self.steps:
            row_grad = np.bincount(rows, shares * gradient[domains], n_rows)
            previous, rates = rates, (
                rates + momentum * (rates - previous) - row_grad
            ).clip(0, self.max_rate)
        return rates


def _aggregate_fit_statistics(
    memberships_df: DataFrame, descent: _Descent
) -> np.ndarray:
    projected = memberships_df.select("n_tokens", "memberships")
    partial_sums = map_batches(
        projected, descent.totals, "domain bigint, tokens double, overlap double"
    )
    sums = np.zeros((2, len(descent.domains)))
    for domain, *values in (
        partial_sums.groupBy("domain").sum("tokens", "overlap").collect()
    ):
        sums[:, domain] = values
    return sums


def sample_copy_counts(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` by unbiased stochastic rounding of ``rate``, using a hash of ``DOC_KEY``."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), *DOC_KEY), 11) / (1 << 53)
    return rates.withColumn("copies", floor(col("rate") + uniform).cast("int"))


def resample(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat or drop each row of ``docs`` according to its count from :func:`sample_copy_counts`."""
    copies = copy_counts.groupBy(*DOC_KEY).agg(F.max("copies").alias("copies"))
    overrides = materialise_lookup(copies.filter("copies <> 1"))
    row = struct(docs["*"])
    repeated = array_repeat(row, coalesce(overrides["copies"], lit(1)))
    return docs.join(
        overrides, document_join_condition(docs, overrides), "left"
    ).select(inline(repeated))
