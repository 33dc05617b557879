"""Production settings for a folder of corpus tables, shared by the queries and the pipeline."""

import logging
import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    create_map,
    desc,
    length,
    lit,
    map_concat,
    when,
)

from starvault.llm.corpus import attach, read_table
from starvault.llm.domains import fit_domains, predict_domains
from starvault.llm.mixing import (
    count_domain_tokens,
    sample_copy_counts,
    fit_rates,
    allocate_token_budget,
)
from starvault.llm.toxicity import ToxicityModel, fit_toxicity
from starvault.sources.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

SURROGATE_KEY_SETTING = "spark.starvault.surrogate.secret"
_TRIAL_KEY = "for trial runs only"

# Fraction of tokens retained in the mixture. Documents are never upsampled.
TOKEN_SHARE = 0.7
# Domain weight is size to this power, which upweights small domains. Low-quality text is downweighted.
SIZE_EXPONENT = 0.5
LOW_QUALITY = "low quality"
LOW_QUALITY_WEIGHT = 0.4
# Cap each target at this fraction of its domain, leaving slack to meet both content and source targets.
MAX_SAMPLING_RATE = 0.9
# Maximum number of sources with individual targets. Smaller sources are pooled by size.
MAX_UNPOOLED_SOURCES = 1_000
SOURCE_PREFIX = "source:"
POOL_PREFIX = "sources under 2^"

_log = logging.getLogger(__name__)


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate secret, falling back to an insecure default for trial runs."""
    secret = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret:
        _log.warning(
            "set %s before releasing any text with surrogates", SURROGATE_KEY_SETTING
        )
    return (secret or _TRIAL_KEY).encode()


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set reserved for toxicity evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on the folder's documents and labels, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def build_mixture(
    spark: SparkSession,
    docs: DataFrame,
    folder: str,
    own_targets: int = MAX_UNPOOLED_SOURCES,
) -> DataFrame:
    """Compute per-row ``memberships``, ``rate`` and ``copies`` for a mixture balanced by content and source.

    There is one content domain for low-quality text and one per language for the rest, predicted by a
    classifier trained on the folder's labelled documents. Sources are known, so source membership is 1.
    Null sources count as one source. Every source maps to a target; see :func:`assign_source_domains`.
    """
    train_docs = read_table(spark, folder, "documents")
    quality = read_table(spark, folder, "labels").select("doc_id", "quality").dropna()
    domain = when(col("quality") == 0, LOW_QUALITY).otherwise(col("lang"))
    labels = quality.join(train_docs.select("doc_id", "lang"), "doc_id").withColumn(
        "domain", domain
    )
    memberships_df = materialize(
        predict_domains(docs, fit_domains(train_docs, labels), col("source"))
    )

    sources = assign_source_domains(memberships_df, own_targets)
    memberships = map_concat("memberships", create_map("domain", lit(1.0)))
    memberships_df = attach(memberships_df, sources, ["source"]).withColumn(
        "memberships", memberships
    )
    memberships_df = materialize(memberships_df.drop("domain"))
    targets = compute_mixture_targets(
        count_domain_tokens(memberships_df),
        dict(sources.groupBy("domain").count().collect()),
    )
    return sample_copy_counts(fit_rates(memberships_df, targets, max_rate=1.0).rates)


def assign_source_domains(
    memberships_df: DataFrame, own_targets: int = MAX_UNPOOLED_SOURCES
) -> DataFrame:
    """Map each ``source`` to the ``domain`` whose target it counts toward.

    Up to ``own_targets`` of the largest sources get their own domain. The rest are pooled by the next
    power of two above their token count, which adds fewer than 64 domains for any number of sources.
    """
    sizes = memberships_df.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    largest = sizes.select("tokens").orderBy(desc("tokens")).take(own_targets + 1)
    threshold = largest[-1].tokens if len(largest) > own_targets else -1
    unpooled = concat_ws("", lit(SOURCE_PREFIX), "source")
    pooled = concat_ws("", lit(POOL_PREFIX), length(F.bin("tokens")))
    return sizes.select(
        "source",
        when(col("tokens") > threshold, unpooled).otherwise(pooled).alias("domain"),
    )


def compute_mixture_targets(
    available: Mapping[str, float], n_sources: Mapping[str, int] | None = None
) -> dict[str, float]:
    """Compute the target token count of each content and source domain from its available tokens.

    A pool of ``n_sources`` sources is weighted as that many sources of the pool's mean size.
    """
    prefixes = SOURCE_PREFIX, POOL_PREFIX
    counts = dict.fromkeys(available, 1) | dict(n_sources or {})
    source_sizes = {
        name: size for name, size in available.items() if name.startswith(prefixes)
    }
    content_sizes = {
        name: size for name, size in available.items() if name not in source_sizes
    }
    targets = {}
    for sizes in (content_sizes, source_sizes):
        weights = {
            name: counts[name] * (sizes[name] / counts[name]) ** SIZE_EXPONENT
            for name in sizes
        }
        if LOW_QUALITY in weights:
            weights[LOW_QUALITY] *= LOW_QUALITY_WEIGHT
        targets |= allocate_token_budget(
            sizes, weights, TOKEN_SHARE * sum(sizes.values()), MAX_SAMPLING_RATE
        )
    return targets
