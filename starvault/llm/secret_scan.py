"""Detect secrets and distinguish live credentials from examples by owner count. No Python runs on executors.

A credential copied from a tutorial appears under many unrelated owners, whereas a leaked one is
confined to its original owner. Each candidate is therefore hashed, and distinct repositories and
owners are counted per hash across the corpus. Raw secret values are never stored, shuffled or returned.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starvault.llm.corpus import DOC_KEY, with_document_key
from starvault.operators.joins import lookup_join
from starvault.sources.scratch import materialize

EXAMPLE_OWNERS = 3


@dataclass(frozen=True)
class SecretRule:
    """A regex detection rule. Capture group ``group`` holds the secret and must end the match.

    ``hint`` is a cheap SQL prefilter that must be true for any text containing a match. Findings from
    high-confidence (``certain``) rules are always reported and span the full match, including an
    assignment's keyword. Other findings are reported only if classified as live and span just the secret.
    """

    name: str
    pattern: str
    hint: str
    group: int = 0
    min_length: int = 0
    certain: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_VENDOR_TOKEN_PATTERN = r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|eyJ)[\w.-]{19,}\w"
_MIXED_TOKEN_PATTERN = (
    r"(?<![\w+/-])(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])(?=[\w+/-]*?\d)[\w+/-]{32,}={0,2}"
)
SECRET_RULES = (
    SecretRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        "contains(text, '=') OR contains(text, ':')",
        2,
        min_length=6,
        certain=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", "has_long_run", certain=True),
    SecretRule("hex", r"[0-9a-f]{24,}", "has_long_run", certain=True),
    SecretRule("vendor", _VENDOR_TOKEN_PATTERN, "has_long_run"),
    SecretRule("opaque", _MIXED_TOKEN_PATTERN, "has_long_run"),
    SecretRule("url", r"://[^\s:/@]+:([^\s/@]{6,})(?=@)", "contains(text, '://')", 1),
    SecretRule(
        "private_key",
        r"PRIVATE KEY-----\s++([\w+/=\s]{32,}[\w+/=])",
        "contains(text, 'KEY-----')",
        1,
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(rule.name for rule in SECRET_RULES if rule.certain)

_LONG_TOKEN_PATTERN = r"(?<![\w+/.-])[\w+/.-]{20}"
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your|passw|secret|123456|(.)\1{5}"


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    min_example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with findings sorted by position, then ``SECRET_RULES`` order.

    Each finding has ``start`` and ``end`` (code point offsets, end exclusive), ``kind``, ``secret_sha256``,
    the ``n_repositories`` and ``n_owners`` counts for its value, and a ``verdict``: ``example`` if it has at
    least ``min_example_owners`` owners, otherwise ``live`` if the value looks generated and ``placeholder``
    if not. Null owners count as one owner, and an owner's null repositories as one repository.
    An assignment's span includes its keyword, but only the value is hashed and classified.
    Matches of the same kind do not overlap. Null text or text with no findings yields an empty list.
    """
    scanned = materialize(
        with_document_key(docs, repository.alias("repository"), owner.alias("owner"))
        .withColumn("has_long_run", col("text").rlike(_LONG_TOKEN_PATTERN))
        .select(
            *DOC_KEY,
            "repository",
            "owner",
            concat(*map(_find_matches, SECRET_RULES)).alias("matches")
        )
    )
    matches = scanned.select(*DOC_KEY, "repository", "owner", inline("matches"))
    secret_counts = (
        matches.filter("secret_sha256 IS NOT NULL")
        .select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )
    cumulative_window = (
        Window.partitionBy(*DOC_KEY, "rank")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = (
        matches.drop("repository", "owner")
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .withColumn("start", col("end") - col("length"))
        .filter("secret_sha256 IS NOT NULL")
    )
    verdict = (
        when(col("n_owners") >= min_example_owners, "example")
        .when(col("looks_generated"), "live")
        .otherwise("placeholder")
    )
    finding = struct("start", "rank", "end", "kind", *secret_counts.columns, "verdict")
    findings = (
        lookup_join(candidates, secret_counts, ["secret_sha256"], "inner")
        .withColumn("verdict", verdict)
        .filter(col("kind").isin(*HIGH_CONFIDENCE_KINDS) | (col("verdict") == "live"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(finding)).alias("ranked"))
        .select(
            *DOC_KEY,
            transform("ranked", lambda x: x.dropFields("rank")).alias("findings")
        )
    )
    return lookup_join(scanned.select(*DOC_KEY), findings, DOC_KEY).select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def _find_matches(kind: SecretRule) -> Column:
    """Return all matches of one rule in ``text``.

    Secrets shorter than ``min_length`` get a null hash but are retained for computing offsets.
    Spark does not expose match offsets, and searching for the matched text could find an earlier
    occurrence. Each match therefore records ``advance``: the gap since the previous match plus its own length.
    """
    full_matches, secrets = (
        regexp_extract_all("text", lit(kind.pattern), group)
        for group in (0, kind.group)
    )
    gaps = split("text", kind.pattern)
    parts = arrays_zip(
        gaps.alias("gap"), full_matches.alias("whole"), secrets.alias("secret")
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        value = part["secret"]
        return struct(
            lit(SECRET_RULES.index(kind)).alias("rank"),
            lit(kind.name).alias("kind"),
            index.alias("number"),
            (length(part["gap"]) + length(part["whole"])).alias("advance"),
            length(part["whole"] if kind.certain else value).alias("length"),
            when(length(value) >= kind.min_length, sha2(value, 256)).alias(
                "secret_sha256"
            ),
            _looks_generated(value).alias("looks_generated"),
        )

    matches = transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()), build_match_struct
    )
    return when(expr(kind.hint), matches).otherwise(array())


def _looks_generated(value: Column) -> Column:
    """Check for at least eight characters, letters with digits or mixed case, and no placeholder pattern."""
    has_mixed_chars = (value.rlike("[A-Za-z]") & value.rlike(r"\d")) | value.rlike(
        "[a-z][A-Z]"
    )
    return (length(value) >= 8) & has_mixed_chars & ~value.rlike(_PLACEHOLDER_PATTERN)
