"""Pseudonymise PII with realistic surrogates that keep distinct entities distinguishable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from starvault.llm.corpus import DOC_KEY, attach, with_document_key
from starvault.llm.entities import find_mentions
from starvault.llm.surrogates import (
    FORMAT_PRESERVING_ATTEMPTS,
    draw_surrogate,
    hash_entity,
    get_mention_shape,
    match_original_format,
)
from starvault.llm.workers import decode, make_text_udf
from starvault.operators.joins import lookup_join, union_by_name
from starvault.sources.scratch import materialize

MAX_ATTEMPTS = 32 * FORMAT_PRESERVING_ATTEMPTS

_ATTEMPTS_PER_RETRY = 4


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace names, emails, phone, card, account and social security numbers, IP addresses and credentials.

    All mentions of an entity map to one surrogate across the corpus, regardless of formatting, and
    name parts map consistently when they appear alone. Surrogates are unique per entity and never
    collide with a real value in the corpus. They are derived from the secret ``key``; only keyed
    digests of the real values are stored or shuffled.

    Returns one row per input row with ``doc_id``, the rewritten ``text`` (null becomes empty),
    ``n_replaced`` and ``replaced``. The latter lists each mention's ``start`` and ``end`` (code point
    offsets in the original text), its ``kind`` and its unformatted ``surrogate``.
    """
    if not key:
        raise ValueError("surrogates need a secret key")

    def extract_mentions(text: bytes) -> list[tuple]:
        return [
            (
                match.start,
                match.end,
                match.kind,
                hash_entity(key, match.kind, match.value),
                get_mention_shape(match),
            )
            for match in find_mentions(decode(text))
        ]

    detect_udf = make_text_udf(
        lambda texts: list(map(extract_mentions, texts)),
        "array<struct<start int, end int, kind string, entity binary, shape string>>",
    )
    keyed_docs = with_document_key(docs)
    mentions = materialize(
        keyed_docs.select(*DOC_KEY, detect_udf(col("text")).alias("mentions"))
    )
    mentions = mentions.select(*DOC_KEY, inline("mentions"))
    entities = mentions.groupBy("entity", "kind").agg(F.min("shape").alias("shape"))
    replacements = (
        lookup_join(mentions, assign_surrogates(entities, key), ["entity"], "inner")
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_set(struct("start", "end", "kind", "surrogate"))).alias(
                "replaced"
            )
        )
    )
    joined = attach(keyed_docs, replacements).withColumn(
        "replaced", coalesce("replaced", array())
    )

    text = col("text")
    has_pii = size("replaced") > 0
    rewrite_udf = make_text_udf(
        lambda texts, spans: list(map(_replace_spans, texts, spans)), "string"
    )
    return joined.select(
        "doc_id",
        when(has_pii, rewrite_udf(when(has_pii, text), col("replaced")))
        .otherwise(text)
        .alias("text"),
        size("replaced").alias("n_replaced"),
        "replaced",
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``entity``, given its ``kind`` and ``shape``.

    Each entity takes its first candidate that is neither a real entity nor already assigned.
    On a collision, the entity with the smallest digest gets the candidate and the others retry.
    Collisions are rare, so later passes are small.
    """

    def generate_candidates(
        shapes: list[bytes], digests: list[bytes], kinds: list[str], attempts: list[int]
    ):
        surrogates = map(
            draw_surrogate,
            [key] * len(shapes),
            digests,
            kinds,
            map(decode, shapes),
            attempts,
        )
        return [
            (surrogate, hash_entity(key, kind, surrogate))
            for surrogate, kind in zip(surrogates, kinds)
        ]

    candidate_udf = make_text_udf(generate_candidates, "surrogate string, claim binary")
    unassigned = materialize(entities)
    reserved_digests = [unassigned.selectExpr("entity AS claim")]
    assignments = []
    for start in (0, *range(1, MAX_ATTEMPTS, _ATTEMPTS_PER_RETRY)):
        attempts = sequence(
            lit(start), lit(start + _ATTEMPTS_PER_RETRY - 1 if start else 0)
        )
        candidates = unassigned.withColumn("attempt", explode(attempts))
        candidates = candidates.withColumn(
            "new", candidate_udf(*map(col, ("shape", "entity", "kind", "attempt")))
        )
        assigned = materialize(
            materialize(candidates.select("entity", "attempt", "new.*"))
            .join(union_by_name(reserved_digests), "claim", "left_anti")
            .groupBy("entity")
            .agg(F.min(struct("attempt", "claim", "surrogate")).alias("best"))
            .groupBy("best.claim", "best.surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        assignments.append(assigned.select("entity", "surrogate"))
        reserved_digests.append(assigned.select("claim"))
        unassigned = materialize(unassigned.join(assigned, "entity", "left_anti"))
        if unassigned.isEmpty():
            return union_by_name(assignments)
    raise RuntimeError(
        f"no free surrogate is left for some entities of kind {unassigned.first().kind}"
    )


def _replace_spans(content: bytes, spans: list[dict]) -> str:
    text, parts, position = decode(content), [], 0
    for span in spans:
        original = text[span["start"] : span["end"]]
        parts += text[position : span["start"]], match_original_format(
            original, span["kind"], span["surrogate"]
        )
        position = span["end"]
    return "".join([*parts, text[position:]])
