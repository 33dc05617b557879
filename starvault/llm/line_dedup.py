"""Deduplicate text across a corpus by hashing normalised lines or paragraphs.

Whole-line matching misses passages embedded in a longer line, so sliding windows of sentences
within each line are also hashed, using the same rules.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from xxhash import xxh3_128_intdigest

from starvault.llm.corpus import DOC_KEY, attach, with_document_key
from starvault.llm.workers import decode, make_text_udf
from starvault.operators.joins import lookup_join
from starvault.sources.scratch import materialize

LINE = r"[^\n]+\n?"
PARAGRAPH = r"(?:[^\S\n]*+\S[^\n]*+\n?)++\s*"

_DIGEST_COLUMNS = ("digest_high", "digest_low")
_SENTENCE_END = re.compile(r"[.!?][ \t]+|[。！？]")


@dataclass(frozen=True)
class DedupUnitConfig:
    """Defines the units of deduplication: matches of ``pattern`` and sentence windows within them.

    Units shorter than ``min_chars`` after normalisation are skipped, since short text repeats by
    chance. A window starts at each sentence and extends by whole sentences until it has at least
    ``run_words`` words. Set ``run_words`` to ``None`` to compare whole units only.
    """

    pattern: str = LINE
    min_chars: int = 16
    run_words: int | None = 12

    def of(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Yield (start, end, normalised text) for each unit and sentence window.

        Normalisation applies NFKC, folds case and collapses whitespace.
        """
        for unit in re.finditer(self.pattern, text):
            words = _normalised_words(unit[0])
            if len(normalised := " ".join(words)) >= self.min_chars:
                yield *unit.span(), normalised
                if self.run_words and len(words) > self.run_words:
                    yield from self._runs(unit[0].rstrip(), unit.start())

    def _runs(self, unit: str, offset: int) -> Iterator[tuple[int, int, str]]:
        bounds = [
            0,
            *(match.end() for match in _SENTENCE_END.finditer(unit)),
            len(unit),
        ]
        sentences = [
            _normalised_words(unit[start:end]) for start, end in zip(bounds, bounds[1:])
        ]
        words = list(chain(*sentences))
        word_offsets = [0, *accumulate(map(len, sentences))]
        end_index = 0
        for start_index in range(len(sentences)):
            if word_offsets[start_index] + self.run_words > len(words):
                return
            while word_offsets[end_index] < word_offsets[start_index] + self.run_words:
                end_index += 1
            window_words = words[word_offsets[start_index] : word_offsets[end_index]]
            if len(window_words) < len(words):
                yield offset + bounds[start_index], offset + bounds[
                    end_index
                ], " ".join(window_words)


def _normalised_words(text: str) -> list[str]:
    return unicodedata.normalize("NFKC", text).casefold().split()


def remove_duplicate_spans(
    docs: DataFrame,
    config: DedupUnitConfig = DedupUnitConfig(),
    priority: Column | None = None,
) -> DataFrame:
    """Deduplicate units across and within documents, keeping only the earliest occurrence of each.

    Occurrences are ordered by the optional numeric document ``priority`` (ascending, nulls last),
    then by ``doc_id`` (nulls first) and position. Returns one row per input row, with:

    * ``doc_id``, and ``text`` with duplicate spans removed. Null text becomes an empty string.
    * ``removed``: the removed spans in order, merged where adjacent or overlapping. ``start`` and
      ``end`` are code point offsets into the original text. ``kept_doc_id`` and ``kept_start``
      locate the retained occurrence of the span's first unit.
    * ``n_removed_chars``, and ``n_retained_chars`` (duplicated text kept as the earliest occurrence).

    Duplicate rows of a document get the same result and are not deduplicated against each other.
    """
    keyed_docs = with_document_key(docs)
    order_cols = [*DOC_KEY]
    if priority is not None:
        filled_priority = coalesce(priority.cast("double"), lit(float("inf")))
        keyed_docs = with_document_key(docs, filled_priority.alias("priority"))
        order_cols = ["priority", *DOC_KEY]
    duplicate_spans = _merge_duplicate_spans(
        _find_duplicate_occurrences(keyed_docs, config, order_cols)
    )
    docs_with_spans = attach(keyed_docs, duplicate_spans).withColumn(
        "removed", coalesce("removed", array())
    )

    text = col("text")
    has_removals = size("removed") > 0
    remove_udf = make_text_udf(
        lambda texts, spans: list(map(_remove_spans, texts, spans)), "string"
    )
    return docs_with_spans.select(
        "doc_id",
        when(has_removals, remove_udf(when(has_removals, text), col("removed")))
        .otherwise(text)
        .alias("text"),
        "removed",
        *(
            zeroifnull(name).alias(name)
            for name in ("n_removed_chars", "n_retained_chars")
        ),
    )


def _find_duplicate_occurrences(
    keyed_docs: DataFrame, config: DedupUnitConfig, order_cols: list[str]
) -> DataFrame:
    """Return all occurrences of each duplicated unit, annotated with its ``earliest`` occurrence.

    Digests are shuffled instead of the text.
    """

    def hash_units(text: bytes) -> list[tuple[int, ...]]:
        hashed = (
            (start, end, xxh3_128_intdigest(unit))
            for start, end, unit in config.of(decode(text))
        )
        return [
            (start, end, (digest >> 64) - (1 << 63), digest % (1 << 31))
            for start, end, digest in hashed
        ]

    hash_udf = make_text_udf(
        lambda texts: list(map(hash_units, texts)),
        "array<struct<start int, end int, digest_high bigint, digest_low int>>",
    )
    occurrences = materialize(
        keyed_docs.select(*order_cols, hash_udf(col("text")).alias("units"))
    )
    occurrences = occurrences.select(*order_cols, inline("units"))
    sort_key = struct(*order_cols, "start")
    duplicates = (
        occurrences.groupBy(*_DIGEST_COLUMNS)
        .agg(F.min(sort_key).alias("earliest"), count("*").alias("count"))
        .filter("count > 1")
    )
    return lookup_join(occurrences, duplicates, _DIGEST_COLUMNS, "inner").withColumn(
        "stays", sort_key == col("earliest")
    )


def _merge_duplicate_spans(occurrences: DataFrame) -> DataFrame:
    """Return each document's merged spans to remove, with removed and retained character counts."""
    kept_location_cols = col("earliest.doc_id").alias("kept_doc_id"), col(
        "earliest.start"
    ).alias("kept_start")
    span_window = Window.partitionBy(*DOC_KEY, "stays").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        occurrences.groupBy(*DOC_KEY, "start", "end", *kept_location_cols)
        .agg(bool_or("stays").alias("stays"))
        .repartition(*DOC_KEY)
        .withColumn(
            "opens", coalesce(col("start") > prev_max_end, lit(True)).cast("int")
        )
        .withColumn("span", F.sum("opens").over(span_window))
        .groupBy(*DOC_KEY, "stays", "span")
        .agg(
            F.min(struct("start", "kept_doc_id", "kept_start")).alias("head"),
            F.max("end").alias("end"),
        )
        .select(*DOC_KEY, "stays", "head.*", "end")
    )
    span = struct("start", "end", "kept_doc_id", "kept_start")
    return spans.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(when(~col("stays"), span))).alias("removed"),
        expr("sum(end - start) FILTER (WHERE NOT stays) AS n_removed_chars"),
        expr("sum(end - start) FILTER (WHERE stays) AS n_retained_chars"),
    )


def _remove_spans(content: bytes, spans: list[dict]) -> str:
    text = decode(content)
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(starts, ends))
