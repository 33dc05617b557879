"""Bounded, deterministic sampling of labelled documents for training classifiers in memory."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from starvault.llm.corpus import with_document_key
from starvault.sources.scratch import materialize


def get_valid_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and the maximum non-null ``label`` for each labelled document in ``docs``."""
    doc_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
    )
    return doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")


def sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` labels using a hash of ``doc_id``."""
    return labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)


def fetch_examples(
    docs: DataFrame, sampled_labels: DataFrame, max_bytes: int
) -> tuple[list[bytes], list]:
    """Collect the distinct, untruncated texts and labels of a sample, up to ``max_bytes`` of text in total.

    ``sampled_labels`` must come from :func:`sample_labels`, whose limit bounds the broadcast size.
    """
    examples = materialize(
        with_document_key(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .filter(octet_length("text") <= max_bytes)
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(
            xxhash64("text", "label").alias("position"),
            col("text").cast("binary"),
            "label",
        )
        .distinct()
    )
    sizes = sorted(examples.select("position", octet_length("text")).collect())
    cumulative_bytes = accumulate(size for _, size in sizes)
    selected = [
        position
        for (position, _), total in zip(sizes, cumulative_bytes)
        if total <= max_bytes
    ]
    rows = (
        sorted(examples.filter(col("position") <= selected[-1]).collect())
        if selected
        else []
    )
    return [bytes(row.text) for row in rows], [row.label for row in rows]
