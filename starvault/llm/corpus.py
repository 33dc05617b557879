"""Helpers for reading a corpus and joining per-document results back to the documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    first,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from starvault.operators.joins import lookup_join
from starvault.sources import files
from starvault.sources.scratch import new_folder

# Composite key that identifies a document after its text column is dropped.
DOC_KEY = ("doc_id", "text_hash")
BROADCAST_BYTES = 48 << 20
COPIES_PER_BLOCK = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_document_key(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``DOC_KEY``, ``text`` (with nulls replaced by empty strings) and ``extra_columns``."""
    text = _text(docs)
    return docs.select(
        "doc_id", xxhash64(text).alias("text_hash"), text.alias("text"), *extra_columns
    )


def _text(docs: DataFrame) -> Column:
    return coalesce(docs["text"], lit(""))


def materialise_lookup(rows: DataFrame) -> DataFrame:
    """Materialise the lookup side of a join, with a broadcast hint if it fits in ``BROADCAST_BYTES``.

    Broadcasting avoids shuffling the wide side. Above the threshold, the join shuffles both sides.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "side")
    rows.write.parquet(folder)
    lookup_df = spark.read.schema(rows.schema).parquet(folder)
    if files.size(spark, folder) > BROADCAST_BYTES:
        return lookup_df
    uncompressed_bytes = lookup_df.agg(
        zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    ).first()[0]
    return broadcast(lookup_df) if uncompressed_bytes <= BROADCAST_BYTES else lookup_df


def attach(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] = DOC_KEY,
    how: str = "left",
) -> DataFrame:
    """Join the wide ``rows`` to ``lookup_df``, which must have at most one row per join key."""
    return lookup_join(rows, materialise_lookup(lookup_df), keys, how)


def document_join_condition(docs: DataFrame, lookup_df: DataFrame) -> Column:
    """Build the join condition between raw documents and a table keyed by ``DOC_KEY``."""
    return docs["doc_id"].eqNullSafe(lookup_df["doc_id"]) & (
        xxhash64(_text(docs)) == lookup_df["text_hash"]
    )


def explode_verdicts(verdicts: DataFrame, block: int = COPIES_PER_BLOCK) -> DataFrame:
    """Explode each document's verdict into ``copies`` rows, at most one of which is marked ``kept``.

    Rows are generated in blocks spread across tasks to avoid skew, since one document may dominate a table.
    """
    num_partitions = int(verdicts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        verdicts.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {block:d}L)) AS first_copy"
        )
        .repartition(num_partitions, *DOC_KEY, "first_copy")
        .selectExpr(
            "*",
            f"explode(sequence(first_copy, least(first_copy + {block:d}, copies) - 1)) AS copy",
        )
        .withColumn("kept", expr("kept AND copy = 0"))
        .select(*verdicts.columns)
    )


def deduplicate_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one unmodified row for each document that ``verdicts`` marks as ``kept``.

    ``verdicts`` has one row per document, with its ``DOC_KEY`` and its row count in ``copies``. Only
    documents with rows to drop are included in the lookup side of the join.
    """
    dedup_keys = materialise_lookup(
        verdicts.filter("NOT kept OR copies > 1").select(*DOC_KEY, "kept")
    )
    unique_docs = docs.join(
        dedup_keys, document_join_condition(docs, dedup_keys), "left_anti"
    )
    kept_duplicate_keys = dedup_keys.filter("kept")
    if kept_duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs = docs.join(
        kept_duplicate_keys,
        document_join_condition(docs, kept_duplicate_keys),
        "left_semi",
    )
    deduplicated = duplicate_docs.groupBy("doc_id", _text(duplicate_docs)).agg(
        first(struct("*")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
