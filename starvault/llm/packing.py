"""Build training sequences by power-of-two decomposition, without padding or crossing document boundaries.

A document of 2,661 tokens becomes sequences of 2048, 512, 64, 32, 4 and 1 tokens. Sequences of
equal length form a bucket, from which batches with a fixed token count are sampled. See
Pouransari et al., "Dataset decomposition: faster LLM training with variable sequence length
curriculum" (NeurIPS 2024).
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    desc,
    expr,
    inline_outer,
    lit,
    row_number,
    shiftright,
    xxhash64,
    zeroifnull,
)

from starvault.llm.corpus import materialise_lookup
from starvault.llm.tokens import ID_TYPE, load_encoder
from starvault.llm.workers import make_text_udf
from starvault.sources.scratch import materialize

MAX_LENGTH = 2048
BATCH_TOKENS = 1 << 19

# The encoder looks up each distinct word once per slice, so large slices are more efficient.
_SLICE_BYTES = 2 << 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Convert documents into numbered training sequences with token ids and checksums."""
    return bucket_pieces(
        with_checksum(decompose(docs, tokenizer_path, eos_id, max_length))
    )


def decompose(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the tokens into chunks of power-of-two length.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).
    A null or empty text yields one chunk containing only the EOS token. Duplicate rows are split
    independently. The tokenizer file must be available at ``tokenizer_path`` on every executor.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    itemsize = ID_TYPE.itemsize

    def split_tokens(ids: bytes) -> list[tuple]:
        n_tokens = len(ids) // itemsize
        return [
            (
                start,
                length,
                n_tokens,
                ids[start * itemsize : (start + length) * itemsize],
            )
            for start, length in split_into_powers_of_two(n_tokens, max_length)
        ]

    chunk_udf = make_text_udf(
        lambda texts: [
            split_tokens(ids + eos_bytes)
            for ids in load_encoder(tokenizer_path).encode(texts)
        ],
        "array<struct<start bigint, length bigint, doc_tokens bigint, ids binary>>",
        _SLICE_BYTES,
    )
    return docs.select("doc_id", inline_outer(chunk_udf(col("text"))))


def split_into_powers_of_two(total: int, max_length: int) -> Iterator[tuple[int, int]]:
    """Yield (start, length) for the fewest power-of-two chunks that cover ``total``, longest first."""
    start = 0
    while start < total:
        length = min(max_length, 1 << ((total - start).bit_length() - 1))
        yield start, length
        start += length


def with_checksum(chunks: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that data loaders can verify the token ids they read."""
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def bucket_pieces(
    chunks: DataFrame, batch_tokens: int = BATCH_TOKENS, seed: int = 0
) -> DataFrame:
    """Assign each chunk its own sequence, bucketed by ``length`` in pseudorandom order.

    ``sequence_id`` runs from 0 across all buckets, longest first, and ``offset`` is always 0.
    ``batch`` indexes consecutive batches of ``batch_tokens`` tokens within a bucket; only the last
    can be partial. The order depends on ``seed`` and the chunk contents, not on partitioning.
    All input columns are preserved.

    Buckets are sharded by the leading bits of the sort hash, so no task sorts an entire bucket.
    Each shard numbers its own rows and offsets them by the row count of the preceding shards.
    """
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_bits = (4 * n_partitions).bit_length()
    hashed = materialize(
        chunks.withColumn("draw", xxhash64(lit(seed), *chunks.columns))
    )
    sharded = hashed.withColumn("shard", shiftright("draw", 64 - shard_bits))

    preceding = Window.orderBy(desc("length"), "shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_offsets = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_offsets.select(
        "length",
        "shard",
        zeroifnull(F.sum("count").over(preceding)).alias("first_id"),
        zeroifnull(F.sum("count").over(preceding.partitionBy("length"))).alias(
            "first_in_bucket"
        ),
    )
    row_index = (
        row_number().over(
            Window.partitionBy("length", "shard").orderBy("draw", "doc_id", "start")
        )
        - 1
    )
    return (
        sharded.withColumn("place", row_index)
        .join(materialise_lookup(shard_offsets), ["length", "shard"])
        .select(
            *chunks.columns,
            expr("first_id + place AS sequence_id"),
            expr("0L AS offset"),
            expr(f"(first_in_bucket + place) * length DIV {batch_tokens:d} AS batch"),
        )
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write sequences as Parquet to a new ``output_dir``, partitioned by length for the data loader."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(output_dir)
