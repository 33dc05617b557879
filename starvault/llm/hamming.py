"""64-bit SimHash fingerprints and locality-sensitive hashing (LSH) tables for Hamming distance search."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    size,
    xxhash64,
)

from starvault.llm.corpus import materialise_lookup
from starvault.operators.joins import lookup_join

BITS = 64
CELL_SIZE = 256

_BYTE_SIGNS = np.where(np.arange(256)[:, None] >> np.arange(8) & 1, 1.0, -1.0)
_BYTE_OFFSETS = np.arange(0, 8 * 256, 256)


def simhash(hashes: np.ndarray, weights: np.ndarray | None = None) -> int:
    """Compute the SimHash of unsigned ``hashes`` by weighted majority vote on each bit.

    Ties leave the bit unset, so empty input returns zero. Integer ``weights`` are summed exactly.
    Weights are aggregated by byte value first to avoid unpacking 64 bits per hash.
    """
    bins = (
        hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
    ).ravel()
    histogram = np.bincount(
        bins, None if weights is None else np.repeat(weights, 8), 8 * 256
    )
    bit_scores = (histogram.reshape(8, 256) @ _BYTE_SIGNS).ravel()
    return int(np.packbits(bit_scores > 0, bitorder="little").view("<i8")[0])


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def as_hex(fingerprint: Column) -> Column:
    return lpad(lower(F.hex(fingerprint)), BITS // 4, "0")


def bit_ranges(n_blocks: int) -> list[range]:
    """Split a fingerprint's bit positions into ``n_blocks`` contiguous ranges of nearly equal length."""
    return [
        range(*bounds)
        for bounds in pairwise(BITS * i // n_blocks for i in range(n_blocks + 1))
    ]


def bit_mask(positions: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return int(np.uint64(sum(1 << position for position in positions)).view(np.int64))


def build_lsh_keys(
    fingerprints: DataFrame, key_specs: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Return one row per ``fingerprint`` and (table, mask, flips) tuple in ``key_specs``.

    ``own_key`` is the masked fingerprint, and ``key`` is ``own_key`` with the ``flips`` bits inverted.
    """
    literals = ", ".join(
        f"struct({table}, {mask}L, {flips}L)" for table, mask, flips in key_specs
    )
    exploded = fingerprints.selectExpr(
        "fingerprint", f"inline(array({literals})) AS (table, mask, flips)"
    )
    return exploded.selectExpr(
        "table",
        "fingerprint",
        "fingerprint & mask AS own_key",
        "own_key ^ flips AS key",
    )


def fetch_matches(
    entries: DataFrame, probes: DataFrame, radius: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Join ``probes`` to ``entries``, both from :func:`build_lsh_keys`, and filter by full Hamming distance.

    Each output row has a probe's ``table`` and ``fingerprint``, plus ``matches``: other fingerprints
    in its bucket within ``radius`` bits. To handle skew, hot keys are salted into cells of about
    ``cell_size`` entries that are spread across tasks, and probes are replicated to every cell.
    No row or task has to hold an entire hot bucket, and no matches are lost.
    """
    bucket_cols = ["table", "key"]
    hot_keys = materialise_lookup(
        entries.groupBy(*bucket_cols)
        .agg(ceil(count("*") / cell_size).alias("n_cells"))
        .filter("n_cells > 1")
    )
    n_cells = coalesce("n_cells", lit(1))
    cells = (
        lookup_join(entries, hot_keys, bucket_cols)
        .groupBy(*bucket_cols, pmod(xxhash64("fingerprint"), n_cells).alias("cell"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    replicated_probes = lookup_join(probes, hot_keys, bucket_cols).select(
        *bucket_cols,
        "fingerprint",
        explode(sequence(lit(0), n_cells - 1)).alias("cell"),
    )
    matches = F.filter(
        "members",
        lambda member: hamming_distance(member, col("fingerprint")).between(1, radius),
    )
    return (
        lookup_join(replicated_probes, cells, [*bucket_cols, "cell"], "inner")
        .select("table", "fingerprint", matches.alias("matches"))
        .filter(size("matches") > 0)
    )
