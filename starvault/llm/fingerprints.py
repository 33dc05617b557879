"""Weighted SimHash document fingerprints and near-duplicate search by Hamming distance.

See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007).
"""

from itertools import chain, combinations, count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    forall,
    lit,
    size,
    struct,
    transform,
    zeroifnull,
)

from starvault.llm import hamming
from starvault.llm.words import HashedWords, splitmix64
from starvault.llm.workers import make_text_udf
from starvault.operators.joins import lookup_join
from starvault.sources.scratch import materialize

RADIUS = 3
# LSH keys are sized so that a bucket holds at most roughly this many unrelated fingerprints.
MAX_RANDOM_COLLISIONS = 64

_WEIGHT_SCALE = 64


def fingerprint(text: Column) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer. Texts sharing more terms differ in fewer bits.

    Terms are lowercase word bigrams, so that stop words do not make all texts in a language look
    similar. A term that occurs n times has weight 1 + ln n. No corpus statistics are used, so
    fingerprints are comparable across runs. Null texts and texts without words have a
    fingerprint of zero.
    """
    return make_text_udf(_compute_fingerprints, "bigint")(text)


def _compute_fingerprints(texts: list[bytes]) -> list[int]:
    words = HashedWords(texts)
    prev_hashes = np.append(np.uint64(0), words.hashes)
    prev_hashes[words.offsets] = 0
    terms = splitmix64(words.hashes + splitmix64(prev_hashes[:-1]))
    term_counts = (
        np.unique(terms[start:end], return_counts=True)
        for start, end in pairwise(words.offsets)
    )
    return [
        hamming.simhash(hashes, np.rint(_WEIGHT_SCALE * (1 + np.log(n))))
        for hashes, n in term_counts
    ]


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated texts."""
    return 1 - hamming.hamming_distance(left, right) / hamming.BITS


def find_near_fingerprints(
    df: DataFrame,
    radius: int = RADIUS,
    n_blocks: int | None = None,
    cell_size: int = hamming.CELL_SIZE,
) -> DataFrame:
    """For each distinct ``fingerprint`` in ``df``, return all others within ``radius`` bits as ``matches``.

    Fingerprints are split into ``n_blocks`` blocks. A matching pair agrees on at least
    ``n_blocks - radius`` of them, so each combination of that many blocks is the key of one LSH
    table. Only the first table containing a pair emits it, so it appears once in each direction.
    A fingerprint's matches may span several rows of bounded size. Null fingerprints are ignored.
    ``n_blocks`` only affects performance; by default it scales with the number of fingerprints.
    """
    fingerprints = materialize(df.select("fingerprint").dropna().distinct())
    n_blocks = n_blocks or _choose_block_count(fingerprints.count(), radius)
    if n_blocks <= radius:
        raise ValueError("there must be more blocks than differing bits")
    key_blocks = combinations(hamming.bit_ranges(n_blocks), n_blocks - radius)
    masks = [hamming.bit_mask(list(chain(*blocks))) for blocks in key_blocks]
    entries = hamming.build_lsh_keys(
        fingerprints, [(table, mask, 0) for table, mask in enumerate(masks)]
    )
    earlier_masks = F.slice(
        array(*(lit(mask).cast("bigint") for mask in masks)), 1, col("table")
    )

    def is_new_match(match: Column) -> Column:
        differing_bits = match.bitwiseXOR(col("fingerprint"))
        return forall(earlier_masks, lambda mask: differing_bits.bitwiseAND(mask) != 0)

    return (
        hamming.fetch_matches(entries, entries, radius, cell_size)
        .select("fingerprint", F.filter("matches", is_new_match).alias("matches"))
        .filter(size("matches") > 0)
    )


def _choose_block_count(n_fingerprints: int, radius: int) -> int:
    """Return the smallest block count (and so the fewest tables) that keeps random collisions rare."""
    return next(
        n_blocks
        for n_blocks in count(radius + 1)
        if n_fingerprints
        <= MAX_RANDOM_COLLISIONS * 2 ** (hamming.BITS * (n_blocks - radius) / n_blocks)
    )


def with_neighbours(df: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add exact-match and near-match statistics for each row's ``fingerprint``.

    ``n_equal`` counts rows with the same fingerprint, and ``n_near`` counts other distinct
    fingerprints within ``radius`` bits. ``nearest`` is the closest of those (the smallest on a
    tie), or null if there are none. Existing columns with these names are overwritten. ``df`` is
    scanned several times, so materialise it first if it is expensive to compute.
    """
    matches_with_distance = transform(
        "matches",
        lambda match: struct(
            hamming.hamming_distance(match, col("fingerprint")), match.alias("value")
        ),
    )
    neighbour_stats = (
        find_near_fingerprints(df, radius)
        .groupBy("fingerprint")
        .agg(
            F.sum(size("matches")).alias("n_near"),
            F.min(array_min(matches_with_distance))["value"].alias("nearest"),
        )
    )
    summary = (
        df.groupBy("fingerprint")
        .agg(F.count("*").alias("n_equal"))
        .join(neighbour_stats, "fingerprint", "left")
        .withColumn("n_near", zeroifnull("n_near"))
    )
    return lookup_join(
        df.drop("n_equal", "n_near", "nearest"), summary, ["fingerprint"], "inner"
    )
