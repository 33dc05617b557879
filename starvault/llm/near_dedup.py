"""Near-duplicate detection using SimHash and multi-index hashing.

See Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (CVPR 2012).
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct
from xxhash import xxh64_intdigest

from starvault.llm.corpus import DOC_KEY, with_document_key, deduplicate_by_verdicts
from starvault.llm.hamming import (
    CELL_SIZE,
    bit_mask,
    bit_ranges,
    fetch_matches,
    simhash,
    build_lsh_keys,
)
from starvault.llm.workers import map_batches, make_text_udf
from starvault.operators.components import connected_components
from starvault.operators.joins import lookup_join
from starvault.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42
# At or above this fingerprint count, verifying the false positives from three 21-bit segments costs
# more than probing the larger Hamming balls of two 32-bit segments.
TWO_SEGMENT_THRESHOLD = 1 << 30


def shingle_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text's word shingles, including duplicates, as a signed integer.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle; a text with no words has fingerprint zero.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
        return simhash(np.fromiter(hashes, np.uint64))

    return make_text_udf(lambda texts: list(map(compute_fingerprint, texts)), "bigint")(
        text
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int,
    n_segments: int | None = None,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return spanning edges (``a``, ``b``) connecting distinct ``fingerprint`` values within ``radius`` bits.

    Any such pair is close in at least one of the ``n_segments`` segments. Each segment has a hash
    table, which every fingerprint probes with a small Hamming ball around its own value. Each task
    reduces its verified matches to a spanning forest, so a dense cluster yields no more edges than it
    has nodes in that task. ``n_segments`` affects only cost; its default depends on the row count.
    """
    n_segments = n_segments or (
        2 if fingerprints.count() >= TWO_SEGMENT_THRESHOLD else 3
    )
    balls = list(_hamming_balls(radius, min(n_segments, radius + 1)))
    entries = build_lsh_keys(
        fingerprints,
        [(table, mask, flips) for table, mask, flips in balls if not flips],
    )
    # Hamming distance is symmetric, so only the larger key of each pair needs to probe for the other.
    probes = build_lsh_keys(fingerprints, balls).filter("key <= own_key")
    matches = fetch_matches(entries, probes, radius, cell_size).select(
        "fingerprint", "matches"
    )
    return map_batches(matches, _build_spanning_forest, "a bigint, b bigint")


def _hamming_balls(radius: int, n_segments: int) -> Iterator[tuple[int, int, int]]:
    """Yield (segment index, segment mask, flip mask) for every probe in each segment's Hamming ball.

    The per-segment radii, each plus one, sum to ``radius + 1``. By the pigeonhole principle, a
    fingerprint outside all of the balls is more than ``radius`` bits away.
    """
    for segment, positions in enumerate(bit_ranges(n_segments)):
        for n_flips in range((radius - segment) // n_segments + 1):
            for flips in combinations(positions, n_flips):
                yield segment, bit_mask(positions), bit_mask(flips)


def _build_spanning_forest(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one in its connected component within the batch."""
    sources = np.repeat(
        batch["fingerprint"].to_numpy(), batch["matches"].value_lengths().to_numpy()
    )
    nodes, edges = np.unique(
        np.append(sources, batch["matches"].flatten().to_numpy()), return_inverse=True
    )
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    has_parent = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per document with ``DOC_KEY``, ``fingerprint``, ``component_id`` (the component's
    smallest id, nulls last), ``kept`` (true only for that canonical document) and ``copies`` (the
    document's row count). Texts with no words share a fingerprint and therefore a component.
    Fingerprints are deduplicated before the search.
    """
    hashed = with_document_key(docs).withColumn(
        "fingerprint", shingle_fingerprint(col("text"), shingle_words)
    )
    hashed = materialize(
        hashed.groupBy(*DOC_KEY, "fingerprint").agg(count("*").alias("copies"))
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOC_KEY)
    groups = materialize(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = find_spanning_edges(groups.select("fingerprint"), max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clustered = materialize(components.join(groups, "fingerprint"))
    canonical_docs = clustered.groupBy("component").agg(F.min("first").alias("leader"))
    lookup = lookup_join(clustered, canonical_docs, ["component"], "inner").select(
        "fingerprint", "leader"
    )
    groups = groups.join(lookup, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
    return lookup_join(hashed, groups, ["fingerprint"], "inner").select(
        *DOC_KEY,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("kept"),
        "copies",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per cluster found by :func:`find_near_duplicates`."""
    return deduplicate_by_verdicts(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
