import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit
from xxhash import xxh64_intdigest

from starvault.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    find_near_fingerprints,
    with_neighbours,
)
from starvault.llm.hamming import as_hex, simhash
from starvault.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from starvault.llm.queries import near_copies
from starvault.llm.words import HashedWords, splitmix64
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text

MASK_64_BITS = (1 << 64) - 1


def signed(value: int) -> int:
    return (value ^ 1 << 63) - (1 << 63)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & MASK_64_BITS).bit_count()


def reference_simhash(weighted_hashes: list[tuple[int, int]]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) > 0
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def make_clustered_fingerprints() -> list[int]:
    """Generate fingerprint pairs at Hamming distances 1 to 6, one dense cluster, and boundary values."""
    rng = random.Random(1)
    values = [0, 1, MASK_64_BITS, MASK_64_BITS >> 1, 1 << 63]
    for pair_index in range(600):
        base = rng.getrandbits(64)
        values += [
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), 1 + pair_index % 6)),
        ]
    centre = rng.getrandbits(64)
    values += [
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 5), 4))
        for _ in range(400)
    ]
    return sorted(set(map(signed, values)))


FINGERPRINTS = make_clustered_fingerprints()


def table(spark, values):
    return spark.createDataFrame([(value,) for value in values], "fingerprint bigint")


@pytest.mark.parametrize(
    ("radius", "segments"), [(4, None), (4, 2), (5, 4), (1, 3), (0, None)]
)
def test_multi_index_search_components_match_brute_force(spark, radius, segments):
    near_pairs = [
        (a, b)
        for a in FINGERPRINTS
        for b in FINGERPRINTS
        if a < b and hamming_distance(a, b) <= radius
    ]
    edges = (
        find_spanning_edges(table(spark, FINGERPRINTS), radius, segments, cell_size=16)
        .distinct()
        .collect()
    )
    assert find_connected_components(FINGERPRINTS, edges) == find_connected_components(
        FINGERPRINTS, near_pairs
    )
    assert radius < 4 or len(edges) < len(near_pairs) / 4


@pytest.mark.parametrize(("radius", "blocks"), [(3, None), (3, 6), (5, 7)])
def test_permuted_tables_find_each_near_pair_once_per_direction(spark, radius, blocks):
    near_pairs = [
        (a, b)
        for a in FINGERPRINTS
        for b in FINGERPRINTS
        if 0 < hamming_distance(a, b) <= radius
    ]
    rows = find_near_fingerprints(
        table(spark, [*FINGERPRINTS, 0, None]), radius, blocks, cell_size=16
    ).collect()
    assert (
        sorted((value, match) for value, matches in rows for match in matches)
        == near_pairs
    )
    assert max(len(matches) for _, matches in rows) < 3 * 16


def test_neighbour_summary(spark):
    result_df = with_neighbours(
        table(spark, [0, 0, 1, 2, 7, -1, None]).withColumn("n_near", lit("extra"))
    )
    expected = [
        (0, 2, 3, 1),
        (0, 2, 3, 1),
        (1, 1, 3, 0),
        (2, 1, 3, 0),
        (7, 1, 3, 1),
        (-1, 1, 0, None),
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        [*expected, (None, 1, 0, None)]
    )
    assert with_neighbours(table(spark, [])).collect() == []


def test_simhash_leaves_tied_bits_unset():
    assert simhash(np.array([0b011, 0b110], np.uint64)) == 0b010
    assert simhash(np.array([0b011, 0b110], np.uint64), np.array([1, 2])) == 0b110


def reference_shingle_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = Counter(
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    )
    return reference_simhash(
        [
            (xxh64_intdigest(shingle.encode(), 42), count)
            for shingle, count in shingles.items()
        ]
    )


def test_near_duplicates_match_brute_force(spark):
    base_words = generate_text(1, 1500).split()
    truncated_rows = [
        (20 - step, " ".join(base_words[12 * step :])) for step in range(10)
    ]
    rows = [
        *truncated_rows,
        (1, "Two  Words"),
        (2, "two\nwords"),
        (3, "É b"),
        (4, "é b"),
        *make_edge_case_rows(),
    ]
    hashes = {row: reference_shingle_fingerprint(row[1]) for row in rows}
    components = find_connected_components(
        hashes,
        [
            (a, b)
            for a in hashes
            for b in hashes
            if hamming_distance(hashes[a], hashes[b]) <= 4
        ],
    )
    canonical_rows = {
        group: min(group, key=lambda row: (row[0] is None, row[0]))
        for group in components
    }
    assert any(
        hamming_distance(hashes[a], hashes[b]) > 4
        for group in components
        for a in group
        for b in group
    )

    docs = create_documents_df(spark, rows)
    actual = (
        find_near_duplicates(docs)
        .select("doc_id", as_hex(col("fingerprint")), "component_id")
        .collect()
    )
    expected = [
        (row[0], f"{hashes[row]:016x}", canonical_rows[group][0])
        for group in components
        for row in group
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        canonical_rows.values()
    )


def test_word_hashes_are_position_independent():
    words = HashedWords(
        ["Été, 42_x".encode(), b"", b"\xff", "漢字 x «ÉTÉ» étés".encode()]
    )
    assert words.offsets.tolist() == [0, 3, 3, 3, 8]
    assert words.hashes[0] == words.hashes[6] == words.prefix_hashes(3)[7]
    assert words.hashes[2] == words.hashes[5] and len(set(words.hashes)) == 6


def test_weighted_fingerprints_match_reference(spark):
    def reference_fingerprint(text: str | None) -> int:
        hashes = [0, *HashedWords([(text or "").encode()]).hashes.tolist()]
        bigrams = Counter(pairwise(hashes))
        previous, current = np.array(list(bigrams), np.uint64).reshape(-1, 2).T
        weights = [round(64 * (1 + math.log(count))) for count in bigrams.values()]
        return signed(
            reference_simhash(
                list(zip(splitmix64(current + splitmix64(previous)).tolist(), weights))
            )
        )

    rows = [(1, "a b a b a b c"), *make_edge_case_rows()]
    actual = create_documents_df(spark, rows).select(fingerprint(col("text"))).collect()
    assert [value for (value,) in actual] == [
        reference_fingerprint(text) for _, text in rows
    ]


def test_similarity_decreases_as_more_text_is_replaced(spark):
    def replace_suffix(seed: int, n_kept: int) -> str:
        return " ".join(
            generate_text(seed, 400).split()[:n_kept]
            + generate_text(seed + 100, 400).split()[n_kept:]
        )

    rows = [
        (n_kept, generate_text(seed, 400), replace_suffix(seed, n_kept))
        for n_kept in (400, 390, 200, 0)
        for seed in range(30)
    ]
    pairs_df = spark.createDataFrame(rows, "kept int, text string, other string")
    similarity = fingerprint_similarity(
        fingerprint(col("text")), fingerprint(col("other"))
    )
    means = dict(pairs_df.groupBy("kept").agg(avg(similarity)).collect())
    assert (
        1 == means[400] > means[390] > 0.9 > means[200] > 0.62
        and abs(means[0] - 0.5) < 0.04
    )


def test_fingerprints_every_duplicate_and_edge_case_row(spark, tmp_path):
    create_documents_df(spark, make_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = near_copies(spark, str(tmp_path)).collect()
    expected = [
        (doc_id, f"{reference_shingle_fingerprint(text) & MASK_64_BITS:016x}")
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(row[:2] for row in actual) == Counter(expected)
