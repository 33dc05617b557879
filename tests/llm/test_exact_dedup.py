import hashlib
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import md5, spark_partition_id, substring

from starvault.llm import exact_dedup
from starvault.llm.corpus import DOC_KEY, explode_verdicts
from starvault.llm.duckdb_sql import EXACT_DUPLICATES
from starvault.llm.exact_dedup import (
    MAX_CHUNK,
    chunk_corpus,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from starvault.llm.queries import exact_copies
from starvault.sources.scratch import materialize
from tests.llm.texts import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    python_steps,
)

LONG_TEXT = generate_text(1, 4000)
BLOCKS = "a" * 512, "b" * 512
ROWS = [
    (1, LONG_TEXT),
    (2, LONG_TEXT.replace(" ", "\n")),
    (3, LONG_TEXT.replace(". ", ".  ")),
    (4, LONG_TEXT[:9000] + " inserted " + LONG_TEXT[9000:]),
    (5, LONG_TEXT.upper()),
    (6, BLOCKS[0] + BLOCKS[1]),
    (7, BLOCKS[1] + BLOCKS[0]),
    (8, "a b"),
    (9, "a b"),
    (10, "a\tb"),
    (None, "a b"),
    *make_edge_case_rows(),
]
HASH_FUNCTIONS = {"md5": md5, "colliding": lambda chunk: substring(md5(chunk), 1, 1)}


def strip_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("digest", HASH_FUNCTIONS)
def test_duplicate_groups_match_full_text_comparison(spark, digest):
    expected = []
    for row in set(ROWS):
        group = [
            other
            for other in ROWS
            if strip_whitespace(other[1]) == strip_whitespace(row[1])
        ]
        canonical = min(
            group, key=lambda other: (-len(other[1] or ""), other[0] is None, other[0])
        )
        sha = hashlib.sha256(strip_whitespace(row[1]).encode()).hexdigest()
        expected.append(
            (row[0], canonical[0], len(group), row == canonical, sha, ROWS.count(row))
        )
    actual = (
        find_exact_duplicates(create_documents_df(spark, ROWS), HASH_FUNCTIONS[digest])
        .drop("text_hash")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("digest", HASH_FUNCTIONS)
def test_chunk_recipes_reconstruct_texts_and_localize_edits(spark, digest):
    corpus = chunk_corpus(create_documents_df(spark, ROWS), HASH_FUNCTIONS[digest])
    chunk_rows = corpus.chunks.collect()
    chunks = dict(chunk_rows)
    recipes = corpus.recipes.select("doc_id", "recipe").collect()
    assert (
        len(chunks) == len(chunk_rows) and max(map(len, chunks.values())) <= MAX_CHUNK
    )
    reconstructed = {
        (doc_id, "".join(map(chunks.get, recipe))) for doc_id, recipe in recipes
    }
    assert reconstructed == {(doc_id, strip_whitespace(text)) for doc_id, text in ROWS}
    original = dict(recipes)[1]
    edited = dict(recipes)[4]
    assert (
        original != edited
        and original[:10] == edited[:10]
        and original[-10:] == edited[-10:]
    )


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs = create_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_ids = [3, 4, 5, 6, 7, 8, 9, 902, 903, 904, 905, 906, 906, None, -(1 << 63)]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected_ids)
    assert drop_exact_duplicates(docs.limit(0)).collect() == []


def test_duplicate_and_edge_case_rows_match_duckdb(spark, tmp_path):
    create_documents_df(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    actual = Counter(map(tuple, exact_copies(spark, str(tmp_path)).collect()))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        assert actual == Counter(conn.sql(EXACT_DUPLICATES).fetchall())
    assert sorted(row[1:4] for row in actual.elements() if row[0] == 905) == [
        (905, 2, False),
        (905, 2, True),
    ]


def test_hot_key_copies_are_spread_across_partitions(spark):
    verdicts_df = spark.createDataFrame(
        [(1, 0, True, 1005), (2, 0, False, 10)], [*DOC_KEY, "kept", "copies"]
    )
    rows = (
        explode_verdicts(verdicts_df, block=10)
        .select("doc_id", "kept", spark_partition_id())
        .collect()
    )
    assert Counter(row[:2] for row in rows) == {
        (1, True): 1,
        (1, False): 1004,
        (2, False): 10,
    }
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 3


def test_sample_matches_duckdb_without_python_udfs(spark, sample_dir, monkeypatch):
    intermediate_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: intermediate_dfs.append(df) or materialize(df),
    )
    result_df = exact_copies(spark, sample_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        assert sorted(map(tuple, result_df.collect())) == sorted(
            conn.sql(EXACT_DUPLICATES).fetchall()
        )
    assert intermediate_dfs and not any(
        map(python_steps, [*intermediate_dfs, result_df])
    )
