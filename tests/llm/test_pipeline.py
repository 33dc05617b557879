from collections import Counter

import pytest
from pyspark.sql.functions import desc, lit

import corpus_pipeline
from starvault.llm import corpus
from starvault.llm.corpus import attach, read_table
from starvault.sources.scratch import materialize
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    labelled_df = read_table(spark, sample_dir, "documents").join(labels_df, "doc_id")
    english_df = labelled_df.filter("lang = 'en' AND quality = 1").orderBy(
        desc("n_chars"), "doc_id"
    )
    toxic_text, clean_text = (
        english_df.filter(f"toxic = {flag}").first().text for flag in (1, 0)
    )
    injected_rows = [
        (1, toxic_text),
        (2, clean_text),
        (3, f"{clean_text} "),
        (4, f"{clean_text} the"),
    ]
    skewed_rows = [
        (i, generate_text(i, 100), "en", "hot" if i % 5 else "rare")
        for i in range(10, 610)
    ]
    docs = create_documents_df(
        spark,
        [
            *skewed_rows,
            *((*row, None, None) for row in [*injected_rows, *make_edge_case_rows()]),
        ],
        SCHEMA,
    )

    columns = docs.columns
    stage_ids = [Counter(row.doc_id for row in docs.collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sample_dir))
        stage_ids.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
    toxic_ids, exact_dup_ids, near_dup_ids, unsampled_ids = (
        before - after for before, after in zip(stage_ids, stage_ids[1:5])
    )
    assert toxic_ids == Counter([1])
    assert exact_dup_ids == Counter([2, 900, 901, 905])
    assert near_dup_ids == Counter([4])
    dropped_per_source = Counter(
        source for doc_id, _, _, source in skewed_rows if doc_id in unsampled_ids
    )
    assert dropped_per_source["hot"] / 480 > dropped_per_source["rare"] / 120
    assert (
        Counter(row.doc_id for row in docs.filter("start = 0").collect())
        == stage_ids[4]
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    sequences_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sequences_df.collect() == [] and {"doc_id", "ids", "sequence_id"} <= set(
        sequences_df.columns
    )


@pytest.mark.parametrize(
    ("limit", "broadcast"), [(1 << 20, True), (50_000, False), (10, False)]
)
def test_attach_broadcasts_only_when_uncompressed_size_is_within_limit(
    spark, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", limit)
    joined_df = attach(
        spark.range(200), spark.range(100).withColumn("note", lit("x" * 1000)), ["id"]
    )
    assert (
        "strategy=broadcast" in joined_df._jdf.queryExecution().analyzed().toString()
    ) == broadcast
    assert joined_df.selectExpr("count(*)", "count(note)").first() == (200, 100)
