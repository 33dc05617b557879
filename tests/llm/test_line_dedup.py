from collections import Counter

from pyspark.sql.functions import col

from starvault.llm.corpus import read_table
from starvault.llm.line_dedup import PARAGRAPH, DedupUnitConfig, remove_duplicate_spans
from starvault.llm.queries import texts_without_repeats
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text

COPYRIGHT_NOTICE = "All rights are reserved."


def reference_line_dedup(rows: list[tuple]) -> dict[tuple, str]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        removed_offsets = set()
        for start, end, normalized in DedupUnitConfig().of(text or ""):
            removed_offsets.update(range(start, end) if normalized in seen else ())
            seen.add(normalized)
        results[doc_id, text] = "".join(
            char
            for offset, char in enumerate(text or "")
            if offset not in removed_offsets
        )
    return results


def test_removes_later_duplicate_lines_and_reports_original_offsets(spark):
    rows = [
        (2, f"𝒳 intro\n  ALL rights\tare ｒeserved.\nYes.\n{COPYRIGHT_NOTICE}"),
        (
            1,
            f"Yes.\n{COPYRIGHT_NOTICE}\nown words of the first\n{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE}\nend",
        ),
    ]
    actual = {
        row.doc_id: row
        for row in remove_duplicate_spans(create_documents_df(spark, rows)).collect()
    }
    assert actual[1][1:] == (
        f"Yes.\n{COPYRIGHT_NOTICE}\nown words of the first\nend",
        [(53, 103, 1, 5)],
        50,
        25,
    )
    assert actual[2][1:] == ("𝒳 intro\nYes.\n", [(8, 35, 1, 5), (40, 64, 1, 5)], 51, 0)


def test_removes_inline_duplicate_passage_after_its_first_sentence(spark):
    passage = generate_text(1, 80)
    rows = [
        (i, f"{generate_text(i, 25)[:-1]} {passage} {generate_text(i + 5, 25)}")
        for i in (2, 3)
    ]
    actual = dict(
        remove_duplicate_spans(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    first_sentence = passage.partition(". ")[0]
    assert actual == {
        2: rows[0][1],
        3: rows[1][1].replace(passage, f"{first_sentence}."),
    }


def test_paragraph_dedup_orders_by_priority_before_doc_id(spark):
    paragraph = f"{COPYRIGHT_NOTICE}\nsecond line\n\n"
    rows = [
        (1, f"{paragraph}one", None),
        (2, f"{paragraph}{COPYRIGHT_NOTICE}", 5),
        (3, f"{paragraph}three", 7),
    ]
    docs = create_documents_df(spark, rows, "doc_id bigint, text string, tier int")
    result_df = remove_duplicate_spans(
        docs, DedupUnitConfig(PARAGRAPH, run_words=None), col("tier")
    ).select("doc_id", "text")
    assert dict(result_df.collect()) == {1: "one", 2: rows[1][1], 3: "three"}


def test_edge_case_rows_and_skewed_line_match_reference(spark):
    skewed_rows = [
        (i, f"{COPYRIGHT_NOTICE}\n{generate_text(i % 150, 30)}") for i in range(300)
    ]
    rows = [*skewed_rows, (400, "Again and again. " * 3000), *make_edge_case_rows()]
    expected = reference_line_dedup(rows)
    docs = create_documents_df(spark, rows)
    actual = Counter(row[:2] for row in remove_duplicate_spans(docs).collect())
    assert actual == Counter((row[0], expected[row]) for row in rows)
    assert remove_duplicate_spans(docs.limit(0)).collect() == []


def test_sample_matches_reference(spark, sample_dir):
    rows = [
        (row.doc_id, row.text)
        for row in read_table(spark, sample_dir, "documents").collect()
    ]
    expected = {
        key[0]: (text, len(key[1]) - len(text))
        for key, text in reference_line_dedup(rows).items()
    }
    actual = texts_without_repeats(spark, sample_dir).collect()
    assert {row.doc_id: (row.text, row.n_removed_chars) for row in actual} == expected
