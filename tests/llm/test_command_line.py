import pytest
from pyspark.errors import AnalysisException

from starvault.llm.__main__ import main
from tests.llm.texts import create_documents_df, generate_text


def test_job_writes_output_and_fails_if_it_already_exists(spark, tmp_path):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(1, 50)),
        (3, generate_text(3, 50)),
        (4, None),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    argv = [
        "document_fingerprints",
        "--tables",
        str(tmp_path),
        "--output",
        f"{tmp_path}/result",
    ]
    main(argv)
    output_rows = sorted(spark.read.parquet(f"{tmp_path}/result").collect())
    assert [(row.n_equal, row.nearest) for row in output_rows] == [
        (2, None),
        (2, None),
        (1, None),
        (1, None),
    ]
    assert output_rows[3].fingerprint == "0" * 16
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
