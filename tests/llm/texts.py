"""Synthetic test documents, including edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starvault.llm.languages import STOP_WORDS

SYLLABLES = {
    "en": "th er in ly wh ea sh",
    "de": "sch ung ei ü pf tz",
    "fr": "eau oi é è ç aux",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_hash kept copies result fingerprint rate score removed start length ids row count".split()


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    """Generate sentences of about ten words each, roughly a third of which are stop words."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    stop_words = STOP_WORDS[language].split()
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.33
            else "".join(rng.choices(syllables, k=4))
        )
        for _ in range(n_words)
    ]
    return (
        " ".join(word + "." * (rng.random() < 0.1) for word in words).rstrip(".") + "."
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with internal columns or need quoting."""
    extra_columns = {name: lit("extra") for name in (*CONFLICTING_COLUMNS, "odd.name")}
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), schema
    ).withColumns(extra_columns)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, very long text, multibyte characters, and duplicate rows and IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, generate_text(903, 60_000)),
        (904, "𝒳 naïve İstanbul ΟΔΟΣ 漢字 é \x01 <|endoftext|> it's 42"),
        (905, generate_text(905, 40)),
        (905, generate_text(905, 40)),
        (906, generate_text(906, 30)),
        (906, generate_text(907, 30)),
        (None, generate_text(908, 30)),
        (-(1 << 63), "one"),
    ]


def python_steps(frame: DataFrame) -> list[str]:
    """Return the operator types in the physical plan that would run Python on the executors."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return [
        operator
        for operator in ("EvalPython", "InArrow", "InPandas")
        if operator in plan
    ]
