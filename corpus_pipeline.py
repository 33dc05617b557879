"""Preprocessing pipeline that turns raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last only filter ``docs``, preserving its schema and row values. Null text is
treated as an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from starvault.llm import recipe
from starvault.llm.corpus import read_table
from starvault.llm.exact_dedup import drop_exact_duplicates
from starvault.llm.mixing import resample
from starvault.llm.near_dedup import drop_near_duplicates
from starvault.llm.packing import pack_documents
from starvault.llm.toxicity import drop_toxic
from starvault.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, recipe.train_toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement to match the target weights for each content domain and ``source``."""
    return resample(docs, recipe.build_mixture(spark, docs, sf_dir))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the token ids into numbered sequences with power-of-two lengths."""
    return pack_documents(docs, recipe.get_tokenizer_path(), recipe.EOS_TOKEN_ID)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
