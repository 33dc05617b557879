"""Queries that run each corpus operator with production settings over a full table in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from starvault.llm import recipe
from starvault.llm.corpus import explode_verdicts, read_table
from starvault.llm.exact_dedup import find_exact_duplicates
from starvault.llm.extraction import extract_main_text
from starvault.llm.fingerprints import fingerprint, with_neighbours
from starvault.llm.hamming import as_hex
from starvault.llm.line_dedup import remove_duplicate_spans
from starvault.llm.near_dedup import find_near_duplicates
from starvault.llm.packing import bucket_pieces, decompose, with_checksum
from starvault.llm.pii import replace_personal_data
from starvault.llm.secret_scan import HIGH_CONFIDENCE_KINDS, scan_secrets
from starvault.llm.toxicity import score_toxicity
from starvault.sources.scratch import materialize


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads and markup."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select("page_id", "url", "text", col("n_chars").cast("bigint"))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain memberships, sampling rate and copy count in the target mixture."""
    mixture = recipe.build_mixture(
        spark, read_table(spark, folder, "documents"), folder
    )
    return mixture.select(
        "doc_id", "source", "n_tokens", "memberships", "rate", "copies"
    )


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with PII replaced by surrogates, along with the replaced spans."""
    return replace_personal_data(
        read_table(spark, folder, "documents"), recipe.get_surrogate_key(spark)
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's exact-duplicate group, ignoring whitespace, and flag the one row kept per group."""
    groups = explode_verdicts(
        find_exact_duplicates(read_table(spark, folder, "documents"))
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets, using ``doc_id`` as the repository and ``source`` as the owner.

    ``spans`` lists all findings as ``kind:start:end``. ``base_sha256`` is the digest of that list
    for the kinds that are always reported, so it does not depend on the rest of the corpus.
    """
    scanned = scan_secrets(
        read_table(spark, folder, "documents"), col("doc_id"), col("source")
    )

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in HIGH_CONFIDENCE_KINDS),
        sha2(format_spans(filter_findings("kind", *HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *(count_findings("verdict", verdict) for verdict in ("live", "example")),
        "findings",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Build the packed corpus index: each chunk with its sequence id and a checksum instead of token ids."""
    chunks = decompose(
        read_table(spark, folder, "documents"),
        recipe.get_tokenizer_path(),
        recipe.EOS_TOKEN_ID,
    )
    return bucket_pieces(with_checksum(chunks).drop("ids"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus from each document."""
    return remove_duplicate_spans(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"),
        recipe.train_toxicity_model(spark, folder),
    )
    held_out = recipe.held_out().alias("held_out")
    predicted = col("toxic").cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, "detected_language")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's weighted SimHash, its exact and near match counts, and its nearest neighbour."""
    docs = read_table(spark, folder, "documents")
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(col("text")).alias("fingerprint"))
    )
    hex_columns = {name: as_hex(col(name)) for name in ("fingerprint", "nearest")}
    return with_neighbours(fingerprints).withColumns(hex_columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's shingle fingerprint and near-duplicate cluster, preserving duplicate rows."""
    groups = explode_verdicts(
        find_near_duplicates(read_table(spark, folder, "documents"))
    )
    return groups.select(
        "doc_id", as_hex(col("fingerprint")).alias("fingerprint"), "component_id"
    )
