"""Exact deduplication using content-defined chunking. No Python runs on executors.

Each text is split into chunks, each distinct chunk gets an ID, and a document's recipe is the
ordered list of its chunk IDs. Chunk contents are shuffled once to check for hash collisions;
after that, only recipes are shuffled. Equal recipes therefore guarantee equal texts regardless
of the hash function, and a long document is never shuffled as a single row.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    inline,
    isnull,
    length,
    lit,
    map_from_entries,
    md5,
    posexplode,
    regexp_extract_all,
    replace,
    row_number,
    sha2,
    struct,
    transform,
)

from starvault.llm.corpus import (
    DOC_KEY,
    attach,
    with_document_key,
    deduplicate_by_verdicts,
)
from starvault.operators.joins import lookup_join
from starvault.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_CHUNK, MAX_CHUNK = 512, 4096
# A chunk ends where three characters repeat after a one-character gap. The boundary depends on only
# seven characters and works in any alphabet, so chunks before and after an edit are unaffected.
_CHUNK_PATTERN = rf"(?s).{{{MIN_CHUNK - 7}}}.{{0,{MAX_CHUNK - MIN_CHUNK}}}?(...).\1|.{{1,{MAX_CHUNK}}}"


@dataclass(frozen=True)
class ChunkedCorpus:
    """The recipes and chunks needed to reconstruct a corpus's normalised texts.

    ``recipes`` has one row per document: ``DOC_KEY``, ``copies`` (its input row count), ``n_chars``
    of the original text, ``text_sha256`` of the normalised text, and ``recipe``.
    ``chunks`` has one row per distinct ``chunk`` with its ``chunk_id``, and is only computed if read.
    """

    recipes: DataFrame
    chunks: DataFrame


def chunk_corpus(
    docs: DataFrame, hash_fn: Callable[[Column], Column] = md5
) -> ChunkedCorpus:
    """Remove ``WHITE_SPACE`` from each text and split it into chunks. An empty text has an empty recipe.

    A chunk's ID is its digest from ``hash_fn``. Hash collisions are resolved by appending a
    suffix, which requires another pass over the texts.
    """
    normalised = reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, col("text")
    )
    chunked = (
        with_document_key(docs)
        .select(*DOC_KEY, length("text").alias("n_chars"), normalised.alias("text"))
        .withColumn("chunks", regexp_extract_all("text", lit(_CHUNK_PATTERN), 0))
    )
    summary = materialize(_aggregate_documents_and_chunks(chunked, hash_fn))
    recipes = summary.filter("document IS NOT NULL").select("document.*", "copies")
    occurrences = chunked.select(
        *DOC_KEY, posexplode("chunks").alias("position", "chunk")
    )
    occurrences = occurrences.withColumn("digest", hash_fn(col("chunk")))
    chunks = occurrences.selectExpr("digest AS chunk_id", "chunk").distinct()

    collisions = (
        summary.filter("document IS NULL")
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if collisions.isEmpty():
        return ChunkedCorpus(recipes, chunks)
    colliding_chunks = materialize(
        attach(occurrences, collisions, ["digest"], "left_semi").distinct()
    )
    return _resolve_digest_collisions(ChunkedCorpus(recipes, chunks), colliding_chunks)


def _aggregate_documents_and_chunks(
    chunked: DataFrame, hash_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per ``document``, plus one ``digest`` row per byte-wise distinct chunk.

    Both row types share one aggregation so that the texts are scanned and chunked only once.
    """
    document = struct(
        *DOC_KEY,
        "n_chars",
        sha2("text", 256).alias("text_sha256"),
        transform("chunks", lambda chunk: hash_fn(chunk)).alias("recipe"),
    )
    records = arrays_zip(array(document), array_prepend("chunks", None))
    return (
        chunked.select(inline(records).alias("document", "chunk"))
        .groupBy("document", "chunk")
        .agg(count("*").alias("copies"))
        .select("document", "copies", hash_fn(col("chunk")).alias("digest"))
    )


def _resolve_digest_collisions(
    corpus: ChunkedCorpus, colliding_chunks: DataFrame
) -> ChunkedCorpus:
    """Assign unique IDs to distinct chunks that share a digest, and update the recipes to use them."""
    suffix = row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants = colliding_chunks.select("digest", "chunk").distinct()
    variants = variants.select(
        "chunk", concat_ws(".", "digest", suffix).alias("verified_id")
    )
    corrections = (
        lookup_join(colliding_chunks, variants, ["chunk"], "inner")
        .groupBy(*DOC_KEY)
        .agg(
            map_from_entries(collect_list(struct("position", "verified_id"))).alias(
                "verified"
            )
        )
    )
    recipe = expr(
        "transform(recipe, (digest, position) -> coalesce(verified[position], digest))"
    )
    return ChunkedCorpus(
        lookup_join(corpus.recipes, corrections, DOC_KEY)
        .withColumn("recipe", recipe)
        .drop("verified"),
        lookup_join(corpus.chunks, variants, ["chunk"]).selectExpr(
            "coalesce(verified_id, chunk_id) AS chunk_id", "chunk"
        ),
    )


def find_exact_duplicates(
    docs: DataFrame, hash_fn: Callable[[Column], Column] = md5
) -> DataFrame:
    """Group documents with identical text, ignoring ``WHITE_SPACE``, and select one to keep per group.

    The document with the most code points is kept. Ties are broken by smallest ID, nulls last.
    Null, empty and blank texts form one group. Returns one row per document: ``DOC_KEY``,
    ``keep_id``, ``group_size`` (in rows), ``kept``, ``text_sha256`` and ``copies``.
    """
    recipes = chunk_corpus(docs, hash_fn).recipes
    sort_key = struct(
        (-col("n_chars")).alias("brevity"), isnull("doc_id").alias("unnamed"), *DOC_KEY
    )
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key).alias("best"), F.sum("copies").alias("group_size")
    )
    return lookup_join(recipes, groups, ["recipe"], "inner").select(
        *DOC_KEY,
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (sort_key == col("best")).alias("kept"),
        "text_sha256",
        "copies",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one unmodified row for each group from :func:`find_exact_duplicates`."""
    return deduplicate_by_verdicts(docs, find_exact_duplicates(docs))
