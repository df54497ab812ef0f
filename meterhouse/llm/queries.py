"""Predefined jobs that run each text operator with its default settings on a folder of corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from meterhouse.llm import (
    decontamination,
    divergence,
    language,
    line_chunks,
    packing,
    passages,
    simhash,
    token_store,
    toxicity,
    web,
)
from meterhouse.llm.frames import is_held_out
from meterhouse.llm.tokens import tokenizer_file
from meterhouse.sources.scratch import create_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
STORED_END_ID = 2
PACKED_END_ID = 0

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table. Large tables use explicit schemas to skip schema inference from Parquet footers."""
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{table}.parquet")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using references fitted on the whole corpus."""
    documents = read_table(spark, folder, "documents")
    evaluated = divergence.evaluate_quality(
        documents, divergence.fit_references(documents)
    )
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return evaluated.select(
        "doc_id", *base_columns, "kept", "reference", "char_distance", "word_distance"
    )


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to ORC as token ids, then read back each document's offset, token count and checksum."""
    store_path = create_scratch_folder(spark, "tokens")
    documents = read_table(spark, folder, "documents")
    token_store.write_token_store(
        documents, store_path, tokenizer_file(TOKENIZER), STORED_END_ID
    )
    stored = token_store.read_token_store(spark, store_path)
    return stored.select(
        "doc_id",
        "start",
        "n_tokens",
        token_store.ids_crc32(col("token_ids")).alias("ids_crc32"),
    )


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, the count and hash of its matched items, and a contamination flag."""
    documents, benchmark = (
        read_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, using a model trained without the held-out labels."""
    documents = read_table(spark, folder, "documents")
    held_out = is_held_out(col("doc_id"))
    model = toxicity.fit_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def dedupe_line_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus from each document, and report what was removed."""
    deduplicated = line_chunks.remove_repeated_chunks(
        read_table(spark, folder, "documents")
    )
    return deduplicated.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "removed_chunks"
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document (keyed by ``doc_id``) and crawled page (keyed by ``page_id``).

    Pages are classified by text, markup and URL, and documents by text and source. The text model is trained on the
    ``lang`` labels of documents that are not held out; that column is never used as a feature.
    """
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", is_held_out(col("doc_id"))
    )
    model = language.fit_language_model(documents.filter("not held_out"))
    pages = read_table(spark, folder, "pages").select(
        "page_id",
        lit(True).alias("held_out"),
        web.visible_text(col("html")).alias("text"),
        web.host_name(col("url")).alias("source"),
        web.declared_language(col("html")).alias("declared"),
    )
    texts = documents.unionByName(pages, allowMissingColumns=True)
    keys = ["doc_id", "page_id", "held_out"]
    predictions = language.identify_languages(
        texts, model, keys, host=col("source"), declared=col("declared")
    )
    return predictions.withColumn("kept", col("language") != language.UNDETERMINED)


def dedupe_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that each document shares with earlier documents, and report their sources."""
    return passages.remove_repeated_passages(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_repeated_words",
        (col("n_repeated_words") > 0).alias("has_repeats"),
        sort_array(array_distinct(col("passages.source_id"))).alias("source_doc_ids"),
        "passages",
        "text",
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences, and return each piece's position and token id checksum."""
    pieces = packing.tokenize_and_split(
        read_table(spark, folder, "documents"), tokenizer_file(TOKENIZER), PACKED_END_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )
