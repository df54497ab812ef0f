"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory of corpus tables. All stages
except the last preserve the input columns. Every stage accepts an empty DataFrame and returns an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from meterhouse.llm import decontamination, language, line_chunks, packing, simhash
from meterhouse.llm.frames import store
from meterhouse.llm.queries import PACKED_END_ID, TOKENIZER, read_table
from meterhouse.llm.tokens import tokenizer_file


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language, detected from text and source, is one of those in the ``lang`` column.

    Documents whose text is null, empty or has no letters are dropped. A document's own ``lang`` may be null.
    """
    return language.keep_languages(
        docs, language.fit_language_model(docs), host=col("source")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks across the corpus, keeping the first occurrence, and drop documents that become blank.

    Rows with the same id count as one document. Rows with a null text or id pass through unchanged.
    """
    deduped = line_chunks.remove_repeated_chunks(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    filtered = deduped.filter((col("n_removed_lines") == 0) | col("text").rlike(r"\S"))
    return _recompute_n_chars(
        filtered.select(col("row").withField("text", col("text")).alias("row")).select(
            "row.*"
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates using SimHash, keeping the lowest id in each cluster and all rows with a null id."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=4, max_distance=4)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by the benchmark, and remove smaller overlaps from the remaining documents."""
    return _recompute_n_chars(
        decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum, and its position in a packed sequence."""
    pieces = packing.tokenize_and_split(docs, tokenizer_file(TOKENIZER), PACKED_END_ID)
    return packing.pack_pieces(pieces).withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, writing each result as Parquet to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
