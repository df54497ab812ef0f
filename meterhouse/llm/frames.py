"""DataFrame helpers shared by the text operators. All of them execute entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    crc32,
    desc_nulls_last,
    length,
    lit,
    row_number,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from meterhouse.operators.combining import broadcast_if_small
from meterhouse.sources.scratch import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` to an empty ``output_dir`` or a scratch directory, with shuffle file cleanup enabled."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, output_dir)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for a join. It is broadcast if its files are small; otherwise skewed keys can be split."""
    return broadcast_if_small(store(df))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the greatest ``text``. Rows with a null id are all kept.

    Only the ids are shuffled to find duplicates. Full rows are shuffled only for duplicated ids.
    """
    counts_df = documents.filter("doc_id is not null").groupBy("doc_id").count()
    dup_ids_df = materialize_lookup(counts_df.filter("count > 1").select("doc_id"))
    if dup_ids_df.isEmpty():
        return documents
    dup_ids_df = dup_ids_df.toDF(key_col := temp_column_name())
    join_cond = col("doc_id") == col(key_col)
    rank_col = temp_column_name()
    window = Window.partitionBy("doc_id").orderBy(desc_nulls_last("text"))
    ranked_df = documents.join(dup_ids_df, join_cond, "left_semi").withColumn(
        rank_col, row_number().over(window)
    )
    return documents.join(dup_ids_df, join_cond, "left_anti").union(
        ranked_df.filter(col(rank_col) == 1).drop(rank_col)
    )


def join_annotations(df: DataFrame, annotations_df: DataFrame) -> tuple[DataFrame, str]:
    """Left-join ``annotations_df`` (``doc_id``, value) to ``df``. Return the result and the value column's new name."""
    key = temp_column_name()
    value_col = temp_column_name()
    return (
        df.join(
            annotations_df.toDF(key, value_col), col("doc_id") == col(key), "left"
        ).drop(key),
        value_col,
    )


def byte_slice(data: Column, start: Column, end: Column) -> Column:
    """Return the text between two zero-based byte offsets in UTF-8 ``data``."""
    return substring(data, (start + 1).cast("int"), (end - start).cast("int")).cast(
        "string"
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``. Spans are sorted, disjoint structs of ``start``/``end`` UTF-8 byte offsets."""

    def concat_remaining(data: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], length(data).cast("long"))
        return array_join(
            zip_with(starts, ends, lambda start, end: byte_slice(data, start, end)), ""
        )

    return when(size(spans) > 0, let(text.cast("binary"), concat_remaining)).otherwise(
        text
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether ``doc_id`` is in the deterministic 20% holdout set for model evaluation. False for a null id."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 5 == 0, lit(False))
