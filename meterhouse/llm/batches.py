"""Pass text to Python workers in Arrow batches bounded by byte size, regardless of text length."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Sequence]

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 20


def with_text_metrics(
    df: DataFrame, func: Callable[..., Columns], schema: str, *extra_cols: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` using an Arrow UDF, replacing existing columns with the same names.

    ``func`` receives ``text`` as a list of UTF-8 bytes (empty for null), plus one list for each of ``extra_cols``, and
    returns a mapping of new column names to values. It is unpickled once per task, so it may keep a cache. All other
    columns stay in the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch_metrics(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(
                func(texts, *(column[row_slice].to_pylist() for column in columns[1:])),
                arrow_schema,
            )
            for row_slice, texts in _iter_text_slices(columns[0])
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    limit_arrow_batch_size(df.sparkSession)
    metrics = arrow_udf(compute_batch_metrics, spark_schema)(_text_bytes(), *extra_cols)
    # Wrap the UDF in a generator expression so a downstream filter on a new column cannot make Spark evaluate it twice.
    return df.drop(*spark_schema.names).select("*", inline(array(metrics)))


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[Columns]],
    schema: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Map each partition of ``df`` to any number of rows with the given ``schema``.

    ``func`` receives an ordered iterator over slices of the partition. Each slice is a tuple of a list of texts, as in
    :func:`with_text_metrics`, and one Arrow array for each of ``extra_cols``. ``func`` yields mappings of column names
    to values.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            (texts, *(column[row_slice] for column in batch.columns[1:]))
            for batch in batches
            for row_slice, texts in _iter_text_slices(batch.column(0))
        )
        return (_to_record_batch(columns, arrow_schema) for columns in func(slices))

    limit_arrow_batch_size(df.sparkSession)
    return df.select(_text_bytes().alias("text"), *extra_cols).mapInArrow(
        process_partition, schema
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``ARROW_BATCH_BYTES`` unless the session already configures a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def _text_bytes() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def _iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, end), texts[start:end].to_pylist()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )
