"""Small corpora for the tests. All text here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.llm.queries import SCHEMAS

SYLLABLES = {
    "en": "th the er on an re he in ed nd ha at ing wh ly".split(),
    "fr": "é è eau que oi ai ment eux ç elle ier ou aux ré vi".split(),
    "de": "sch ung keit ü ö ä ein ver ach lich pf tz ß zu ge".split(),
}
STOP_WORDS = {
    "en": "the of and to in".split(),
    "fr": "de la le et les".split(),
    "de": "der die und den von".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "\n\n\n",
    "one",
    "Two WORDS",
    "nul\0inside and\x1cseparators\x85that\xa0are no ASCII space",
    "ÉCOLE Straße İstanbul 漢字 かな 🙂🙂 é",
    "a\r\na\r\n \n \na\nb #*$%&|<> <|endoftext|> don't  stop   me , now. \n",
    "x" * 70_000,
    "same " * 300,
]


def prose(seed: int, n_words: int, language: str = "en", line_words: int = 12) -> str:
    """Generate text from the syllables of ``language``, with about one-third stop words and one sentence per line."""
    rng = random.Random(f"{language}{seed}")
    words = [
        (
            rng.choice(STOP_WORDS[language])
            if rng.random() < 0.33
            else "".join(rng.choices(SYLLABLES[language], k=3))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, n_words, line_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a JVM-backed DataFrame from ``rows`` via Arrow, so jobs need no Python worker to read it."""
    pa_schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        ),
        ddl,
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of English documents from one source, numbered from 0 unless ``ids`` are given."""
    texts = list(texts)
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return table(
        spark,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows],
        SCHEMAS["documents"],
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the columns ``names`` and one with a dot in its name, to test how operators handle collisions and quoting."""
    return df.selectExpr(
        "*", *(f"'clash' as `{name}`" for name in (*names, "odd.name"))
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int | None, Row]:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
