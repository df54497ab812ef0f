"""Readers and parsers for the manually maintained CSV lookups that map zones and codes to labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    when,
)

ZONE_LABELS = ("borough", "zone_name", "service_zone")

# A CSV field is either fully quoted, with embedded quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_ZONE_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"
)

# Limit IDs to 18 digits so they always fit in a bigint.
_LEADING_ID_PATTERN = r'\A("?)([0-9]{1,18})\1,'


def scan_csv_lookup(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV lookup with a header row, applying ``schema`` by position. A malformed row fails the job.

    Strings are preserved as is, including ``N/A``. Only empty fields become null.
    """
    lookup_df = spark.read.csv(
        path, schema=schema, header=True, escape='"', multiLine=True, mode="FAILFAST"
    )
    return lookup_df.replace("", None)


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually edited file in a single task, returning ``line_no`` (1-based) and ``line_text``."""
    lines_df = spark.read.text(path, wholetext=True).select(
        posexplode(split("value", r"\r?\n"))
    )
    return lines_df.selectExpr("pos + 1L as line_no", "col as line_text")


def extract_zone_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add each line's leading ``location_id`` (null if missing or invalid), ignoring the rest of the line."""
    return lines_df.withColumn(
        "location_id",
        regexp_extract("line_text", _LEADING_ID_PATTERN, 2).try_cast("long"),
    )


def parse_zone_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a zone file from ``line_no`` and ``line_text`` rows, skipping the header and empty lines.

    Spark's CSV reader silently repairs stray quotes, so lines are validated against a strict regex instead.
    ``status`` is ``malformed`` (not exactly four fields), ``bad_id``, ``superseded`` (by a later valid line with the
    same ID) or ``ok``. Parsed fields are null for ``malformed`` and ``bad_id`` lines.
    """
    header_line_no = lines_df.agg(F.min("line_no")).scalar()
    data_lines_df = extract_zone_line_ids(
        lines_df.filter((col("line_no") > header_line_no) & (col("line_text") != ""))
    )
    parse_error = when(~col("line_text").rlike(_ZONE_LINE_PATTERN), "malformed").when(
        isnull("location_id"), "bad_id"
    )
    fields = {"location_id": col("location_id")} | {
        name: _extract_field(pos) for pos, name in enumerate(ZONE_LABELS, 2)
    }
    parsed_df = data_lines_df.select(
        "line_no",
        "line_text",
        parse_error.alias("status"),
        *(
            when(parse_error.isNull(), value).alias(name)
            for name, value in fields.items()
        ),
    )
    last_lines_df = parsed_df.groupBy("location_id").agg(
        F.max("line_no").alias("last_line")
    )
    status = expr("coalesce(status, if(line_no < last_line, 'superseded', 'ok'))")
    return (
        parsed_df.join(last_lines_df, "location_id", "left")
        .withColumn("status", status)
        .select(*parsed_df.columns)
    )


def get_accepted_zones(parsed_df: DataFrame) -> DataFrame:
    """Return the lines with status ``ok`` as staged zones."""
    return parsed_df.filter("status = 'ok'").select("location_id", *ZONE_LABELS)


def refused_zone_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text, for the file's maintainer to review."""
    return parsed_df.filter("status != 'ok'").select("line_no", "status", "line_text")


def _extract_field(position: int) -> Column:
    raw_field = regexp_extract("line_text", _ZONE_LINE_PATTERN, position)
    unquoted = replace(regexp_replace(raw_field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return nullif(unquoted, lit(""))
