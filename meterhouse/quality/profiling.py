"""Profile landed files to detect bad deliveries, schema changes and stale vendor feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit

from meterhouse.columns import RAW_CHARGE_COLUMNS, RAW_MONEY_COLUMNS
from meterhouse.functions.amounts import from_hundredths, to_hundredths_sql
from meterhouse.functions.clock import day_of
from meterhouse.functions.conditions import exceeds_share, holds, literal
from meterhouse.operators.cleansing import cleanse_trips, in_period, is_valid_trip
from meterhouse.operators.combining import union_all
from meterhouse.operators.dedupe import prune_columns, preferred_records
from meterhouse.settings import DEFAULT_RULES, Rules

PROFILED_COLUMNS = ("passenger_count", "trip_distance", *RAW_MONEY_COLUMNS)

DRIFT_BIN_WIDTHS = {"fare_amount": 5, "trip_distance": 1, "tip_amount": 1}
_TOP_BIN = 20
_MISSING_BIN = _TOP_BIN + 1
_NUM_BINS = _MISSING_BIN + 1


def profile_files(*raw_dfs: DataFrame) -> DataFrame:
    """Compute exact counts, min, max and sum per file and numeric measure, across raw tables with any schema.

    Values are rounded to hundredths first. NaN values and missing columns are treated as null. All statistics are
    derived from one value histogram, which greatly reduces the data before the shuffle.
    """

    def select_measures(df: DataFrame) -> DataFrame:
        existing_columns = {name.lower() for name in df.columns}
        exprs = (
            f"{to_hundredths_sql(name if name in existing_columns else 'null')} as {name}"
            for name in PROFILED_COLUMNS
        )
        return df.selectExpr("filename as source_filename", *exprs)

    values = union_all(map(select_measures, raw_dfs)).unpivot(
        "source_filename", None, "column_name", "value"
    )
    histogram = values.groupBy("source_filename", "column_name", "value").count()
    return histogram.groupBy("source_filename", "column_name").agg(
        F.sum("count").alias("row_count"),
        expr("sum(if(value is null, count, 0)) as null_count"),
        expr("sum(if(value = 0, count, 0)) as zero_count"),
        expr("sum(if(value < 0, count, 0)) as negative_count"),
        count("value").alias("distinct_count"),
        from_hundredths("min(value)").alias("min_value"),
        from_hundredths("max(value)").alias("max_value"),
        from_hundredths("sum(value * count)").alias("sum_value"),
    )


def distribution_drift(raw: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the population stability index of each file's fares, distances and tips against all of ``baseline``.

    Uses 21 fixed-width bins, with the first and last open-ended, plus one bin for null and NaN. Add-one smoothing
    keeps the logarithm finite for empty bins.
    """

    def build_histograms(df: DataFrame, *group_cols: str) -> DataFrame:
        bin_exprs = [
            f"if(nanvl({name}, null) is null, {_MISSING_BIN}, int(least(greatest({name} / {width}, 0), {_TOP_BIN})))"
            f" as {name}"
            for name, width in DRIFT_BIN_WIDTHS.items()
        ]
        binned = df.selectExpr(*group_cols, *bin_exprs).unpivot(
            list(group_cols), None, "column_name", "bin"
        )
        counts = binned.groupBy(*group_cols, "column_name", "bin").count()
        return counts.groupBy(*group_cols, "column_name").agg(
            F.sum("count").alias("size"),
            expr("map_from_entries(collect_list(struct(bin, count))) as bins"),
        )

    def bin_share_sql(alias: str) -> str:
        return f"((coalesce({alias}.bins[bin], 0) + 1) / (coalesce({alias}.size, 0) + {_NUM_BINS}))"

    psi_term = f"({bin_share_sql('file')} - {bin_share_sql('base')}) * ln({bin_share_sql('file')} / {bin_share_sql('base')})"
    joined = (
        build_histograms(raw, "filename")
        .alias("file")
        .join(build_histograms(baseline).alias("base"), "column_name", "left")
    )
    return joined.selectExpr(
        "filename as source_filename",
        "column_name",
        "file.size as row_count",
        f"aggregate(sequence(0, {_MISSING_BIN}), 0D, (score, bin) -> score + {psi_term}) as drift_score",
    )


def check_freshness(raw: DataFrame, as_of: datetime, max_age_days: int) -> DataFrame:
    """Return each vendor's latest dropoff up to ``as_of`` and whether it is stale. Later dropoffs are only counted."""
    in_future = f"tpep_dropoff_datetime > {literal(as_of)}"
    vendor_stats = raw.groupBy(col("vendorid").alias("vendor_id")).agg(
        expr("count(*) as row_count"),
        expr(f"count_if({in_future}) as future_rows"),
        expr(f"max(if({in_future}, null, tpep_dropoff_datetime)) as latest_dropoff"),
    )
    age_days = datediff(lit(as_of.date()), day_of("latest_dropoff")).cast("long")
    return vendor_stats.withColumns(
        {
            "age_days": age_days,
            "is_stale": age_days.isNull() | (age_days > max_age_days),
        }
    )


def record_funnel(
    staged: DataFrame, rules: Rules = DEFAULT_RULES, max_dropped_share: float = 0.05
) -> DataFrame:
    """Reconcile staged and fact row counts per file, attributing each dropped record to the first step to reject it.

    ``drops_too_much`` is true when cleansing alone removes more than ``max_dropped_share`` of a file.
    """
    is_in_period = holds(in_period(rules.period))
    staged_counts = staged.groupBy("source_filename").agg(
        expr("count(*) as raw_rows"),
        expr(f"count_if(not {is_in_period}) as outside_period"),
        expr(
            f"count_if({is_in_period} and not {holds(is_valid_trip(rules.fare_floor))}) as invalid_rows"
        ),
    )
    deduped_counts = (
        preferred_records(prune_columns(cleanse_trips(staged, rules), needed=()))
        .groupBy("source_filename")
        .agg(
            expr("count_if(is_suspect_row) as suspect_rows"),
            expr("count_if(not is_suspect_row) as fact_rows"),
        )
    )
    counts = staged_counts.join(deduped_counts, "source_filename", "left").fillna(0)
    return counts.selectExpr(
        *staged_counts.columns,
        "raw_rows - outside_period - invalid_rows - suspect_rows - fact_rows as superseded_rows",
        "suspect_rows",
        "fact_rows",
        f"{exceeds_share('outside_period + invalid_rows', 'raw_rows', max_dropped_share)} as drops_too_much",
    )


def reconcile_totals(raw: DataFrame) -> DataFrame:
    """Count and sum discrepancies between totals and their itemized charges, per vendor and payment type.

    Amounts are rounded to hundredths first to ignore floating-point error. Null charges are treated as 0.
    """
    charge_sum = " + ".join(
        f"coalesce({to_hundredths_sql(name)}, 0)" for name in RAW_CHARGE_COLUMNS
    )
    differences = raw.withColumn(
        "gap", expr(f"{to_hundredths_sql('total_amount')} - ({charge_sum})")
    )
    return differences.groupBy(col("vendorid").alias("vendor_id"), "payment_type").agg(
        count("*").alias("row_count"),
        expr("count_if(gap is null) as missing_total_rows"),
        expr("count_if(gap > 0) as over_rows"),
        expr("count_if(gap < 0) as under_rows"),
        from_hundredths("coalesce(sum(gap), 0)").alias("net_gap_usd"),
        from_hundredths("coalesce(sum(abs(gap)), 0)").alias("absolute_gap_usd"),
    )
