"""Map raw tables to the library's column names and types, without dropping rows or altering strings and timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FractionalType, LongType

from meterhouse.columns import RAW_TO_STAGED
from meterhouse.functions.amounts import to_amount_sql
from meterhouse.sources.schemas import TRIP_RECORDS

_AMOUNT_COLUMNS = {
    field.name for field in TRIP_RECORDS if field.dataType == DoubleType()
}


def conform_trips(raw: DataFrame) -> DataFrame:
    """Conform raw records of any schema version to the current schema.

    Columns are matched by name, case-insensitively. Missing columns become null and unknown ones are dropped. Integer
    columns that were stored as doubles are rounded half to even, and NaN becomes null.
    """
    return raw.selectExpr(
        *(f"{expr} as {name}" for name, expr in _conform_expressions(raw).items())
    )


def rename_trips(raw: DataFrame) -> DataFrame:
    """Conform records and apply the staged column names, leaving amounts and distance as the source doubles."""
    return raw.selectExpr(
        *(
            f"{expr} as {RAW_TO_STAGED[name]}"
            for name, expr in _conform_expressions(raw).items()
        )
    )


def stage_trips(raw: DataFrame) -> DataFrame:
    """Conform records and apply the staged column names, rounding amounts and distance to two-place decimals."""
    staged_exprs = {
        name: to_amount_sql(expr) if name in _AMOUNT_COLUMNS else expr
        for name, expr in _conform_expressions(raw).items()
    }
    return raw.selectExpr(
        *(f"{expr} as {RAW_TO_STAGED[name]}" for name, expr in staged_exprs.items())
    )


def stage_zones(raw: DataFrame) -> DataFrame:
    """Stage the zone lookup, keyed by ``location_id``."""
    return raw.selectExpr(
        "bigint(locationid) as location_id", "borough", "zone_name", "service_zone"
    )


def stage_payment_types(raw: DataFrame) -> DataFrame:
    """Stage the payment type lookup, keyed by ``payment_type`` to match the trips' join key."""
    return raw.selectExpr(
        "bigint(payment_type_code) as payment_type", "payment_type_label"
    )


def stage_rate_codes(raw: DataFrame) -> DataFrame:
    """Stage the rate code lookup, keyed by ``rate_code_id``."""
    return raw.selectExpr("bigint(rate_code_id) as rate_code_id", "rate_code_label")


def _conform_expressions(raw: DataFrame) -> dict[str, str]:
    """Map each column of the current schema to the SQL expression that derives it from ``raw``."""
    source_fields = {field.name.lower(): field for field in raw.schema}
    exprs = {}
    for target in TRIP_RECORDS:
        source = source_fields.get(target.name)
        expr = f"`{source.name}`" if source else "null"
        if (
            source
            and target.dataType == LongType()
            and isinstance(source.dataType, FractionalType)
        ):
            expr = _to_integer_sql(expr)
        exprs[target.name] = f"cast({expr} as {target.dataType.simpleString()})"
    return exprs


def _to_integer_sql(column: str) -> str:
    # Check for overflow explicitly, because the cast would silently clamp the value when ANSI mode is off.
    rounded = f"nanvl(rint({column}), null)"
    overflow_error = f"raise_error('{column} overflows a bigint')"
    return f"if(abs({rounded}) >= {2**63}D, {overflow_error}, {rounded})"
