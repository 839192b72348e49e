"""Validate that every file of an input table contains all declared columns.

Spark reads a column that is missing from a file as null, so a missing rebate column would silently
overstate revenue. Here the reader is configured to fill in a *sentinel* instead, a value that never
occurs in a ledger. Sentinels are outside the range of real values, so when filtering for them Parquet
statistics prune every complete file, and the executors read little more than the footers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from rxledger.functions.frames import aggregate_by
from rxledger.sources.schemas import MONEY_TYPE, RATE_TYPE, SchemaError, to_ddl

MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010fffd missing'",
    "bigint": "-9223372036854775783L",
    "date": "DATE'9999-12-17'",
    "timestamp_ntz": "TIMESTAMP_NTZ'9999-12-17 01:02:03'",
    MONEY_TYPE: "-9999999999999999.83BD",
    RATE_TYPE: "-9.9983BD",
}


def build_sentinel_schema(columns: Mapping[str, str]) -> StructType:
    """Build a read schema that defaults missing columns to their sentinel, or to false for booleans."""
    fields = StructType.fromDDL(to_ddl(columns))
    defaults = (
        {"EXISTS_DEFAULT": MISSING_COLUMN_SENTINELS.get(dtype, "false")}
        for dtype in columns.values()
    )
    return StructType(
        [
            StructField(field.name, field.dataType, True, metadata)
            for field, metadata in zip(fields, defaults)
        ]
    )


def validate_file_columns(
    spark: SparkSession, table_name: str, path: str, columns: Mapping[str, str]
) -> None:
    """Raise :class:`SchemaError` with the file's path if any non-empty file under ``path`` is missing a column."""
    raw_df, filled_df = (
        spark.read.schema(schema).parquet(path)
        for schema in (to_ddl(columns), build_sentinel_schema(columns))
    )
    conditions = _build_sentinel_conditions(columns)
    agg_exprs = {
        name: f"bool_or({condition})" for name, condition in conditions.items()
    }
    has_sentinel = (
        aggregate_by(
            filled_df.filter(" OR ".join(conditions.values())), [], **agg_exprs
        )
        .first()
        .asDict()
    )
    # Booleans have no sentinel, so always check them. A column is missing if its nulls disappear once defaults apply.
    for name in (name for name in columns if has_sentinel.get(name, True)):
        nulls_df, stored_nulls_df = (
            df.filter(f"{name} IS NULL").select("_metadata.file_path")
            for df in (raw_df, filled_df)
        )
        if (
            invalid_file := nulls_df.distinct()
            .subtract(stored_nulls_df.distinct())
            .first()
        ):
            raise SchemaError(
                f"{table_name}: {name} is missing from {invalid_file.file_path}"
            )


def fail_on_sentinels(
    df: DataFrame, table_name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Make a stream read with :func:`build_sentinel_schema` fail when it encounters a sentinel."""
    error_clauses = (
        f"WHEN {condition} THEN raise_error('{table_name}: {name} is missing from ' || _metadata.file_path)"
        for name, condition in _build_sentinel_conditions(columns).items()
    )
    validated_df = df.filter(f"CASE {' '.join(error_clauses)} ELSE true END")
    return validated_df.select(
        *(validated_df[name].alias(name, metadata={}) for name in columns)
    )


def _build_sentinel_conditions(columns: Mapping[str, str]) -> dict[str, str]:
    return {
        name: f"{name} = {MISSING_COLUMN_SENTINELS[dtype]}"
        for name, dtype in columns.items()
        if dtype in MISSING_COLUMN_SENTINELS
    }
