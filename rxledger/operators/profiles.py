"""Single-pass column profiling for any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField

from rxledger.functions.exact import cast_money
from rxledger.functions.frames import quoted, aggregate_by, text_literal


def profile_columns(df: DataFrame, totals: bool = False) -> DataFrame:
    """Return ``data_type``, ``row_count`` and non-null ``value_count`` per ``column_name``, even for empty input.

    If ``totals`` is set, ``total`` is the exact sum of a numeric column, with each value cast to two decimal places.
    """

    def build_stats_expr(field: StructField) -> str:
        sum_operand = (
            quoted(field.name)
            if totals and isinstance(field.dataType, NumericType)
            else None
        )
        return f"""(
            {text_literal(field.name)} AS column_name,
            {text_literal(field.dataType.simpleString())} AS data_type,
            count(*) AS row_count,
            count({quoted(field.name)}) AS value_count,
            {f"sum({cast_money(sum_operand)})" if sum_operand else cast_money("NULL")} AS total
        )"""

    return aggregate_by(
        df, [], columns=f"array({', '.join(map(build_stats_expr, df.schema))})"
    ).selectExpr("inline(columns)")
