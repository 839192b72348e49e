"""Window clause helpers, and ordered operations on groups too large for one task.

A window sends each group to a single task. That is safe when the calendar bounds the group size,
such as the months of one brand in one country. Other groups are range-partitioned into slices of
roughly equal size. The window runs within each slice, and an aggregate of at most two rows per
slice carries state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.frames import with_columns, aggregate_by
from rxledger.functions.scratch import materialise

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(group: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    return f"OVER (PARTITION BY {', '.join(group)} {'ORDER BY ' + order_by if order_by else ''} {frame})"


def assign_range_slices(
    df: DataFrame, group: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Range-partition by ``group`` and ``order_by``, and add the partition id as ``slice``.

    Range boundaries come from a sample that varies between jobs, so materialise the result before reusing it.
    """
    return df.repartitionByRange(*group, *order_by).withColumn(
        "slice", F.spark_partition_id()
    )


def aggregate_boundary_groups(
    sliced_df: DataFrame, group: Sequence[str], /, **agg_exprs: str
) -> DataFrame:
    """Aggregate the first and last group of each slice, the only groups that can span slices.

    The result always has at most two rows per shuffle partition, so it is safe to broadcast.
    """
    group_key = f"struct({', '.join(group)})"
    boundary_keys_df = aggregate_by(
        sliced_df,
        ["slice"],
        ends=f"array_distinct(array(min({group_key}), max({group_key})))",
    )
    boundary_rows_df = sliced_df.join(
        F.broadcast(boundary_keys_df.selectExpr("slice", "inline(ends)")),
        [*group, "slice"],
        "left_semi",
    )
    return aggregate_by(boundary_rows_df, [*group, "slice"], **agg_exprs)


def rank_descending(
    df: DataFrame, group: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add ``rank``: one plus the number of rows in the group with a strictly higher ``value_col``.

    ``id_col`` uniquely identifies rows within a group, so even a long run of ties can be split across slices.
    The group, value and id columns must not contain nulls.
    """
    sliced_df = assign_range_slices(df, group, F.desc(value_col), id_col)
    sliced_df = materialise(
        with_columns(
            sliced_df,
            slice_rank=f"rank() {over([*group, 'slice'], f'{value_col} DESC')}",
        )
    )

    boundaries_df = aggregate_boundary_groups(
        sliced_df,
        group,
        size="count(*)",
        lowest_rank="max(slice_rank)",
        **{value_col: f"min({value_col})"},
    )
    boundaries_df = materialise(
        with_columns(
            boundaries_df,
            ahead=f"coalesce(sum(size) {over(group, 'slice', ROWS_BEFORE_CURRENT)}, 0)",
        )
    )
    # Only a slice's minimum value can recur in later slices. Those rows get the rank of the first tied row.
    ties_df = aggregate_by(
        boundaries_df, [*group, value_col], tie_rank="min(ahead + lowest_rank)"
    )

    joined_df = sliced_df.join(
        F.broadcast(boundaries_df.select(*group, "slice", "ahead")),
        [*group, "slice"],
        "left",
    )
    joined_df = joined_df.join(F.broadcast(ties_df), [*group, value_col], "left")
    return joined_df.selectExpr(
        *df.columns, "coalesce(tie_rank, ahead + slice_rank, slice_rank) AS rank"
    )
