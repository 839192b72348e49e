"""Partition documents into size-balanced shards, clustered by metadata with a k-d tree.

Each tree node covers a range of shards. It is split along its widest dimension at the byte-weighted
median, or at the corresponding quantile for an odd number of shards, until every node is a single
shard. A reader that filters on one language or source then only needs to open a few shards.

All nodes of a level are split together, and the text is scanned only once. Medians are computed exactly
without sorting, by aggregating a histogram and repeatedly refining the bin that contains the median.
Ties within a dimension are broken by hash, so even a source that dominates the corpus is split
evenly. Only histograms of bounded size are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from rxledger.functions.frames import with_columns, select_columns, quoted, aggregate_by
from rxledger.functions.joins import lookup_join
from rxledger.functions.scratch import materialise
from rxledger.functions.windows import ROWS_BEFORE_CURRENT, over

# Storage overhead per document in bytes, excluding its text.
RECORD_OVERHEAD = 16
# A group of duplicate texts is never split if its size is at most this fraction of a shard.
GROUP_SHARE = 0.05
# A position along a dimension packs the coordinate into the high bits and a tie-breaking hash into the low bits.
COORDINATE_BITS = 20
TIE_BITS = 42
GROUP_BITS = 14
HISTOGRAM_BINS = 1 << 15
MIN_BINS_PER_NODE = 16
# Slots are assigned in runs of about this many rows, so that no task has to hold an entire shard.
ROWS_PER_RUN = 1024


@dataclass
class SplitSearch:
    """Search state for the split point of one node, which covers the shard range ``[first, end)``."""

    first: int
    end: int
    axis: int
    size: int
    # Inclusive position range containing the median. ``below`` is the total bytes before that range.
    low: int = 0
    high: int = (1 << COORDINATE_BITS + TIE_BITS) - 1
    below: int = 0
    # First position of the upper half, or None until the search converges.
    boundary: int | None = None

    @property
    def middle(self) -> int:
        return (self.first + self.end) // 2

    def narrow(self, bins: Sequence[tuple[int, int, int]]) -> None:
        """Narrow the search to the bin containing the median. Each bin is (min position, max position, bytes)."""
        target_size = self.size * (self.middle - self.first) / (self.end - self.first)
        for low, high, size in sorted(bins):
            if self.below + size >= target_size:
                break
            self.below += size
        self.low, self.high = low, high
        if low == high:
            # Assign the median to whichever half gives the better balance, without leaving either half empty.
            in_lower_half = not self.below or (
                self.below + size / 2 <= target_size and self.below + size < self.size
            )
            self.boundary = low + in_lower_half


def plan_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, text ``checksum`` (CRC-32) and assigned ``shard`` and ``slot``.

    Specify either the number of ``shards`` or the ``target_bytes`` per shard. Numeric and temporal
    ``dimensions`` are ordered by value and all others by hash, with nulls first.
    Slots are consecutive from 0, in a deterministic pseudorandom order.

    Duplicate texts share a shard, unless a median falls within their group and the group is larger than both
    the largest document and 5% of a shard. Shard sizes deviate from the mean by at most roughly the larger of
    those two, so a very long text or too few rows can leave some shards empty. Null text is treated as empty.
    Every row is assigned, including those with null or duplicate ids, and empty input yields an empty plan.
    There are no restrictions on the names of other columns.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Name at least one dimension, and either a positive number of shards or their target bytes"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    coordinates = [
        _coordinate(documents, dimension).alias(axis)
        for dimension, axis in zip(dimensions, axes)
    ]
    df = materialise(
        documents.select(
            *_identity_columns(), F.xxhash64("text").alias("content"), *coordinates
        )
    )

    range_aggs = {
        f"{agg}_{axis}": f"coalesce({agg}({axis}), 0)"
        for axis in axes
        for agg in ("min", "max")
    }
    stats = (
        aggregate_by(
            df,
            [],
            rows="count(*)",
            bytes="sum(size)",
            largest="max(size)",
            **range_aggs,
        )
        .fillna(0)
        .first()
    )
    shards = shards or max(math.ceil(stats.bytes / target_bytes), 1)

    scaled_axes = F.array(
        *(
            _scale_coordinate(axis, stats[f"min_{axis}"], stats[f"max_{axis}"])
            for axis in axes
        )
    )
    groups_df = df.groupBy("content").agg(
        F.sum("size").alias("bytes"), F.min(scaled_axes).alias("axes")
    )
    # Salt oversized groups by doc_id so they can be split. Their units share the high bits and so stay adjacent.
    is_oversized = (
        f"bytes > {max(stats.largest, int(GROUP_SHARE * stats.bytes / shards))}"
    )
    unit_expr = f"IF({is_oversized}, content ^ shiftrightunsigned(xxhash64(doc_id), {GROUP_BITS}), content)"
    df = materialise(
        select_columns(
            lookup_join(df, groups_df, ["content"]),
            "doc_id",
            "size",
            "checksum",
            "axes",
            unit=unit_expr,
        )
    )
    units_df = aggregate_by(df, ["unit"], size="sum(size)", axes="min(axes)")
    assigned_df = lookup_join(
        df,
        _build_partition_tree(units_df, len(axes), shards).select("unit", "shard"),
        ["unit"],
        "inner",
    )
    return _assign_slots(
        assigned_df.select("doc_id", "size", "checksum", "shard"),
        math.ceil(stats.rows / shards / ROWS_PER_RUN),
    )


def write_shards(documents: DataFrame, plan: DataFrame, output_dir: str) -> None:
    """Write each document as a ``document`` struct to ``<output_dir>/shard=<n>``, sorted by slot."""
    keyed_df = documents.select(
        F.struct(*_identity_columns()).alias("key"), F.struct("*").alias("document")
    )
    assignments_df = plan.select(
        F.struct("doc_id", "size", "checksum").alias("key"), "shard", "slot"
    )
    joined_df = lookup_join(
        assignments_df, keyed_df.dropDuplicates(["key"]), ["key"]
    ).drop("key")
    sorted_df = joined_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(output_dir, partitionBy="shard")


def _build_partition_tree(units_df: DataFrame, num_axes: int, shards: int) -> DataFrame:
    """Add a ``shard`` column. While the tree is being built, it holds the first shard of each unit's node."""
    units_df, nodes = materialise(units_df.withColumn("shard", F.lit(0))), {0: shards}
    widths_expr = f"array({', '.join(f'max(axes[{axis}]) - min(axes[{axis}])' for axis in range(num_axes))})"
    while nodes := {first: end for first, end in nodes.items() if end - first > 1}:
        splits = [
            SplitSearch(
                node.shard,
                nodes[node.shard],
                node.widths.index(max(node.widths)),
                node.size,
            )
            for node in aggregate_by(
                units_df, ["shard"], widths=widths_expr, size="sum(size)"
            ).collect()
            if node.shard in nodes
        ]
        while pending_splits := [split for split in splits if split.boundary is None]:
            _narrow_splits(units_df, pending_splits)
        positioned_df = _with_axis_position(
            units_df, splits, "left", "boundary", "middle"
        )
        reassigned_df = with_columns(
            positioned_df, shard="IF(position >= boundary, int(middle), shard)"
        )
        units_df = materialise(reassigned_df.select(*units_df.columns))
        nodes = {
            first: end
            for split in splits
            for first, end in ((split.first, split.middle), (split.middle, split.end))
        }
    return units_df


def _narrow_splits(units_df: DataFrame, splits: list[SplitSearch]) -> None:
    num_bins = max(HISTOGRAM_BINS // len(splits), MIN_BINS_PER_NODE)
    in_range_df = _with_axis_position(units_df, splits, "inner", "low", "high").filter(
        "position BETWEEN low AND high"
    )
    binned_df = with_columns(
        in_range_df, bin=f"(position - low) div ((high - low) div {num_bins} + 1)"
    )
    histogram_df = aggregate_by(
        binned_df,
        ["shard", "bin"],
        lowest="min(position)",
        highest="max(position)",
        size="sum(size)",
    )
    bins_by_node = {split.first: [] for split in splits}
    for shard, _, *bin_stats in zip(*histogram_df.toArrow().to_pydict().values()):
        bins_by_node[shard].append(bin_stats)
    for split in splits:
        split.narrow(bins_by_node[split.first])


def _with_axis_position(
    units_df: DataFrame, splits: list[SplitSearch], how: str, *fields: str
) -> DataFrame:
    """Add each unit's ``position`` on its node's axis and the given split fields. Broadcasts fewer rows than there are shards."""
    columns = {
        name: pa.array([getattr(split, name) for split in splits], pa.int64())
        for name in ("first", "axis", *fields)
    }
    splits_df = units_df.sparkSession.createDataFrame(pa.table(columns)).coalesce(1)
    position_expr = f"shiftleft(axes[int(axis)], {TIE_BITS}) | shiftrightunsigned(unit, {64 - TIE_BITS})"
    return with_columns(
        units_df.join(F.broadcast(splits_df), F.col("shard") == F.col("first"), how),
        position=position_expr,
    )


def _assign_slots(df: DataFrame, num_runs: int) -> DataFrame:
    df = with_columns(
        df, draw="xxhash64(doc_id, checksum)", run=f"pmod(draw, {max(num_runs, 1)})"
    )
    numbered_df = materialise(
        with_columns(
            df, slot=f"row_number() {over(['shard', 'run'], 'draw, doc_id, size')} - 1"
        )
    )
    run_sizes_df = aggregate_by(numbered_df, ["shard", "run"], rows="count(*)")
    offsets_df = with_columns(
        run_sizes_df,
        start=f"coalesce(sum(rows) {over(['shard'], 'run', ROWS_BEFORE_CURRENT)}, 0)",
    )
    return select_columns(
        numbered_df.join(offsets_df, ["shard", "run"]),
        "doc_id",
        "size",
        "checksum",
        "shard",
        slot="start + slot",
    )


def _identity_columns() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + RECORD_OVERHEAD
    return [F.col("doc_id"), size.alias("size"), F.crc32(text).alias("checksum")]


def _coordinate(documents: DataFrame, dimension: str) -> Column:
    """Convert a dimension column to a finite double, or null."""
    value = F.col(quoted(dimension))
    data_type = documents.schema[dimension].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        value = F.when(value.isNotNull(), F.hash(value))
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _scale_coordinate(axis: str, low: float, high: float) -> Column:
    """Min-max scale a coordinate to a common integer range from 1, with 0 for null. Operands are halved to avoid overflow."""
    normalised = (F.col(axis) / 2 - low / 2) / (high / 2 - low / 2 or 1.0)
    return F.coalesce(1 + F.floor(normalised * ((1 << COORDINATE_BITS) - 2)), F.lit(0))
