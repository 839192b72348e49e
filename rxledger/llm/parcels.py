"""Compact shuffle for one entry per word of a corpus, at a few bytes per entry.

One Spark row per shingle would be several times larger than the source text. Instead, each task packs
the entries for a bucket into a single row of primitive arrays, which Spark shuffles and compresses.
The number of buckets is chosen so that each one fits in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxledger.llm.arrays import mark_run_starts, to_list_array
from rxledger.llm.tasks import map_partitions

BUCKET_ENTRIES = 1_000_000
# Number of entries a task packs at a time.
BLOCK_ENTRIES = 400_000
# Keyed by item size in bytes. Spark has no unsigned types, so unsigned integers are reinterpreted as signed.
ARRAY_TYPES = {4: "array<int>", 8: "array<long>"}

# Entries in columnar form: one equal-length array per field.
EntryArrays = tuple[np.ndarray, ...]
Batches = Iterator[pa.RecordBatch]


def concat_entries(chunks: Iterable[EntryArrays]) -> EntryArrays:
    return tuple(np.concatenate(column) for column in zip(*chunks))


def iter_blocks(
    chunks: Iterable[EntryArrays], entries: int = BLOCK_ENTRIES
) -> Iterator[EntryArrays]:
    """Coalesce small chunks into non-empty blocks of roughly ``entries`` entries."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= entries:
            yield concat_entries(buffer)
            buffer, count = [], 0
    if count:
        yield concat_entries(buffer)


class Exchange:
    """Shuffles entries with equal hashes to the same bucket. Callers must reduce hot keys first to avoid skew."""

    def __init__(
        self, entries: float, *dtypes: type, bucket_entries: int = BUCKET_ENTRIES
    ):
        self.buckets = max(math.ceil(entries / bucket_entries), 1)
        self._types = {f"column_{i}": np.dtype(dtype) for i, dtype in enumerate(dtypes)}

    def send(
        self, df: DataFrame, emit: Callable[[Batches], Iterable[EntryArrays]]
    ) -> DataFrame:
        """Apply ``emit`` to each partition and shuffle its output: 64-bit hashes, followed by one array per dtype."""
        array_schema = ", ".join(
            f"{name} {ARRAY_TYPES[dtype.itemsize]}"
            for name, dtype in self._types.items()
        )
        packed_df = map_partitions(
            df,
            lambda batches: map(self._pack, iter_blocks(emit(batches))),
            f"bucket long, {array_schema}",
        )
        return packed_df.repartition("bucket").sortWithinPartitions("bucket")

    def receive(self, batches: Batches) -> Iterator[EntryArrays]:
        """Read a partition of the :meth:`send` output, yielding one complete bucket at a time, without the hashes."""
        for _, chunks in groupby(self._unpack(batches), key=lambda chunk: chunk[0]):
            yield concat_entries(entries for _, entries in chunks)

    def _pack(self, block: EntryArrays) -> pa.RecordBatch:
        hashes, *columns = block
        bucket_ids = (hashes % np.uint64(self.buckets)).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))
        arrays = {
            name: to_list_array(
                column[order].astype(f"i{dtype.itemsize}", copy=False),
                np.append(starts, len(order)),
            )
            for column, (name, dtype) in zip(columns, self._types.items())
        }
        return pa.record_batch(
            {"bucket": bucket_ids[order[starts]].astype(np.int64), **arrays}
        )

    def _unpack(self, batches: Batches) -> Iterator[tuple[int, EntryArrays]]:
        for batch in batches:
            for bucket_id, start, count in zip(
                *np.unique(batch["bucket"], return_index=True, return_counts=True)
            ):
                bucket_rows = batch.slice(start, count)
                yield bucket_id, tuple(
                    bucket_rows[name].flatten().to_numpy().view(dtype)
                    for name, dtype in self._types.items()
                )
