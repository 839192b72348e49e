"""Arbitrarily large lookup tables for NumPy code, keyed by 64-bit hash and kept as sorted shards in shared storage.

Executors write and memory-map the shards, so a table is never collected or broadcast.
Workers on the same machine share the mapped pages, which the OS evicts under memory pressure.
"""

from __future__ import annotations

import re
import shutil
import tempfile
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.frames import with_columns, aggregate_by
from rxledger.functions.scratch import new_scratch_path
from rxledger.llm.arrays import lengths_to_offsets, search_sorted
from rxledger.llm.tasks import prepare_executors
from rxledger.sources.files import Location

ENTRIES_PER_SHARD = 1_000_000


class ShardedHashArray:
    """Maps 64-bit hashes to floats. A lookup selects a shard by hash modulo ``shards``, then binary-searches it.

    Each shard file holds the sorted hashes followed by their values. Empty shards have no file.
    """

    def __init__(self, shards: int, files: dict[int, str]):
        self.shards, self.files = shards, files
        self._mapped: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __reduce__(self) -> tuple:
        """Pickle only the shard count and file paths, never the mapped contents."""
        return type(self), (self.shards, self.files)

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value stored for each hash, or ``default`` if it is missing."""
        hashes, result = hashes.view(np.int64), np.full(
            len(hashes), default, np.float32
        )
        shard_ids = (hashes % self.shards).astype(np.min_scalar_type(self.shards))
        order = np.argsort(shard_ids, kind="stable")
        counts = np.bincount(shard_ids)
        offsets = lengths_to_offsets(counts)
        for shard in self.files.keys() & np.flatnonzero(counts).tolist():
            query_indices, (shard_hashes, values) = order[
                offsets[shard] : offsets[shard + 1]
            ], self._shard(shard)
            positions, found = search_sorted(shard_hashes, hashes[query_indices])
            result[query_indices[found]] = values[positions[found]]
        return result

    def _shard(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        if shard not in self._mapped:
            buffer = _memory_map_file(self.files[shard])
            hashes = np.frombuffer(buffer, np.int64, len(buffer) // (8 + 4))
            self._mapped[shard] = hashes, np.frombuffer(
                buffer, np.float32, offset=hashes.nbytes
            )
        return self._mapped[shard]


def write_sharded_arrays(
    entries_df: DataFrame, entries_per_shard: int = ENTRIES_PER_SHARD
) -> dict[str, ShardedHashArray]:
    """Write one sharded array per ``name`` from the ``hash`` and ``value`` columns. The input is read twice.

    No rows are dropped: each array gets as many shards of about ``entries_per_shard`` rows as it needs.
    """
    spark = entries_df.sparkSession
    prepare_executors(spark)
    location = Location(spark, new_scratch_path(spark, "arrays"))
    location.make_folder()
    # Unlike Spark, Arrow requires percent-encoded URIs and uses the s3 scheme instead of s3a.
    base_uri = quote(re.sub("^s3a:", "s3:", location.absolute()), safe="/:@")

    def write_shard(shard: pa.Table) -> pa.Table:
        # Each task attempt writes a unique file, so a retry cannot corrupt one that is in use.
        uri = f"{base_uri}/{uuid4().hex}"
        sorted_shard = shard.select(["hash", "value"]).sort_by("hash")
        filesystem, path = FileSystem.from_uri(uri)
        with filesystem.open_output_stream(path) as stream:
            stream.write(sorted_shard["hash"].to_numpy().tobytes())
            stream.write(sorted_shard["value"].to_numpy().astype(np.float32).tobytes())
        return (
            shard.select(["name", "shards", "shard"])
            .take([0])
            .append_column("file", pa.array([uri]))
        )

    shard_counts_df = aggregate_by(
        entries_df, ["name"], shards=f"ceil(count(*) / {entries_per_shard:d})"
    )
    sharded_df = with_columns(
        entries_df.join(F.broadcast(shard_counts_df), "name"),
        shard="pmod(hash, shards)",
    )
    manifest_df = sharded_df.groupBy("name", "shard").applyInArrow(
        write_shard, "name string, shards long, shard long, file string"
    )
    arrays: dict[str, ShardedHashArray] = {}
    for name, shards, shard, uri in manifest_df.collect():
        arrays.setdefault(name, ShardedHashArray(shards, {})).files[shard] = uri
    return arrays


def _memory_map_file(uri: str) -> pa.Buffer:
    """Memory-map a file so it is paged in on demand. Remote files are first copied to a local temporary file."""
    filesystem, path = FileSystem.from_uri(uri)
    if isinstance(filesystem, LocalFileSystem):
        return _memory_map_local_file(path)
    with filesystem.open_input_stream(
        path
    ) as stream, tempfile.NamedTemporaryFile() as local_copy:
        shutil.copyfileobj(stream, local_copy)
        local_copy.flush()
        return _memory_map_local_file(local_copy.name)


def _memory_map_local_file(path: str) -> pa.Buffer:
    with pa.memory_map(path) as mapped:
        return mapped.read_buffer()
