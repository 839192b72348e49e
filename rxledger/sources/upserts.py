"""Copy-on-write upserts for published tables.

Only the affected month partitions are rewritten, or the affected files if the table is unpartitioned.
They are found by scanning the key columns. Their unaffected rows are copied without a shuffle, so
shuffle size scales with the size of the change rather than the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from rxledger.functions.joins import bloom_prefilter
from rxledger.functions.scratch import materialise
from rxledger.sources.tables import Table

# Merges rows with the same key, e.g. by keeping the latest. Must leave rows with a unique key unchanged.
MergeFunction = Callable[[DataFrame], DataFrame]


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    merge: MergeFunction,
    **notes: Any,
) -> None:
    """Upsert ``rows``, which must already be merged by key, into ``table``. Null is a valid key value."""
    if not table.exists():
        table.append(rows, **notes)
        return
    rows = materialise(rows)
    upsert_by_key(
        table,
        rows,
        keys,
        lambda existing_df: merge(existing_df.unionByName(rows)),
        **notes,
    )


def upsert_by_key(
    table: Table,
    keys_df: DataFrame,
    keys: Sequence[str],
    change: Callable[[DataFrame], DataFrame],
    **notes: Any,
) -> None:
    """Replace the existing rows whose keys are in ``keys_df`` with the result of applying ``change`` to them.

    ``change`` may also receive Bloom filter false positives, which it must return unchanged.
    """
    if partition_column := table.state().month_column:
        months = (
            bloom_prefilter(table.read(), keys_df, keys)
            .select(partition_column)
            .distinct()
            .collect()
        )
        affected_paths = table.month_folders([month for (month,) in months])
    else:
        file_keys_df = table.read().selectExpr(
            *keys, "substring_index(_metadata.file_path, '/', -1) AS stored_in"
        )
        affected_paths = [
            file
            for (file,) in bloom_prefilter(file_keys_df, keys_df, keys)
            .select("stored_in")
            .distinct()
            .collect()
        ]
    existing_df = table.read(affected_paths)
    rows = bloom_prefilter(existing_df, keys_df, keys, "left_anti").unionByName(
        change(bloom_prefilter(existing_df, keys_df, keys))
    )
    table.replace_files(rows, affected_paths, **notes)
