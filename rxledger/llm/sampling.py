"""Deterministic, bounded-size samples for model fitting, independent of how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(
    df: DataFrame, key_col: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest key hashes, out of ``total_rows`` rows with distinct keys.

    Rows are prefiltered by a hash threshold so that little more than the sample needs to be sorted.
    """
    fraction = min((2 * sample_size + 100) / max(total_rows, 1), 1)
    max_hash = int(fraction * 2**64) - 2**63 - 1
    return (
        df.filter(F.xxhash64(key_col) <= max_hash)
        .orderBy(F.xxhash64(key_col))
        .limit(sample_size)
    )
