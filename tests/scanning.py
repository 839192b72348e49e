"""Test helper for recording which tables a job scans when writing its results."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from tests.comparing import get_physical_plan


@contextmanager
def scans_of_writes() -> Iterator[list[str]]:
    """Record the table name of each scan in the physical plans of all Parquet writes, including scratch writes."""
    scanned_tables = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, *args, **kwargs) -> None:
        locations = re.findall(
            r"Location: \w+ \[.*/(.+)\]", get_physical_plan(writer._df, "formatted")
        )
        scanned_tables.extend(
            [location.removesuffix(".parquet") for location in locations]
        )
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", spy_parquet):
        yield scanned_tables
