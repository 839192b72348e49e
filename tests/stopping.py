"""Fault injection helper that fails a job after a table's files are written but before they are published."""

from __future__ import annotations

from contextlib import AbstractContextManager
from unittest.mock import patch

from rxledger.sources.tables import Table


class Stop(Exception):
    """A failure injected by a test."""


def fail_before_publish(table_name: str) -> AbstractContextManager:
    original_write = Table._write

    def write_then_fail(table, df, folder, month_column):
        original_write(table, df, folder, month_column)
        if table.path.endswith(f"/{table_name}"):
            raise Stop(table_name)

    return patch.object(Table, "_write", write_then_fail)
