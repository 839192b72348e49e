"""Published tables, stored as plain Parquet directories of current rows only so that any tool can read them.

Overwriting a directory in place destroys the old table before the new one exists. Instead, Spark writes
to a staging directory outside the table, and the completed write is committed by renaming it into place::

    facts/fct_brand_revenue/sale_month=2024-01-01/part-....parquet
    facts/fct_brand_revenue/_table.json              table metadata, committed with the data
    facts/_work/fct_brand_revenue/3f0c.../new        staged data
    facts/_work/fct_brand_revenue/3f0c.../old        backup of the replaced data (nothing is deleted)

If a job fails while writing, the table is unchanged. If it fails between renames, the next job to open
the table completes the commit. A table supports one writer at a time. Schema evolution is additive:
columns can be added but not dropped or retyped, so a breaking change requires a new table name.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from datetime import date
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rxledger.functions.frames import quoted
from rxledger.functions.periods import in_months
from rxledger.functions.scratch import new_scratch_path
from rxledger.sources.files import Location
from rxledger.sources.schemas import to_ddl, validate_columns

STATE_FILE = "_table.json"
ROOT_PARTITION = ""

_RENAME_LOCK = Lock()


@dataclass
class TableState:
    """Table metadata. ``stamp`` is the commit ID, which changes on every write."""

    stamp: str | None = None
    columns: dict[str, str] = field(default_factory=dict)
    month_column: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A published table. Extra keyword arguments to a write update its ``notes`` metadata in the same commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Location(spark, path)
        self._work = Location(
            spark,
            posixpath.join(posixpath.dirname(path), "_work", posixpath.basename(path)),
        )

    def state(self) -> TableState:
        with _RENAME_LOCK:
            self._complete_renames()
            state_file = self._folder / STATE_FILE
            return (
                TableState(**json.loads(state_file.read_text()))
                if state_file.exists()
                else TableState()
            )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.state().stamp is not None

    def read(self, subpaths: Collection[str] = (ROOT_PARTITION,)) -> DataFrame:
        """Read the table, or only the given files and partitions. The result is valid until the next write."""
        state = self.state()
        if not state.stamp:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self._scan(
            [posixpath.join(self.path, subpath) for subpath in subpaths], state.columns
        )

    def month_folders(self, months: Collection[date | None]) -> list[str]:
        """Return the existing partition directories for ``months``, where None selects the null partition."""
        if not (partition_column := self.state().month_column):
            raise ValueError(
                f"No table partitioned by month has been published at {self.path}"
            )
        partitions = dict.fromkeys(
            f"{partition_column}={month or '__HIVE_DEFAULT_PARTITION__'}"
            for month in months
        )
        return [
            partition for partition in partitions if (self._folder / partition).exists()
        ]

    def replace(
        self, rows: DataFrame, month_column: str | None = None, **notes: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows``, partitioned by ``month_column`` if given, and read it back."""
        self._publish(
            _rebalance_for_write(rows, month_column),
            [ROOT_PARTITION],
            month_column,
            notes,
        )
        return self.read()

    def replace_months(
        self, rows: DataFrame, months: Collection[date | None], **notes: Any
    ) -> DataFrame:
        """Overwrite only the partitions for ``months`` with the matching ``rows``, and read the table back."""
        partitions = self.month_folders(months)
        partition_column = self.state().month_column
        self._publish(
            _rebalance_for_write(
                rows.filter(in_months(partition_column, months)), partition_column
            ),
            partitions,
            partition_column,
            notes,
        )
        return self.read()

    def replace_files(
        self, rows: DataFrame, files: Collection[str], **notes: Any
    ) -> None:
        """Replace the given files with ``rows``, which are written without a shuffle."""
        self._publish(rows, files, self.state().month_column, notes)

    def append(
        self, rows: DataFrame, month_column: str | None = None, **notes: Any
    ) -> None:
        """Append ``rows`` without listing existing data files. ``month_column`` applies only to the first write."""
        partition_column = (
            state.month_column if (state := self.state()).stamp else month_column
        )
        self._publish(
            _rebalance_for_write(rows, partition_column), [], partition_column, notes
        )

    def _publish(
        self,
        rows: DataFrame,
        subpaths: Collection[str],
        month_column: str | None,
        notes: dict,
    ) -> None:
        old_state, commit_id = self.state(), uuid4().hex
        validate_columns(self.path, dict(rows.dtypes), old_state.columns)
        staging_dir = self._work / commit_id / "new"
        self._write(rows, str(staging_dir), month_column)
        new_state = TableState(
            commit_id,
            old_state.columns | dict(rows.dtypes),
            month_column,
            old_state.notes | notes,
        )
        (staging_dir / STATE_FILE).create(json.dumps(asdict(new_state)))
        if self.state().stamp != old_state.stamp:
            raise FileExistsError(f"Another job has written to {self.path} meanwhile")
        subpaths = (
            subpaths
            if ROOT_PARTITION in subpaths
            else [*subpaths, STATE_FILE, "_SUCCESS"]
        )
        with _RENAME_LOCK:
            replaced_paths = [
                subpath for subpath in subpaths if (self._folder / subpath).exists()
            ]
            (self._work / "pending.json").create(
                json.dumps([commit_id, replaced_paths])
            )
            self._complete_renames()

    def _complete_renames(self) -> None:
        """Complete any pending commit by moving its staged data into place. Every step is idempotent."""
        if (pending_file := self._work / "pending.json").exists():
            commit_id, replaced_paths = json.loads(pending_file.read_text())
            for subpath in replaced_paths:
                if not (backup := self._work / commit_id / "old" / subpath).exists():
                    (self._folder / subpath).move_to(backup)
            if (staging_dir := self._work / commit_id / "new").exists():
                staging_dir.merge_into(self._folder)
            pending_file.move_to(self._work / commit_id / "done.json")

    def _write(self, rows: DataFrame, path: str, month_column: str | None) -> None:
        rows.write.parquet(path, partitionBy=month_column)

    def _scan(self, paths: list[str], columns: dict[str, str]) -> DataFrame:
        columns = {quoted(name): dtype for name, dtype in columns.items()}
        return (
            self.spark.read.schema(to_ddl(columns))
            .option("basePath", self.path)
            .parquet(*paths)
            .selectExpr(*columns)
        )


def _rebalance_for_write(rows: DataFrame, month_column: str | None) -> DataFrame:
    """Rebalance by ``month_column``, if given, to colocate each month's rows and split large months across tasks."""
    return rows.hint("rebalance", month_column) if month_column else rows


class Warehouse:
    """The published tables under a root directory, grouped into layers.

    If no root is given, the warehouse starts empty in the cluster's shared scratch space.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, self.path(layer, name))
