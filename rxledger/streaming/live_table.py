"""Shared streaming logic for live tables: file sources, query lifecycle and exactly-once batch writes.

No watermarks are used: accounting entries must be accepted however late they arrive, and duplicates
must be detected however long after the original. Streaming state is therefore retained indefinitely
and never held only in memory. It lives in RocksDB or in the target table itself.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rxledger.sources.file_columns import fail_on_sentinels, build_sentinel_schema
from rxledger.sources.files import Location
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.schemas import SCHEMAS
from rxledger.sources.tables import Table, Warehouse
from rxledger.sources.upserts import MergeFunction, upsert

# Defaults; values already set on the session take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_ledger_streams(
    spark: SparkSession, inbox_dir: str, files_per_batch: int | None = None
) -> Ledgers:
    """Read each ledger as a stream of the Parquet files found recursively under ``<inbox_dir>/<table name>``.

    A file with a missing column or a mismatched type fails the query before its batch is written.
    """
    options = {"recursiveFileLookup": True} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )

    def read_stream(name: str) -> DataFrame:
        # The source directory must exist before the stream starts, even if the ledger has no files yet.
        Location(spark, f"{inbox_dir}/{name}").make_folder()
        df = spark.readStream.load(
            f"{inbox_dir}/{name}",
            "parquet",
            build_sentinel_schema(SCHEMAS[name]),
            **options,
        )
        return fail_on_sentinels(df, name, SCHEMAS[name])

    return Ledgers(read_stream)


def write_batch_idempotently(
    table: Table,
    df: DataFrame,
    batch: int,
    write_fn: Callable[..., None] = Table.append,
) -> None:
    """Write a micro-batch with ``write_fn``, committing the batch ID with the data so that replays are detected."""
    last_committed_batch = table.state().notes.get("batch", batch - 1)
    if batch < last_committed_batch:
        raise RuntimeError(
            f"{table.path} holds batch {last_committed_batch}, but the stream's checkpoint is at {batch}"
        )
    if batch == last_committed_batch:
        # The batch is already written, but it must be re-executed for Spark to commit its state.
        df.write.format("noop").mode("append").save()
    else:
        write_fn(table, df, batch=batch)


class LiveTable(ABC):
    """A table in the warehouse's ``live`` layer, maintained by a streaming query.

    Batches are appended, or upserted if the subclass defines ``merge`` to combine rows with the same ``keys``.
    The checkpoint is also stored in the warehouse, so a new instance resumes where the previous one stopped.
    """

    name: str
    keys: Sequence[str] = ()
    merge: MergeFunction | None = None

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table("live", self.name)

    @abstractmethod
    def changes(self, streams: Ledgers) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    def store(self, df: DataFrame, batch: int) -> None:
        """Write one micro-batch. The last batch may be replayed after a restart."""
        write_fn = (
            partial(upsert, keys=self.keys, merge=self.merge)
            if self.merge
            else Table.append
        )
        write_batch_idempotently(self.table, df, batch, write_fn)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def start(
        self,
        streams: Ledgers,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or process the available files and stop if it is unset.

        ``state_partitions`` cannot be changed after the first run. It defaults to the session's shuffle partitions.
        """
        spark = self.warehouse.spark
        settings = {
            key: spark.conf.get(key, None) or value
            for key, value in STATE_STORE_CONF.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.changes(streams)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", self.warehouse.path("_checkpoints", self.name)
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.store)
        )
        with _override_session_conf(spark, settings):
            return writer.start()

    def catch_up(self, streams: Ledgers, state_partitions: int | None = None) -> None:
        """Process all available files. Create an empty table if no files have ever arrived."""
        self.start(streams, state_partitions=state_partitions).awaitTermination()
        if not self.table.exists():
            self.store(
                self.warehouse.spark.createDataFrame([], self.changes(streams).schema),
                -1,
            )


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, and they must not leak to other jobs."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
