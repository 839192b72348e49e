"""Helpers for running this package's vectorised code in Spark tasks, on Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import rxledger
from rxledger.functions.scratch import new_scratch_path
from rxledger.sources.files import Location

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays can be up to 50 times the size of the input text, so Spark's 64 MB default is far too large.
BATCH_BYTES = 1 << 20

_prepared_app_ids: set[str] = set()


def prepare_executors(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, and limit the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _prepared_app_ids:
        return
    package_dir = Path(rxledger.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{new_scratch_path(spark, 'code')}.zip"
    Location(spark, zip_path).create(zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _prepared_app_ids.add(sc.applicationId)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""
    prepare_executors(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to each Arrow batch."""
    return map_partitions(
        df, lambda batches: (pa.record_batch(func(batch)) for batch in batches), schema
    )


def map_column(
    column: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to ``column`` as a scalar Arrow UDF, producing one output value per input value."""
    prepare_executors(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    # Mark the UDF nondeterministic so the optimiser does not inline and re-evaluate it wherever its result is used.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def sanitise_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as the vectorised code requires."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))
