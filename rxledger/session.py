"""SparkSession setup with configuration tuned for these jobs."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    # AQE uses runtime statistics to split skewed join partitions and broadcast small tables.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with the same key compress so well that the 256 MB default would allow tens of millions per partition.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # One warehouse build generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs milliseconds per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def open_session(
    local_cores: int | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active SparkSession, or create one.

    If ``local_cores`` is set, Spark runs in local mode with one shuffle partition per core
    (0 uses all cores). Otherwise, the master and resources are left to ``spark-submit``.
    Values in ``extra_conf`` override the defaults.
    """
    conf = dict(SPARK_CONF)
    if local_cores is not None:
        cores = local_cores or os.cpu_count()
        conf |= {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
        }
    return (
        SparkSession.builder.appName("rxledger")
        .config(map={**conf, **(extra_conf or {})})
        .getOrCreate()
    )
