"""A Spark session configured for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that Spark reads only at startup.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site per expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative model fits and streaming micro-batches repeatedly run the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Defaults that apply unless the cluster or the caller has set a value.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    # Optimize skewed joins even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this writes Parquet statistics for timestamps, enabling data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Pages and payloads are tens of kilobytes each, and a task holds a whole batch in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # The tables compress so well that even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # The JVM does not JIT-compile methods longer than this, so Spark should split its generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A board's streaming state grows with the number of games, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``.

    The defaults only affect performance and cleanup; results are the same in any session.
    """
    builder = SparkSession.builder.appName("courtline").config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
