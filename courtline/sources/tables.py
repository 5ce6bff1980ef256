"""Readers for Parquet tables stored as ``<data_dir>/<name>.parquet``, either a file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline import schemas
from courtline.storage.filesystem import join_path

# Tables with a whole document per row. They compress so well that a file too small for Spark to
# split can still need enough parsing work to use every core.
_DOCUMENT_TABLES = {
    "historical_snapshots",
    "live_snapshots",
    "stat_pages",
    "api_responses",
}

_STREAM_SCHEMAS = {
    "game_logs": schemas.GAME_LOG,
    "odds": schemas.QUOTE,
    "odds_staging": schemas.STAGED_QUOTE,
    "live_snapshots": schemas.LIVE_SNAPSHOT,
    "stat_pages": schemas.STAT_PAGE,
}


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with Spark's default partitioning."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning small document tables to parallelize parsing."""
    df = scan_table(spark, data_dir, name)
    return _repartition_if_small(df, df) if name in _DOCUMENT_TABLES else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive.

    By default a micro-batch reads all pending files, so rows are never split across batches out of order.
    Set ``files_per_batch`` only if the files' modification times match the order of their rows.
    """
    schema = _STREAM_SCHEMAS[name]
    # Unlike the glob pattern below, this fails if the table does not exist.
    backlog_df = spark.read.schema(schema).parquet(
        join_path(data_dir, f"{name}.parquet")
    )
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming file source rejects a path to a single file, but accepts a glob that matches it.
    stream_df = reader.parquet(join_path(data_dir, f"{{{name}.parquet}}"))
    return (
        _repartition_if_small(stream_df, backlog_df)
        if name in _DOCUMENT_TABLES
        else stream_df
    )


def _repartition_if_small(df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if ``scan_df`` would use at most half. Large tables are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * scan_df.rdd.getNumPartitions() <= parallelism
        else df
    )
