"""Reports of skipped or rejected records. They can be large, so rows are stored and only counts are logged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courtline.storage.filesystem import join_path, escape_glob
from courtline.storage.versions import current_version, new_version

log = logging.getLogger(__name__)


class Reports:
    """Report storage for the jobs that write to ``output``. Scans of ``output`` itself ignore the reports."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.folder = join_path(output, "_reports")

    def write(self, name: str, rows: DataFrame, level: int = logging.WARNING) -> int:
        """Write a new version of report ``name`` and return its row count, logging it at ``level`` if nonzero."""
        observation = Observation()
        with new_version(self.spark, join_path(self.folder, name)) as path:
            rows.observe(observation, F.count("*").alias("rows")).write.parquet(path)
        row_count = observation.get["rows"]
        if row_count:
            log.log(
                level, "%s: %d, listed in %s", name.replace("_", " "), row_count, path
            )
        return row_count

    def read(self, name: str) -> DataFrame:
        """Read the latest version of report ``name``."""
        path = current_version(self.spark, join_path(self.folder, name))
        if path is None:
            raise FileNotFoundError(f"no report {name!r} in {self.folder}")
        return self.spark.read.parquet(escape_glob(path))
