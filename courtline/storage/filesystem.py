"""Path helpers and file operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def join_path(folder: str, *segments: str) -> str:
    """Join path ``segments`` onto ``folder``."""
    return "/".join([folder.rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern, relative to ``folder``."""
    file_system, hadoop_path = _get_fs_and_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    depth = pattern.count("/") + 1
    statuses = file_system.globStatus(hadoop_path) or []
    return [
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme of the file system that Spark resolves it to."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is under ``folder``. Either may omit the scheme."""
    return qualify_path(spark, path).startswith(
        join_path(qualify_path(spark, folder), "")
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
