"""Versioned outputs that can be replaced without deleting existing data.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed rerun loses both.
Instead, a rerun writes ``<folder>/version=<n>`` and marks it as published on completion; readers
use the latest published version. Superseded versions are left to the storage retention policy.
One writer per folder is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from courtline.storage.filesystem import join_path, glob_paths, touch

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_GLOB = "version=[0-9]*"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path for the next version of ``folder``, and publish it if the block succeeds."""
    path = _version_path(
        folder, max(_list_version_numbers(spark, folder, _VERSION_GLOB), default=0) + 1
    )
    yield path
    touch(spark, join_path(path, _PUBLISHED_MARKER))


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest published version, or ``None`` if there is none."""
    published_paths = _list_published_versions(spark, folder)
    return published_paths[-1] if published_paths else None


def current_partitions(
    spark: SparkSession, folder: str, partition_cols: Sequence[str]
) -> list[str]:
    """Return the latest published path of each partition, for outputs that are rebuilt by partition."""
    pattern = "/".join(f"{column}=*" for column in partition_cols)
    latest_versions = {
        partition: version
        for version in _list_published_versions(spark, folder)
        for partition in glob_paths(spark, version, pattern)
    }
    return [
        join_path(version, partition)
        for partition, version in sorted(latest_versions.items())
    ]


def _list_published_versions(spark: SparkSession, folder: str) -> list[str]:
    return [
        _version_path(folder, version)
        for version in sorted(
            _list_version_numbers(
                spark, folder, join_path(_VERSION_GLOB, _PUBLISHED_MARKER)
            )
        )
    ]


def _list_version_numbers(spark: SparkSession, folder: str, pattern: str) -> list[int]:
    return [
        int(re.search(r"\d+", path).group())
        for path in glob_paths(spark, folder, pattern)
    ]


def _version_path(folder: str, version: int) -> str:
    return join_path(folder, f"version={version}")
