"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from courtline.storage.filesystem import join_path, is_subpath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where that is unset, it lies in Spark's warehouse folder, which every executor must reach as well.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and is_subpath(spark, current_dir, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        sc.setCheckpointDir(
            join_path(spark.conf.get("spark.sql.warehouse.dir"), "courtline-scratch")
        )
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so that multiple steps can read them without recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` with :func:`materialize` and collect aggregate ``metrics`` in the same pass."""
    observation = Observation()
    return (
        materialize(
            rows.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        ),
        observation.get,
    )
