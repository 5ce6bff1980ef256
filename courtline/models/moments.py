"""Sufficient statistics for least squares: means and centred cross products.

Moments of disjoint row sets are mergeable, so each task computes partial aggregates that are then combined.
This module is pickled by value for the executors and imports nothing from the rest of the library.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY_SCHEMA = "period int, count long, mean binary, scatter binary"


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of centred cross products)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix with at least one row."""
        mean = matrix.mean(axis=0)
        deviations = matrix - mean
        return cls(len(matrix), mean, deviations.T @ deviations)

    def __add__(self, other: Moments) -> Moments:
        # The Chan-Golub-LeVeque pairwise update is numerically stable regardless of row count.
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + correction,
        )


def compute_moments_by_period(
    df: DataFrame, period: Column, values: Column, fan_in: int = 64
) -> dict[int, Moments]:
    """Compute the moments of the ``values`` array per period in a single pass over ``df``.

    ``period`` should be a low-cardinality integer column. Tree aggregation limits each merge to at most
    ``fan_in`` summaries per period.
    """
    vectors = df.select(period.alias("period"), values.alias("values"))
    summaries = vectors.mapInArrow(_summarise, _SUMMARY_SCHEMA)
    n_partitions = vectors.rdd.getNumPartitions()
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        shuffled = summaries.withColumn(
            "merger", F.spark_partition_id() % n_partitions
        ).repartitionById(n_partitions, "merger")
        summaries = shuffled.mapInArrow(_merge, _SUMMARY_SCHEMA)
    return _merge_summaries(summaries.toArrow().to_batches())


def _summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, Moments] = {}
    for batch in batches:
        if batch.num_rows:
            periods = batch["period"].to_numpy()
            matrix = batch["values"].flatten().to_numpy().reshape(batch.num_rows, -1)
            for period in np.unique(periods).tolist():
                _accumulate_moments(
                    totals, period, Moments.of(matrix[periods == period])
                )
    yield from _serialize_moments(totals)


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _serialize_moments(_merge_summaries(batches))


def _merge_summaries(batches: Iterable[pa.RecordBatch]) -> dict[int, Moments]:
    totals: dict[int, Moments] = {}
    for batch in batches:
        for row in batch.to_pylist():
            mean = np.frombuffer(row["mean"])
            scatter = np.frombuffer(row["scatter"]).reshape(len(mean), -1)
            _accumulate_moments(
                totals, row["period"], Moments(row["count"], mean, scatter)
            )
    return totals


def _accumulate_moments(
    totals: dict[int, Moments], period: int, moments: Moments
) -> None:
    totals[period] = totals[period] + moments if period in totals else moments


def _serialize_moments(totals: dict[int, Moments]) -> Iterator[pa.RecordBatch]:
    for period, moments in totals.items():
        yield pa.record_batch(
            {
                "period": pa.array([period], pa.int32()),
                "count": [moments.count],
                "mean": [moments.mean.tobytes()],
                "scatter": [moments.scatter.tobytes()],
            }
        )
