"""An incremental index of a corpus's line hashes, stored as sorted runs with LSM-style leveled compaction.

A run is a Parquet table bucketed and sorted by hash, so merge joins and compactions read it without a shuffle.
Every batch adds a run to level 0. Once that level has ``fan_in`` runs, they are merged into the single level 1 run,
which is merged into level 2 after ``fan_in`` such merges, and so on. ``n`` batches therefore leave O(log n) runs.

Runs are immutable. A run is live if it is complete and no other run covers its batches, so the index stays
consistent if a job fails at any point. Cleanup of superseded runs is left to the storage retention policy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.relational import create_small_dataframe, union_by_name
from courtline.operators.skew import shuffle_partition_count
from courtline.schemas import LONG, make_struct
from courtline.storage.filesystem import join_path, glob_paths, qualify_path

LINE_HASH_COLUMNS = ["high", "low"]
_ENTRY_SCHEMA = make_struct(high=LONG, low=LONG, n_documents=LONG, keeper=LONG)


class IndexRun(NamedTuple):
    """Metadata for a sorted run covering batches ``[first, end)``."""

    first: int
    end: int
    buckets: int
    location: str


class LineIndex:
    """A line hash index stored as runs in ``folder``. Concurrent writers are not supported.

    An entry holds a hash, the number of documents containing it and the highest ``rank`` among them (``keeper``).
    Counting may stop at ``min_documents``, after which only ``keeper`` matters.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_documents: int, fan_in: int = 4
    ) -> None:
        if fan_in < 2:
            raise ValueError(f"a compaction merges at least two runs, got {fan_in}")
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self._is_repeated = F.col("n_documents") >= min_documents
        self._fan_in = fan_in

    def runs(self) -> list[IndexRun]:
        """Return the live runs, from oldest (and largest) to newest."""
        names = (
            path.removesuffix("/_SUCCESS")
            for path in glob_paths(self._spark, self._folder, "run-*/_SUCCESS")
        )
        committed_runs = [
            IndexRun(
                *map(int, re.findall(r"\d+", name)[:3]), join_path(self._folder, name)
            )
            for name in names
        ]
        live_runs = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.end)):
            if not live_runs or run.first >= live_runs[-1].end:
                live_runs.append(run)
        return live_runs

    def add(self, lines: DataFrame, batch_no: int) -> None:
        """Add the hash and ``rank`` rows for a batch of new documents. Batches are numbered consecutively from 0.

        A batch that is already indexed is skipped. So is a hash that an existing run records as repeated with an
        equal or higher ``keeper``, which keeps boilerplate from filling every run.
        """
        runs = self.runs()
        n_batches = runs[-1].end if runs else 0
        if batch_no > n_batches:
            raise ValueError(f"batch {n_batches} must be added before batch {batch_no}")
        if batch_no == n_batches:
            aggregations = F.count_distinct("rank").alias("n_documents"), F.max(
                "rank"
            ).alias("keeper")
            entries = (
                lines.groupBy(LINE_HASH_COLUMNS)
                .agg(*aggregations)
                .repartition(shuffle_partition_count(lines), *LINE_HASH_COLUMNS)
            )
            for run in runs:
                existing = self._read(run).filter(self._is_repeated).hint("merge")
                is_redundant = [
                    *(entries[name] == existing[name] for name in LINE_HASH_COLUMNS),
                    entries.keeper <= existing.keeper,
                ]
                entries = entries.join(existing, is_redundant, "left_anti")
            self._write(entries, batch_no, batch_no + 1)
        self._compact()

    def repeated(self) -> DataFrame:
        """Return the hashes that occur in at least ``min_documents`` documents, each with its ``keeper``."""
        return self._merge(self.runs()).filter(self._is_repeated).drop("n_documents")

    def _compact(self) -> None:
        """Merge full levels into the next level up."""
        runs, level_size = self.runs(), 1
        n_batches = runs[-1].end
        while n_batches % level_size == 0:
            level_size *= self._fan_in
        runs_to_merge = [
            run for run in runs if run.first >= n_batches - n_batches % level_size
        ]
        if n_batches % self._fan_in == 0 and len(runs_to_merge) > 1:
            self._write(self._merge(runs_to_merge), runs_to_merge[0].first, n_batches)

    def _merge(self, runs: Sequence[IndexRun]) -> DataFrame:
        # Spark 4.1 assumes a union preserves bucketing, which holds for rows but not for raw columnar batches.
        run_dfs = [self._read(run).filter(F.col("n_documents") > 0) for run in runs]
        entries = (
            union_by_name(run_dfs)
            if runs
            else create_small_dataframe(self._spark, [], _ENTRY_SCHEMA)
        )
        aggregations = F.sum("n_documents").alias("n_documents"), F.max("keeper").alias(
            "keeper"
        )
        return entries.groupBy(LINE_HASH_COLUMNS).agg(*aggregations)

    def _write(self, entries: DataFrame, first_batch: int, end_batch: int) -> None:
        n_buckets = shuffle_partition_count(entries)
        location = join_path(
            self._folder,
            f"run-{first_batch}-{end_batch}-{n_buckets}-{uuid.uuid4().hex}",
        )
        with self._table_name() as name:
            writer = (
                entries.write.format("parquet")
                .bucketBy(n_buckets, LINE_HASH_COLUMNS)
                .sortBy(LINE_HASH_COLUMNS)
            )
            writer.option("path", location).saveAsTable(name)

    def _read(self, run: IndexRun) -> DataFrame:
        keys = ", ".join(LINE_HASH_COLUMNS)
        location = run.location.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_ENTRY_SCHEMA.toDDL()}) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The tables are external, so dropping one keeps its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
