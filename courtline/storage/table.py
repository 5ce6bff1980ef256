"""Partitioned Parquet tables with key-based loading.

Each load is a single Spark write whose files become visible only on commit, so a failed load leaves
the table unchanged. Key uniqueness is enforced with anti-joins, which assumes one writer per table.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from courtline.functions.columns import ColumnOrName
from courtline.operators.pruning import prune_to_batch
from courtline.operators.relational import first_per_key, create_small_dataframe
from courtline.schemas import STRING, concat_structs, make_struct, require_columns
from courtline.storage.filesystem import escape_glob
from courtline.storage.versions import current_version, new_version

log = logging.getLogger(__name__)

_COPY_SETTINGS = {
    # A task keeps one file open per partition and falls back to sorting only above this many partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the expression that derives its value.

    Set ``many_values`` for high-cardinality columns: loads are then shuffled by partition first, so that
    each task does not write a small file to every partition. Otherwise, loads need no shuffle.
    """

    column: str
    kind: DataType
    value: Callable[[], Column]
    many_values: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and partitioning. ``optional`` columns default to null if missing from a load."""

    schema: StructType
    key: Sequence[str]
    partitioning: Partitioning | None = None
    optional: Sequence[str] = ()


@dataclass(frozen=True)
class Load:
    """The ID and row count of one table write. The ID is stored in the audit column ``load_id``."""

    id: str
    rows: int

    @property
    def is_source(self) -> Column:
        """A predicate that matches the rows written by this load."""
        return F.col("load_id") == self.id


class Table:
    """A Parquet table in ``folder``. Reads return no rows until the first load."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        self.spark = spark
        self.folder = folder
        self.layout = spec
        self.key = list(spec.key)
        self._partitions = [spec.partitioning] if spec.partitioning else []

    def exists(self) -> bool:
        """Return whether the table has a published version, even an empty one."""
        return current_version(self.spark, self.folder) is not None

    def read(self) -> DataFrame:
        """Read a snapshot of the table; later loads do not affect the returned DataFrame."""
        metadata_schema = make_struct(
            load_id=STRING, **{part.column: part.kind for part in self._partitions}
        )
        schema = concat_structs(self.layout.schema, metadata_schema)
        path = current_version(self.spark, self.folder)
        if path is None:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(escape_glob(path))

    def stream(self) -> DataFrame:
        """Stream the existing rows and all later appends, until the table is replaced."""
        if not self.exists():
            self.replace(self.read())
        reader = self.spark.readStream.schema(self.layout.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(escape_glob(current_version(self.spark, self.folder)))

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read a pruned subset of the table that includes every stored row sharing a key with ``rows``.

        This lets a small load skip most of a large table. Partition values must be derived from the key.
        """
        partition_exprs = {part.column: part.value() for part in self._partitions}
        return (
            prune_to_batch(self.read(), rows, self.key[0], partition_exprs)
            if self.exists()
            else self.read()
        )

    def read_load(self, load: Load) -> DataFrame:
        """Read the rows written by ``load``. Parquet statistics let the scan skip files from other loads."""
        return self.read().filter(load.is_source)

    def append(
        self, rows: DataFrame, load_id: str | None = None, *, arranged: bool = False
    ) -> Load:
        """Append rows without checking keys.

        Set ``arranged`` to skip the shuffle if the rows are already clustered so that each task writes few partitions.
        """
        path = current_version(self.spark, self.folder)
        if path:
            return self._write(rows, path, load_id, arranged)
        return self.replace(rows, load_id, arranged=arranged)

    def replace(
        self, rows: DataFrame, load_id: str | None = None, *, arranged: bool = False
    ) -> Load:
        """Replace the table's contents with ``rows``, which may be derived from the table itself."""
        with new_version(self.spark, self.folder) as path:
            return self._write(rows, path, load_id, arranged)

    def copy_from(self, read_source: Callable[[SparkSession], DataFrame]) -> Load:
        """Replace the table's contents with a copy of a stored table, without sorting or shuffling.

        This requires session-level settings, so ``read_source`` is called with a separate session.
        """
        session = self.spark.newSession()
        for name, value in (
            self.spark.conf.getAll | _COPY_SETTINGS
        ).items() - session.conf.getAll.items():
            session.conf.set(name, value)
        with new_version(self.spark, self.folder) as path:
            return self._store(self._placed(read_source(session)), path, None)

    def insert_if_absent(
        self,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName] = (),
        load_id: str | None = None,
    ) -> Load:
        """Insert the rows whose key is new and contains no nulls; existing rows are never updated.

        Rows are deduplicated by key, keeping the first by ``order_by``. The input is read more than once, so
        materialize it first if it is expensive. The load is idempotent; a retry with the same ``load_id``
        includes the rows from the earlier attempt in its row count.
        """
        prior_count = (
            self.read_near(rows).filter(F.col("load_id") == load_id).count()
            if load_id and self.exists()
            else 0
        )
        load = self.append(self.absent(rows, order_by), load_id)
        return Load(load.id, prior_count + load.rows)

    def absent(
        self, rows: DataFrame, order_by: Sequence[ColumnOrName] = ()
    ) -> DataFrame:
        """Return the rows that :meth:`insert_if_absent` would currently insert."""
        deduplicated_df = first_per_key(
            rows.dropna(subset=self.key), self.key, order_by or self.key
        )
        return deduplicated_df.join(
            self.read_near(rows).select(self.key), self.key, "left_anti"
        )

    def _write(
        self, rows: DataFrame, path: str, load_id: str | None, arranged: bool
    ) -> Load:
        output_df = self._placed(rows)
        partition_cols = [part.column for part in self._partitions]
        if not arranged and any(part.many_values for part in self._partitions):
            # Unlike a repartition, a rebalance splits large partitions and coalesces small ones.
            output_df = output_df.hint("rebalance", *partition_cols)
        return self._store(
            output_df.sortWithinPartitions(*partition_cols, self.key[0]), path, load_id
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table schema and add the partition column."""
        missing_cols = [
            name for name in self.layout.optional if name not in rows.columns
        ]
        rows = rows.withColumns(dict.fromkeys(missing_cols, F.lit(None)))
        require_columns(rows, self.layout.schema.names, f"rows for {self.folder}")
        typed_df = rows.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()})"
                for f in self.layout.schema
            )
        )
        return typed_df.withColumns(
            {part.column: part.value() for part in self._partitions}
        )

    def _store(self, output_df: DataFrame, path: str, load_id: str | None) -> Load:
        load_id = load_id or uuid.uuid4().hex
        partition_cols = [part.column for part in self._partitions]
        observation = Observation()
        (
            output_df.withColumn("load_id", F.lit(load_id))
            .observe(observation, F.count("*").alias("rows"))
            .write.partitionBy(*partition_cols)
            .mode("append")
            .parquet(path)
        )
        load = Load(load_id, observation.get["rows"])
        log.info("wrote %d rows to %s", load.rows, self.folder)
        return load
