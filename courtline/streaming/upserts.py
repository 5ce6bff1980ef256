"""A keyed table that supports upserts from streaming micro-batches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.relational import first_per_key
from courtline.schemas import LONG, concat_structs, make_struct
from courtline.storage.table import TableSpec, Table


class UpsertTable:
    """A merge-on-read table: each batch appends only its changed rows, and reads return the latest row per key.

    A batch replayed after a failure appends the same rows with the same batch id, and these are deduplicated
    on read. The table must be used with a single checkpoint, since it relies on that checkpoint's batch ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        compact_every: int = 200,
    ) -> None:
        self.columns = spec.schema.names
        self.key = list(spec.key)
        self._changes = Table(
            spark,
            folder,
            replace(
                spec, schema=concat_structs(spec.schema, make_struct(batch_id=LONG))
            ),
        )
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._changes.read()).select(self.columns)

    def read_before(
        self, batch_id: int, df: DataFrame, join_keys: list[str] | None = None
    ) -> DataFrame:
        """Return the latest rows before ``batch_id`` for the keys in ``df``, even if that batch has already run.

        ``join_keys`` may be a prefix of the table's key columns.
        """
        join_keys = join_keys or self.key
        prior_changes = self._changes.read_near(df).filter(F.col("batch_id") < batch_id)
        return self._newest(
            prior_changes.join(df.select(join_keys).distinct(), join_keys, "left_semi")
        ).select(self.columns)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have at most one row per key. Periodically compact superseded rows first."""
        if batch_id and batch_id % self._compact_every == 0:
            self._changes.replace(
                self._newest(self._changes.read().filter(F.col("batch_id") < batch_id))
            )
        self._changes.append(df.withColumn("batch_id", F.lit(batch_id)))

    def _newest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, self.key, [F.desc("batch_id")])
