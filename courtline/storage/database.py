"""Read and write game logs and odds in a relational database over JDBC.

Spark commits JDBC writes per task, so a retried task can write duplicates and a failed job can leave
a partial load. Executors therefore write to a staging table without constraints, and a single SQL
statement then atomically inserts the distinct new rows into the target table.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline import schemas

URL_SETTING = "spark.courtline.jdbc.url"
CONNECTIONS_SETTING = "spark.courtline.jdbc.connections"

_SQL_TYPES = {
    schemas.STRING: "VARCHAR(255)",
    schemas.SHORT: "SMALLINT",
    schemas.BOOLEAN: "BOOLEAN",
    schemas.DOUBLE: "DOUBLE PRECISION",
    schemas.DATE: "DATE",
    schemas.TIMESTAMP: "TIMESTAMP",
}
# Spark sends null strings as a type that Derby rejects, so they are staged as this Unicode noncharacter.
_NULL_SENTINEL = "\uffff"
# Ratio stats are stored with three decimal places; ratings and percentages with one.
_RATIO_STATS = {
    "ftr",
    "three_par",
    "ts_pct",
    "efg_pct",
    "ft_fga",
    "opp_efg_pct",
    "opp_ft_fga",
}


@dataclass(frozen=True)
class JdbcTable:
    """A database table definition. Reads are partitioned on the date or timestamp column ``split_by``."""

    name: str
    schema: StructType
    key: Sequence[str]
    split_by: str
    decimals: Mapping[str, str] = field(default_factory=dict)
    parent: JdbcTable | None = None

    def stored_value(self, name: str) -> Column:
        """Cast a column to its database type. A stat that overflows the type is invalid and becomes null."""
        return F.col(name).try_cast(self.decimals.get(name, self.schema[name].dataType))

    def oversized_values(self, df: DataFrame) -> DataFrame:
        """Return the key, ``column_name`` and ``value`` of each stat that :meth:`stored_value` casts to null."""
        overflow_cols = (
            F.when(self.stored_value(name).isNull(), F.col(name)).alias(name)
            for name in self.decimals
        )
        stats_df = df.select(*self.key, *overflow_cols).unpivot(
            list(self.key), None, "column_name", "value"
        )
        return stats_df.dropna(subset=["value"])


GAME_LOGS = JdbcTable(
    "game_logs",
    schemas.GAME_LOG,
    schemas.LOG_KEY,
    split_by="game_date",
    decimals={
        stat: "DECIMAL(5,3)" if stat in _RATIO_STATS else "DECIMAL(4,1)"
        for stat in schemas.STATS
    },
)
ODDS = JdbcTable(
    "odds",
    schemas.QUOTE,
    schemas.QUOTE_KEY,
    split_by="snapshot_time_pacific",
    parent=GAME_LOGS,
)


class Database:
    """A JDBC database client. ``spark.courtline.jdbc.connections`` limits read and write parallelism."""

    def __init__(self, spark: SparkSession, url: str) -> None:
        self.spark = spark
        self.url = url
        self.connections = int(spark.conf.get(CONNECTIONS_SETTING, "8"))

    def create(self, table: JdbcTable) -> None:
        """Create a table with its primary and foreign keys if it does not exist."""
        constraints = [f"PRIMARY KEY ({_quote_identifiers(*table.key)})"]
        if table.parent:
            constraints.append(
                f'FOREIGN KEY ({_quote_identifiers(*table.parent.key)}) REFERENCES "{table.parent.name}"'
            )
        with _connect(self.spark, self.url) as connection:
            exists = (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), table.name, None)
                .next()
            )
        if not exists:
            self.execute(
                f'CREATE TABLE "{table.name}" ({", ".join([*self._columns(table), *constraints])})'
            )

    def insert_if_absent(self, df: DataFrame, table: JdbcTable) -> int:
        """Insert rows with new keys in one transaction and return the inserted row count.

        The database rejects the whole load if two different rows share a key or a foreign key is violated.
        """
        string_cols = [
            column.name for column in table.schema if column.dataType == schemas.STRING
        ]
        select_exprs = [
            (
                f"NULLIF({_quote_identifiers(name)}, '{_NULL_SENTINEL}')"
                if name in string_cols
                else _quote_identifiers(name)
            )
            for name in table.schema.names
        ]
        join_condition = " AND ".join(
            f'stored."{name}" = incoming."{name}"' for name in table.key
        )
        staging_table = f'"{table.name}_load_{uuid.uuid4().hex}"'
        self.execute(
            f"CREATE TABLE {staging_table} ({', '.join(self._columns(table))})"
        )
        try:
            typed_df = df.select(
                *(table.stored_value(name).alias(name) for name in table.schema.names)
            )
            writer = typed_df.fillna(_NULL_SENTINEL, string_cols).write.options(
                numPartitions=self.connections, batchsize=10_000
            )
            writer.jdbc(self.url, staging_table, mode="append")
            return self.execute(
                f'INSERT INTO "{table.name}" ({_quote_identifiers(*table.schema.names)}) '
                f"SELECT DISTINCT {', '.join(select_exprs)} FROM {staging_table} incoming "
                f'WHERE NOT EXISTS (SELECT 1 FROM "{table.name}" stored WHERE {join_condition})'
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def read(self, table: JdbcTable) -> DataFrame:
        """Read a table in parallel range partitions, casting decimals to doubles. Filters are pushed down."""
        table_name = f'"{table.name}"'
        partition_col = f'"{table.split_by}"'
        bounds_df = self.spark.read.jdbc(
            self.url,
            f"(SELECT MIN({partition_col}) lo, MAX({partition_col}) hi FROM {table_name}) extent",
        )
        lower_bound, upper_bound = bounds_df.select(
            *(F.col(name).cast("string") for name in bounds_df.columns)
        ).first()
        reader = self.spark.read.option("fetchsize", 10_000)
        if lower_bound is not None:
            options = {
                "partitionColumn": table.split_by,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
            }
            reader = reader.options(numPartitions=self.connections, **options)
        df = reader.jdbc(self.url, table_name)
        return df.select(
            *(F.col(column.name).cast(column.dataType) for column in table.schema)
        )

    def execute(self, statement: str) -> int:
        """Run one SQL statement in its own transaction and return the affected row count."""
        with _connect(self.spark, self.url) as connection:
            return connection.createStatement().executeUpdate(statement)

    def _columns(self, table: JdbcTable) -> list[str]:
        sql_types = dict(_SQL_TYPES)
        if self.url.startswith("jdbc:postgresql:"):
            sql_types[schemas.TIMESTAMP] = "TIMESTAMP WITH TIME ZONE"
        return [
            f'"{f.name}" {table.decimals.get(f.name, sql_types[f.dataType])}'
            for f in table.schema
        ]


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by ``spark.courtline.jdbc.url``.

    If that is unset, a local-mode session uses an in-memory Derby database for the duration of the
    block. It is embedded and opens no port, so executors in other processes cannot connect to it.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(spark, url)
        return
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    database = Database(spark, f"jdbc:derby:memory:courtline_{uuid.uuid4().hex}")
    try:
        with _connect(spark, f"{database.url};create=true"):
            yield database
    finally:
        # Derby signals a successful drop with an exception.
        with suppress(Py4JJavaError):
            _connect(spark, f"{database.url};drop=true")


def _connect(spark: SparkSession, url: str) -> closing:
    return closing(spark._jvm.java.sql.DriverManager.getConnection(url))


def _quote_identifiers(*names: str) -> str:
    return ", ".join(f'"{name}"' for name in names)
