"""SQL database tables accessed over JDBC. The few handwritten statements use standard SQL."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from faultlens.sources.batch_log import as_batch
from faultlens.sources.parquet_table import create_empty_df
from faultlens.sources.scratch import is_local, materialize

_NUM_SHARDS = 1_024

# SQLSTATE codes that embedded Derby reports for "database dropped" and "database not found".
_DATABASE_ABSENT_SQLSTATES = ("08006", "XJ004")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: the URL, options such as user and password, and a per-job connection limit."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4


def get_configured_database(spark: SparkSession, url: str) -> Database:
    """Build a ``Database`` for ``url`` with the user, password, driver and connections from the Spark config.

    The config keys are prefixed with ``spark.faultlens.database.``; Spark redacts the password in its logs.
    """
    names = "user", "password", "driver", "connections"
    settings = {
        name: spark.conf.get(f"spark.faultlens.database.{name}", None) for name in names
    }
    connections = int(settings.pop("connections") or Database.connections)
    return Database(
        url,
        {name: value for name, value in settings.items() if value is not None},
        connections,
    )


class DatabaseTable:
    """A JDBC table created on first use. Replayed batches are deduplicated on read.

    Two kinds of column are added to the declared schema. ``<time>_us`` stores each timestamp as
    epoch microseconds, because some databases store only local time. ``shard`` distributes
    rows evenly across connections for parallel reads.
    """

    def __init__(
        self, spark: SparkSession, database: Database, name: str, schema: str, day: str
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._database = database
        self._name = name
        self._day = day
        self._times = [
            column.name for column in self.schema if column.dataType == TimestampType()
        ]
        self._options = {
            "batchsize": "10000",
            "fetchsize": "10000",
            **database.options,
            "url": database.url,
        }
        self._is_created = False

    def read(self) -> DataFrame:
        """Read all distinct rows."""
        return self._scan().select(*self.schema.names).distinct()

    def read_since(self, start_date: date) -> DataFrame:
        """Read rows on or after ``start_date``. The filter is pushed down to the database."""
        return self.read().filter(F.col(self._day) >= start_date)

    def append(self, df: DataFrame) -> None:
        self._require_table()
        # Without a shuffle, the connection limit would also cap the parallelism of the upstream stage.
        self._write(df.repartition(self._database.connections), "append")

    def append_batch(self, df: DataFrame, stream_id: int, batch_id: int) -> None:
        self.append(as_batch(df, self.schema, stream_id, batch_id))

    def _require_table(self) -> None:
        if not self._is_created:
            self._create()
            self._is_created = True

    def _create(self) -> None:
        self._write(create_empty_df(self.spark, self.schema), "ignore")

    def _load(self, **options: object) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self._options, **options)

    def _scan(self) -> DataFrame:
        self._require_table()
        shard_options = {
            "partitionColumn": "shard",
            "lowerBound": 0,
            "upperBound": _NUM_SHARDS,
        }
        stored_df = self._load(
            dbtable=self._name,
            numPartitions=self._database.connections,
            **shard_options,
        )
        return stored_df.withColumns(
            {name: F.timestamp_micros(f"{name}_us") for name in self._times}
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        output_df = df.select(
            *[F.col(column.name).cast(column.dataType) for column in self.schema],
            *[F.unix_micros(name).alias(f"{name}_us") for name in self._times],
            F.pmod(F.hash(*self.schema.names), F.lit(_NUM_SHARDS)).alias("shard"),
        )
        output_df.write.save(
            format="jdbc", mode=mode, dbtable=self._name, **self._options
        )


class AutoIncrementTable(DatabaseTable):
    """A ``DatabaseTable`` with a database-generated ``stored_id`` column and support for replacing rows."""

    def read_numbered(self) -> DataFrame:
        """Read all distinct rows, each with the ``stored_id`` of its first insert."""
        return (
            self._scan()
            .groupBy(*self.schema.names)
            .agg(F.min("stored_id").alias("stored_id"))
        )

    def newest(self, time_col: str, keys: Sequence[str], limit: int) -> DataFrame:
        """Fetch only the latest ``limit`` rows from the database, breaking ties by ascending ``keys``."""
        self._require_table()
        keys_sql = ", ".join(f'"{name}"' for name in keys)
        latest_ids_df = self._load(
            query=f'SELECT MIN("stored_id") AS "first_id" FROM {self._name} GROUP BY "{time_col}_us", {keys_sql} '
            f'ORDER BY "{time_col}_us" DESC, {keys_sql} FETCH FIRST {limit:d} ROWS ONLY'
        )
        is_latest = F.col("stored_id").isin(
            [row.first_id for row in latest_ids_df.collect()]
        )
        return self._scan().filter(is_latest).select(*self.schema.names)

    def replace_rows(
        self, outdated_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Delete rows matching ``outdated_df`` (expected to be small) on integer keys, then append ``new_df``."""
        new_df = materialize(new_df)
        self._require_table()
        conditions = (
            " AND ".join(f'"{name}" = {value:d}' for name, value in zip(keys, key))
            for key in outdated_df.select(*keys).toLocalIterator()
        )
        self._execute(
            f"DELETE FROM {self._name} WHERE {condition}" for condition in conditions
        )
        self.append(new_df)

    def _create(self) -> None:
        super()._create()
        if "stored_id" not in self._load(dbtable=self._name).columns:
            identity_ddl = '"stored_id" BIGINT GENERATED BY DEFAULT AS IDENTITY'
            self._execute([f"ALTER TABLE {self._name} ADD COLUMN {identity_ddl}"])

    def _execute(self, statements: Iterable[str]) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._database.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self._database.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as jdbc_statement:
                for sql in statements:
                    jdbc_statement.executeUpdate(sql)


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database at ``spark.faultlens.database.url``, or a temporary in-memory one if unset.

    The in-memory database uses the Derby engine that ships with Spark. It opens no port, is visible
    only to this process, and is dropped when the ``with`` block exits.
    """
    url = spark.conf.get("spark.faultlens.database.url", None)
    if url:
        yield get_configured_database(spark, url)
        return
    if not is_local(spark):
        raise RuntimeError(
            "set spark.faultlens.database.url to a database that executors can reach"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:faultlens{uuid.uuid4().hex}"
    try:
        yield get_configured_database(spark, f"{url};create=true")
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() not in _DATABASE_ABSENT_SQLSTATES:
                raise
