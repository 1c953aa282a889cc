"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from pulsekeep.functions.fields import Text
from pulsekeep.schemas import KINDS

SETTING_PREFIX = "spark.pulsekeep.jdbc."

# Double each code point limit, since some databases measure length in UTF-16 code units.
_TEXT_TYPES = {
    f.name: f"VARCHAR({2 * f.max_length})"
    for kind in KINDS
    for f in kind.fields
    if isinstance(f, Text)
}


def embedded_database(spark: SparkSession) -> str:
    """Return the URL of an in-memory Derby database for a local session. Other processes cannot access it."""
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return "jdbc:derby:memory:pulsekeep;create=true"


@dataclass(frozen=True)
class JdbcTable:
    """A table accessed over JDBC. ``options`` are Spark's JDBC options, such as user and password."""

    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, table: str, **defaults: str
    ) -> "JdbcTable":
        """Take ``url``, ``connections`` and any options from the settings ``spark.pulsekeep.jdbc.*``."""
        settings = defaults | {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTING_PREFIX)
        }
        if "url" not in settings:
            raise ValueError(
                f"set {SETTING_PREFIX}url to a database that all executors can reach"
            )
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(url, table, settings, connections)

    def append(self, df: DataFrame) -> None:
        """Atomically append rows, which must have unique ids. Create the table if it does not exist."""
        self._publish(df, first=[])

    def replace(self, df: DataFrame) -> None:
        """Like :meth:`append`, but delete the existing rows first, in the same transaction."""
        self._publish(df, first=[f"DELETE FROM {self.table}"])

    def read(self, spark: SparkSession, partition_column: str = "id") -> DataFrame:
        """Read the table over parallel connections, range-partitioned on an integer column.

        The first and last ranges are unbounded, so gaps and outliers can cause skew but never drop rows.
        """
        keys_df = self._reader(spark).load().select(partition_column).dropna()
        min_row, max_row = (
            keys_df.orderBy(partition_column, ascending=asc).first()
            for asc in (True, False)
        )
        if min_row is None:
            return self._reader(spark).load()
        return self._reader(spark).load(
            partitionColumn=partition_column,
            lowerBound=min_row[0],
            upperBound=max_row[0],
            numPartitions=self.connections,
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        return spark.read.format("jdbc").options(
            url=self.url, dbtable=self.table, **options
        )

    def _publish(self, df: DataFrame, first: list[str]) -> None:
        """Write to a staging table, then run the ``first`` statements and insert into the target in one transaction.

        Tasks commit independently, so a task retried after its commit writes duplicates to the staging
        table. The final insert deduplicates them, and readers never see a partial write.
        """
        staging = f"{self.table}_{uuid.uuid4().hex[:8]}"
        self._write(df.limit(0), self.table, "ignore")
        # Match the target's column name casing, which varies by database.
        target_columns = {
            name.lower(): name for name in self._reader(df.sparkSession).load().columns
        }
        df = df.toDF(*[target_columns.get(name.lower(), name) for name in df.columns])
        self._write(df.limit(0), staging, "error")
        with closing(self._connect(df.sparkSession)) as connection:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            quote = connection.getMetaData().getIdentifierQuoteString()
            columns = ", ".join(f"{quote}{name}{quote}" for name in df.columns)
            try:
                self._write(df, staging, "append")
                for sql in (
                    *first,
                    f"INSERT INTO {self.table} ({columns}) SELECT DISTINCT {columns} FROM {staging}",
                ):
                    statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()
                statement.executeUpdate(f"DROP TABLE {staging}")
                connection.commit()

    def _connect(self, spark: SparkSession) -> JavaObject:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        options = {"batchsize": "10000", "numPartitions": self.connections}
        text_types = ", ".join(
            f"{n} {_TEXT_TYPES[n.lower()]}"
            for n in df.columns
            if n.lower() in _TEXT_TYPES
        )
        if text_types:
            options["createTableColumnTypes"] = text_types
        options |= self.options
        df.write.format("jdbc").options(url=self.url, dbtable=table, **options).mode(
            mode
        ).save()
