"""Read and write relational database tables over JDBC."""

import dataclasses
import logging
import os
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from takerate.scratch import materialize_with_count
from takerate.session import is_single_process

log = logging.getLogger(__name__)

URL_SETTING = "spark.takerate.jdbc.url"
EMBEDDED_URL = "jdbc:derby:memory:takerate;create=true"
WRITE_ATTEMPTS = 3


def default_url(spark: SparkSession) -> str:
    """Return the JDBC URL configured on the session.

    If none is set, a single-process session falls back to an embedded in-memory database,
    which is useful for testing an export but is not accessible to other services.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return url
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    return EMBEDDED_URL


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table. ``options`` holds extra JDBC options, such as credentials or ``createTableColumnTypes``."""

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if missing and otherwise preserving its definition.

        Rows are written to a staging table, then copied to the target in a single transaction, so readers
        see either the old or the new data, and a failure leaves the old data intact.
        """
        df, n_rows = materialize_with_count(df)
        staging = dataclasses.replace(self, name=f"{self.name}_{uuid.uuid4().hex[:8]}")
        for table in (self, staging):
            table._write(df.limit(0), "ignore")
        try:
            staging._fill(df, n_rows)
            dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
                self.url
            )
            target_cols, staging_cols = (
                table._reader().load(dbtable=table.name).columns
                for table in (self, staging)
            )
            column_map = {name.lower(): name for name in target_cols}
            insert_cols = ", ".join(
                dialect.quoteIdentifier(column_map.get(col.lower(), col))
                for col in staging_cols
            )
            select_sql = f"SELECT {', '.join(map(dialect.quoteIdentifier, staging_cols))} FROM {staging.name}"
            self._transact(
                f"DELETE FROM {self.name}",
                f"INSERT INTO {self.name} ({insert_cols}) {select_sql}",
            )
        finally:
            self._transact(f"DROP TABLE {staging.name}")

    def read(self, partition_column: str, lowest: int, highest: int) -> DataFrame:
        """Read the table over parallel connections, split into ranges of the numeric ``partition_column``.

        The bounds only determine the partition stride; rows outside them are still read.
        """
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": lowest,
            "upperBound": highest,
        }
        return self._reader().load(
            dbtable=self.name, numPartitions=self.connections, **partition_options
        )

    def count(self) -> int:
        """Return the row count, computed in the database."""
        return (
            self._reader()
            .load(query=f"SELECT COUNT(*) AS n FROM {self.name}")
            .first()[0]
        )

    def _fill(self, df: DataFrame, expected_count: int) -> None:
        # If an executor is lost right after a task commits, the retried task inserts duplicate rows.
        for _ in range(WRITE_ATTEMPTS):
            self._write(df, "overwrite")
            actual_count = self.count()
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d",
                self.name,
                actual_count,
                expected_count,
            )
        raise RuntimeError(
            f"could not write {self.name} exactly once in {WRITE_ATTEMPTS} attempts"
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        options = {
            "truncate": "true",
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.options,
        }
        df.write.jdbc(self.url, self.name, mode=mode, properties=options)

    def _transact(self, *statements: str) -> None:
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, fetchsize=10_000)
            .options(**self.options)
        )
