"""Warehouse with raw and curated zones of Parquet tables, registered in the session catalog."""

import atexit
import dataclasses
import json
import uuid
from collections.abc import Callable, Collection, Container
from contextlib import nullcontext
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.scratch import new_folder
from takerate.session import apply_defaults, setting, create_literal_df
from takerate.sources.files import make_folder, remove_at_exit, remove_now

ZONES = ("raw", "curated")
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
UNFINISHED_PROPERTY = "takerate.unfinished"

Transform = Callable[[DataFrame], DataFrame]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Table:
    """A catalog table, created on first write and partitioned by at most one column."""

    spark: SparkSession
    database: str
    short_name: str
    path: str
    partition_by: str | None = None
    compression: str | None = None

    @property
    def name(self) -> str:
        """The qualified table name, quoted for SQL."""
        return (
            f"{_quote_identifier(self.database)}.{_quote_identifier(self.short_name)}"
        )

    def exists(self) -> bool:
        """Check whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [unquote(row[0].partition("=")[2]) for row in partition_rows]

    def create(self, df: DataFrame) -> None:
        """Create the table with the schema of ``df`` if it doesn't exist."""
        make_folder(self.spark, self.path)
        columns_ddl = ", ".join(
            f"{_quote_identifier(name)} {data_type}" for name, data_type in df.dtypes
        )
        partition_clause = (
            f"PARTITIONED BY ({_quote_identifier(self.partition_by)})"
            if self.partition_by
            else ""
        )
        options_clause = (
            f"OPTIONS (compression {_quote_literal(self.compression)})"
            if self.compression
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet {options_clause} {partition_clause} "
            f"LOCATION {_quote_literal(self.path)}"
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.create(df)
        self._arranged(df).write.insertInto(self.name)

    def replace(
        self,
        df: DataFrame,
        shuffle: bool = True,
        check: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Overwrite the entire table with ``df``, allowing the schema to change.

        The data is first staged next to the table, where ``check`` can reject it by raising; a failure up to
        that point leaves the table unchanged. The catalog points to the staged copy while the table's folder is
        rewritten, so an interrupted job never exposes partial data. Pass ``shuffle=False`` when ``df`` is read
        directly from a table with the same partitioning.
        """
        table_exists = self.exists()
        if not table_exists and check is None:
            self._overwrite(df, shuffle)
            return
        staging_table = dataclasses.replace(
            self, path=f"{self.path}_staged_{uuid.uuid4().hex[:12]}", partition_by=None
        )
        try:
            df.write.parquet(staging_table.path)
            staged_df = self.spark.read.schema(df.schema).parquet(staging_table.path)
            if check is not None:
                check(staged_df)
        except Exception:
            remove_now(self.spark, staging_table.path)
            raise
        if table_exists:
            self._drop()
            staging_table.create(staged_df)
        new_table = dataclasses.replace(self, short_name=f"{self.short_name}_next")
        new_table._overwrite(staged_df, shuffle)
        self._drop()
        self.spark.sql(f"ALTER TABLE {new_table.name} RENAME TO {self.name}")
        remove_now(self.spark, staging_table.path)

    def replace_partitions(
        self,
        df: DataFrame,
        covered: Container[str] = (),
        finish: Transform | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the files of other partitions untouched.

        ``covered`` holds the partition values in scope for this write. Any that are absent from ``df`` are
        cleared so that no stale data remains; finding them requires an extra pass over ``df``.
        ``finish`` converts rows to their storage format after the shuffle and sort, which suits large columns.
        """
        self.create(finish(df) if finish else df)
        stale_partitions = {value for value in self.partitions() if value in covered}
        if stale_partitions:
            stale_partitions -= {
                str(value)
                for (value,) in df.select(self.partition_by).distinct().collect()
            }
        with setting(df.sparkSession, OVERWRITE_MODE, "dynamic"):
            self._arranged(df, finish=finish).write.insertInto(
                self.name, overwrite=True
            )
        for value in sorted(stale_partitions):
            self._empty_partition(value)

    def rewrite_partitions(
        self, df: DataFrame, partition_values: Collection[str]
    ) -> None:
        """Overwrite the given partitions with data derived from this same table.

        ``df`` can't be recomputed once its source is partially overwritten, so it is staged next to the
        table first. If the job is interrupted, ``finish_rewrite`` resumes from the staged copy.
        """
        pending_table = self._pending()
        pending_table._overwrite(df)
        pending_table._mark_unfinished(partition_values)
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete an interrupted ``rewrite_partitions``. This is a no-op if no rewrite is pending."""
        pending_table = self._pending()
        if not pending_table.exists():
            return
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {pending_table.name}").collect()
        )
        if partition_values := set(
            json.loads(properties.get(UNFINISHED_PROPERTY, "[]"))
        ):
            self.replace_partitions(pending_table.read(), partition_values)
            pending_table._mark_unfinished([])

    def _drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def _overwrite(self, df: DataFrame, shuffle: bool = True) -> None:
        self._drop()
        self.create(df)
        is_dynamic_overwrite = (
            df.sparkSession.conf.get(OVERWRITE_MODE).lower() == "dynamic"
        )
        with (
            setting(df.sparkSession, OVERWRITE_MODE, "static")
            if is_dynamic_overwrite
            else nullcontext()
        ):
            self._arranged(df, shuffle).write.insertInto(self.name, overwrite=True)

    def _pending(self) -> "Table":
        return Table(
            self.spark,
            self.database,
            f"{self.short_name}_pending",
            f"{self.path}_pending",
        )

    def _mark_unfinished(self, partition_values: Collection[str]) -> None:
        table_property = f"{_quote_literal(UNFINISHED_PROPERTY)} = {_quote_literal(json.dumps(sorted(partition_values)))}"
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({table_property})")

    def _arranged(
        self, df: DataFrame, shuffle: bool = True, finish: Transform | None = None
    ) -> DataFrame:
        # insertInto matches columns by position. Rebalancing writes a small partition as one file and
        # splits a skewed one across multiple tasks.
        if self.partition_by and shuffle:
            df = df.hint("rebalance", F.col(self.partition_by))
        if finish:
            df = finish(df.sortWithinPartitions(self.partition_by))
        return df.select(*map(_quote_identifier, self.spark.table(self.name).columns))

    def _empty_partition(self, value: str) -> None:
        column = _quote_identifier(self.partition_by)
        partition_spec = f"PARTITION ({column} = {_quote_literal(value)})"
        empty_df = create_literal_df(
            self.spark, [], self.read().drop(self.partition_by).schema.toDDL()
        )
        with setting(self.spark, OVERWRITE_MODE, "static"):
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {partition_spec} SELECT * FROM {{rows}}",
                rows=empty_df,
            )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_spec}")


@dataclass(frozen=True)
class Warehouse:
    """Raw and curated zones under ``location``. ``prefix`` namespaces warehouses that share a catalog."""

    spark: SparkSession
    location: str
    prefix: str = ""

    @classmethod
    def open(cls, spark: SparkSession, location: str, prefix: str = "") -> "Warehouse":
        """Open a warehouse, creating each zone's database if it doesn't exist."""
        apply_defaults(spark)
        for zone in ZONES:
            zone_location = _quote_literal(f"{location}/{zone}")
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(prefix + zone)} LOCATION {zone_location}"
            )
        return cls(spark, location, prefix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse in the shared folder, for runs that must not modify production.

        On application exit, its files are deleted and, if the session is still active, its databases are dropped.
        """
        warehouse = cls.open(
            spark,
            new_folder(spark, "warehouse"),
            prefix=f"run_{uuid.uuid4().hex[:12]}_",
        )
        remove_at_exit(spark, warehouse.location)

        def drop_databases() -> None:
            for zone in ZONES if spark.sparkContext._jsc else ():
                spark.sql(
                    f"DROP DATABASE IF EXISTS {_quote_identifier(warehouse.database(zone))} CASCADE"
                )

        # Only the Hive catalog persists after the application exits, so others need no cleanup.
        if spark.conf.get("spark.sql.catalogImplementation") == "hive":
            atexit.register(drop_databases)
        return warehouse

    def database(self, zone: str) -> str:
        """Return the database name for a zone."""
        return self.prefix + zone

    def raw(self, name: str, partition_by: str | None = None) -> Table:
        """Return a table in the raw zone, which holds unfiltered source data as strings."""
        return self._table("raw", name, partition_by)

    def curated(
        self, name: str, partition_by: str | None = None, compression: str | None = None
    ) -> Table:
        """Return a table in the curated zone, which holds typed data modelled for a specific use case."""
        return dataclasses.replace(
            self._table("curated", name, partition_by), compression=compression
        )

    def describe(self) -> DataFrame:
        """Return catalog metadata with one row per column of every table in both zones."""
        catalog = self.spark.catalog
        columns = [
            (
                zone,
                table.name,
                column.name,
                column.dataType,
                column.isPartition,
                column.isBucket,
            )
            for zone in ZONES
            for table in catalog.listTables(_quote_identifier(self.database(zone)))
            if not table.isTemporary
            for column in catalog.listColumns(self._table(zone, table.name, None).name)
        ]
        schema = "zone string, table string, column string, type string, is_partition boolean, is_bucket boolean"
        return create_literal_df(self.spark, columns, schema)

    def _table(self, zone: str, name: str, partition_by: str | None) -> Table:
        return Table(
            self.spark,
            self.database(zone),
            name,
            f"{self.location}/{zone}/{name}",
            partition_by,
        )
