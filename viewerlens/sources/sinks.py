"""Table targets that replace their contents atomically.

A published table is replaced in full, and readers must never see a half
written or empty table, nor lose the old contents when a write fails. Two
targets are provided:

* ``VersionedParquetTable``: each publish writes a new version folder, then
  appends a commit record naming it. Readers take the newest committed
  version, so a failed write leaves the previous version current.
* ``JdbcTable``: rows go to a staging table first; the staging table then
  replaces the target in one database transaction on the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:12]


@dataclass(frozen=True)
class VersionedParquetTable:
    """A Parquet table under ``root`` with atomic full replacement."""

    root: str
    partition_by: tuple[str, ...] = ()

    @property
    def _commits(self) -> str:
        return f"{self.root.rstrip('/')}/_commits"

    def _data(self, version: str) -> str:
        return f"{self.root.rstrip('/')}/versions/{version}"

    def replace(self, df: DataFrame, columns: list[str] | None = None) -> str:
        """Write ``df`` as the new contents and commit it; returns the version."""
        version = _version()
        out = df.select(*columns) if columns else df
        writer = out.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self._data(version))
        spark = df.sparkSession
        record = spark.createDataFrame([(version,)], "version string")
        record.coalesce(1).write.mode("append").json(self._commits)
        return version

    def current_version(self, spark: SparkSession) -> str | None:
        try:
            commits = spark.read.schema("version string").json(self._commits)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        row = commits.agg(F.max("version").alias("v")).first()
        return row.v if row else None

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        version = self.current_version(spark)
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(self._data(version))


@dataclass(frozen=True)
class JdbcTable:
    """A database table replaced through a staging table and one transaction.

    ``swap_sql`` lists the statements run in one transaction after the staging
    table is loaded; the default suits PostgreSQL and Redshift, where DDL is
    transactional.
    """

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    batchsize: int = 10000

    @property
    def staging(self) -> str:
        return f"{self.table}__staging"

    def swap_sql(self, columns: list[str]) -> list[str]:
        names = ", ".join(f'"{c}"' for c in columns)
        return [f"DELETE FROM {self.table}", f"INSERT INTO {self.table} ({names}) SELECT {names} FROM {self.staging}",
                f"DROP TABLE {self.staging}"]

    def replace(self, df: DataFrame, columns: list[str] | None = None) -> None:
        out = df.select(*columns) if columns else df
        (out.write.mode("overwrite").option("batchsize", self.batchsize)
         .jdbc(self.url, self.staging, properties=self.properties))
        self._run_in_transaction(df.sparkSession, self.swap_sql(out.columns))

    def _run_in_transaction(self, spark: SparkSession, statements: list[str]) -> None:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for sql in statements:
                stmt.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)
