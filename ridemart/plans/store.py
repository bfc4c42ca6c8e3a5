"""Publishing tables so that a reader never sees a half-written one.

Each table lives in its own folder under a warehouse root. Every write goes to
a fresh version folder (``v=<microseconds>-<run id>``); Spark's commit protocol
writes ``_SUCCESS`` only once all files are in place. Readers open the newest
version that has ``_SUCCESS``, so a replace becomes visible in one step and a
write interrupted part-way is simply ignored: the previous version stays
current. Retrying a write creates another complete version, never a mix.

Every table also has a name in the session's catalog (``silver.drivers`` and so
on): a view of the current version, with the table's column order and
descriptions. Of the versions that one ``TableStore`` has written, it keeps the
last two, for readers that have just opened the older one; versions of earlier
runs are left to the warehouse's retention policy. Paths may be any Hadoop file
system URI.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SUCCESS = "_SUCCESS"
_PREFIX = "v="


def default_warehouse(spark: SparkSession) -> str:
    """The session's warehouse folder, where published tables go by default."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/ridemart"


SILVER = ("quarantine_drivers", "quarantine_bookings", "quarantine_offers", "quarantine_drivers_dup", "quarantine_bookings_fk", "quarantine_offers_fk")


def catalog_name(name: str) -> tuple[str, str]:
    """Schema and name under which SQL users find a stored table."""
    if name.startswith("silver_"):
        return "silver", name.removeprefix("silver_")
    return ("silver" if name in SILVER else "gold"), name


class TableStore:
    """Versioned Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_warehouse(spark)).rstrip("/")
        self.in_catalog = True
        self._written: dict[str, list[str]] = {}

    # -- file system helpers (Hadoop API, so HDFS, S3 and local paths all work)
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def path_exists(self, path: str) -> bool:
        return self._exists(path)

    def versions(self, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        folder = f"{self.root}/{name}"
        fs, p = self._fs_path(folder)
        if not fs.exists(p):
            return []
        names = sorted(
            s.getPath().getName()
            for s in fs.listStatus(p)
            if s.isDirectory() and s.getPath().getName().startswith(_PREFIX)
        )
        return [v for v in names if self._exists(f"{folder}/{v}/{_SUCCESS}")]

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return f"{self.root}/{name}/{versions[-1]}" if versions else None

    def current_run_id(self, name: str) -> str | None:
        """Run id that wrote the current version, if any."""
        versions = self.versions(name)
        return versions[-1].split("-", 1)[1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def _open(self, path: str, schema=None) -> DataFrame:
        if schema is None:
            return self.spark.read.parquet(path)
        df = self.spark.read.schema(schema).parquet(path)
        return df.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in schema.fields])

    def read(self, name: str, schema=None) -> DataFrame:
        """The current version; with ``schema``, in its column order and field metadata."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        return self._open(path, schema)

    def replace(self, name: str, df: DataFrame, run_id: str, ordered_by: str | None = None) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return it read back.

        With ``ordered_by`` rows are dealt and sorted by that column, so readers
        filtering on it skip files and row groups by their statistics. Adaptive
        execution splits large values and merges small ones, so files get a
        sensible size however the values are spread. The read-back uses the
        written schema, so no footer has to be scanned to infer it.
        """
        version = f"{_PREFIX}{time.time_ns() // 1000:020d}-{run_id}"
        path = f"{self.root}/{name}/{version}"
        if ordered_by is not None:
            df = df.hint("rebalance", ordered_by).sortWithinPartitions(ordered_by)
        df.write.mode("errorifexists").parquet(path)
        if self.in_catalog and "/" not in name:
            self._register(name, df, path)
        written = self._written.setdefault(name, [])
        written.append(path)
        while len(written) > 2:
            fs, p = self._fs_path(written.pop(0))
            fs.delete(p, True)
        return self._open(path, df.schema)

    def folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``, sorted."""
        fs, p = self._fs_path(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []

    def drop_written(self, name: str) -> None:
        """Delete the versions of one table that this store has written."""
        for path in self._written.pop(name, []):
            fs, p = self._fs_path(path)
            fs.delete(p, True)

    def drop_all_written(self) -> None:
        """Delete every version that this store has written, e.g. of tables built for one question."""
        for name, paths in self._written.items():
            for path in paths:
                fs, p = self._fs_path(path)
                fs.delete(p, True)
            fs, p = self._fs_path(f"{self.root}/{name}")
            if fs.exists(p) and not fs.listStatus(p):
                fs.delete(p, False)
        fs, p = self._fs_path(self.root)
        if fs.exists(p) and not fs.listStatus(p):
            fs.delete(p, False)
        self._written.clear()

    def _register(self, name: str, df: DataFrame, path: str) -> None:
        """Point the table's catalog name at the version in ``path``."""

        def quoted(text: str | None) -> str:
            return "'" + (text or "").replace("\\", "\\\\").replace("'", "\\'") + "'"

        fields = df.schema.fields
        columns = ", ".join(f"`{f.name}` COMMENT {quoted(f.metadata.get('comment'))}" for f in fields)
        names = ", ".join(f"`{f.name}`" for f in fields)
        about = quoted(fields[0].metadata.get("table_comment"))
        schema, table = catalog_name(name)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{table} ({columns}) COMMENT {about} AS SELECT {names} FROM parquet.`{path}`")
