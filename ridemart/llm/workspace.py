"""Intermediate tables in the folder that all executors of a session share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; a local session without one gets a new folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="ridemart-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


#: Spark deletes the shuffle files of a query once it ends, not when its plan is collected as garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_opened: ContextVar[list[Workspace] | None] = ContextVar("opened", default=None)


@contextmanager
def opened_workspaces() -> Iterator[list[Workspace]]:
    """The workspaces that are opened inside, for a caller who knows when nothing reads them any more."""
    opened: list[Workspace] = []
    token = _opened.set(opened)
    try:
        yield opened
    finally:
        _opened.reset(token)


class Workspace:
    """Parquet tables of one job, each written once and read back.

    A table that is read back has no lineage: after the loss of an executor,
    later steps start from the written files. The shuffle files behind it are
    therefore deleted as soon as it is written, so they don't pile up over a job.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/job-{uuid.uuid4().hex}"
        self.written = 0
        if (opened := _opened.get()) is not None:
            opened.append(self)

    def store(self, table: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/{self.written:03d}"
        before = self.spark.conf.get(FREE_SHUFFLES, "false")
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            table.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        stored = self.spark.read.schema(table.schema).parquet(path)
        stored.stored_at = path
        return stored

    def drop(self, *stored: DataFrame) -> None:
        """Delete tables that this workspace wrote and no later step reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in stored:
            if not table.stored_at.startswith(f"{self.folder}/"):
                raise ValueError(f"not written here: {table.stored_at}")
            path = jvm.org.apache.hadoop.fs.Path(table.stored_at)
            path.getFileSystem(conf).delete(path, True)

    def clear(self) -> None:
        """Delete all tables that this workspace wrote, once no later step reads any."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
