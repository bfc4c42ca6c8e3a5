"""Scan the three raw tables with their declared schema.

Every payload column is read as text exactly as landed; the four lineage
columns identify the raw row. Reading with an explicit schema keeps the scan
independent of file footers and lets Spark prune columns at the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridemart.schemas import schema_of

BRONZE_TABLES = ("raw_drivers", "raw_bookings", "raw_offers")


def bronze_path(source_dir: str, name: str) -> str:
    """Location of one raw table below a source folder (``<dir>/<name>.parquet``)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table, projected onto its declared column list and types."""
    if name not in BRONZE_TABLES:
        raise ValueError(f"unknown raw table {name!r}")
    schema = schema_of(name)
    return spark.read.schema(schema).parquet(bronze_path(source_dir, name))


def read_bronze_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_bronze(spark, source_dir, name) for name in BRONZE_TABLES}


def stream_location(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name glob a stream of one raw table should watch.

    A table written by Spark is a folder of part files and is watched as is; a
    table landed as one file is watched through its parent folder and name.
    """
    path = bronze_path(source_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path, None
    return source_dir, f"{name}.parquet"
