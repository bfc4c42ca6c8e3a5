"""Publishing jobs: staging views, atomic table replacement and stored descriptions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.plans.build import STAGING_VIEWS, STORED_TABLES, Build
from ridemart.plans.runs import full_refresh
from ridemart.plans.store import catalog_name


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def staging_view_counts(build: Build) -> DataFrame:
    """Register the staging views and count each through its view name."""
    build.publish_views()
    return _union(
        [
            build.read_view(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("view_name"), "row_count"
            )
            for name in STAGING_VIEWS
        ]
    )


def stored_counts(build: Build, tables=STORED_TABLES) -> DataFrame:
    """Row counts of the current stored version of each table."""
    return _union(
        [
            build.store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in tables
        ]
    )


def replace_all(build: Build) -> DataFrame:
    """Replace every stored table, then report each one's row count as read back."""
    full_refresh(build)
    return stored_counts(build)


def stored_descriptions(build: Build, tables=STORED_TABLES) -> DataFrame:
    """``table_name, column_name, table_comment, column_comment`` as read back from storage.

    ``build`` must have published ``tables``; its copies are the stored ones.
    """
    rows = []
    for name in tables:
        for field in build.table(name).schema.fields:
            meta = field.metadata or {}
            rows.append((name, field.name, meta.get("table_comment"), meta.get("comment")))
    return build.spark.createDataFrame(
        rows, "table_name string, column_name string, table_comment string, column_comment string"
    )


def replace_all_with_descriptions(build: Build) -> DataFrame:
    """Replace every stored table with its descriptions, then list them as stored."""
    full_refresh(build)
    return stored_descriptions(build)


def publish_catalog(build: Build) -> DataFrame:
    """Publish all tables by schema and name, then profile every column in a new session.

    One pass over each table counts its rows and the NULLs of all its columns.
    """
    spark = build.spark
    full_refresh(build)
    spark.sql("CREATE SCHEMA IF NOT EXISTS staging")
    build.publish_views("staging")
    names = [("staging", name) for name in STAGING_VIEWS] + [catalog_name(name) for name in STORED_TABLES]
    reader = spark.newSession()

    def profile(place: tuple[str, str]) -> list[tuple]:
        table = reader.table(".".join(place))
        rows, *filled = table.agg(F.count(F.lit(1)), *(F.count(F.col(c)) for c in table.columns)).first()
        return [(*place, i, f.name, f.dataType.simpleString(), rows, rows - n) for i, (f, n) in enumerate(zip(table.schema, filled, strict=True), 1)]

    with ThreadPoolExecutor(6) as pool:
        profiles = [row for rows in pool.map(profile, names) for row in rows]
    return spark.createDataFrame(
        profiles,
        "schema_name string, table_name string, column_position int, column_name string, data_type string, row_count bigint, null_count bigint",
    )
