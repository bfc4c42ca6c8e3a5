"""Stored tables as SQL users find them, and what each run writes."""

from __future__ import annotations

import os

import pytest

from ridemart.plans import jobs, runs
from ridemart.plans.build import STORED_TABLES, Build
from ridemart.plans.store import TableStore, catalog_name
from ridemart.settings import RunSettings
from tests.fixture_data import raw_frames

UNUSED_BY_MART = {"agg_driver_booking_daily", "agg_driver_booking_status_daily"}


@pytest.fixture()
def source_dir(spark, scratch_dir):
    for name, frame in raw_frames(spark).items():
        frame.write.parquet(f"{scratch_dir}/raw/{name}.parquet")
    return f"{scratch_dir}/raw"


def test_every_table_is_found_by_name(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/tables")
    for _ in range(2):
        build = Build(spark, raw_frames(spark), RunSettings(), store)
        runs.full_refresh(build)
    session = spark.newSession()
    for name in STORED_TABLES:
        found, written = session.table(".".join(catalog_name(name))), build.table(name)
        assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in written.schema]
        assert found.count() == written.count()
        described = {r["col_name"]: r["comment"] for r in session.sql(f"DESCRIBE {'.'.join(catalog_name(name))}").collect()}
        assert {c: described[c] or "" for c in written.columns} == {f.name: f.metadata.get("comment") or "" for f in written.schema}


def test_mart_refresh_writes_its_whole_chain(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/tables")
    runs.mart_refresh(Build(spark, raw_frames(spark), RunSettings(), store))
    expected = {t for t in STORED_TABLES if not t.startswith("quarantine_")} - UNUSED_BY_MART
    assert set(os.listdir(f"{scratch_dir}/tables")) == expected and len(expected) == 15


def test_reports_leave_published_tables_alone(spark, source_dir):
    before = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    listed = lambda: sorted(os.path.join(d, f) for d, _, files in os.walk(before) for f in files)
    files = listed()
    assert jobs.quarantine_trend_daily(spark, source_dir).count() > 0
    assert jobs.silver_range_check(spark, source_dir).count() > 0
    assert listed() == files


def test_staging_views_see_new_files(spark, source_dir):
    counts = {r.view_name: r.row_count for r in jobs.publish_staging_views(spark, source_dir).collect()}
    build = Build.from_folder(spark, source_dir)
    build.publish_views()
    raw_frames(spark)["raw_drivers"].write.mode("append").parquet(f"{source_dir}/raw_drivers.parquet")
    assert build.read_view("stg_drivers").count() == 2 * counts["stg_drivers"]
