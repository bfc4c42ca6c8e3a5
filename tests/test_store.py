"""Publishing replaces a table in one step and ignores incomplete versions."""

from __future__ import annotations

import os

from ridemart.plans import runs
from ridemart.plans.build import Build
from ridemart.plans.store import TableStore
from ridemart.settings import RunSettings
from tests.fixture_data import raw_frames


def test_replace_and_read_latest(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace("t", spark.range(3), "run-a")
    store.replace("t", spark.range(5), "run-b")
    assert store.read("t").count() == 5
    assert store.current_run_id("t") == "run-b"


def test_incomplete_version_is_invisible(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace("t", spark.range(3), "run-a")
    # a later version that never committed, as a write stopped part-way leaves it
    partial = os.path.join(scratch_dir, "t", "v=99999999999999999999-run-x")
    spark.range(100).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert store.read("t").count() == 3


def test_resumed_run_equals_uninterrupted(spark, scratch_dir):
    settings = RunSettings(run_id="resume-test")
    store = TableStore(spark, scratch_dir)

    class Stop(Exception):
        pass

    def stop_at_fct(name):
        if name == "fct_booking":
            raise Stop

    try:
        runs.full_refresh(Build(spark, raw_frames(spark), settings, store), on_published=stop_at_fct)
    except Stop:
        pass
    assert store.exists("silver_offers") and not store.exists("fct_offer")
    mart = runs.full_refresh(Build(spark, raw_frames(spark), settings, store), resume=True)
    fresh = Build(spark, raw_frames(spark), settings).table("driver_activity_daily")
    assert sorted(mart.collect()) == sorted(fresh.collect())
    assert store.versions("silver_offers")[-1].endswith("resume-test")
    assert len(store.versions("silver_offers")) == 1


def test_descriptions_are_stored(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    build = Build(spark, raw_frames(spark), RunSettings(), store)
    build.publish("silver_drivers")
    field = store.read("silver_drivers").schema["driver_id"]
    assert field.metadata["comment"] == "Driver key."
    assert "newest valid record" in field.metadata["table_comment"]


def test_only_published_tables_are_stored_in_day_order(spark, scratch_dir, monkeypatch):
    for in_catalog, expected in ((True, "date_key"), (False, None)):
        store, orders = TableStore(spark, scratch_dir), {}
        store.in_catalog = in_catalog
        monkeypatch.setattr(store, "replace", lambda name, df, run_id, ordered_by=None: orders.update({name: ordered_by}) or df)
        Build(spark, raw_frames(spark), RunSettings(), store).publish("fct_booking")
        assert orders == {"fct_booking": expected}
