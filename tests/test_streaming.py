"""Streaming jobs reach the same results as the batch chain."""

from __future__ import annotations

import os

import pytest

from ridemart.plans import jobs
from ridemart.plans.build import Build
from ridemart.plans.store import TableStore
from ridemart.settings import RunSettings
from ridemart.streaming.offers import DailyCounts
from tests.fixture_data import DRIVERS, raw_frames


def _rows(df, drop=("_processed_at", "_dbt_invocation_id", "_openlineage_run_id", "_quarantined_at")):
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    for name, df in raw_frames(spark).items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_stream_staging_equals_batch(spark, source):
    streamed = jobs.offers_stream_staging(spark, source)
    batch = Build.from_folder(spark, source, RunSettings()).table("stg_offers")
    assert _rows(streamed) == _rows(batch)


def test_stream_counts_equal_batch(spark, source):
    streamed = jobs.offers_stream_daily_counts(spark, source)
    batch = Build.from_folder(spark, source, RunSettings()).table("agg_driver_offer_daily")
    assert _rows(streamed) == _rows(batch)


COUNTS = "counts/agg_driver_offer_daily"


def _counts_without_driver(spark, folder, missing):
    """Counts after one micro-batch of each raw table, in which a driver is still missing."""
    store = TableStore(spark, folder)
    counts = DailyCounts(spark, store, "counts", RunSettings())
    raw = raw_frames(spark, drivers=[row for row in DRIVERS if row[1] != missing])
    for name, rows in raw.items():
        counts.handler(name)(rows, 0)
    return store, counts, raw


def _from_batch(spark):
    return _rows(Build(spark, raw_frames(spark), RunSettings()).table("agg_driver_offer_daily"))


def test_later_versions_of_known_drivers_recompute_nothing(spark, scratch_dir):
    store, counts, raw = _counts_without_driver(spark, scratch_dir, None)
    before = store.versions(COUNTS)
    counts.handler("raw_drivers")(raw["raw_drivers"], 1)
    assert store.versions(COUNTS) == before
    assert not store.versions("counts/touched_days")


@pytest.mark.parametrize("stopped", [False, True])
def test_a_late_driver_brings_offers_and_bookings_in(spark, scratch_dir, monkeypatch, stopped):
    _, counts, _ = _counts_without_driver(spark, scratch_dir, "d1")
    assert _rows(counts.counts()) != _from_batch(spark)
    late = raw_frames(spark, drivers=[row for row in DRIVERS if row[1] == "d1"])["raw_drivers"]
    if stopped:  # after the batch was logged, before its counts were stored
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(counts, "_recompute", lambda keys: (_ for _ in ()).throw(InterruptedError()))
            counts.handler("raw_drivers")(late, 1)
    counts.handler("raw_drivers")(late, 1)
    assert _rows(counts.counts()) == _from_batch(spark)
