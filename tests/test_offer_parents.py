"""Offers checked against their parents by the short lists of unknown keys."""

from __future__ import annotations

from datetime import date

from ridemart.operators import silver
from ridemart.plans.build import SHORT_LISTS, STAGING_VIEWS, STORED_TABLES, Build
from ridemart.plans.runs import mart_refresh, refresh_with_repaired_keys, tables_to_stage
from ridemart.plans.store import TableStore
from ridemart.settings import RunSettings
from tests.fixture_data import raw_frames


def test_unknown_keys_give_the_same_offers_as_their_parents(spark):
    build, run = Build(spark, raw_frames(spark)), RunSettings()
    offers, drivers, bookings = (build.table(t) for t in ("stg_offers", "silver_drivers", "silver_bookings"))
    # Made up for the test: every third offer without a driver, every fourth without a booking.
    n = "abs(hash(offer_id))"
    offers = offers.selectExpr(
        *(c for c in offers.columns if c not in ("driver_id", "booking_id")),
        f"if({n} % 3 = 0, null, driver_id) as driver_id", f"if({n} % 4 = 0, null, booking_id) as booking_id",
    )
    valid = silver.valid_offers(offers)
    unknown = silver.unknown_keys(valid, "driver_id", drivers), silver.unknown_keys(valid, "booking_id", bookings)
    for split in (silver.silver_offers, silver.quarantine_offers_fk):
        expected, found = (split(offers, drivers, bookings, run, u).drop("_processed_at", "_quarantined_at") for u in (None, unknown))
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_offers_meet_their_parents_once(spark):
    run = RunSettings()
    plain, once = Build(spark, raw_frames(spark), run), Build(spark, raw_frames(spark), run)
    assert "_offers_with_parents" in tables_to_stage(STORED_TABLES)
    try:
        for name in (*SHORT_LISTS, "_offers_with_parents"):
            once.stage(name)
        for name in ("silver_offers", "quarantine_offers_fk", "fct_offer", "quarantine_offer_invalid_booking"):
            expected, found = (b.table(name).drop("_processed_at", "_quarantined_at") for b in (plain, once))
            assert found.columns == expected.columns
            assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) != []
            assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        once.clear_staged()


def test_typed_raw_rows_are_not_written_again():
    staged = tables_to_stage(STORED_TABLES)
    assert not set(staged) & set(STAGING_VIEWS)
    assert set(SHORT_LISTS) <= set(tables_to_stage(["silver_offers"]))


def test_driver_days_are_listed_from_the_stored_drivers(spark, scratch_dir):
    """Both tables that need each driver's days make them anew, also for ranges that few or no drivers reach."""
    drivers = [("A", "d1", "2021-06-02", None, None, None, None), ("A", "d2", "2021-07-02", "4", "1", "no", "de"), ("A", None, "2021-06-01", "4", "1", "no", "de")]
    for day, rows in ((date(2021, 6, 3), 2), (date(2021, 6, 1), 0)):
        run = RunSettings().with_ranges((date(2021, 6, 1), day), (date(2021, 6, 1), day))
        build = Build(spark, raw_frames(spark, drivers=drivers), run, TableStore(spark, f"{scratch_dir}/{day}"))
        staged, stage = [], build.stage
        build.stage = lambda name: (staged.append(name), stage(name))[1]
        mart = mart_refresh(build)
        assert "_offer_measures" in staged and "_spine" not in staged
        keys = sorted(map(tuple, mart.select("driver_id", "date_key").collect()))
        assert keys == sorted(map(tuple, build.table("spine_driver_day").select("driver_id", "date_key").collect()))
        assert len(keys) == rows


def test_full_rebuild_with_repaired_keys_stores_each_intermediate_once(spark, scratch_dir):
    build = Build(spark, raw_frames(spark), RunSettings(), TableStore(spark, scratch_dir))
    staged, stage = [], build.stage
    build.stage = lambda name: (staged.append(name), stage(name))[1]
    assert refresh_with_repaired_keys(build).columns
    assert "stg_offers" in staged and len(staged) == len(set(staged))
