"""A build gated by checks stops below the first failing table."""

from __future__ import annotations

from ridemart.operators import quality
from ridemart.plans import runs
from ridemart.plans.build import Build
from ridemart.plans.store import TableStore
from ridemart.settings import RunSettings
from tests import fixture_data


def _gate(spark, scratch_dir, **rows):
    raw = fixture_data.raw_frames(spark, **rows)
    build = Build(spark, raw, RunSettings(), TableStore(spark, scratch_dir))
    return {r["table_name"]: r["status"] for r in runs.gated_build(build).collect()}


def test_dirty_input_stops_at_staging(spark, scratch_dir):
    status = _gate(spark, scratch_dir)
    assert len(status) == 27
    assert {status[t] for t in ("stg_drivers", "stg_bookings", "stg_offers")} == {"fail"}
    assert status["dim_date"] == "pass"
    assert {s for t, s in status.items() if not t.startswith("stg_") and t != "dim_date"} == {"skipped"}


def test_clean_input_passes_everywhere(spark, scratch_dir):
    # the rows of the invented fixture that break no rule and name known parents
    drivers = [fixture_data.DRIVERS[i] for i in (2, 3, 4)]
    bookings = [fixture_data.BOOKINGS[i] for i in (1, 2, 3, 8)]
    offers = fixture_data.OFFERS[:6]
    status = _gate(spark, scratch_dir, drivers=drivers, bookings=bookings, offers=offers)
    assert set(status.values()) == {"pass"}, status


def test_report_counts_the_fixture_failures(spark):
    build = Build(spark, fixture_data.raw_frames(spark), RunSettings())
    report = quality.quality_report(build.table).collect()
    assert len(report) == 137
    failing = {(r["check_kind"], r["table_name"], r["column_name"]) for r in report if r["failures"]}
    assert ("not_null", "stg_drivers", "driver_id") in failing
    assert ("accepted_values", "stg_offers", "state") in failing
    assert failing == {
        ("not_null", "stg_drivers", "driver_id"),
        ("not_null", "stg_bookings", "booking_id"),
        ("not_null", "stg_bookings", "status"),
        ("not_null", "stg_offers", "driver_id"),
        ("not_null", "stg_offers", "state"),
        ("accepted_values", "stg_offers", "state"),
    }
    assert {r["failures"] for r in report if r["failures"]} == {1}
