"""Text that matches a pattern but cannot be represented stops the job."""

from __future__ import annotations

import pytest

from ridemart.plans.build import Build
from ridemart.settings import RunSettings
from tests import fixture_data


def _build(spark, **changes):
    rows = {"drivers": fixture_data.DRIVERS, "bookings": fixture_data.BOOKINGS, "offers": fixture_data.OFFERS}
    rows.update(changes)
    return Build(spark, fixture_data.raw_frames(spark, **rows), RunSettings())


@pytest.mark.parametrize(
    "table,changes",
    [
        ("stg_bookings", {"bookings": [("A", "bx", "null", "success", None, "5")]}),
        ("stg_offers", {"offers": [("A", "ox", "abc", "b1", "d1", "1", "ACCEPTED", "true")]}),
        ("stg_drivers", {"drivers": [("A", "dx", "2021-02-30", "4", "1", "no", "DE")]}),
        ("stg_drivers", {"drivers": [("A", "dx", "2021-06-01", "4", "99999999999999999999", "no", "DE")]}),
    ],
)
def test_unreadable_values_fail(spark, table, changes):
    with pytest.raises(Exception, match="cannot read as"):
        _build(spark, **changes).table(table).collect()


def test_edge_values(spark):
    offers = [
        ("A", "o1", "2021-06-01 10:00:05", "b1", "d1", "12\n", "CANCELED", "true"),
    ]
    bookings = [("A", "b1", "2021-06-01T23:30:00-02:00", "success", None, "5")]
    drivers = [
        ("A", f"d{i}", "2021-05-01", rating, "1", "no", "DE")
        for i, rating in enumerate(["0", "2.99", "3", "4", "4.49", "4.5", "5"])
    ]
    build = _build(spark, offers=offers, bookings=bookings, drivers=drivers)
    assert build.table("stg_offers").first()["error_code"] == "INVALID_ROUTE_DISTANCE"
    assert build.table("fct_booking").first()["date_key"] == 20210602
    buckets = {r["driver_id"]: r["rating_bucket"] for r in build.table("dim_driver").collect()}
    assert [buckets[f"d{i}"] for i in range(7)] == ["0-3", "0-3", "3-4", "4-4.5", "4-4.5", "4.5-5", "4.5-5"]


def test_empty_inputs_give_empty_tables_with_schema(spark):
    build = _build(spark, drivers=[], bookings=[], offers=[])
    assert build.table("dim_date").count() == 30
    for name in ("silver_offers", "fct_offer", "driver_activity_daily", "quarantine_offers_fk"):
        assert build.table(name).count() == 0
