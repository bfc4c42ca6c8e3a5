"""Dispatch of bookings, drivers' shifts and repaired keys against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from ridemart.operators import dispatch
from ridemart.plans import runs
from ridemart.plans.build import STORED_TABLES, Build
from ridemart.plans.store import TableStore
from ridemart.settings import RunSettings
from tests.conftest import data_dir
from tests.fixture_data import BOOKINGS, DRIVERS, OFFERS, raw_frames


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def facts(spark, tmp_path_factory, request):
    store = TableStore(spark, str(tmp_path_factory.mktemp("tables")))
    store.in_catalog = False
    build = Build.from_folder(spark, data_dir(request.param), RunSettings(), store)
    runs.publish_tables(build, ["silver_drivers", "silver_bookings", "silver_offers", "fct_booking", "fct_offer", "fct_booking_dispatch"])
    return build


def test_booking_dispatch(facts):
    offers = defaultdict(list)
    for o in facts.table("fct_offer").collect():
        offers[o.booking_id].append(o)
    bookings = {b.booking_id: b for b in facts.table("fct_booking").collect()}
    found = facts.table("fct_booking_dispatch").collect()
    assert len(found) == len(bookings) > 0
    for r in found:
        b, sent = bookings[r.booking_id], offers[r.booking_id]
        accepted = [o for o in sent if o.is_accepted]
        at = min((o.created_date_ts for o in accepted), default=None)
        drivers = {o.driver_id for o in accepted}
        assert tuple(r) == (
            b.booking_id, b.date_key, b.booking_status_key, b.accepted_driver_id,
            len({o.offer_id for o in sent}), len({o.driver_id for o in sent}), min((o.created_date_ts for o in sent), default=None),
            at, None if at is None else (at - b.request_date_ts) // timedelta(seconds=1),
            len({o.driver_id for o in sent if at is None or o.created_date_ts < at}), len(drivers),
            None if b.accepted_driver_id is None else b.accepted_driver_id in drivers,
        )


@pytest.mark.parametrize("minutes", [60, 7])
def test_shifts(facts, minutes):
    pause = timedelta(minutes=minutes)
    bookings = {b.booking_id: b for b in facts.table("fct_booking").collect()}
    by_driver, expected = defaultdict(list), {}
    for o in facts.table("fct_offer").collect():
        by_driver[o.driver_id].append(o)
    for driver, sent in by_driver.items():
        sent.sort(key=lambda o: o.created_date_ts)
        shifts = [[sent[0]]]
        for o in sent[1:]:
            if o.created_date_ts - shifts[-1][-1].created_date_ts > pause:
                shifts.append([])
            shifts[-1].append(o)
        ended = None
        for s in shifts:
            start, end = s[0].created_date_ts, s[-1].created_date_ts
            won = {o.booking_id for o in s if bookings[o.booking_id].accepted_driver_id == driver}
            fare = sum(bookings[b].estimated_route_fare_eur or 0 for b in won)
            rest = None if ended is None else pytest.approx((start - ended) / timedelta(hours=1))
            expected[driver, start] = (end, pytest.approx((end - start) / timedelta(hours=1)), rest, len(s), sum(o.is_accepted for o in s), len(won), pytest.approx(fare))
            ended = end
    found = dispatch.driver_shifts(facts.table("fct_offer"), facts.table("fct_booking"), pause).collect()
    assert len(found) == len(expected)
    assert {(r.driver_id, r.shift_start): tuple(r)[2:] for r in found} == expected


def test_offer_after_exactly_the_pause_goes_on(spark):
    # Times are made up: exactly an hour apart, then a microsecond more.
    times = ["2021-06-01 10:59:59", "2021-06-01 11:59:59", "2021-06-01 12:59:59.000001"]
    offers = spark.createDataFrame([("d", t, "b", None) for t in times], "driver_id string, t string, booking_id string, is_accepted boolean")
    offers = offers.selectExpr("driver_id", "cast(t as timestamp) as created_date_ts", "booking_id", "is_accepted")
    bookings = spark.createDataFrame([("b", "d", 5.0)], "booking_id string, accepted_driver_id string, estimated_route_fare_eur double")
    found = dispatch.driver_shifts(offers, bookings).orderBy("shift_start").collect()
    assert [(r.offers_sent, r.hours, r.fare_eur) for r in found] == [(2, 1.0, 5.0), (1, 0.0, 5.0)] and found[1].rest_hours > 1


def test_repaired_keys(spark, tmp_path):
    # Keys are made up: other spellings of d1 and b1, one that fits two drivers, and one unknown.
    drivers = [*DRIVERS, ("A", "Two", "2021-05-01", "4", "1", "no", "de"), ("A", "TWO", "2021-05-01", "4", "1", "no", "de")]
    bookings = [*BOOKINGS, ("A", "r1", "2021-06-01 10:00:00", "success", "\tD1\n", "9"), ("A", "r2", "2021-06-01 10:00:00", "success", "two", "9")]
    base = ("2021-06-01 10:00:00",)
    end = ("50", "CANCELED", "true")
    offers = [*OFFERS, ("A", "p1", *base, "R1", "D1", *end), ("A", "p2", *base, "B1", "nobody", *end), ("A", "p3", *base, "b1", "d1", *end)]
    raw = raw_frames(spark, drivers, bookings, offers)
    stores = [TableStore(spark, str(tmp_path / name)) for name in ("plain", "repaired")]
    builds = [Build(spark, raw, RunSettings(), store) for store in stores]
    runs.full_refresh(builds[0])
    found = runs.refresh_with_repaired_keys(builds[1])
    assert sorted((r.table_name, r.column_name, r.found_key.strip(), r.repaired_key) for r in found.collect()) == [
        ("raw_bookings", "accepted_driver_id", "D1", "d1"),
        ("raw_offers", "booking_id", "B1", "b1"),
        ("raw_offers", "booking_id", "R1", "r1"),
        ("raw_offers", "driver_id", "D1", "d1"),
    ]
    keys = {"silver_drivers": "driver_id", "silver_bookings": "booking_id", "silver_offers": "offer_id"}
    gained = {t: {r[0] for r in stores[1].read(t).select(k).collect()} - {r[0] for r in stores[0].read(t).select(k).collect()} for t, k in keys.items()}
    assert gained == {"silver_drivers": set(), "silver_bookings": {"r1"}, "silver_offers": {"p1"}}
    assert "p2" in {r.id for r in stores[1].read("quarantine_offers_fk").collect()}
    assert all(stores[1].exists(t) for t in STORED_TABLES)
