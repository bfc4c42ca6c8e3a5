"""The pipeline over a small invented input whose results were derived by hand."""

from __future__ import annotations

import math

import pytest

from ridemart.plans.build import Build
from ridemart.settings import RunSettings
from tests.fixture_data import raw_frames


@pytest.fixture(scope="module")
def build(spark):
    return Build(spark, raw_frames(spark), RunSettings(run_id="test-run"))


EXPECTED_ROWS = {
    "stg_drivers": 8,
    "stg_bookings": 13,
    "stg_offers": 18,
    "silver_drivers": 3,
    "silver_bookings": 6,
    "silver_offers": 8,
    "quarantine_drivers": 3,
    "quarantine_bookings": 4,
    "quarantine_offers": 7,
    "quarantine_drivers_dup": 1,
    "quarantine_bookings_fk": 1,
    "quarantine_offers_fk": 3,
    "quarantine_offer_invalid_booking": 1,
    "dim_date": 30,
    "dim_driver": 3,
    "dim_booking_status": 4,
    "dim_offer_state": 2,
    "fct_booking": 5,
    "fct_offer": 6,
    "agg_driver_offer_daily": 3,
    "agg_driver_booking_request_daily": 3,
    "agg_driver_booking_daily": 3,
    "agg_driver_booking_status_daily": 4,
    "agg_driver_offer_created_daily": 3,
    "agg_driver_same_day_conversion": 3,
    "spine_driver_day": 19,
    "driver_activity_daily": 19,
}


@pytest.mark.parametrize("name", sorted(EXPECTED_ROWS))
def test_row_counts(build, name):
    assert build.table(name).count() == EXPECTED_ROWS[name]


def _codes(build, table, key):
    return {r[key]: r["error_code"] for r in build.table(table).collect()}


def test_driver_rules(build):
    stg = {r["_row_number"]: r for r in build.table("stg_drivers").collect()}
    assert stg[6]["error_code"] == "MISSING_DRIVER_ID"
    assert stg[7]["error_code"] == "INVALID_DATE"
    assert stg[8]["error_code"] == "INVALID_RATING_RANGE"
    d2 = stg[4]
    assert str(d2["date_registration"]) == "2021-06-10"
    assert d2["driver_rating"] is None and d2["rating_count"] is None
    assert d2["receive_marketing"] is None and d2["error_code"] is None
    assert str(stg[5]["date_registration"]) == "2021-06-20"
    dup = build.table("quarantine_drivers_dup").collect()
    assert [(r["_row_number"], r["error_code"]) for r in dup] == [(2, "DUPLICATE_DRIVER_ID_VARIANT")]


def test_booking_rules(build):
    stg = {r["_row_number"]: r for r in build.table("stg_bookings").collect()}
    assert stg[10]["error_code"] == "MISSING_BOOKING_ID"
    assert stg[11]["error_code"] == "MISSING_REQUEST_DATE"
    assert stg[12]["error_code"] == "MISSING_STATUS"
    assert stg[13]["error_code"] == "INVALID_ESTIMATED_FARE"
    padded = stg[3]
    assert padded["error_code"] is None and padded["estimated_route_fare_eur"] is None
    assert padded["error_detail"] == "estimated_route_fare not numeric"
    fk = build.table("quarantine_bookings_fk").collect()
    assert [(r["id"], r["error_code"]) for r in fk] == [("b5", "INVALID_ACCEPTED_DRIVER_FK")]
    silver = {r["booking_id"]: r for r in build.table("silver_bookings").collect()}
    assert set(silver) == {"b1", "b2", "b3", "b4", "b6", "b7"}
    assert silver["b1"]["estimated_route_fare_eur"] == 10.5
    assert silver["b7"]["estimated_route_fare_eur"] is None


def test_offer_rules(build):
    codes = _codes(build, "quarantine_offers", "_row_number")
    assert codes == {
        12: "MISSING_OFFER_ID",
        13: "MISSING_BOOKING_ID",
        14: "MISSING_DRIVER_ID",
        15: "MISSING_CREATED_DATE",
        16: "INVALID_ROUTE_DISTANCE",
        17: "MISSING_STATE",
        18: "INVALID_STATE",
    }
    fk = _codes(build, "quarantine_offers_fk", "id")
    assert fk == {
        "o9": "INVALID_DRIVER_FK",
        "o10": "INVALID_BOOKING_FK",
        "o11": "INVALID_DRIVER_AND_BOOKING_FK",
    }
    gold_q = build.table("quarantine_offer_invalid_booking").collect()
    assert [r["offer_id"] for r in gold_q] == ["o7"]
    fct = {r["offer_id"] for r in build.table("fct_offer").collect()}
    assert fct == {"o1", "o2", "o3", "o4", "o5", "o6"}


def test_offer_state_key(build):
    keys = {r["offer_state"]: r["offer_state_key"] for r in build.table("dim_offer_state").collect()}
    assert keys["ACCEPTED"] == "a806f1d2c42338ef5fa6497b66153e79"


def test_calendar_day(build):
    day = [r for r in build.table("dim_date").collect() if r["date_key"] == 20210601][0]
    assert day["day_of_week"] == 2 and day["day_name"] == "Tuesday"
    assert day["week_of_year"] == 22 and str(day["week_start_date"]) == "2021-05-31"
    assert day["month_name"] == "June" and day["quarter"] == 2 and not day["is_weekend"]


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_mart_values(build):
    mart = {(r["driver_id"], r["date_key"]): r for r in build.table("driver_activity_daily").collect()}
    assert sum(1 for k in mart if k[0] == "d1") == 14
    assert sum(1 for k in mart if k[0] == "d2") == 5
    a = mart[("d1", 20210601)]
    assert a["tenure_days"] == 31
    assert (a["offers_sent"], a["offers_read"], a["offers_accepted"], a["offers_canceled"]) == (4, 1, 1, 3)
    assert a["distinct_bookings_offered"] == 2 and a["distinct_bookings_offered_created_anchor"] == 2
    for col, v in {
        "read_rate": 0.25,
        "acceptance_rate": 0.25,
        "cancel_rate": 0.75,
        "decision_acceptance_rate": 0.25,
        "decision_canceled_rate": 0.75,
        "accept_after_read_rate": 1.0,
        "cancel_after_read_rate": 3.0,
        "avg_route_distance_m": 425.0,
        "p50_route_distance_m": 300.0,
        "p75_route_distance_m": 550.0,
        "p90_route_distance_m": 820.0,
        "sum_estimated_fare_eur_request_anchor": 10.5,
        "avg_estimated_fare_eur_request_anchor": 10.5,
        "offer_to_booking_ratio_created_anchor": 1.5,
        "same_day_conversion_rate": 0.75,
    }.items():
        assert _close(a[col], v), col
    assert a["bookings_assigned_count_request_anchor"] == 2
    assert a["bookings_assigned_from_offers_created_anchor"] == 3
    assert a["same_day_conversions"] == 3
    b = mart[("d1", 20210602)]
    assert b["tenure_days"] == 32
    assert (b["offers_sent"], b["offers_read"], b["offers_accepted"], b["offers_canceled"]) == (1, 1, 1, 0)
    assert b["avg_route_distance_m"] is None
    assert b["bookings_assigned_count_request_anchor"] == 0
    assert b["sum_estimated_fare_eur_request_anchor"] == 0
    assert b["avg_estimated_fare_eur_request_anchor"] is None
    assert b["same_day_conversions"] == 0 and b["same_day_conversion_rate"] == 0
    c = mart[("d2", 20210610)]
    assert c["tenure_days"] == 0 and c["offers_sent"] == 0 and c["read_rate"] is None
    assert c["bookings_assigned_count_request_anchor"] == 1
    assert c["sum_estimated_fare_eur_request_anchor"] == 0
    assert c["offer_to_booking_ratio_created_anchor"] is None


def test_run_columns_are_one_per_run(build):
    for name in ("silver_drivers", "fct_booking", "driver_activity_daily"):
        values = build.table(name).select("_processed_at", "_dbt_invocation_id").distinct().collect()
        assert len(values) == 1 and values[0]["_dbt_invocation_id"] == "test-run"
