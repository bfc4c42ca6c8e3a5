"""Seconds from request to offer, on invented facts with early, late and repeated offers."""

from __future__ import annotations

from ridemart.operators.reports import offer_response_time_profile


def test_seconds_round_down_and_shares_end_at_one(spark):
    bookings = spark.sql(
        "select * from values ('a', 20210601, timestamp'2021-06-01 23:59:59.5'), ('b', 20210602, timestamp'2021-06-02 08:00:00'),"
        " ('unoffered', 20210603, timestamp'2021-06-03 08:00:00') as t(booking_id, date_key, request_date_ts)"
    )
    offers = spark.sql(
        "select * from values ('a', timestamp'2021-06-02 00:00:00.4'), ('a', timestamp'2021-06-01 23:59:59'),"
        " ('a', timestamp'2021-06-02 00:00:01.5'), ('a', timestamp'2021-06-02 00:00:01.5'), ('b', timestamp'2021-06-02 08:00:07')"
        " as t(booking_id, created_date_ts)"
    )
    rows = sorted(map(tuple, offer_response_time_profile(bookings, offers).collect()))
    assert rows == [(20210601, -1, 1, 0.25), (20210601, 0, 1, 0.5), (20210601, 2, 2, 1.0), (20210602, 7, 1, 1.0)]
