"""A small invented set of raw rows that reaches every validation rule.

All ids, dates and amounts are made up for the tests. Batch A loads on
2021-07-03 and batch B a day later; ``_row_number`` is the position in the list.
"""

from __future__ import annotations

from datetime import datetime, timezone

from ridemart.schemas import schema_of

BATCHES = {
    "A": ("00000000-0000-0000-0000-00000000000a", datetime(2021, 7, 3, tzinfo=timezone.utc)),
    "B": ("00000000-0000-0000-0000-00000000000b", datetime(2021, 7, 4, tzinfo=timezone.utc)),
}

# id, date_registration, driver_rating, rating_count, receive_marketing, country
DRIVERS = [
    ("A", "d1", "2021-05-01", "4.0", "10", "true", "de"),
    ("A", "d1", "2021-05-01 08:00:00", "4", "10", "YES", " DE "),
    ("B", "d1", "2021-05-01", "4.5", "12", "1", "DE"),
    ("A", "d2", "1623283200", "-1", "12.0", " true", "at"),
    ("A", "d3", "2021-06-20T23:30:00-05:00", "3", "0", "no", None),
    ("A", None, "x", "9", "1", "no", "DE"),
    ("A", "d4", "1623283200000", "4", "1", "no", "DE"),
    ("A", "d5", "2021-01-01", "5.1", "1", "no", "DE"),
]

# id, request_date, status, id_driver, estimated_route_fare
BOOKINGS = [
    ("A", "b1", "2021-06-01 10:00:00", "success", "d1", "9"),
    ("B", "b1", "2021-06-01 10:00:00", " success ", "d1", "10.5"),
    ("A", "b2", "2021-06-01 23:59:00", "aborted", "d1", " 12.5 "),
    ("A", "b3", "2021-06-01 12:00:00", "no_driver", None, "null"),
    ("A", "b4", "2021-05-31 23:58:00", "expired", "d1", "7"),
    ("A", "b5", "2021-06-03 09:00:00", "success", "d1", "5"),
    ("B", "b5", "2021-06-03 09:00:00", "success", "null", "5"),
    ("A", "b6", "2021-06-30 23:59:00", "success", "d3", "20"),
    ("A", "b7", "2021-06-10 08:00:00", "success", "d2", None),
    ("A", None, "2021-06-01 10:00:00", "success", "d1", "5"),
    ("A", "b8", None, "success", "d1", "5"),
    ("A", "b9", "2021-06-01 10:00:00", None, "d1", "5"),
    ("B", "b7", "2021-06-10 08:00:00", "success", "d2", "-3"),
]

# id, datecreated, bookingid, driverid, routedistance, state, driverread
OFFERS = [
    ("A", "o1", "2021-06-01 10:00:05", "b1", "d1", "100", "canceled", "true"),
    ("A", "o2", "2021-06-01 10:00:30", " b1 ", "d1", "200", " accepted ", "false"),
    ("A", "o3", "2021-06-01 10:00:20", "b1", "d1", "400", "CANCELED", "null"),
    ("A", "o4", "2021-06-01 12:00:05", "b3", "d1", "1000", "CANCELED", "0"),
    ("A", "o5", "2021-06-02 00:00:10", "b2", "d1", "null", "ACCEPTED", " YES "),
    ("A", "o6", "2021-06-01 12:00:10", "b3", "d2", "50", "CANCELED", "true"),
    ("A", "o7", "2021-06-01 00:00:10", "b4", "d1", "50", "ACCEPTED", "true"),
    ("A", "o8", "2021-07-01 00:00:10", "b6", "d3", "50", "ACCEPTED", "true"),
    ("A", "o9", "2021-06-01 10:00:00", "b1", "d5", "50", "CANCELED", "true"),
    ("A", "o10", "2021-06-03 09:00:05", "b5", "d1", "50", "ACCEPTED", "true"),
    ("A", "o11", "2021-06-01 10:00:00", "bx", "dx", "50", "CANCELED", "true"),
    ("A", " ", "2021-06-01 10:00:00", "b1", "d1", "50", "CANCELED", "true"),
    ("A", "o13", "2021-06-01 10:00:00", "NULL", "d1", "50", "CANCELED", "true"),
    ("A", "o14", "2021-06-01 10:00:00", "b1", "", "50", "CANCELED", "true"),
    ("A", "o15", "null", "b1", "d1", "50", "CANCELED", "true"),
    ("A", "o16", "2021-06-01 10:00:00", "b1", "d1", "12.5", "CANCELED", "true"),
    ("A", "o17", "2021-06-01 10:00:00", "b1", "d1", "50", None, "true"),
    ("A", "o18", "2021-06-01 10:00:00", "b1", "d1", "50", "CANCELLED", "true"),
]


def _rows(table: str, rows):
    out = []
    for i, (batch, *payload) in enumerate(rows, start=1):
        batch_id, ingested = BATCHES[batch]
        out.append((*payload, batch_id, f"fixture://{table}/{batch}", ingested, i))
    return out


def raw_frames(spark, drivers=DRIVERS, bookings=BOOKINGS, offers=OFFERS):
    """The three raw tables as DataFrames with their declared schema."""
    return {
        "raw_drivers": spark.createDataFrame(_rows("raw_drivers", drivers), schema_of("raw_drivers")),
        "raw_bookings": spark.createDataFrame(_rows("raw_bookings", bookings), schema_of("raw_bookings")),
        "raw_offers": spark.createDataFrame(_rows("raw_offers", offers), schema_of("raw_offers")),
    }
