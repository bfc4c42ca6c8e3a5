"""Descriptions of the published tables and their columns.

They are stored with the data: each column's description is the ``comment``
entry of its field metadata, which Spark keeps in the Parquet footer, and the
table's description rides along under ``table_comment``.
"""

from __future__ import annotations

TABLES = {
    "stg_drivers": "Every raw driver row with raw text, typed values and the first broken rule.",
    "stg_bookings": "Every raw booking row with raw text, typed values and the first broken rule.",
    "stg_offers": "Every raw offer row with raw and cleaned text, typed values and the first broken rule.",
    "silver_drivers": "Current state of each driver: the newest valid record per driver id.",
    "silver_bookings": "Current state of each booking whose accepted driver is empty or known.",
    "silver_offers": "Valid offers whose booking and driver both exist; repeats are kept.",
    "quarantine_drivers": "Raw driver rows that broke a validation rule.",
    "quarantine_bookings": "Raw booking rows that broke a validation rule.",
    "quarantine_offers": "Raw offer rows that broke a validation rule.",
    "quarantine_drivers_dup": "Older distinct versions of drivers whose newest version is in silver.",
    "quarantine_bookings_fk": "Newest valid bookings whose accepted driver is unknown.",
    "quarantine_offers_fk": "Valid offers whose driver, booking or both are unknown.",
    "dim_date": "Calendar of the reporting period, one row per day.",
    "dim_driver": "Current drivers with hash key, rating bucket and rated flag.",
    "dim_offer_state": "Offer states seen in silver with their hash keys.",
    "dim_booking_status": "Booking statuses seen in silver with their hash keys.",
    "fct_booking": "Bookings requested inside the calendar, with date and status keys.",
    "fct_offer": "Offers created inside the calendar whose booking is in the booking fact.",
    "quarantine_offer_invalid_booking": "Silver offers whose booking is not in the booking fact.",
    "agg_driver_offer_daily": "Offer counts, distinct bookings and distances per driver and offer day.",
    "agg_driver_booking_request_daily": "Assigned bookings and fares per driver and request day.",
    "agg_driver_booking_daily": "Assigned bookings and fares per driver and request day, without run ids.",
    "agg_driver_booking_status_daily": "Assigned bookings per driver, request day and status.",
    "agg_driver_offer_created_daily": "Offers and the bookings they won per driver and offer day.",
    "agg_driver_same_day_conversion": "Offers won for bookings requested the same day, per driver and day.",
    "spine_driver_day": "Every reportable driver-day from registration on.",
    "dim_driver_history": "Every version of each driver with the time it was valid.",
    "driver_activity_weekly_mart": "The daily mart's measures per driver and week.",
    "fct_booking_dispatch": "Each booking's way from request over offers to its assigned driver.",
    "driver_activity_daily": "Dense driver-by-day mart of engagement, distance, fare and conversion.",
}

# Columns described the same way wherever they occur.
COMMON = {
    "_batch_id": "Id of the daily load the raw row came in.",
    "_source_uri": "File the raw row came from.",
    "_ingested_at": "When the raw row's file was loaded.",
    "_row_number": "Position of the raw row in its file, from 1.",
    "_source_batch_id": "Load id of the winning raw row.",
    "_bronze_ingested_at": "Load time of the winning raw row.",
    "_processed_at": "Time of the run that wrote the row.",
    "_dbt_invocation_id": "Id of the run that wrote the row.",
    "_openlineage_run_id": "Lineage-service run id; not tracked, always NULL.",
    "_quarantined_at": "Time of the run that quarantined the row.",
    "error_code": "First rule the row broke.",
    "error_detail": "Explanation of the broken rule.",
    "driver_id": "Driver key.",
    "booking_id": "Booking key.",
    "offer_id": "Offer key.",
    "date_key": "Day as the integer yyyymmdd.",
    "date_day": "Calendar day.",
    "date_registration": "Day the driver registered.",
    "driver_rating": "Driver rating from 0 to 5; NULL when unrated.",
    "rating_count": "Number of ratings behind the driver rating.",
    "receive_marketing": "Whether the driver accepts marketing.",
    "country": "Driver country code, trimmed and upper-cased.",
    "request_date_ts": "When the booking was requested.",
    "created_date_ts": "When the offer was made.",
    "status": "Booking status, trimmed and upper-cased.",
    "state": "Offer state, ACCEPTED or CANCELED.",
    "accepted_driver_id": "Driver who accepted the booking; NULL when none.",
    "estimated_route_fare_eur": "Estimated fare in euros.",
    "route_distance_m": "Route distance in metres.",
    "driver_read": "Whether the driver read the offer; NULL when unknown.",
    "offers_sent": "Offers sent.",
    "offers_read": "Offers the driver read.",
    "offers_accepted": "Offers accepted.",
    "offers_canceled": "Offers canceled.",
}


def column_description(table: str, column: str) -> str:
    """The description of one column, from the shared list or from its name."""
    if column in COMMON:
        return COMMON[column]
    if column.endswith("_raw"):
        return f"Raw text of {column[:-4]} as received."
    if column.endswith("_clean"):
        return f"{column[:-6]} trimmed and lower-cased, with null markers removed."
    if column.endswith("_rate") or column.endswith("_ratio_created_anchor"):
        return f"{column.replace('_', ' ')}; NULL when its denominator is zero."
    if column.startswith("p") and column.endswith("_route_distance_m"):
        return f"{column[1:3]}th percentile of route distance in metres."
    return column.replace("_", " ").capitalize() + "."
