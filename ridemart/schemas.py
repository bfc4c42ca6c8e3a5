"""Declared schemas: the bronze inputs and every published table.

Each table's columns are listed in publishing order as a Spark DDL string. The
thirteen contracted tables are checked against these before they are written
(see ``ridemart.operators.quality.enforce_contract``); the others fix the column
order of their results.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_LINEAGE = "_batch_id string, _source_uri string, _ingested_at timestamp, _row_number bigint"
_SRC = "_source_batch_id string, _source_uri string, _bronze_ingested_at timestamp"
_RUN = "_processed_at timestamp, _dbt_invocation_id string, _openlineage_run_id string"
_ERR = "error_code string, error_detail string"

BRONZE = {
    "raw_drivers": (
        "id string, date_registration string, driver_rating string, rating_count string, "
        f"receive_marketing string, country string, {_LINEAGE}"
    ),
    "raw_bookings": (
        "id string, request_date string, status string, id_driver string, "
        f"estimated_route_fare string, {_LINEAGE}"
    ),
    "raw_offers": (
        "id string, datecreated string, bookingid string, driverid string, routedistance string, "
        f"state string, driverread string, {_LINEAGE}"
    ),
}

_MART = (
    "driver_id string, date_key int, date_day date, country string, receive_marketing boolean, "
    "date_registration date, tenure_days int, driver_rating double, rating_count bigint, "
    "offers_sent bigint, offers_read bigint, offers_accepted bigint, offers_canceled bigint, "
    "distinct_bookings_offered bigint, read_rate double, acceptance_rate double, cancel_rate double, "
    "decision_acceptance_rate double, decision_canceled_rate double, accept_after_read_rate double, "
    "cancel_after_read_rate double, avg_route_distance_m double, p50_route_distance_m double, "
    "p75_route_distance_m double, p90_route_distance_m double, "
    "bookings_assigned_count_request_anchor bigint, sum_estimated_fare_eur_request_anchor double, "
    "avg_estimated_fare_eur_request_anchor double, bookings_assigned_from_offers_created_anchor bigint, "
    "distinct_bookings_offered_created_anchor bigint, offer_to_booking_ratio_created_anchor double, "
    f"same_day_conversions bigint, same_day_conversion_rate double, {_RUN}"
)

TABLES = {
    "stg_drivers": (
        "driver_id string, date_registration_raw string, driver_rating_raw string, "
        "rating_count_raw string, receive_marketing_raw string, country_raw string, "
        "date_registration date, driver_rating double, rating_count bigint, "
        f"receive_marketing boolean, country string, {_LINEAGE}, {_ERR}"
    ),
    "stg_bookings": (
        "booking_id string, request_date_raw string, status_raw string, "
        "accepted_driver_id_raw string, estimated_route_fare_raw string, request_date_ts timestamp, "
        f"status string, accepted_driver_id string, estimated_route_fare_eur double, {_LINEAGE}, {_ERR}"
    ),
    "stg_offers": (
        "offer_id string, created_date_raw string, booking_id_raw string, driver_id_raw string, "
        "route_distance_raw string, state_raw string, driver_read_raw string, "
        "datecreated_clean string, bookingid_clean string, driverid_clean string, "
        "routedistance_clean string, state_clean string, driverread_clean string, "
        "created_date_ts timestamp, booking_id string, driver_id string, route_distance_m bigint, "
        f"state string, {_LINEAGE}, driver_read boolean, {_ERR}"
    ),
    "silver_drivers": (
        "driver_id string, date_registration date, driver_rating double, rating_count bigint, "
        f"receive_marketing boolean, country string, {_SRC}, {_RUN}"
    ),
    "silver_bookings": (
        "booking_id string, request_date_ts timestamp, status string, accepted_driver_id string, "
        f"estimated_route_fare_eur double, {_SRC}, {_RUN}"
    ),
    "silver_offers": (
        "offer_id string, created_date_ts timestamp, booking_id string, driver_id string, "
        f"route_distance_m bigint, state string, driver_read boolean, {_SRC}, {_RUN}"
    ),
    "quarantine_drivers": (
        "id string, date_registration string, driver_rating string, rating_count string, "
        f"receive_marketing string, country string, {_ERR}, {_LINEAGE}, _quarantined_at timestamp"
    ),
    "quarantine_bookings": (
        "id string, request_date string, status string, id_driver string, "
        f"estimated_route_fare string, {_ERR}, {_LINEAGE}, _quarantined_at timestamp"
    ),
    "quarantine_offers": (
        "id string, datecreated string, bookingid string, driverid string, routedistance string, "
        f"state string, driverread string, {_ERR}, {_LINEAGE}, _quarantined_at timestamp"
    ),
    "quarantine_drivers_dup": (
        "driver_id string, date_registration date, driver_rating double, rating_count bigint, "
        f"receive_marketing boolean, country string, {_SRC}, _row_number bigint, {_ERR}, "
        "_processed_at timestamp, _dbt_invocation_id string"
    ),
    "quarantine_bookings_fk": (
        "id string, request_date string, status string, id_driver string, "
        f"estimated_route_fare string, {_ERR}, {_LINEAGE}, _quarantined_at timestamp"
    ),
    "quarantine_offers_fk": (
        "id string, datecreated string, bookingid string, driverid string, routedistance string, "
        f"state string, driverread string, {_ERR}, {_LINEAGE}, _quarantined_at timestamp"
    ),
    "dim_date": (
        "date_key int, date_day date, day_of_week smallint, day_name string, is_weekend boolean, "
        "week_of_year smallint, week_start_date date, month smallint, month_name string, "
        "quarter smallint, year smallint"
    ),
    "dim_driver": (
        "driver_key string, driver_id string, date_registration date, country string, "
        "receive_marketing boolean, driver_rating double, rating_count bigint, rating_bucket string, "
        f"is_rated boolean, {_RUN}"
    ),
    "dim_offer_state": "offer_state_key string, offer_state string",
    "dim_booking_status": "booking_status_key string, booking_status string",
    "fct_booking": (
        "booking_id string, request_date_ts timestamp, date_key int, booking_status_key string, "
        f"accepted_driver_id string, estimated_route_fare_eur double, {_RUN}"
    ),
    "fct_offer": (
        "offer_id string, booking_id string, driver_id string, created_date_ts timestamp, "
        "date_key int, route_distance_m bigint, offer_state_key string, driver_read boolean, "
        f"is_accepted boolean, is_canceled boolean, is_read boolean, {_RUN}"
    ),
    "quarantine_offer_invalid_booking": (
        "offer_id string, booking_id string, driver_id string, created_date_ts timestamp, "
        f"route_distance_m bigint, state string, driver_read boolean, {_ERR}, _quarantined_at timestamp"
    ),
    "agg_driver_offer_daily": (
        "driver_id string, date_key int, offers_sent bigint, offers_read bigint, "
        "offers_accepted bigint, offers_canceled bigint, distinct_bookings_offered_count bigint, "
        "avg_route_distance_m double, p50_route_distance_m double, p75_route_distance_m double, "
        "p90_route_distance_m double, _processed_at timestamp"
    ),
    "agg_driver_booking_request_daily": (
        "driver_id string, date_key int, bookings_assigned_count bigint, "
        f"sum_estimated_fare_eur double, avg_estimated_fare_eur double, {_RUN}"
    ),
    "agg_driver_booking_daily": (
        "driver_id string, date_key int, bookings_assigned_count bigint, "
        "sum_estimated_fare_eur double, avg_estimated_fare_eur double, _processed_at timestamp"
    ),
    "agg_driver_booking_status_daily": (
        "driver_id string, date_key int, booking_status_key string, booking_count bigint, "
        "_processed_at timestamp"
    ),
    "agg_driver_offer_created_daily": (
        "driver_id string, date_key int, offers_sent bigint, bookings_assigned_from_offers bigint, "
        "distinct_bookings_offered bigint, offer_to_booking_ratio_created_anchor double, "
        "_processed_at timestamp"
    ),
    "agg_driver_same_day_conversion": (
        "driver_id string, date_key int, offers_sent bigint, same_day_conversions bigint, "
        "same_day_conversion_rate double, _processed_at timestamp"
    ),
    "spine_driver_day": "driver_id string, date_key int, date_day date",
    "driver_activity_daily": _MART,
    "dim_driver_history": (
        "driver_id string, version int, date_registration date, driver_rating double, rating_count bigint, "
        "receive_marketing boolean, country string, valid_from timestamp, valid_to timestamp, is_current boolean"
    ),
}

# Tables whose column names, order and types are enforced before writing.
CONTRACTED = (
    "silver_drivers",
    "silver_bookings",
    "silver_offers",
    "dim_date",
    "dim_driver",
    "dim_offer_state",
    "dim_booking_status",
    "fct_booking",
    "fct_offer",
    "agg_driver_offer_created_daily",
    "agg_driver_booking_request_daily",
    "agg_driver_same_day_conversion",
    "driver_activity_daily",
)


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def schema_of(name: str) -> StructType:
    if name in BRONZE:
        return struct(BRONZE[name])
    return struct(TABLES[name])


def columns_of(name: str) -> list[str]:
    return [f.name for f in schema_of(name).fields]
