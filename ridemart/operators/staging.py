"""Staging: type and validate every raw row, keeping raw text beside typed values.

Each staging result has exactly one row per raw row. Typed columns are NULL
where the text does not parse; ``error_code`` and ``error_detail`` carry the
first validation rule the row breaks (NULL when it breaks none). Staging is a
pure projection, so Spark fuses it into the scan and into whatever reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions.cleansing import (
    UNSIGNED_DECIMAL,
    UNSIGNED_INT,
    clear_null_markers,
    first_match,
    full_match,
    is_blank,
    parse_boolean,
    parse_instant,
    parse_mixed_date,
    parse_number,
    standardize_code,
)
from ridemart.functions.lineage import LINEAGE

# Accepted offer states after standardizing.
OFFER_STATES = ("ACCEPTED", "CANCELED")


def stg_drivers(raw: DataFrame) -> DataFrame:
    """Driver records typed: registration date, rating, rating count, opt-in, country.

    Rules, first match wins: missing id; registration date not readable; a
    rating outside 0..5. A rating that does not match the pattern (negative,
    padded, with a comma) is simply unrated, not an error.
    """
    typed = raw.select(
        F.col("id").alias("driver_id"),
        F.col("date_registration").alias("date_registration_raw"),
        F.col("driver_rating").alias("driver_rating_raw"),
        F.col("rating_count").alias("rating_count_raw"),
        F.col("receive_marketing").alias("receive_marketing_raw"),
        F.col("country").alias("country_raw"),
        parse_mixed_date(F.col("date_registration"), "date_registration").alias("date_registration"),
        parse_number(F.col("driver_rating"), UNSIGNED_DECIMAL, "double", "driver_rating").alias(
            "driver_rating"
        ),
        parse_number(F.col("rating_count"), UNSIGNED_INT, "bigint", "rating_count").alias(
            "rating_count"
        ),
        parse_boolean(F.col("receive_marketing")).alias("receive_marketing"),
        standardize_code(F.col("country")).alias("country"),
        *LINEAGE,
    )
    rating = F.col("driver_rating")
    rules = [
        (F.col("driver_id").isNull(), "MISSING_DRIVER_ID", "id is NULL"),
        (
            F.col("date_registration").isNull(),
            "INVALID_DATE",
            "date_registration failed YYYY-MM-DD regex",
        ),
        (
            rating.isNotNull() & ((rating < 0) | (rating > 5)),
            "INVALID_RATING_RANGE",
            "driver_rating out of range 0..5",
        ),
    ]
    return typed.select(
        "*",
        first_match([(c, code) for c, code, _ in rules]).alias("error_code"),
        first_match([(c, detail) for c, _, detail in rules]).alias("error_detail"),
    )


def stg_bookings(raw: DataFrame) -> DataFrame:
    """Booking records typed: request instant, status code and fare in euros.

    Keys are kept exactly as received (no trimming; 'null' is a value). The fare
    is typed from the untrimmed text but its rule tests the cleaned text, so a
    padded fare is valid with a NULL value and a non-NULL detail.
    """
    fare = F.col("estimated_route_fare")
    fare_clean = clear_null_markers(fare)
    typed = raw.select(
        F.col("id").alias("booking_id"),
        F.col("request_date").alias("request_date_raw"),
        F.col("status").alias("status_raw"),
        F.col("id_driver").alias("accepted_driver_id_raw"),
        fare.alias("estimated_route_fare_raw"),
        parse_instant(F.col("request_date"), "request_date").alias("request_date_ts"),
        standardize_code(F.col("status")).alias("status"),
        F.col("id_driver").alias("accepted_driver_id"),
        parse_number(fare, UNSIGNED_DECIMAL, "double", "estimated_route_fare").alias(
            "estimated_route_fare_eur"
        ),
        *LINEAGE,
        fare_clean.alias("_fare_clean"),
    )
    missing = [
        (F.col("booking_id").isNull(), "MISSING_BOOKING_ID", "booking id is NULL"),
        (F.col("request_date_raw").isNull(), "MISSING_REQUEST_DATE", "request_date is NULL"),
        (F.col("status_raw").isNull(), "MISSING_STATUS", "status is NULL"),
    ]
    clean = F.col("_fare_clean")
    raw_fare = F.col("estimated_route_fare_raw")
    code_rules = [(c, code) for c, code, _ in missing] + [
        (clean.isNotNull() & ~full_match(clean, UNSIGNED_DECIMAL), "INVALID_ESTIMATED_FARE")
    ]
    detail_rules = [(c, detail) for c, _, detail in missing] + [
        (
            raw_fare.isNotNull() & ~full_match(raw_fare, UNSIGNED_DECIMAL),
            "estimated_route_fare not numeric",
        )
    ]
    return typed.select(
        *[c for c in typed.columns if c != "_fare_clean"],
        first_match(code_rules).alias("error_code"),
        first_match(detail_rules).alias("error_detail"),
    )


def stg_offers(raw: DataFrame) -> DataFrame:
    """Offer records cleaned and typed: instant, keys, distance, state, read flag.

    Each payload also gets a ``*_clean`` copy (trimmed, lower-cased, null markers
    removed) on which the rules are tested. Foreign keys are trimmed but keep
    their case, so 'NULL' stays as text while still being flagged as missing.
    """
    clean = {
        name: clear_null_markers(F.col(name))
        for name in ("datecreated", "bookingid", "driverid", "routedistance", "state", "driverread")
    }
    typed = raw.select(
        F.col("id").alias("offer_id"),
        F.col("datecreated").alias("created_date_raw"),
        F.col("bookingid").alias("booking_id_raw"),
        F.col("driverid").alias("driver_id_raw"),
        F.col("routedistance").alias("route_distance_raw"),
        F.col("state").alias("state_raw"),
        F.col("driverread").alias("driver_read_raw"),
        *[clean[name].alias(f"{name}_clean") for name in clean],
        F.when(
            clean["datecreated"].isNotNull(), parse_instant(F.col("datecreated"), "datecreated")
        ).alias("created_date_ts"),
        clear_null_markers(F.col("bookingid"), lower=False).alias("booking_id"),
        clear_null_markers(F.col("driverid"), lower=False).alias("driver_id"),
        parse_number(clean["routedistance"], UNSIGNED_INT, "bigint", "routedistance").alias(
            "route_distance_m"
        ),
        standardize_code(F.col("state")).alias("state"),
        *LINEAGE,
    )
    distance = F.col("routedistance_clean")
    rules = [
        (is_blank(F.col("offer_id")), "MISSING_OFFER_ID", "offer id is NULL/blank"),
        (F.col("bookingid_clean").isNull(), "MISSING_BOOKING_ID", "bookingid is NULL/blank"),
        (F.col("driverid_clean").isNull(), "MISSING_DRIVER_ID", "driverid is NULL/blank"),
        (F.col("datecreated_clean").isNull(), "MISSING_CREATED_DATE", "datecreated is NULL/blank"),
        (
            distance.isNotNull() & ~full_match(distance, UNSIGNED_INT),
            "INVALID_ROUTE_DISTANCE",
            "route distance not numeric",
        ),
        (F.col("state_clean").isNull(), "MISSING_STATE", "state is NULL/blank"),
        (
            ~F.col("state").isin(*OFFER_STATES),
            "INVALID_STATE",
            "state not in ACCEPTED|CANCELED",
        ),
    ]
    return typed.select(
        "*",
        parse_boolean(F.col("driverread_clean")).alias("driver_read"),
        first_match([(c, code) for c, code, _ in rules]).alias("error_code"),
        first_match([(c, detail) for c, _, detail in rules]).alias("error_detail"),
    )
