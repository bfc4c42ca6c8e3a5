"""Gold star schema: calendar, driver and lookup dimensions, booking and offer facts.

The calendar is a parameter range, so "the event's date is a calendar day" is a
range filter on the fact side rather than a join. Dimension keys are MD5 hashes
of the natural value, so facts compute them directly instead of looking them up.
The only large join is offers against the booking fact; it runs once and also
carries the booking's driver and day that the conversion measures need.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions.cleansing import date_key, surrogate_key, utc_date
from ridemart.functions.lineage import run_columns, run_time
from ridemart.settings import RunSettings

# Rating buckets: [0,3), [3,4), [4,4.5) and [4.5,5].
RATING_BUCKETS = ("0-3", "3-4", "4-4.5", "4.5-5")

INVALID_FACT_BOOKING = ("INVALID_BOOKING_FK", "booking_id not found in gold.fct_booking")


def dim_date(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    if end < start:
        raise ValueError("calendar range is reversed")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date_day")
    )
    d = F.col("date_day")
    dow = (F.dayofweek(d) - 1).cast("smallint")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date_day"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.trunc(d, "week").alias("week_start_date"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
    )


def rating_bucket(rating):
    return (
        F.when((rating >= 0) & (rating < 3), F.lit(RATING_BUCKETS[0]))
        .when((rating >= 3) & (rating < 4), F.lit(RATING_BUCKETS[1]))
        .when((rating >= 4) & (rating < 4.5), F.lit(RATING_BUCKETS[2]))
        .when((rating >= 4.5) & (rating <= 5), F.lit(RATING_BUCKETS[3]))
    )


def dim_driver(drivers: DataFrame, run: RunSettings) -> DataFrame:
    return drivers.select(
        surrogate_key(F.col("driver_id")).alias("driver_key"),
        "driver_id",
        "date_registration",
        "country",
        "receive_marketing",
        "driver_rating",
        "rating_count",
        rating_bucket(F.col("driver_rating")).alias("rating_bucket"),
        F.col("driver_rating").isNotNull().alias("is_rated"),
        *run_columns(run),
    )


def _lookup(df: DataFrame, column: str, key: str, name: str) -> DataFrame:
    values = df.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
    return values.select(surrogate_key(F.col(name)).alias(key), name)


def dim_booking_status(bookings: DataFrame) -> DataFrame:
    return _lookup(bookings, "status", "booking_status_key", "booking_status")


def dim_offer_state(offers: DataFrame) -> DataFrame:
    return _lookup(offers, "state", "offer_state_key", "offer_state")


def in_calendar(day, run: RunSettings):
    return day.between(F.lit(run.calendar_start), F.lit(run.calendar_end))


def fct_booking(bookings: DataFrame, run: RunSettings) -> DataFrame:
    """Silver bookings requested on a calendar day, with date and status keys."""
    day = utc_date(F.col("request_date_ts"))
    return bookings.where(in_calendar(day, run)).select(
        "booking_id",
        "request_date_ts",
        date_key(day).alias("date_key"),
        surrogate_key(F.col("status")).alias("booking_status_key"),
        "accepted_driver_id",
        "estimated_route_fare_eur",
        *run_columns(run),
    )


def offers_with_booking(offers: DataFrame, fact_bookings: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Silver offers whose booking is in the booking fact, with the booking's driver, day and columns ``carried`` along.

    Offers keep their own columns; ``_booking_driver_id`` and ``_booking_date_key``
    come from the booking. Booking ids are unique in the fact, so no offer is
    multiplied. The offer's own calendar test is left to the caller.
    """
    booking = fact_bookings.select(
        "booking_id",
        F.col("accepted_driver_id").alias("_booking_driver_id"),
        F.col("date_key").alias("_booking_date_key"),
        *carried,
    )
    return offers.join(booking, "booking_id", "inner")


def _in_booking_fact(run: RunSettings) -> Column:
    """Whether an offer's booking was requested on a calendar day, which puts it in the booking fact."""
    return F.coalesce(in_calendar(utc_date(F.col("_booking_request_ts")), run), F.lit(False))


def offers_paired(checked: DataFrame, run: RunSettings) -> DataFrame:
    """``offers_with_booking`` for silver offers that already carry their booking (``silver.offers_with_parents``)."""
    return checked.where(_in_booking_fact(run)).withColumn("_booking_date_key", date_key(utc_date(F.col("_booking_request_ts"))))


def offers_outside_fact(checked: DataFrame, run: RunSettings) -> DataFrame:
    """``quarantine_offer_invalid_booking`` for silver offers that already carry their booking."""
    return invalid_booking_rows(checked.where(~_in_booking_fact(run)), run)


def fct_offer_rows(paired: DataFrame, run: RunSettings, carried: tuple[str, ...] = ()) -> DataFrame:
    """Offers created on a calendar day, with keys, flags, the booking columns and those ``carried`` along."""
    day = utc_date(F.col("created_date_ts"))
    return paired.where(in_calendar(day, run)).select(
        "offer_id",
        "booking_id",
        "driver_id",
        "created_date_ts",
        date_key(day).alias("date_key"),
        "route_distance_m",
        surrogate_key(F.col("state")).alias("offer_state_key"),
        "driver_read",
        (F.col("state") == "ACCEPTED").alias("is_accepted"),
        (F.col("state") == "CANCELED").alias("is_canceled"),
        F.coalesce(F.col("driver_read"), F.lit(False)).alias("is_read"),
        *run_columns(run),
        "_booking_driver_id",
        "_booking_date_key",
        *carried,
    )


def fct_offer(rows: DataFrame) -> DataFrame:
    return rows.drop("_booking_driver_id", "_booking_date_key")


def quarantine_offer_invalid_booking(
    offers: DataFrame, fact_bookings: DataFrame, run: RunSettings
) -> DataFrame:
    """Silver offers whose booking is not in the booking fact (repeats stay repeated)."""
    return invalid_booking_rows(offers.join(fact_bookings.select("booking_id"), "booking_id", "left_anti"), run)


def invalid_booking_rows(orphans: DataFrame, run: RunSettings) -> DataFrame:
    """Silver offers without a booking in the fact, with the reason."""
    return orphans.select(
        "offer_id",
        "booking_id",
        "driver_id",
        "created_date_ts",
        "route_distance_m",
        "state",
        "driver_read",
        F.lit(INVALID_FACT_BOOKING[0]).alias("error_code"),
        F.lit(INVALID_FACT_BOOKING[1]).alias("error_detail"),
        run_time(run).alias("_quarantined_at"),
    )
