"""Daily aggregates, the driver-by-day spine and the activity mart.

The three offer aggregates share one grain (offered driver, offer day), so one
``groupBy`` computes every offer measure and each aggregate table is a
projection of it; Spark prunes the measures a projection does not use.
All measures are algebraic or bounded: counts and sums combine map-side, and the
exact percentile keeps one counter per distinct distance of a group, so a hot
driver-day costs memory in distinct metres, not in rows.

The spine is generated per driver with ``sequence`` over the reporting window
rather than joined against the calendar, and carries the driver attributes the
mart needs, so the mart is two left joins on (driver_id, date_key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions.cleansing import date_key, ratio, utc_date
from ridemart.functions.lineage import run_columns, run_time
from ridemart.settings import RunSettings

PERCENTILES = (0.5, 0.75, 0.9)
DAY_KEYS = ("driver_id", "date_key")


def offer_measures(fct_rows: DataFrame, keys: tuple[str, ...] = DAY_KEYS, bookings: Column | None = None) -> DataFrame:
    """Every offer measure per (driver_id, date_key), or other ``keys``, of the offer fact.

    ``fct_rows`` are offer-fact rows that still carry their booking's driver and
    day (``ridemart.operators.star.fct_offer_rows``). ``bookings`` counts a group's
    distinct bookings where rows already tell; otherwise Spark first groups by
    booking, with all other measures in each of these groups.
    """
    assigned = F.col("_booking_driver_id") == F.col("driver_id")
    same_day = assigned & (F.col("_booking_date_key") == F.col("date_key"))
    pct = F.percentile(F.col("route_distance_m"), list(PERCENTILES))
    grouped = fct_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("offers_sent"),
        F.count_if(F.col("is_read")).alias("offers_read"),
        F.count_if(F.col("is_accepted")).alias("offers_accepted"),
        F.count_if(F.col("is_canceled")).alias("offers_canceled"),
        (F.countDistinct("booking_id") if bookings is None else bookings).alias("distinct_bookings_offered_count"),
        F.avg("route_distance_m").alias("avg_route_distance_m"),
        pct.alias("_pct"),
        F.count_if(assigned).alias("bookings_assigned_from_offers"),
        F.count_if(same_day).alias("same_day_conversions"),
    )
    return grouped.select(
        *keys,
        "offers_sent",
        "offers_read",
        "offers_accepted",
        "offers_canceled",
        "distinct_bookings_offered_count",
        "avg_route_distance_m",
        *[F.col("_pct")[i].alias(f"p{int(p * 100)}_route_distance_m") for i, p in enumerate(PERCENTILES)],
        "bookings_assigned_from_offers",
        "same_day_conversions",
    )


def agg_driver_offer_daily(measures: DataFrame, run: RunSettings) -> DataFrame:
    return measures.select(
        *DAY_KEYS,
        "offers_sent",
        "offers_read",
        "offers_accepted",
        "offers_canceled",
        "distinct_bookings_offered_count",
        "avg_route_distance_m",
        "p50_route_distance_m",
        "p75_route_distance_m",
        "p90_route_distance_m",
        run_time(run).alias("_processed_at"),
    )


def agg_driver_offer_created_daily(measures: DataFrame, run: RunSettings) -> DataFrame:
    return measures.select(
        *DAY_KEYS,
        "offers_sent",
        "bookings_assigned_from_offers",
        F.col("distinct_bookings_offered_count").alias("distinct_bookings_offered"),
        ratio(F.col("bookings_assigned_from_offers"), F.col("distinct_bookings_offered_count")).alias(
            "offer_to_booking_ratio_created_anchor"
        ),
        run_time(run).alias("_processed_at"),
    )


def agg_driver_same_day_conversion(measures: DataFrame, run: RunSettings) -> DataFrame:
    return measures.select(
        *DAY_KEYS,
        "offers_sent",
        "same_day_conversions",
        ratio(F.col("same_day_conversions"), F.col("offers_sent")).alias("same_day_conversion_rate"),
        run_time(run).alias("_processed_at"),
    )


def _assigned_bookings(fct_booking: DataFrame) -> DataFrame:
    return fct_booking.where(F.col("accepted_driver_id").isNotNull()).withColumnRenamed(
        "accepted_driver_id", "driver_id"
    )


def booking_measures(fct_booking: DataFrame, keys: tuple[str, ...] = DAY_KEYS) -> DataFrame:
    """Assigned bookings per (accepted driver, request day), or other ``keys``, any status."""
    return _assigned_bookings(fct_booking).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bookings_assigned_count"),
        F.sum("estimated_route_fare_eur").alias("sum_estimated_fare_eur"),
        F.avg("estimated_route_fare_eur").alias("avg_estimated_fare_eur"),
    )


def agg_driver_booking_request_daily(measures: DataFrame, run: RunSettings) -> DataFrame:
    return measures.select("*", *run_columns(run))


def agg_driver_booking_daily(measures: DataFrame, run: RunSettings) -> DataFrame:
    return measures.select("*", run_time(run).alias("_processed_at"))


def agg_driver_booking_status_daily(fct_booking: DataFrame, run: RunSettings) -> DataFrame:
    return (
        _assigned_bookings(fct_booking)
        .groupBy(*DAY_KEYS, "booking_status_key")
        .agg(F.count(F.lit(1)).alias("booking_count"))
        .select("*", run_time(run).alias("_processed_at"))
    )


def spine_rows(dim_driver: DataFrame, run: RunSettings, carried: tuple[str, ...] = ()) -> DataFrame:
    """Each driver on each reportable day from registration on, with its attributes and columns ``carried`` along.

    Reportable days are those of the spine window that are also calendar days.
    """
    first = max(run.calendar_start, run.spine_start)
    last = min(run.calendar_end, run.spine_end)
    attrs = ["country", "receive_marketing", "date_registration", "driver_rating", "rating_count", *carried]
    if last < first:
        return dim_driver.where(F.lit(False)).select(
            "driver_id",
            F.lit(None).cast("int").alias("date_key"),
            F.lit(None).cast("date").alias("date_day"),
            *attrs,
        )
    start = F.greatest(F.col("date_registration"), F.lit(first))
    days = dim_driver.where(F.col("date_registration") <= F.lit(last)).select(
        "driver_id",
        F.explode(F.sequence(start, F.lit(last), F.expr("interval 1 day"))).alias("date_day"),
        *attrs,
    )
    return days.select("driver_id", date_key(F.col("date_day")).alias("date_key"), "date_day", *attrs)


def spine_driver_day(spine: DataFrame) -> DataFrame:
    return spine.select("driver_id", "date_key", "date_day")


def driver_activity_daily(
    spine: DataFrame,
    offers: DataFrame,
    bookings: DataFrame,
    run: RunSettings,
    keys: tuple[str, ...] = DAY_KEYS,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Dense driver-by-day mart: zero-filled counts, rates, distances, fares, conversions.

    ``offers`` is ``offer_measures``; ``bookings`` is ``booking_measures``, all by
    ``keys``. Columns of the spine that are ``carried`` along come last.
    """
    j = spine.join(offers, list(keys), "left").join(bookings, list(keys), "left")
    return j.select(
        *keys,
        "date_day",
        "country",
        "receive_marketing",
        "date_registration",
        F.datediff(F.col("date_day"), F.col("date_registration")).cast("int").alias("tenure_days"),
        "driver_rating",
        "rating_count",
        *activity_columns(),
        *run_columns(run),
        *carried,
    )


def activity_columns() -> list:
    """The mart's measures from joined offer and booking measures; counts are 0 without input."""

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    sent, read = zero("offers_sent"), zero("offers_read")
    accepted, canceled = zero("offers_accepted"), zero("offers_canceled")
    return [
        sent.alias("offers_sent"),
        read.alias("offers_read"),
        accepted.alias("offers_accepted"),
        canceled.alias("offers_canceled"),
        zero("distinct_bookings_offered_count").alias("distinct_bookings_offered"),
        ratio(read, sent).alias("read_rate"),
        ratio(accepted, sent).alias("acceptance_rate"),
        ratio(canceled, sent).alias("cancel_rate"),
        ratio(accepted, accepted + canceled).alias("decision_acceptance_rate"),
        ratio(canceled, accepted + canceled).alias("decision_canceled_rate"),
        ratio(accepted, read).alias("accept_after_read_rate"),
        ratio(canceled, read).alias("cancel_after_read_rate"),
        "avg_route_distance_m",
        "p50_route_distance_m",
        "p75_route_distance_m",
        "p90_route_distance_m",
        zero("bookings_assigned_count").alias("bookings_assigned_count_request_anchor"),
        F.coalesce(F.col("sum_estimated_fare_eur"), F.lit(0.0)).alias(
            "sum_estimated_fare_eur_request_anchor"
        ),
        F.col("avg_estimated_fare_eur").alias("avg_estimated_fare_eur_request_anchor"),
        zero("bookings_assigned_from_offers").alias("bookings_assigned_from_offers_created_anchor"),
        zero("distinct_bookings_offered_count").alias("distinct_bookings_offered_created_anchor"),
        ratio(F.col("bookings_assigned_from_offers"), F.col("distinct_bookings_offered_count")).alias(
            "offer_to_booking_ratio_created_anchor"
        ),
        zero("same_day_conversions").alias("same_day_conversions"),
        ratio(F.col("same_day_conversions"), F.col("offers_sent")).alias("same_day_conversion_rate"),
    ]


def driver_activity_weekly_mart(spine: DataFrame, fct_rows: DataFrame, fct_booking: DataFrame, run: RunSettings) -> DataFrame:
    """The mart's measures per driver and week (from Monday), over the reportable days of each.

    Every offer and booking of the week counts, not the daily results: distinct
    bookings count once a week, and percentiles are exact. Reportable days are
    merged with the facts: a file of them is far smaller than its rows in memory,
    so Spark would take them for small enough to gather on one machine.
    """

    def weekly(rows: DataFrame, driver: str, ts: str) -> DataFrame:
        days = spine.select(F.col("driver_id").alias(driver), "date_key").hint("merge")
        return rows.join(days, [driver, "date_key"], "left_semi").withColumn("week_start_date", F.trunc(utc_date(F.col(ts)), "week"))

    keys = ("driver_id", "week_start_date")
    attributes = ("country", "receive_marketing", "date_registration", "driver_rating", "rating_count")
    weeks = spine.groupBy("driver_id", F.trunc("date_day", "week").alias("week_start_date"), *attributes).agg(F.count(F.lit(1)).alias("days"))
    offers = offer_measures(weekly(fct_rows, "driver_id", "created_date_ts"), keys)
    bookings = booking_measures(weekly(fct_booking, "accepted_driver_id", "request_date_ts"), keys)
    joined = weeks.join(offers, list(keys), "left").join(bookings, list(keys), "left")
    return joined.select(*keys, "days", *attributes, *activity_columns(), run_time(run).alias("_processed_at"))
