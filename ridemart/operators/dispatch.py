"""How bookings found their drivers, and when drivers worked."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Longest pause between two offers of one shift.
PAUSE = timedelta(minutes=60)


def fct_booking_dispatch(fct_rows: DataFrame, fct_booking: DataFrame) -> DataFrame:
    """Each booking's way from request over offers to its driver.

    ``fct_rows`` are offer-fact rows with their booking's driver
    (``ridemart.operators.star.fct_offer_rows``). Offers sent again count once.
    Without offers, counts are 0 and times NULL.
    """
    accepted = fct_rows.where("is_accepted").groupBy("booking_id").agg(F.min("created_date_ts").alias("accepted_offer_ts"))
    offers = fct_rows.join(accepted, "booking_id", "left")
    before = F.col("accepted_offer_ts").isNull() | (F.col("created_date_ts") < F.col("accepted_offer_ts"))
    found = offers.groupBy("booking_id").agg(
        F.count_distinct("offer_id").alias("offers"),
        F.count_distinct("driver_id").alias("drivers_offered"),
        F.min("created_date_ts").alias("first_offer_ts"),
        F.first("accepted_offer_ts").alias("accepted_offer_ts"),
        F.count_distinct(F.when(before, F.col("driver_id"))).alias("drivers_before_acceptance"),
        F.count_distinct(F.when(F.col("is_accepted"), F.col("driver_id"))).alias("accepting_drivers"),
        F.bool_or(F.col("is_accepted") & (F.col("driver_id") == F.col("_booking_driver_id"))).alias("by_assigned"),
    )
    waited = F.unix_micros("accepted_offer_ts") - F.unix_micros("request_date_ts")
    zero = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return fct_booking.join(found, "booking_id", "left").select(
        "booking_id",
        "date_key",
        "booking_status_key",
        "accepted_driver_id",
        zero("offers"),
        zero("drivers_offered"),
        "first_offer_ts",
        "accepted_offer_ts",
        F.floor(waited / 1_000_000).cast("bigint").alias("seconds_to_accepted_offer"),
        zero("drivers_before_acceptance"),
        zero("accepting_drivers"),
        F.when(F.col("accepted_driver_id").isNotNull(), F.coalesce("by_assigned", F.lit(False))).alias("assigned_driver_accepted"),
    )


def driver_shifts(fct_offer: DataFrame, fct_booking: DataFrame, pause: timedelta = PAUSE) -> DataFrame:
    """Each driver's shifts: offers with no more than ``pause`` between one and the next.

    Offers are first added up by stretches of time as long as the pause. Two
    offers of one stretch always share a shift, so shifts are told from
    stretches alone, and a driver with very many offers brings no more rows
    into one task than there are stretches.
    """
    micros = pause // timedelta(microseconds=1)
    offers = fct_offer.withColumn("stretch", F.unix_micros("created_date_ts") - F.pmod(F.unix_micros("created_date_ts"), F.lit(micros)))
    stretches = offers.groupBy("driver_id", "stretch").agg(
        F.min("created_date_ts").alias("first"),
        F.max("created_date_ts").alias("last"),
        F.count(F.lit(1)).alias("sent"),
        F.count_if("is_accepted").alias("accepted"),
    )
    in_order = Window.partitionBy("driver_id").orderBy("stretch")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    started = stretches.withColumn("start", F.when(gap.isNull() | (gap > micros), F.col("first")))
    of_shift = started.withColumn("shift_start", F.last("start", ignorenulls=True).over(in_order)).drop("start")
    shifts = of_shift.groupBy("driver_id", "shift_start").agg(
        F.max("last").alias("shift_end"), F.sum("sent").alias("offers_sent"), F.sum("accepted").alias("offers_accepted")
    )

    fares = fct_booking.select("booking_id", F.col("accepted_driver_id").alias("driver_id"), "estimated_route_fare_eur")
    # Most offers win no booking, so repeats are dropped only after the join.
    won = offers.select("driver_id", "stretch", "booking_id").join(fares, ["booking_id", "driver_id"]).distinct()
    won = won.join(of_shift.select("driver_id", "stretch", "shift_start"), ["driver_id", "stretch"])
    won = won.select("driver_id", "shift_start", "booking_id", "estimated_route_fare_eur").distinct()
    earned = won.groupBy("driver_id", "shift_start").agg(
        F.count(F.lit(1)).alias("bookings_assigned"), F.sum("estimated_route_fare_eur").alias("fare_eur")
    )

    hours = lambda start, end: (F.unix_micros(end) - F.unix_micros(start)) / 3_600_000_000
    before = F.lag("shift_end").over(Window.partitionBy("driver_id").orderBy("shift_start"))
    return shifts.withColumn("rested_from", before).join(earned, ["driver_id", "shift_start"], "left").select(
        "driver_id",
        "shift_start",
        "shift_end",
        hours("shift_start", "shift_end").alias("hours"),
        hours("rested_from", "shift_start").alias("rest_hours"),
        "offers_sent",
        "offers_accepted",
        F.coalesce("bookings_assigned", F.lit(0).cast("bigint")).alias("bookings_assigned"),
        F.coalesce("fare_eur", F.lit(0.0)).alias("fare_eur"),
    )
