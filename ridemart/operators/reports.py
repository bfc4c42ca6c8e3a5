"""Reports over the built tables: reconciliations, roll-ups, funnels and load audits.

Roll-ups of the mart derive the rating bucket and ISO week from columns the mart
already carries, which gives the same rows as pairing with the dimension but
without a join. Per-booking counts are aggregated before they meet the booking
fact, so every join here has at most one row per key on each side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions.cleansing import ratio, utc_date
from ridemart.operators.star import INVALID_FACT_BOOKING, in_calendar, offers_with_booking, rating_bucket
from ridemart.settings import RunSettings

Tables = Callable[[str], DataFrame]

RAW_TO_TABLES = {
    "raw_drivers": ("silver_drivers", "quarantine_drivers", "quarantine_drivers_dup"),
    "raw_bookings": ("silver_bookings", "quarantine_bookings", "quarantine_bookings_fk"),
    "raw_offers": ("silver_offers", "quarantine_offers", "quarantine_offers_fk"),
}

RECONCILED_TABLES = tuple(t for group in RAW_TO_TABLES.values() for t in group)
GOLD_RECONCILED_TABLES = (
    "silver_bookings",
    "fct_booking",
    "silver_offers",
    "fct_offer",
    "quarantine_offer_invalid_booking",
)

QUARANTINES = (
    "quarantine_drivers",
    "quarantine_bookings",
    "quarantine_offers",
    "quarantine_drivers_dup",
    "quarantine_bookings_fk",
    "quarantine_offers_fk",
    "quarantine_offer_invalid_booking",
)


def _count_rows(df: DataFrame, group: str, metric: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(group).alias("_group"), F.lit(metric).alias("_metric"), "n"
    )


def _pivot(parts: list[DataFrame], metrics: list[str], group_name: str, order: list[str]) -> DataFrame:
    """Turn (group, metric, n) rows into one row per group with a column per metric."""
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    wide = rows.groupBy("_group").agg(
        *[F.sum(F.when(F.col("_metric") == m, F.col("n")).otherwise(0)).cast("bigint").alias(m) for m in metrics]
    )
    rank = F.array_position(F.array(*[F.lit(g) for g in order]), F.col("_group"))
    return wide.orderBy(rank).select(F.col("_group").alias(group_name), *metrics)


def raw_row_reconciliation(tables: Tables) -> DataFrame:
    """Where every raw row went: silver, a rule quarantine, a key quarantine, or dropped."""
    parts = []
    for raw, (silver, rule_q, key_q) in RAW_TO_TABLES.items():
        parts += [
            _count_rows(tables(raw), raw, "raw_rows"),
            _count_rows(tables(silver), raw, "silver_rows"),
            _count_rows(tables(rule_q), raw, "rule_quarantine_rows"),
            _count_rows(tables(key_q), raw, "key_quarantine_rows"),
        ]
    metrics = ["raw_rows", "silver_rows", "rule_quarantine_rows", "key_quarantine_rows"]
    wide = _pivot(parts, metrics, "table_name", list(RAW_TO_TABLES))
    dropped = F.col("raw_rows") - F.col("silver_rows") - F.col("rule_quarantine_rows") - F.col(
        "key_quarantine_rows"
    )
    return wide.select("table_name", *metrics, dropped.alias("dropped_rows"))


def gold_reconciliation(tables: Tables, run: RunSettings) -> DataFrame:
    """Silver bookings and offers split into fact rows, gold quarantine and out-of-calendar rows."""
    bookings = tables("silver_bookings")
    outside_bookings = bookings.where(~in_calendar(utc_date(F.col("request_date_ts")), run))
    paired = offers_with_booking(tables("silver_offers"), tables("fct_booking"))
    outside_offers = paired.where(~in_calendar(utc_date(F.col("created_date_ts")), run))
    parts = [
        _count_rows(bookings, "bookings", "silver_rows"),
        _count_rows(tables("fct_booking"), "bookings", "fact_rows"),
        _count_rows(outside_bookings, "bookings", "outside_calendar_rows"),
        _count_rows(tables("silver_offers"), "offers", "silver_rows"),
        _count_rows(tables("fct_offer"), "offers", "fact_rows"),
        _count_rows(tables("quarantine_offer_invalid_booking"), "offers", "quarantine_rows"),
        _count_rows(outside_offers, "offers", "outside_calendar_rows"),
    ]
    metrics = ["silver_rows", "fact_rows", "quarantine_rows", "outside_calendar_rows"]
    return _pivot(parts, metrics, "table_name", ["bookings", "offers"])


def quarantine_reason_summary(tables: Tables) -> DataFrame:
    """Quarantined rows per quarantine table and reason code."""
    out = None
    for name in QUARANTINES:
        part = (
            tables(name)
            .groupBy("error_code")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "error_code", "row_count")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _activity(group: list) -> list:
    return [
        F.count(F.lit(1)).alias("drivers"),
        F.count_if(F.col("offers_sent") > 0).alias("active_drivers"),
        F.sum("offers_sent").cast("bigint").alias("offers_sent"),
        F.sum("offers_accepted").cast("bigint").alias("offers_accepted"),
        F.sum("bookings_assigned_count_request_anchor").cast("bigint").alias("bookings_assigned"),
        F.sum("sum_estimated_fare_eur_request_anchor").alias("fare_eur"),
    ]


def _with_acceptance(df: DataFrame) -> DataFrame:
    return df.withColumn("acceptance_rate", ratio(F.col("offers_accepted"), F.col("offers_sent")))


def country_daily_activity(mart: DataFrame) -> DataFrame:
    """Mart activity per driver country (as stored; NULL is a group) and day."""
    return _with_acceptance(mart.groupBy("country", "date_key").agg(*_activity([])))


def rating_bucket_daily_activity(mart: DataFrame) -> DataFrame:
    """Mart activity per driver rating bucket (unrated drivers form NULL) and day."""
    bucketed = mart.withColumn("rating_bucket", rating_bucket(F.col("driver_rating")))
    return _with_acceptance(bucketed.groupBy("rating_bucket", "date_key").agg(*_activity([])))


def weekly_driver_activity(mart: DataFrame) -> DataFrame:
    """Each driver's mart activity per ISO week (keyed by the week's Monday)."""
    weekly = mart.withColumn("week_start_date", F.trunc(F.col("date_day"), "week"))
    agg = weekly.groupBy("driver_id", "week_start_date").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("offers_sent") > 0).alias("active_days"),
        F.sum("offers_sent").cast("bigint").alias("offers_sent"),
        F.sum("offers_accepted").cast("bigint").alias("offers_accepted"),
        F.sum("same_day_conversions").cast("bigint").alias("same_day_conversions"),
        F.sum("bookings_assigned_count_request_anchor").cast("bigint").alias("bookings_assigned"),
        F.sum("sum_estimated_fare_eur_request_anchor").alias("fare_eur"),
    )
    return _with_acceptance(agg)


def booking_status_daily_summary(fct_booking: DataFrame, dim_booking_status: DataFrame) -> DataFrame:
    """Bookings per request day and status, with assignment and fares."""
    per_key = fct_booking.groupBy("date_key", "booking_status_key").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("accepted_driver_id").isNotNull()).alias("assigned_bookings"),
        F.sum("estimated_route_fare_eur").alias("fare_sum_eur"),
        F.avg("estimated_route_fare_eur").alias("avg_fare_eur"),
    )
    return per_key.join(dim_booking_status, "booking_status_key", "inner").select(
        "date_key", "booking_status", "bookings", "assigned_bookings", "fare_sum_eur", "avg_fare_eur"
    )


def _offers_per_booking(fct_offer: DataFrame) -> DataFrame:
    return fct_offer.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("_offers"), F.count_if(F.col("is_accepted")).alias("_accepted")
    )


def daily_marketplace_funnel(fct_booking: DataFrame, fct_offer: DataFrame) -> DataFrame:
    """Per booking request day: bookings, offered bookings, offers, accepted offers, assignments."""
    per_booking = fct_booking.select("booking_id", "date_key", "accepted_driver_id").join(
        _offers_per_booking(fct_offer), "booking_id", "left"
    )
    day = per_booking.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("_offers").isNotNull()).alias("offered_bookings"),
        F.coalesce(F.sum("_offers"), F.lit(0)).cast("bigint").alias("offers"),
        F.coalesce(F.sum("_accepted"), F.lit(0)).cast("bigint").alias("accepted_offers"),
        F.count_if(F.col("accepted_driver_id").isNotNull()).alias("assigned_bookings"),
    )
    return day.select(
        "*",
        ratio(F.col("offered_bookings"), F.col("bookings")).alias("offer_fill_rate"),
        ratio(F.col("assigned_bookings"), F.col("bookings")).alias("assignment_rate"),
    )


def offers_per_booking_profile(fct_booking: DataFrame, fct_offer: DataFrame) -> DataFrame:
    """How many bookings received each number of offers (zero included)."""
    per_booking = fct_booking.select("booking_id", "accepted_driver_id").join(
        _offers_per_booking(fct_offer), "booking_id", "left"
    )
    return per_booking.groupBy(
        F.coalesce(F.col("_offers"), F.lit(0)).cast("bigint").alias("offers_per_booking")
    ).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("accepted_driver_id").isNotNull()).alias("assigned_bookings"),
    )


def offer_response_time_profile(fct_booking: DataFrame, fct_offer: DataFrame) -> DataFrame:
    """Per booking request day: offers by whole seconds since the request, and the share sent by then.

    An offer before the request counts with negative seconds.
    """
    requests = fct_booking.select("booking_id", "date_key", "request_date_ts")
    waited = F.unix_micros("created_date_ts") - F.unix_micros("request_date_ts")
    per_second = (
        fct_offer.select("booking_id", "created_date_ts").join(requests, "booking_id")
        .groupBy("date_key", F.floor(waited / 1_000_000).alias("response_seconds"))
        .agg(F.count(F.lit(1)).alias("offers"))
    )
    day = Window.partitionBy("date_key")
    so_far = day.orderBy("response_seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_second.withColumn("share_within", F.sum("offers").over(so_far) / F.sum("offers").over(day))


def bronze_load_audit(staged: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and load: files, rows, load times and rows rejected by staging.

    ``staged`` maps each raw table name to its staging result (one row per raw row).
    """
    out = None
    for raw, stg in staged.items():
        part = stg.groupBy("_batch_id").agg(
            F.countDistinct("_source_uri").alias("files"),
            F.count(F.lit(1)).alias("row_count"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
            F.count_if(F.col("error_code").isNotNull()).alias("rejected_rows"),
        )
        part = part.select(F.lit(raw).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def late_arrival_profile(stg_bookings: DataFrame, stg_offers: DataFrame) -> DataFrame:
    """Rows per table and days between the event's UTC date and its load's UTC date."""

    def lateness(df: DataFrame, ts: str, name: str) -> DataFrame:
        days = F.datediff(utc_date(F.col("_ingested_at")), utc_date(F.col(ts))).cast("int")
        return (
            df.where(F.col(ts).isNotNull())
            .groupBy(days.alias("lateness_days"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "lateness_days", "row_count")
        )

    return lateness(stg_bookings, "request_date_ts", "raw_bookings").unionByName(
        lateness(stg_offers, "created_date_ts", "raw_offers")
    )


GOLD_QUARANTINE = "quarantine_offer_invalid_booking"

# The column with the load time of each quarantine table's rows.
QUARANTINE_LOAD_TIME = {
    "quarantine_drivers": "_ingested_at",
    "quarantine_bookings": "_ingested_at",
    "quarantine_offers": "_ingested_at",
    "quarantine_drivers_dup": "_bronze_ingested_at",
    "quarantine_bookings_fk": "_ingested_at",
    "quarantine_offers_fk": "_ingested_at",
    GOLD_QUARANTINE: "_bronze_ingested_at",
}


def quarantine_trend_daily(tables: Tables) -> DataFrame:
    """Quarantined rows per quarantine table, reason code and UTC load day.

    A source that starts sending bad rows shows up as a jump on its load day.
    The gold quarantine carries no load time, so its rows are taken from the
    silver offers, of which it is the part without a booking in the fact.
    """
    orphans = tables("silver_offers").join(tables("fct_booking").select("booking_id"), "booking_id", "left_anti")
    rows = {name: tables(name) for name in QUARANTINE_LOAD_TIME if name != GOLD_QUARANTINE}
    rows[GOLD_QUARANTINE] = orphans.withColumn("error_code", F.lit(INVALID_FACT_BOOKING[0]))
    out = None
    for name, loaded in QUARANTINE_LOAD_TIME.items():
        part = (
            rows[name]
            .groupBy("error_code", utc_date(F.col(loaded)).alias("load_date"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "error_code", "load_date", "row_count")
        )
        out = part if out is None else out.unionByName(part)
    return out
