"""Silver: current state of each entity, with quarantines for what is rejected.

* Drivers and bookings keep the newest valid version per key.
* Bookings keep only an accepted driver that is empty or known.
* Offers are kept, never deduplicated, when both their booking and driver exist.

Rows that break a staging rule go to a rule quarantine; valid rows rejected by
deduplication or a key check go to a key quarantine. Each pair of outputs
splits its input exactly.

Scale notes. "Newest per key" is an aggregation (``max`` of a struct led by the
recency columns) rather than a window: Spark combines it map-side before the
shuffle, so a key holding a third of all rows never lands whole in one task.
Key checks are semi, anti or flagging left joins against the parent's key
column only. A booking without a driver joins on its own id in a key part the
parent never has, so the many unassigned bookings do not pile up in one
shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions.cleansing import first_match
from ridemart.functions.lineage import (
    LINEAGE,
    RAW_ROW_ID,
    RECENCY,
    run_columns,
    run_time,
    source_columns,
)
from ridemart.settings import RunSettings

DRIVER_ATTRIBUTES = (
    "driver_id",
    "date_registration",
    "driver_rating",
    "rating_count",
    "receive_marketing",
    "country",
)
BOOKING_ATTRIBUTES = (
    "booking_id",
    "request_date_ts",
    "status",
    "accepted_driver_id",
    "estimated_route_fare_eur",
)
OFFER_ATTRIBUTES = (
    "offer_id",
    "created_date_ts",
    "booking_id",
    "driver_id",
    "route_distance_m",
    "state",
    "driver_read",
)

DUPLICATE_DRIVER = (
    "DUPLICATE_DRIVER_ID_VARIANT",
    "same driver_id appears with different attribute values; kept latest in silver",
)
UNKNOWN_ACCEPTED_DRIVER = (
    "INVALID_ACCEPTED_DRIVER_FK",
    "accepted_driver_id not found in silver.drivers",
)
UNKNOWN_OFFER_PARENTS = {
    "both": (
        "INVALID_DRIVER_AND_BOOKING_FK",
        "driver_id not found in silver.drivers AND booking_id not found in silver.bookings",
    ),
    "driver": ("INVALID_DRIVER_FK", "driver_id not found in silver.drivers"),
    "booking": ("INVALID_BOOKING_FK", "booking_id not found in silver.bookings"),
}


# ---------------------------------------------------------------- building blocks


def newest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row of each group of ``keys`` (NULL keys group together).

    Aggregates ``max(struct(recency..., rest...))`` so partial aggregation runs
    before the shuffle. Lineage is unique per row, so ties cannot occur.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in RECENCY]
    newest = F.max(F.struct(*RECENCY, *rest)).alias("_newest")
    return df.groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"_newest.{c}").alias(c) for c in (*RECENCY, *rest)]
    ).select(*df.columns)


def valid_rows(stg: DataFrame, key: str) -> DataFrame:
    """Rows that break no rule and carry their key."""
    return stg.where(F.col("error_code").isNull() & F.col(key).isNotNull())


def rejected_rows(stg: DataFrame, raw_names: dict[str, str], run: RunSettings) -> DataFrame:
    """Rows that broke a rule, with the raw payload under its bronze names."""
    return stg.where(F.col("error_code").isNotNull()).select(
        *[F.col(src).alias(dst) for dst, src in raw_names.items()],
        "error_code",
        "error_detail",
        *LINEAGE,
        run_time(run).alias("_quarantined_at"),
    )


def keys_of(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """The key column of a parent table, for semi and anti joins."""
    return df.select(F.col(column).alias(alias or column))


# ---------------------------------------------------------------- drivers


def latest_drivers(stg_drivers: DataFrame) -> DataFrame:
    """Newest valid staging row per driver, with raw lineage."""
    valid = valid_rows(stg_drivers, "driver_id").select(*DRIVER_ATTRIBUTES, *LINEAGE)
    return newest_per_key(valid, ["driver_id"])


def silver_drivers(latest: DataFrame, run: RunSettings) -> DataFrame:
    return latest.select(*DRIVER_ATTRIBUTES, *source_columns(), *run_columns(run))


def quarantine_drivers_dup(stg_drivers: DataFrame, latest: DataFrame, run: RunSettings) -> DataFrame:
    """Older distinct versions of each driver, one row per version.

    Copies equal in all six typed columns collapse to their newest row; of the
    remaining versions, all but the driver's overall winner are output.
    """
    valid = valid_rows(stg_drivers, "driver_id").select(*DRIVER_ATTRIBUTES, *LINEAGE)
    versions = newest_per_key(valid, DRIVER_ATTRIBUTES)
    older = versions.join(latest.select(*RAW_ROW_ID), list(RAW_ROW_ID), "left_anti")
    return older.select(
        *DRIVER_ATTRIBUTES,
        *source_columns(),
        "_row_number",
        F.lit(DUPLICATE_DRIVER[0]).alias("error_code"),
        F.lit(DUPLICATE_DRIVER[1]).alias("error_detail"),
        *run_columns(run, with_lineage_run=False),
    )


def quarantine_drivers(stg_drivers: DataFrame, run: RunSettings) -> DataFrame:
    names = {
        "id": "driver_id",
        "date_registration": "date_registration_raw",
        "driver_rating": "driver_rating_raw",
        "rating_count": "rating_count_raw",
        "receive_marketing": "receive_marketing_raw",
        "country": "country_raw",
    }
    return rejected_rows(stg_drivers, names, run)


# ---------------------------------------------------------------- bookings

_BOOKING_RAW = {
    "id": "booking_id",
    "request_date": "request_date_raw",
    "status": "status_raw",
    "id_driver": "accepted_driver_id_raw",
    "estimated_route_fare": "estimated_route_fare_raw",
}


def latest_bookings(stg_bookings: DataFrame) -> DataFrame:
    """Newest valid staging row per booking (invalid rows never hide valid ones)."""
    cols = [*BOOKING_ATTRIBUTES, *_BOOKING_RAW.values(), *LINEAGE]
    valid = valid_rows(stg_bookings, "booking_id").select(*dict.fromkeys(cols))
    return newest_per_key(valid, ["booking_id"])


def with_driver_check(latest: DataFrame, drivers: DataFrame, flag: Column | None = None) -> DataFrame:
    """Bookings flagged ``_driver_known`` when their accepted driver is in ``drivers``.

    The flag is true, or the value that the driver has for ``flag``.

    The join key is ``(driver is NULL, coalesce(driver, booking_id))``. Parent
    rows always have ``False`` in the first part, so a booking without a driver
    never matches, and its key is its own booking id, so the many unassigned
    bookings spread over the shuffle instead of sharing one NULL key. Driver
    ids are unique in silver, so no booking is multiplied; one pass suffices.
    """
    accepted = F.col("accepted_driver_id")
    left = latest.select(
        "*",
        accepted.isNull().alias("_no_driver"),
        F.coalesce(accepted, F.col("booking_id")).alias("_driver_key"),
    )
    right = drivers.select(
        F.lit(False).alias("_no_driver"),
        F.col("driver_id").alias("_driver_key"),
        (F.lit(True) if flag is None else flag).alias("_driver_known"),
    )
    return left.join(right, ["_no_driver", "_driver_key"], "left").drop("_no_driver", "_driver_key")


def silver_bookings(latest: DataFrame, drivers: DataFrame, run: RunSettings) -> DataFrame:
    """Newest valid bookings whose accepted driver is empty or a known driver."""
    checked = with_driver_check(latest, drivers)
    kept = checked.where(F.col("accepted_driver_id").isNull() | F.col("_driver_known").isNotNull())
    return kept.select(*BOOKING_ATTRIBUTES, *source_columns(), *run_columns(run))


def quarantine_bookings_fk(latest: DataFrame, drivers: DataFrame, run: RunSettings) -> DataFrame:
    """Newest valid bookings naming a driver that silver does not know."""
    checked = with_driver_check(latest, drivers)
    unknown = checked.where(F.col("accepted_driver_id").isNotNull() & F.col("_driver_known").isNull())
    return unknown.select(
        *[F.col(src).alias(dst) for dst, src in _BOOKING_RAW.items()],
        F.lit(UNKNOWN_ACCEPTED_DRIVER[0]).alias("error_code"),
        F.lit(UNKNOWN_ACCEPTED_DRIVER[1]).alias("error_detail"),
        *LINEAGE,
        run_time(run).alias("_quarantined_at"),
    )


def quarantine_bookings(stg_bookings: DataFrame, run: RunSettings) -> DataFrame:
    return rejected_rows(stg_bookings, _BOOKING_RAW, run)


# ---------------------------------------------------------------- offers

_OFFER_RAW = {
    "id": "offer_id",
    "datecreated": "created_date_raw",
    "bookingid": "booking_id_raw",
    "driverid": "driver_id_raw",
    "routedistance": "route_distance_raw",
    "state": "state_raw",
    "driverread": "driver_read_raw",
}


def valid_offers(stg_offers: DataFrame) -> DataFrame:
    return valid_rows(stg_offers, "offer_id")


def unknown_keys(valid: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Each value of ``column`` that no parent row has, once; NULL is left out."""
    used = valid.where(F.col(column).isNotNull()).select(column).distinct()
    return used.join(keys_of(parents, column), column, "left_anti")


def silver_offers(
    stg_offers: DataFrame, drivers: DataFrame, bookings: DataFrame, run: RunSettings, unknown: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Valid offers whose booking and driver both exist in silver; repeats are kept.

    ``unknown`` are the stored ``unknown_keys`` of drivers and bookings. They are
    few, so with them offers needn't be shuffled to meet their parents.
    """
    if unknown is not None:
        named = valid_offers(stg_offers).where(F.col("booking_id").isNotNull() & F.col("driver_id").isNotNull())
        kept = named.join(unknown[0], "driver_id", "left_anti").join(unknown[1], "booking_id", "left_anti")
        return silver_offer_rows(kept, run)
    kept = (
        valid_offers(stg_offers)
        .join(keys_of(bookings, "booking_id"), "booking_id", "left_semi")
        .join(keys_of(drivers, "driver_id"), "driver_id", "left_semi")
    )
    return silver_offer_rows(kept, run)


def silver_offer_rows(valid: DataFrame, run: RunSettings) -> DataFrame:
    """Staged offer rows in the silver offer table's columns."""
    return valid.select(*OFFER_ATTRIBUTES, *source_columns(), *run_columns(run))


def quarantine_offers_fk(
    stg_offers: DataFrame, drivers: DataFrame, bookings: DataFrame, run: RunSettings, unknown: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Valid offers whose driver, booking or both are unknown, labelled by which; ``unknown`` as for ``silver_offers``."""
    listed = (drivers, bookings) if unknown is None else unknown
    flagged = (
        valid_offers(stg_offers)
        .join(listed[1].select("booking_id", F.lit(True).alias("_booking_listed")), "booking_id", "left")
        .join(listed[0].select("driver_id", F.lit(True).alias("_driver_listed")), "driver_id", "left")
    )
    no_booking = F.col("_booking_listed").isNull()
    no_driver = F.col("_driver_listed").isNull()
    if unknown is not None:
        no_booking, no_driver = ~no_booking | F.col("booking_id").isNull(), ~no_driver | F.col("driver_id").isNull()
    return _orphaned_offers(flagged, no_booking, no_driver, run)


def _orphaned_offers(offers: DataFrame, no_booking: Column, no_driver: Column, run: RunSettings) -> DataFrame:
    """Offers without a booking or driver as received, labelled by what is missing."""
    cases = [
        (no_booking & no_driver, UNKNOWN_OFFER_PARENTS["both"]),
        (no_driver, UNKNOWN_OFFER_PARENTS["driver"]),
        (no_booking, UNKNOWN_OFFER_PARENTS["booking"]),
    ]
    orphans = offers.where(no_booking | no_driver)
    return orphans.select(
        *[F.col(src).alias(dst) for dst, src in _OFFER_RAW.items()],
        first_match([(cond, code) for cond, (code, _) in cases]).alias("error_code"),
        first_match([(cond, detail) for cond, (_, detail) in cases]).alias("error_detail"),
        *LINEAGE,
        run_time(run).alias("_quarantined_at"),
    )


def _same_text(raw: str) -> Column:
    """The typed value of a raw offer column as text, which mostly equals the raw text."""
    typed = {"created_date_raw": "created_date_ts", "route_distance_raw": "route_distance_m"}
    return F.col(typed.get(raw, raw.removesuffix("_raw"))).cast("string")


def offers_with_parents(stg_offers: DataFrame, unknown_drivers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Valid offers with what all later tables need of their parents, so offers meet them only once.

    ``_booking_known`` and ``_driver_known`` are true or NULL; ``_booking_driver_id`` and
    ``_booking_request_ts`` come from the booking. ``unknown_drivers`` are the
    ``unknown_keys`` of drivers, a short list. Raw text is kept only where it
    differs from the typed value, as it would double the size of a row.
    """
    raw = [c for c in _OFFER_RAW.values() if c.endswith("_raw")]
    offers = valid_offers(stg_offers).select(
        *OFFER_ATTRIBUTES, *LINEAGE, *[F.when(~F.col(c).eqNullSafe(_same_text(c)), F.col(c)).alias(c) for c in raw]
    )
    booking = bookings.select(
        "booking_id",
        F.lit(True).alias("_booking_known"),
        F.col("accepted_driver_id").alias("_booking_driver_id"),
        F.col("request_date_ts").alias("_booking_request_ts"),
    )
    listed = unknown_drivers.select("driver_id", F.lit(True).alias("_driver_listed"))
    checked = offers.join(listed, "driver_id", "left").join(booking, "booking_id", "left")
    known = F.when(F.col("driver_id").isNotNull() & F.col("_driver_listed").isNull(), True)
    return checked.withColumn("_driver_known", known).drop("_driver_listed")


def offers_with_known_parents(checked: DataFrame) -> DataFrame:
    """Those of ``offers_with_parents`` whose booking and driver both exist."""
    return checked.where(F.col("_booking_known").isNotNull() & F.col("_driver_known").isNotNull())


def offers_with_unknown_parents(checked: DataFrame, run: RunSettings) -> DataFrame:
    """Those of ``offers_with_parents`` whose driver, booking or both are unknown, as in ``quarantine_offers_fk``."""
    raw = {c: F.coalesce(F.col(c), _same_text(c)) for c in _OFFER_RAW.values() if c.endswith("_raw")}
    return _orphaned_offers(checked.withColumns(raw), F.col("_booking_known").isNull(), F.col("_driver_known").isNull(), run)


def quarantine_offers(stg_offers: DataFrame, run: RunSettings) -> DataFrame:
    return rejected_rows(stg_offers, _OFFER_RAW, run)
