"""Tables and reports that follow records over time: driver versions, retention, lost records."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions.lineage import RECENCY
from ridemart.operators import silver
from ridemart.settings import RunSettings


def dim_driver_history(stg_drivers: DataFrame) -> DataFrame:
    """Every version of each driver's attributes with the time it was valid.

    Of a driver's valid rows in one file load only the newest counts, so the
    rows to compare are at most the number of loads, however often a driver was
    sent. A version starts where the attributes differ from the row before, so
    unchanged records add nothing and values that return start a new version.
    """
    attributes = [c for c in silver.DRIVER_ATTRIBUTES if c != "driver_id"]
    valid = silver.valid_rows(stg_drivers, "driver_id").select(*silver.DRIVER_ATTRIBUTES, *RECENCY, F.col("_ingested_at").alias("valid_from"))
    sent = silver.newest_per_key(valid, ["driver_id", "valid_from"])
    in_order = Window.partitionBy("driver_id").orderBy("valid_from")
    values = F.struct(*attributes)
    starts = sent.withColumn("_same", values.eqNullSafe(F.lag(values).over(in_order))).where(~F.col("_same"))
    valid_to = F.lead("valid_from").over(in_order)
    return starts.select(
        "driver_id",
        F.row_number().over(in_order).alias("version"),
        *attributes,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def driver_retention_weekly(fct_offer: DataFrame, dim_driver: DataFrame, run: RunSettings) -> DataFrame:
    """Drivers newly active, retained, returning and lapsed, per country and week.

    A driver is active in a week with at least one accepted offer. Only one row
    per driver and week is compared, so repeated offers change nothing.
    """
    week = F.trunc(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), "week")
    active = fct_offer.where("is_accepted").select("driver_id", week.alias("week")).distinct()
    by_driver = Window.partitionBy("driver_id").orderBy("week")
    placed = active.join(dim_driver.select("driver_id", "country"), "driver_id").select(
        "country", "week",
        F.datediff("week", F.lag("week").over(by_driver)).alias("pause"),
        F.datediff(F.lead("week").over(by_driver), "week").alias("until_next"),
    )
    last_week = F.trunc(F.lit(run.calendar_end), "week")
    lapsed = placed.where((F.coalesce("until_next", F.lit(0)) != 7) & (F.col("week") < last_week))
    pause = F.col("pause")
    kinds = {
        "active_drivers": F.lit(True), "new_drivers": pause.isNull(), "retained_drivers": pause == 7, "returning_drivers": pause > 7,
    }
    rows = placed.select("country", "week", *(F.coalesce(c, F.lit(False)).alias(name) for name, c in kinds.items()), F.lit(False).alias("lapsed_drivers"))
    gone = lapsed.select("country", F.date_add("week", 7).alias("week"), *(F.lit(False).alias(name) for name in kinds), F.lit(True).alias("lapsed_drivers"))
    return (
        rows.unionByName(gone)
        .groupBy("country", F.col("week").alias("week_start_date"))
        .agg(*(F.count_if(name).alias(name) for name in (*kinds, "lapsed_drivers")))
    )


#: Raw table, silver table with its key, and the quarantines that hold its rejected rows.
RECORDS = {
    "raw_drivers": ("silver_drivers", "driver_id", ("quarantine_drivers",)),
    "raw_bookings": ("silver_bookings", "booking_id", ("quarantine_bookings", "quarantine_bookings_fk")),
    "raw_offers": ("silver_offers", "offer_id", ("quarantine_offers", "quarantine_offers_fk")),
}
LOST_RECORDS_TABLES = tuple(t for silver_table, _, rejected in RECORDS.values() for t in (silver_table, *rejected))


def lost_records(tables: Callable[[str], DataFrame]) -> DataFrame:
    """Records of which no version reached silver, with the reason and place of the newest rejected row.

    An id that is NULL, blank or the word 'null' names no record.
    """
    found = []
    for raw, (silver_table, key, quarantines) in RECORDS.items():
        named = F.lower(F.trim("id")).isin("", "null") == F.lit(False)
        known = tables(silver_table).select(F.col(key).alias("id")).distinct()
        rejected = reduce(DataFrame.unionByName, (tables(q).select("id", *RECENCY, "error_code") for q in quarantines))
        lost = silver.newest_per_key(rejected.where(named).join(known, "id", "left_anti"), ["id"])
        sent = tables(raw).where(named).groupBy("id").agg(F.count(F.lit(1)).alias("raw_rows"))
        found.append(
            lost.join(sent, "id").select(
                F.lit(raw).alias("table_name"), F.col("id").alias("record_id"), "raw_rows", "error_code", "_batch_id", "_source_uri", "_row_number"
            )
        )
    return reduce(DataFrame.unionByName, found)
