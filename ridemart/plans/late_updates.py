"""The driver-by-day mart after each daily load, touching only what the load changed.

Every typed row belongs to the load that brought it, and loads are numbered in
order of arrival. A version of a driver or booking holds from the load that made
it the newest until the load that replaced it; an offer counts while both its
parents are in silver. So each row of the mart's inputs is valid for a span of
loads, and a driver-day changes exactly where such a span begins or ends:

* an offer arrives, on time or late, or one of its parents does;
* a booking gets another driver, day or fare, or leaves silver;
* a driver's attributes or registration date change.

Only these driver-days are computed, each from the rows valid after that load,
and stored as updates. The mart after any load consists of the newest update of
each driver-day up to then. No load rewrites what earlier ones stored, and all
waiting loads are applied in one job, however many they are.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemart.functions.cleansing import date_key, utc_date
from ridemart.functions.lineage import RECENCY
from ridemart.operators import metrics, silver, staging, star
from ridemart.settings import RunSettings

KEYS = ("driver_id", "date_key", "load")
#: Columns that bound the loads after which a row is valid: from ``since`` on, before ``until``.
SPAN = ("since", "until")
#: End of what no load has replaced.
OPEN = 2**31 - 1


def numbered_loads(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """``_batch_id, load, begun_day`` of each load, numbered from 1 by its earliest ``_ingested_at``.

    One row per daily load comes back to the Spark driver, never the load's rows.
    """
    stamps = reduce(DataFrame.unionByName, (df.select("_batch_id", "_ingested_at") for df in raw.values()))
    begun = stamps.groupBy("_batch_id").agg(F.min("_ingested_at").alias("begun"))
    found = begun.select("_batch_id", utc_date(F.col("begun")).alias("day")).orderBy("begun", "_batch_id").collect()
    columns = [pa.array([r._batch_id for r in found], pa.string()), pa.array(range(1, len(found) + 1), pa.int32()), pa.array([r.day for r in found], pa.date32())]
    return spark.createDataFrame(pa.table(columns, names=["_batch_id", "load", "begun_day"]))


def version_spans(valid: DataFrame, key: str, attributes: tuple[str, ...]) -> DataFrame:
    """The values of ``attributes`` that each ``key`` had, with the loads they were valid for.

    ``valid`` has a ``load``. Rows are first reduced to the newest of each key and
    load, so no key brings more rows than there are loads into one task.
    """
    newest = valid.groupBy(key, "load").agg(F.max(F.struct(*RECENCY, *attributes)).alias("row"))
    loads = Window.partitionBy(key).orderBy("load")
    current = newest.select(key, "load", F.max("row").over(loads.rowsBetween(Window.unboundedPreceding, 0)).alias("row"))
    values = current.select(key, "load", F.struct(*(F.col(f"row.{c}").alias(c) for c in attributes)).alias("values"))
    marked = values.withColumn("same", F.lag("load").over(loads).isNotNull() & F.col("values").eqNullSafe(F.lag("values").over(loads)))
    return marked.where(~F.col("same")).select(
        key, "values.*", F.col("load").alias("since"), F.coalesce(F.lead("load").over(loads), F.lit(OPEN)).alias("until")
    )


def _reportable(ts: Column, run: RunSettings) -> Column:
    return utc_date(ts).between(F.lit(max(run.calendar_start, run.spine_start)), F.lit(min(run.calendar_end, run.spine_end)))


def _valid_after(touched: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
    """Touched driver-days with the ``rows`` of that driver and day that are valid after the load."""
    spans = rows.withColumnsRenamed({"driver_id": "_driver", "date_key": "_day"})
    of_day = (F.col("driver_id") == F.col("_driver")) & (F.col("date_key") == F.col("_day"))
    return touched.join(spans, of_day & (F.col("since") <= F.col("load")) & (F.col("load") < F.col("until")), how).drop("_driver", "_day", *SPAN)


def mart_updates(raw: dict[str, DataFrame], loads: DataFrame, run: RunSettings) -> DataFrame:
    """Every row of the mart that a load changed, as it was after that load.

    The mart's columns, ``load``, and ``next_load``, the next one that changed the
    row (NULL: none). Where a row left the mart, ``date_day`` is NULL.
    """
    stages = {"drivers": staging.stg_drivers, "bookings": staging.stg_bookings, "offers": staging.stg_offers}
    numbers = F.broadcast(loads.select("_batch_id", "load"))
    stg = {name: stage(raw[f"raw_{name}"]).join(numbers, "_batch_id") for name, stage in stages.items()}

    drivers = version_spans(silver.valid_rows(stg["drivers"], "driver_id"), "driver_id", silver.DRIVER_ATTRIBUTES[1:])
    known = drivers.groupBy("driver_id").agg(F.min("since").alias("known_since"))
    spine = metrics.spine_rows(drivers, run, SPAN)

    versions = version_spans(
        silver.valid_rows(stg["bookings"], "booking_id"), "booking_id", ("request_date_ts", "status", "accepted_driver_id", "estimated_route_fare_eur")
    )
    checked = silver.with_driver_check(versions, known, F.col("known_since"))
    in_silver = checked.where(F.col("accepted_driver_id").isNull() | F.col("_driver_known").isNotNull())
    day = utc_date(F.col("request_date_ts"))
    bookings = in_silver.where(star.in_calendar(day, run)).select(
        "booking_id", "accepted_driver_id", "request_date_ts", "estimated_route_fare_eur", date_key(day).alias("date_key"),
        F.greatest("since", "_driver_known").alias("since"), "until",
    ).where("since < until")

    sent = silver.valid_offers(stg["offers"]).where(_reportable(F.col("created_date_ts"), run)).join(known, "driver_id")
    paired = star.offers_with_booking(sent, bookings, SPAN)
    paired = paired.withColumn("since", F.greatest("since", "load", "known_since")).where("since < until")
    offers = star.fct_offer_rows(paired, run, SPAN)
    # Of a driver's offers for one version of a booking, the first is valid whenever another is.
    of_booking = Window.partitionBy("driver_id", "date_key", "booking_id", "until").orderBy("since")
    offers = offers.withColumn("_first_of_booking", F.row_number().over(of_booking) == 1)
    assigned = bookings.where(F.col("accepted_driver_id").isNotNull() & _reportable(F.col("request_date_ts"), run))
    assigned = assigned.withColumnRenamed("accepted_driver_id", "driver_id")

    bounds = [rows.select("driver_id", "date_key", F.explode(F.array(*SPAN)).alias("load")) for rows in (spine, offers, assigned)]
    touched = reduce(DataFrame.union, bounds).where(F.col("load") < OPEN).distinct()
    touched = touched.withColumn("next_load", F.lead("load").over(Window.partitionBy("driver_id", "date_key").orderBy("load")))

    keys = touched.select(*KEYS)
    fares = _valid_after(keys, assigned.select("driver_id", "date_key", "estimated_route_fare_eur", *SPAN))
    sums = metrics.booking_measures(fares.withColumnRenamed("driver_id", "accepted_driver_id"), KEYS)
    measures = metrics.offer_measures(_valid_after(keys, offers), KEYS, F.count_if("_first_of_booking"))
    return metrics.driver_activity_daily(_valid_after(touched, spine, "left"), measures, sums, run, KEYS, ("next_load",))


def mart_after(updates: DataFrame, load: int | None = None) -> DataFrame:
    """The mart after a load (None: the last): each driver-day's newest update by then, without rows that left."""
    newest = F.col("next_load").isNull()
    if load is not None:
        newest = (F.col("load") <= load) & (newest | (F.col("next_load") > load))
    return updates.where(newest & F.col("date_day").isNotNull()).drop("load", "next_load")


def figures_over_time(updates: DataFrame, loads: DataFrame) -> DataFrame:
    """Each day's totals in the mart as they stood after every day on which loads began.

    ``as_of_day, date_day``, five totals, and ``is_settled``: they are those of the
    last day from here on. Updates are first added up by the loads between which
    they held, so what is repeated for each day doesn't grow with the drivers.
    """
    days = loads.groupBy("begun_day").agg(F.max("load").alias("last")).orderBy("begun_day").collect()
    moments = F.array(*(F.struct(F.lit(d.begun_day).alias("day"), F.lit(d.last).alias("last")) for d in days)).cast("array<struct<day:date,last:int>>")
    totals = {
        "drivers": "drivers", "offers_sent": "offers_sent", "offers_accepted": "offers_accepted",
        "bookings_assigned": "bookings_assigned_count_request_anchor", "fare_eur": "sum_estimated_fare_eur_request_anchor",
    }
    held = updates.where(F.col("date_day").isNotNull()).withColumn("drivers", F.lit(1)).groupBy("date_day", "load", "next_load")
    spans = held.agg(*(F.sum(column).alias(name) for name, column in totals.items()))
    end = F.coalesce("next_load", F.lit(OPEN))
    seen = spans.withColumn("as_of", F.explode(F.filter(moments, lambda m: (m.last >= F.col("load")) & (m.last < end))))
    figures = seen.groupBy(F.col("as_of.day").alias("as_of_day"), "date_day").agg(*(F.sum(name).alias(name) for name in totals))

    of_day = Window.partitionBy("date_day").orderBy(F.desc("as_of_day"))
    final = F.first(F.struct("as_of_day", *totals)).over(of_day)
    same = [final[name] == F.col(name) for name in totals if name != "fare_eur"]
    same += [F.abs(final["fare_eur"] - F.col("fare_eur")) < 0.005, final["as_of_day"] == F.lit(days[-1].begun_day if days else None)]
    compared = figures.withColumn("same", reduce(Column.__and__, same))
    return compared.select("as_of_day", "date_day", *totals, F.min("same").over(of_day).alias("is_settled"))
