"""Daily loads applied to, or taken out of, tables that are kept between runs.

The tables of a full rebuild are kept in parts: bookings and what is derived
from them by request day, offers by offer day, rejected rows by load. A run
finds out which parts its loads can change, builds those anew from stored
tables, and leaves all others where they are. A snapshot lists the parts that
make up each table, and the loads they hold. It is written last, so a run
changes all tables at once or, if it stops half-way, none.

Besides the published tables a snapshot keeps what the next load needs and no
table shows: every version of each driver, the newest record of each booking
whether its driver is known or not, and all valid offers.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce
from threading import Lock
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions.cleansing import date_key, utc_date
from ridemart.functions.lineage import LINEAGE
from ridemart.operators import silver, staging
from ridemart.plans.build import STORED_TABLES, Build, prepare_session
from ridemart.plans.store import TableStore
from ridemart.schemas import schema_of
from ridemart.settings import RunSettings

WHOLE = "all"
#: Tables written at a time; one small table alone leaves most of a cluster idle.
WRITERS = 6
#: Columns that say which run wrote a row.
RUN_COLUMNS = ("_processed_at", "_quarantined_at", "_dbt_invocation_id", "_openlineage_run_id")


def _day(ts: Column) -> Column:
    return date_key(utc_date(ts))


def part_of(table: str) -> Column | None:
    """The part that a row of ``table`` belongs to; None for a table that is kept whole."""
    by_column = {
        "quarantine_drivers": "_batch_id", "quarantine_bookings": "_batch_id", "quarantine_offers": "_batch_id",
        "latest_bookings": "request_date_ts", "silver_bookings": "request_date_ts",
        "valid_offers": "created_date_ts", "silver_offers": "created_date_ts", "quarantine_offer_invalid_booking": "created_date_ts",
        "quarantine_bookings_fk": "request_date", "quarantine_offers_fk": "datecreated",
    }
    column = by_column.get(table) or ("date_key" if table in DAILY else None)
    if column is None:
        return None
    if column.endswith("_ts"):
        return _day(F.col(column))
    return _day(F.col(column).try_cast("timestamp")) if column in ("request_date", "datecreated") else F.col(column)


OF_BOOKING_FACTS = ("agg_driver_booking_request_daily", "agg_driver_booking_daily", "agg_driver_booking_status_daily")
OF_OFFER_MEASURES = ("agg_driver_offer_daily", "agg_driver_offer_created_daily", "agg_driver_same_day_conversion")
DAILY = {"fct_booking", *OF_BOOKING_FACTS, "fact_offers", "fct_offer", "offer_measures", *OF_OFFER_MEASURES, "driver_activity_daily"}


@dataclass
class Snapshot:
    """Loads applied so far, and the folder of every part of every table."""

    number: int = 0
    loads: set[str] = field(default_factory=set)
    parts: dict[tuple[str, str], str] = field(default_factory=dict)


class KeptTables:
    """All tables of a warehouse folder, kept up to date load by load."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], root: str, run: RunSettings):
        prepare_session(spark)
        self.spark, self.raw, self.run = spark, raw, run
        self.store = TableStore(spark, root)
        self.root = self.store.root
        self._schemas: dict = {}
        self._listing = Lock()
        self.now = self._latest_snapshot()

    # ------------------------------------------------------------ snapshots

    def _folders(self, path: str) -> list[str]:
        fs, p = self.store._fs_path(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []

    def _latest_snapshot(self) -> Snapshot:
        complete = [n for n in self._folders(f"{self.root}/snapshots") if self.store.path_exists(f"{self.root}/snapshots/{n}/_SUCCESS")]
        if not complete:
            return Snapshot()
        rows = self.spark.read.parquet(f"{self.root}/snapshots/{complete[-1]}").collect()
        found = Snapshot(int(complete[-1]))
        for r in rows:
            if r.path is None:
                found.loads.add(r.part)
            else:
                found.parts[r.table_name, r.part] = r.path
        return found

    def _commit(self, after: Snapshot) -> None:
        rows = [("load", load, None) for load in sorted(after.loads)]
        rows += [(table, part, path) for (table, part), path in sorted(after.parts.items())]
        columns = [pa.array(c, pa.string()) for c in zip(*rows, strict=True)]
        listed = self.spark.createDataFrame(pa.table(columns, names=["table_name", "part", "path"]))
        listed.coalesce(1).write.parquet(f"{self.root}/snapshots/{after.number:08d}")
        self.now = after

    def _empty(self, schema) -> DataFrame:
        return self.spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))

    def schema(self, table: str):
        """Columns of a published table or of what is kept beside them."""
        kept = {
            "driver_versions": "_latest_drivers", "latest_bookings": "_latest_bookings", "valid_offers": "stg_offers",
            "fact_offers": "_fct_offer_rows", "offer_measures": "_offer_measures",
        }
        if table not in kept:
            return schema_of(table)
        if not self._schemas:
            build = Build(self.spark, {n: self._empty(schema_of(n)) for n in self.raw}, self.run)
            self._schemas = {name: build.table(planned).schema for name, planned in kept.items()}
        return self._schemas[table]

    def read(self, table: str, parts: Iterable[str] | None = None, snapshot: Snapshot | None = None) -> DataFrame:
        """A table as it stands in the snapshot; only ``parts``, if given."""
        chosen = None if parts is None else set(parts)
        snapshot = snapshot or self.now
        paths = [path for (name, part), path in snapshot.parts.items() if name == table and (chosen is None or part in chosen)]
        schema = self.schema(table)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self._empty(schema)

    def _write(self, after: Snapshot, table: str, rows: DataFrame, touched: set[str] | None) -> None:
        """Store ``rows`` as the new content of the parts ``touched`` (None: of the whole table)."""
        folder = f"{self.root}/parts/{after.number:08d}-{self.run.run_id}/{table}"
        part = part_of(table)
        if part is None:
            rows.write.parquet(folder)
            with self._listing:
                after.parts[table, WHOLE] = folder
            return
        rows = rows.withColumn("_part", F.coalesce(part.cast("string"), F.lit("none"))).hint("rebalance", "_part")
        rows.write.partitionBy("_part").parquet(folder)
        written = {unquote(name.removeprefix("_part=")): f"{folder}/{name}" for name in self._folders(folder)}
        with self._listing:
            for key in [k for k in after.parts if k[0] == table and (touched is None or k[1] in touched)]:
                del after.parts[key]
            after.parts.update({(table, part): path for part, path in written.items()})

    def _write_all(self, after: Snapshot, tables: dict[str, DataFrame], touched: set[str] | None) -> None:
        """Store tables that don't read each other, several at a time."""
        with ThreadPoolExecutor(WRITERS) as pool:
            list(pool.map(lambda name: self._write(after, name, tables[name], touched), tables))

    # ------------------------------------------------------------ runs

    def _begun(self) -> DataFrame:
        """Each load with the moment of its first row in any of the raw tables."""
        stamps = reduce(DataFrame.unionByName, (df.select("_batch_id", "_ingested_at") for df in self.raw.values()))
        return stamps.groupBy("_batch_id").agg(F.min("_ingested_at").alias("begun"))

    def new_loads(self, before: datetime | None = None) -> list[str]:
        """Loads that no run applied yet, of those begun before a moment."""
        found = self._begun() if before is None else self._begun().where(F.col("begun") < F.lit(before))
        return sorted({r[0] for r in found.select("_batch_id").collect()} - self.now.loads)

    def loads_of(self, day: date) -> list[str]:
        """Loads begun on a day (UTC)."""
        return sorted(r[0] for r in self._begun().where(utc_date(F.col("begun")) == F.lit(day)).select("_batch_id").collect())

    def apply(self, loads: list[str]) -> DataFrame:
        """Add loads to all tables; report what changed. Loads that are in them already change nothing."""
        return self._change(sorted(set(loads) - self.now.loads), adding=True)

    def withdraw(self, loads: list[str]) -> DataFrame:
        """Take loads out of all tables, as if they had never arrived; report what changed."""
        return self._change(sorted(set(loads) & self.now.loads), adding=False)

    def _change(self, loads: list[str], adding: bool) -> DataFrame:
        before = self.now
        if loads:
            applied = before.loads | set(loads) if adding else before.loads - set(loads)
            after = Snapshot(before.number + 1, applied, dict(before.parts))
            self._update(after, loads, adding)
            self._commit(after)
        return self.changes(before, self.now)

    def _staged(self, loads: Iterable[str]) -> dict[str, DataFrame]:
        chosen = F.col("_batch_id").isin(sorted(loads))
        stages = {"drivers": staging.stg_drivers, "bookings": staging.stg_bookings, "offers": staging.stg_offers}
        return {name: stage(self.raw[f"raw_{name}"].where(chosen)) for name, stage in stages.items()}

    def _days(self, table: str, *rows: DataFrame) -> set[str]:
        """Parts of ``table`` that hold one of ``rows``, one short list of days."""
        part = F.coalesce(part_of(table).cast("string"), F.lit("none")).alias("part")
        return {r.part for r in reduce(DataFrame.union, (r.select(part) for r in rows)).distinct().collect()}

    def _update(self, after: Snapshot, loads: list[str], adding: bool) -> None:
        """Build every part anew that ``loads`` can change.

        Records that a load brought are merged into the kept ones when it is
        added. When it is taken out, the same records are found again in the
        raw rows of the other loads, so superseded versions return.
        """
        run, old = self.run, after.parts.copy()
        before = Snapshot(after.number - 1, set(), old)
        first = not old
        load = self._staged(loads)
        left = None if adding else self._staged(after.loads)
        publish = lambda build, names, touched: self._write_all(after, {n: build.table(n) for n in names}, touched)

        # Drivers: a small table, kept whole.
        drivers = silver.valid_rows(load["drivers"], "driver_id").select("driver_id").distinct()
        valid = silver.valid_rows(load["drivers"] if adding else left["drivers"].join(drivers, "driver_id", "left_semi"), "driver_id")
        kept = self.read("driver_versions", snapshot=before)
        kept = kept if adding else kept.join(drivers, "driver_id", "left_anti")
        versions = kept.select(*silver.DRIVER_ATTRIBUTES, *LINEAGE).unionByName(valid.select(*silver.DRIVER_ATTRIBUTES, *LINEAGE))
        self._write(after, "driver_versions", silver.newest_per_key(versions, silver.DRIVER_ATTRIBUTES), None)
        build = Build(self.spark, {}, run)
        build.use("stg_drivers", self.read("driver_versions", snapshot=after).withColumn("error_code", F.lit(None).cast("string")))
        publish(build, ("silver_drivers", "quarantine_drivers_dup"), None)
        build.use("silver_drivers", self.read("silver_drivers", snapshot=after))
        publish(build, ("dim_driver", "spine_driver_day"), None)
        known = [self.read("silver_drivers", snapshot=s).select("driver_id") for s in (before, after)]
        moved = known[0].join(known[1], "driver_id", "left_anti").union(known[1].join(known[0], "driver_id", "left_anti"))

        # Bookings: those of the loads, and those whose driver appeared or vanished.
        bookings = silver.valid_rows(load["bookings"], "booking_id").select("booking_id").distinct()
        kept = self.read("latest_bookings", snapshot=before)
        replaced = kept.join(bookings, "booking_id", "left_semi")
        rows = silver.latest_bookings(load["bookings"] if adding else left["bookings"].join(bookings, "booking_id", "left_semi"))
        newest = silver.newest_per_key(replaced.unionByName(rows), ["booking_id"]) if adding else rows
        waiting = kept.join(moved.withColumnRenamed("driver_id", "accepted_driver_id"), "accepted_driver_id", "left_semi").select(*kept.columns)
        touched = self._days("latest_bookings", replaced, newest, waiting)
        others = self.read("latest_bookings", touched, before).join(bookings, "booking_id", "left_anti")
        self._write(after, "latest_bookings", others.unionByName(newest), touched)
        build.use("_latest_bookings", self.read("latest_bookings", touched, after))
        for names in (("silver_bookings", "quarantine_bookings_fk"), ("fct_booking",), OF_BOOKING_FACTS):
            publish(build, names, touched)
            build.use(names[0], self.read(names[0], touched, after))
        changed = bookings.union(waiting.select("booking_id")).distinct()

        # Offers: those of the loads, and those whose booking or driver changed.
        kept = self.read("valid_offers", snapshot=before)
        rows = silver.valid_offers(load["offers"]).select(*kept.columns)
        of_changed = kept.join(changed, "booking_id", "left_semi").select(*kept.columns)
        of_moved = kept.join(moved, "driver_id", "left_semi").select(*kept.columns)
        days = self._days("valid_offers", rows, of_changed, of_moved)
        others = self.read("valid_offers", days, before)
        offers = others.unionByName(rows) if adding else others.where(~F.col("_batch_id").isin(loads))
        self._write(after, "valid_offers", offers, days)
        build = Build(self.spark, {}, run)
        for name in ("silver_drivers", "silver_bookings", "fct_booking"):
            build.use(name, self.read(name, snapshot=after))
        build.use("stg_offers", self.read("valid_offers", days, after))
        publish(build, ("silver_offers", "quarantine_offers_fk"), days)
        build.use("silver_offers", self.read("silver_offers", days, after))
        invalid = "quarantine_offer_invalid_booking"
        self._write_all(after, {invalid: build.table(invalid), "fact_offers": build.table("_fct_offer_rows")}, days)
        build.use("_fct_offer_rows", self.read("fact_offers", days, after))
        self._write_all(after, {"fct_offer": build.table("fct_offer"), "offer_measures": build.table("_offer_measures")}, days)
        build.use("_offer_measures", self.read("offer_measures", days, after))
        publish(build, OF_OFFER_MEASURES, days)

        # Lookups and the mart read stored columns and measures only.
        for name in ("silver_offers", "dim_driver", "silver_bookings"):
            build.use(name, self.read(name, snapshot=after))
        build.use("_offer_measures", self.read("offer_measures", snapshot=after))
        build.use("_booking_measures", self.read("agg_driver_booking_request_daily", snapshot=after).drop(*RUN_COLUMNS))
        publish(build, ("driver_activity_daily", "dim_booking_status", "dim_offer_state", *(["dim_date"] if first else [])), None)

        # Rejected rows belong to their load for good.
        if adding:
            build = Build(self.spark, {}, run)
            for name in load:
                build.use(f"stg_{name}", load[name])
            publish(build, [f"quarantine_{name}" for name in load], set(loads))
        else:
            for key in [k for k in after.parts if k[0].startswith("quarantine_") and k[1] in loads]:
                del after.parts[key]

    # ------------------------------------------------------------ report

    def changes(self, before: Snapshot, after: Snapshot) -> DataFrame:
        """``table_name, row_count, rows_added, rows_removed`` of each published table.

        Only parts that differ are compared. A changed row is one removed and one added.
        """
        with ThreadPoolExecutor(WRITERS) as pool:
            rows = list(pool.map(lambda table: self._changes_of(table, before, after), STORED_TABLES))
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        return self.spark.createDataFrame(pa.table(columns, names=["table_name", "row_count", "rows_added", "rows_removed"]))

    def _changes_of(self, table: str, before: Snapshot, after: Snapshot) -> tuple[str, int, int, int]:
        places = [{k[1]: p for k, p in s.parts.items() if k[0] == table} for s in (before, after)]
        differing = {part for part in {*places[0], *places[1]} if places[0].get(part) != places[1].get(part)}
        count = self.read(table, snapshot=after).count()
        if not differing or not places[0]:
            return table, count, count if differing else 0, 0
        sides = [comparable(self.read(table, differing, s)).withColumn("_n", F.lit(n)) for s, n in ((before, -1), (after, 1))]
        rows = sides[0].unionByName(sides[1])
        moved = rows.groupBy(*[c for c in rows.columns if c != "_n"]).agg(F.sum("_n").alias("_n"))
        added, removed = moved.agg(*(F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)) for n in (F.col("_n"), -F.col("_n")))).first()
        return table, count, added, removed


def comparable(df: DataFrame) -> DataFrame:
    """Rows without run columns. Doubles become steps of a millionth or so, as sums depend on the order of rows.

    No decimal amount lies on a border between two steps.
    """
    return df.select(
        *(
            F.floor(F.col(f.name) * 314159.26535897932 + 0.2718281828).alias(f.name) if f.dataType.simpleString() == "double" else F.col(f.name)
            for f in df.schema
            if f.name not in RUN_COLUMNS
        )
    )
