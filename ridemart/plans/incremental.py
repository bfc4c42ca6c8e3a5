"""Incremental maintenance of the silver tables, one daily load at a time.

A load is every raw row sharing a ``_batch_id``; one load covers all three raw
tables, and loads are applied in order of their earliest ``_ingested_at``.
Within a load, drivers merge first, then bookings, then offers, so a booking or
offer whose parent arrives in the same load is accepted at once.

* Drivers and bookings keep the newest valid version per key, so an older row
  arriving late never wins and merging the same load twice changes nothing. The
  small driver table is merged with each load. Bookings are kept in parts: a load
  adds one, and ``MERGED_PARTS`` parts of one size become a larger one, so a
  booking is rewritten a few times in all and not once a load.
* Offers are appended: each load adds its rows once, and none is rewritten. Beside
  them stand two short lists, of the drivers and of the bookings that are named by
  a load but aren't in silver. Offers that name one of them are held. Each load
  re-checks both lists and what it names itself, so a parent that arrives releases
  its offers, and a booking that leaves silver withdraws them.

Every merge is a DataFrame operation. The typed raw rows are written once,
partitioned by load id, so a load reads only its own partition. After each
load the state is written through the table store and read back, so it is
durable and every plan spans one load only.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions.lineage import LINEAGE, RECENCY
from ridemart.operators import silver, staging
from ridemart.plans.store import TableStore
from ridemart.settings import RunSettings

DRIVER_STATE = [*silver.DRIVER_ATTRIBUTES, *LINEAGE]


def load_order(raw: dict[str, DataFrame]) -> list[str]:
    """Load ids in the order they arrived (earliest ``_ingested_at`` first).

    One row per daily load comes back to the Spark driver, never the load's rows.
    """
    stamps = None
    for df in raw.values():
        part = df.select("_batch_id", "_ingested_at")
        stamps = part if stamps is None else stamps.unionByName(part)
    first = stamps.groupBy("_batch_id").agg(F.min("_ingested_at").alias("_first"))
    return [r["_batch_id"] for r in first.orderBy("_first", "_batch_id").collect()]


# ---------------------------------------------------------------- merges


def merge_drivers(state: DataFrame, stg_load: DataFrame) -> DataFrame:
    """Newest valid version per driver after adding one load's staged drivers."""
    new = silver.valid_rows(stg_load, "driver_id").select(*DRIVER_STATE)
    return silver.newest_per_key(state.select(*DRIVER_STATE).unionByName(new), ["driver_id"])


PUBLISHED = "_published"
#: Parts of one size that are merged into a larger one.
MERGED_PARTS = 6
#: What tells whether a booking is in silver.
BOOKING_CHECK = ["booking_id", "accepted_driver_id", *RECENCY]


def unknown_parents(named: DataFrame, parents: DataFrame) -> DataFrame:
    """The keys in ``named``, a table of one column, that no row of ``parents`` has."""
    (key,) = named.columns
    return named.where(F.col(key).isNotNull()).distinct().join(silver.keys_of(parents, key), key, "left_anti")


def with_published(offers: DataFrame, unknown_drivers: DataFrame, unknown_bookings: DataFrame) -> DataFrame:
    """Offers with a flag that says whether both their driver and their booking are known."""
    published = F.col("driver_id").isNotNull() & F.col("booking_id").isNotNull() & F.col("_no_driver").isNull() & F.col("_no_booking").isNull()
    return (
        offers.join(unknown_drivers.withColumn("_no_driver", F.lit(True)), "driver_id", "left")
        .join(unknown_bookings.withColumn("_no_booking", F.lit(True)), "booking_id", "left")
        .select(*offers.columns, published.alias(PUBLISHED))
    )


# ---------------------------------------------------------------- replay


@dataclass
class SilverState:
    drivers: DataFrame
    bookings: DataFrame
    offers: DataFrame


@dataclass
class Part:
    """Newest versions of the bookings of some loads."""

    name: str
    merges: int
    rows: DataFrame


class Replay:
    """Apply loads in order to durable silver state kept in a table store."""

    def __init__(
        self,
        spark: SparkSession,
        raw: dict[str, DataFrame],
        store: TableStore,
        run: RunSettings,
        namespace: str,
    ):
        self.spark, self.raw, self.store, self.run = spark, raw, store, run
        self.namespace = namespace
        self._stored_loads: dict[str, tuple[DataFrame, dict[str, str]]] = {}
        self._parts: list[Part] = []
        self._parts_stored = 0
        self._offer_loads: set[str] = set()
        self._drivers = self._staged("drivers", []).select(*DRIVER_STATE)
        offers = self._staged("offers", [])
        self._unknown_drivers, self._unknown_bookings = offers.select("driver_id"), offers.select("booking_id")

    def _staged(self, name: str, loads: Iterable[str]) -> DataFrame:
        """Typed rows of ``loads``. All are written once, partitioned by load, when the first are asked for."""
        stage = {"drivers": staging.stg_drivers, "bookings": staging.stg_bookings, "offers": staging.stg_offers}[name]
        raw = self.raw[f"raw_{name}"]
        loads = set(loads)
        if not loads:
            return stage(raw.limit(0))
        if name not in self._stored_loads:
            path = f"{self.store.root}/{self.namespace}/loads-{self.run.run_id}/{name}"
            typed = stage(raw.hint("rebalance", "_batch_id"))
            typed.write.mode("overwrite").partitionBy("_batch_id").parquet(path)
            folders = {unquote(f.removeprefix("_batch_id=")): f"{path}/{f}" for f in self.store.folders(path)}
            self._stored_loads[name] = typed, folders
        typed, folders = self._stored_loads[name]
        found = [folders[load] for load in sorted(loads) if load in folders]
        if not found:
            return stage(raw.limit(0))
        # Opened by folder, so that the planner knows how small a load is.
        base = found[0].rsplit("/", 1)[0]
        return self.spark.read.schema(typed.schema).option("basePath", base).parquet(*found).select(*typed.columns)

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        return self.store.replace(f"{self.namespace}/{name}", df, self.run.run_id)

    @property
    def state(self) -> SilverState:
        """All tables as they stand after the loads applied so far."""
        offers = silver.valid_offers(self._staged("offers", self._offer_loads))
        return SilverState(self._drivers, self._bookings(), with_published(offers, self._unknown_drivers, self._unknown_bookings))

    def _bookings(self) -> DataFrame:
        if not self._parts:
            return silver.latest_bookings(self._staged("bookings", []))
        return self._newest([p.rows for p in self._parts])

    @staticmethod
    def _newest(parts: list[DataFrame]) -> DataFrame:
        return silver.newest_per_key(reduce(DataFrame.unionByName, parts), ["booking_id"]) if len(parts) > 1 else parts[0]

    def _add_bookings(self, rows: DataFrame, merges: int = 0) -> None:
        """Store newest versions as a further part, then merge the last parts if enough of them are of one size."""
        self._parts_stored += 1
        name = f"bookings/{self._parts_stored:06d}"
        self._parts.append(Part(name, merges, self._store(name, rows)))
        last = self._parts[-MERGED_PARTS:]
        if len(last) == MERGED_PARTS and all(p.merges == merges for p in last):
            del self._parts[-MERGED_PARTS:]
            self._add_bookings(self._newest([p.rows for p in last]), merges + 1)
            for part in last:
                self.store.drop_written(f"{self.namespace}/{part.name}")

    def _check_parents(self, offers: DataFrame, bookings: DataFrame) -> None:
        """Re-check the keys that were unknown so far, and check those that a load names."""
        drivers = self._unknown_drivers.union(offers.select("driver_id"))
        named = self._unknown_bookings.union(offers.select("booking_id")).union(bookings.select("booking_id")).distinct()
        versions = reduce(DataFrame.union, [p.rows.select(*BOOKING_CHECK) for p in self._parts])
        current = silver.newest_per_key(versions.join(named, "booking_id", "left_semi"), ["booking_id"])
        checked = silver.with_driver_check(current, self._drivers)
        in_silver = checked.where(F.col("accepted_driver_id").isNull() | F.col("_driver_known").isNotNull())
        with ThreadPoolExecutor(2) as pool:
            stored = pool.map(self._store, ("unknown_drivers", "unknown_bookings"), (unknown_parents(drivers, self._drivers), unknown_parents(named, in_silver)))
            self._unknown_drivers, self._unknown_bookings = stored

    def silver_drivers(self) -> DataFrame:
        return silver.silver_drivers(self._drivers, self.run)

    def silver_bookings(self, drivers: DataFrame | None = None) -> DataFrame:
        return silver.silver_bookings(self._bookings(), drivers or self.silver_drivers(), self.run)

    def published_offers(self) -> DataFrame:
        return self.state.offers.where(F.col(PUBLISHED)).drop(PUBLISHED)

    def held_offers(self) -> DataFrame:
        return self.state.offers.where(~F.col(PUBLISHED)).drop(PUBLISHED)

    def apply(self, batch_id: str | list[str], bookings: bool = True, offers: bool = True) -> None:
        """Merge one load, or several at once; each table is stored at once.

        Offers come last, as they are checked against the drivers and bookings of the same load.
        """
        loads = [batch_id] if isinstance(batch_id, str) else batch_id
        with ThreadPoolExecutor(2) as pool:
            drivers = pool.submit(lambda: self._store("drivers", merge_drivers(self._drivers, self._staged("drivers", loads))))
            if bookings or offers:
                self._add_bookings(silver.latest_bookings(self._staged("bookings", loads)))
            self._drivers = drivers.result()
        if offers:
            touched = silver.valid_rows(self._staged("bookings", loads), "booking_id")
            self._check_parents(silver.valid_offers(self._staged("offers", loads)), touched)
            self._offer_loads |= set(loads)

    def replay(self, bookings: bool = True, offers: bool = True) -> "Replay":
        """Apply every load in arrival order."""
        for batch_id in load_order(self.raw):
            self.apply(batch_id, bookings, offers)
        return self
