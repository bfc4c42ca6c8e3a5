"""Structured Streaming jobs over the raw tables.

Raw files are read with ``readStream`` in arrival order. Each micro-batch is
handled in ``foreachBatch`` and written to a folder named after its batch id,
replacing that folder if the batch is replayed; together with the query's
checkpoint (the offsets of every processed file) this makes the outputs exactly
once: a stopped query restarts from its checkpoint, re-runs at most the batch it
was in, and that batch overwrites its own output.

* ``stage_offers`` types and validates raw offers as they arrive, writing the
  staged rows and, separately, the rejected rows.
* ``DailyCounts`` keeps per-driver, per-day offer counts and distances current
  as offers, bookings and drivers arrive. Each stream appends its staged rows
  to a log; after every micro-batch the counts of the driver-days that batch
  can affect are recomputed from the logs (newest versions, key checks, facts)
  and swapped into the stored counts table. These driver-days are stored first:
  without any, nothing is recomputed, and few of them are found in the log
  without shuffling it. No watermark is used, so late rows
  are never dropped and a later booking or driver version revises its days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions.cleansing import date_key, utc_date
from ridemart.operators import metrics, silver, staging, star
from ridemart.plans.build import prepare_session
from ridemart.plans.store import TableStore
from ridemart.schemas import schema_of
from ridemart.settings import RunSettings

STAGERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "raw_drivers": staging.stg_drivers,
    "raw_bookings": staging.stg_bookings,
    "raw_offers": staging.stg_offers,
}
KEYS = ["driver_id", "date_key"]


def raw_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Raw rows of one table as a stream over the Parquet files arriving in ``folder``.

    ``pattern`` keeps only file names matching a glob, for folders that hold
    several tables; ``files_per_batch`` caps the files one micro-batch takes.
    """
    reader = spark.readStream.schema(schema_of(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def run_available_now(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, one micro-batch at a time, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


# ---------------------------------------------------------------- staging


def stage_offers(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    pattern: str | None = None,
) -> None:
    """Stage raw offers continuously into ``output/staged`` and ``output/quarantine``."""
    prepare_session(spark)
    run = RunSettings()

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = staging.stg_offers(batch)
        staged.write.mode("overwrite").parquet(_batch_folder(f"{output}/staged", batch_id))
        rejected = silver.quarantine_offers(staged, run)
        rejected.write.mode("overwrite").parquet(_batch_folder(f"{output}/quarantine", batch_id))

    run_available_now(raw_stream(spark, source, "raw_offers", files_per_batch, pattern), handle, checkpoint)


def read_batches(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Everything written under ``root`` by the micro-batches, in ``name``'s columns."""
    schema = schema_of(name)
    return spark.read.schema(schema).parquet(f"{root}/batch=*")


# ---------------------------------------------------------------- daily counts


class DailyCounts:
    """Per-driver daily offer counts maintained from three raw streams."""

    def __init__(self, spark: SparkSession, store: TableStore, namespace: str, run: RunSettings):
        prepare_session(spark)
        self.spark, self.store, self.namespace, self.run = spark, store, namespace, run
        self.log_root = f"{store.root}/{namespace}/logs"

    def log(self, name: str) -> DataFrame:
        """Staged rows of one raw table received so far."""
        stg = name.replace("raw_", "stg_")
        folder = f"{self.log_root}/{name}"
        if not self.store.path_exists(folder):
            return self.spark.createDataFrame([], schema_of(stg))
        return read_batches(self.spark, folder, stg)

    def _drivers_before(self, batch_id: int) -> DataFrame:
        """Valid staged drivers of earlier micro-batches; a replayed one doesn't see what it left itself."""
        root = f"{self.log_root}/raw_drivers"
        folders = [f"{root}/{name}" for name in self.store.folders(root)]
        earlier = [folder for folder in folders if folder < _batch_folder(root, batch_id)]
        schema = schema_of("stg_drivers")
        rows = self.spark.read.schema(schema).parquet(*earlier) if earlier else self.spark.createDataFrame([], schema)
        return silver.valid_rows(rows, "driver_id")

    def counts(self) -> DataFrame:
        name = f"{self.namespace}/agg_driver_offer_daily"
        if self.store.exists(name):
            return self.store.read(name)
        return self.spark.createDataFrame([], schema_of("agg_driver_offer_daily"))

    def _touched(self, name: str, staged: DataFrame, batch_id: int) -> DataFrame:
        """Driver-days a micro-batch of ``name`` can change.

        Counts only ask whether a driver exists, so a driver's later versions change none.
        """
        if name == "raw_offers":
            rows = staged
        elif name == "raw_bookings":
            booking_ids = silver.valid_rows(staged, "booking_id").select("booking_id").distinct()
            rows = self.log("raw_offers").join(booking_ids, "booking_id", "left_semi")
        else:
            new = silver.unknown_keys(silver.valid_rows(staged, "driver_id"), "driver_id", self._drivers_before(batch_id))
            bookings = self.log("raw_bookings").join(
                new.withColumnRenamed("driver_id", "accepted_driver_id"), "accepted_driver_id", "left_semi"
            )
            offered = new.withColumn("_driver_new", F.lit(True))
            accepted = bookings.select("booking_id").distinct().withColumn("_booking_new", F.lit(True))
            rows = self.log("raw_offers").join(offered, "driver_id", "left").join(accepted, "booking_id", "left")
            rows = rows.where(F.col("_driver_new") | F.col("_booking_new"))
        valid = silver.valid_offers(rows).where(F.col("created_date_ts").isNotNull())
        return valid.select("driver_id", date_key(utc_date(F.col("created_date_ts"))).alias("date_key")).distinct()

    def _recompute(self, keys: DataFrame) -> DataFrame:
        """Counts of the driver-days in ``keys``, from the logs.

        An offer's fate depends only on its own booking's versions and on
        whether its driver and that booking's driver exist, so the booking log
        is cut down to those bookings before the newest versions are taken. Of
        drivers only the ids count, and all of them cost less than another scan
        of the offers for theirs.
        """
        run = self.run
        offers = self.log("raw_offers")
        offers = offers.withColumn("date_key", date_key(utc_date(F.col("created_date_ts"))))
        offers = offers.join(keys, KEYS, "left_semi").drop("date_key")
        booking_ids = offers.select("booking_id").distinct()
        latest_b = silver.latest_bookings(self.log("raw_bookings").join(booking_ids, "booking_id", "left_semi"))
        drivers = silver.silver_drivers(silver.latest_drivers(self.log("raw_drivers")), run)
        bookings = silver.silver_bookings(latest_b, drivers, run)
        kept = silver.silver_offers(offers, drivers, bookings, run)
        fct_rows = star.fct_offer_rows(star.offers_with_booking(kept, star.fct_booking(bookings, run)), run)
        return metrics.agg_driver_offer_daily(metrics.offer_measures(fct_rows), run)

    def handler(self, name: str) -> Callable[[DataFrame, int], None]:
        stager = STAGERS[name]

        def handle(batch: DataFrame, batch_id: int) -> None:
            staged = stager(batch)
            folder = _batch_folder(f"{self.log_root}/{name}", batch_id)
            staged.write.mode("overwrite").parquet(folder)
            written = self.spark.read.schema(staged.schema).parquet(folder)
            counts = f"{self.namespace}/agg_driver_offer_daily"
            touched = f"{self.namespace}/touched_days"
            keys = self.store.replace(touched, self._touched(name, written, batch_id), self.run.run_id)
            if not keys.isEmpty() or not self.store.exists(counts):
                kept = self.counts().join(keys, KEYS, "left_anti")
                self.store.replace(counts, kept.unionByName(self._recompute(keys)), self.run.run_id)
            self.store.drop_written(touched)

        return handle

    def run_available(
        self,
        sources: dict[str, tuple[str, str | None]],
        checkpoint_root: str,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Process what has arrived on each stream (drivers, bookings, offers); return the counts.

        ``sources`` maps each raw table to its folder and optional file-name glob.
        """
        for name in ("raw_drivers", "raw_bookings", "raw_offers"):
            folder, pattern = sources[name]
            stream = raw_stream(self.spark, folder, name, files_per_batch, pattern)
            run_available_now(stream, self.handler(name), f"{checkpoint_root}/{name}")
        return self.counts()
