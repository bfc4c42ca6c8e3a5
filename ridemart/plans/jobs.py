"""Jobs: each table and report as a function of a Spark session and a source folder.

``source_dir`` holds the three raw tables as ``raw_drivers.parquet``,
``raw_bookings.parquet`` and ``raw_offers.parquet``. Jobs that store a table
replace it in the warehouse (``warehouse``, by default the session's
``spark.sql.warehouse.dir``) and return it as read back; the others return a
lazy DataFrame. ``run`` fixes the run id, run time and date ranges.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.operators import approx, dispatch, history, quality, reports
from ridemart.operators import silver as silver_ops
from ridemart.plans import incremental, late_updates, loads, publish, runs
from ridemart.plans.build import (
    STAGING_VIEWS,
    STORED_TABLES,
    Build,
    ancestors,
    checkpoint_folder,
    prepare_session,
)
from ridemart.plans.store import TableStore, default_warehouse
from ridemart.schemas import CONTRACTED
from ridemart.settings import RunSettings
from ridemart.sources.bronze import BRONZE_TABLES, read_bronze_tables, stream_location
from ridemart.streaming import offers as offer_streams


def build_for(
    spark: SparkSession,
    source_dir: str,
    run: RunSettings | None = None,
    warehouse: str | None = None,
) -> Build:
    """A build over the raw tables of ``source_dir`` that publishes into ``warehouse``."""
    return Build.from_folder(spark, source_dir, run, TableStore(spark, warehouse))


def _stored(spark, source_dir, name, run, warehouse) -> DataFrame:
    """Replace the stored table ``name`` and return it as read back; its parents stay as they are."""
    build = build_for(spark, source_dir, run, warehouse)
    try:
        runs.publish_tables(build, [name])
    finally:
        build.clear_staged()
    return build.table(name)


def _lazy(spark, source_dir, name, run) -> DataFrame:
    return Build.from_folder(spark, source_dir, run).table(name)


# ---------------------------------------------------------------- staging


def stg_drivers(spark: SparkSession, source_dir: str, run: RunSettings | None = None) -> DataFrame:
    """Every raw driver row typed and validated, with the first broken rule."""
    return _lazy(spark, source_dir, "stg_drivers", run)


def stg_bookings(spark: SparkSession, source_dir: str, run: RunSettings | None = None) -> DataFrame:
    """Every raw booking row typed and validated, with the first broken rule."""
    return _lazy(spark, source_dir, "stg_bookings", run)


def stg_offers(spark: SparkSession, source_dir: str, run: RunSettings | None = None) -> DataFrame:
    """Every raw offer row cleaned, typed and validated, with the first broken rule."""
    return _lazy(spark, source_dir, "stg_offers", run)


# ---------------------------------------------------------------- silver and quarantines


def silver_drivers(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Newest valid record per driver; replaces the silver driver table."""
    return _stored(spark, source_dir, "silver_drivers", run, warehouse)


def silver_bookings(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Newest valid record per booking whose accepted driver is empty or known."""
    return _stored(spark, source_dir, "silver_bookings", run, warehouse)


def silver_offers(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Valid offers whose booking and driver exist in silver, repeats kept."""
    return _stored(spark, source_dir, "silver_offers", run, warehouse)


def quarantine_drivers(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Raw driver rows that broke a rule, with the reason."""
    return _stored(spark, source_dir, "quarantine_drivers", run, warehouse)


def quarantine_bookings(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Raw booking rows that broke a rule, with the reason."""
    return _stored(spark, source_dir, "quarantine_bookings", run, warehouse)


def quarantine_offers(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Raw offer rows that broke a rule, with the reason."""
    return _stored(spark, source_dir, "quarantine_offers", run, warehouse)


def quarantine_drivers_dup(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Older distinct versions of drivers whose newest version is in silver."""
    return _stored(spark, source_dir, "quarantine_drivers_dup", run, warehouse)


def quarantine_bookings_fk(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Newest valid bookings whose accepted driver is set but unknown."""
    return _stored(spark, source_dir, "quarantine_bookings_fk", run, warehouse)


def quarantine_offers_fk(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Valid offers whose driver, booking or both are unknown, labelled by which."""
    return _stored(spark, source_dir, "quarantine_offers_fk", run, warehouse)


# ---------------------------------------------------------------- gold


def dim_date(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """The calendar dimension over the run's calendar range."""
    return _stored(spark, source_dir, "dim_date", run, warehouse)


def dim_driver(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Current drivers with hash key, rating bucket and rated flag."""
    return _stored(spark, source_dir, "dim_driver", run, warehouse)


def dim_booking_status(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Booking statuses seen in silver, each with its hash key."""
    return _stored(spark, source_dir, "dim_booking_status", run, warehouse)


def dim_offer_state(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Offer states seen in silver, each with its hash key."""
    return _stored(spark, source_dir, "dim_offer_state", run, warehouse)


def fct_booking(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Silver bookings requested on a calendar day, with date and status keys."""
    return _stored(spark, source_dir, "fct_booking", run, warehouse)


def fct_offer(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Silver offers created on a calendar day whose booking is in the booking fact."""
    return _stored(spark, source_dir, "fct_offer", run, warehouse)


def quarantine_offer_invalid_booking(
    spark: SparkSession, source_dir: str, run=None, warehouse=None
) -> DataFrame:
    """Silver offers whose booking is not in the booking fact."""
    return _stored(spark, source_dir, "quarantine_offer_invalid_booking", run, warehouse)


def agg_driver_offer_daily(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Offer counts, distinct bookings and distance statistics per driver and offer day."""
    return _stored(spark, source_dir, "agg_driver_offer_daily", run, warehouse)


def agg_driver_booking_request_daily(
    spark: SparkSession, source_dir: str, run=None, warehouse=None
) -> DataFrame:
    """Assigned bookings, fare sum and mean per driver and request day."""
    return _stored(spark, source_dir, "agg_driver_booking_request_daily", run, warehouse)


def agg_driver_booking_daily(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Assigned-booking measures per driver and request day, without run id columns."""
    return _stored(spark, source_dir, "agg_driver_booking_daily", run, warehouse)


def agg_driver_booking_status_daily(
    spark: SparkSession, source_dir: str, run=None, warehouse=None
) -> DataFrame:
    """Assigned bookings per driver, request day and status key."""
    return _stored(spark, source_dir, "agg_driver_booking_status_daily", run, warehouse)


def agg_driver_offer_created_daily(
    spark: SparkSession, source_dir: str, run=None, warehouse=None
) -> DataFrame:
    """Offers sent, offers whose booking went to the driver, distinct bookings, ratio."""
    return _stored(spark, source_dir, "agg_driver_offer_created_daily", run, warehouse)


def agg_driver_same_day_conversion(
    spark: SparkSession, source_dir: str, run=None, warehouse=None
) -> DataFrame:
    """Offers sent and same-day conversions per driver and offer day."""
    return _stored(spark, source_dir, "agg_driver_same_day_conversion", run, warehouse)


def spine_driver_day(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Every reportable driver-day from registration on."""
    return _stored(spark, source_dir, "spine_driver_day", run, warehouse)


def driver_activity_daily(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """The dense driver-by-day mart."""
    return _stored(spark, source_dir, "driver_activity_daily", run, warehouse)


def dim_driver_history(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Every version of each driver with the time it was valid, to read past activity as it was."""
    return _stored(spark, source_dir, "dim_driver_history", run, warehouse)


def driver_activity_weekly_mart(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """The mart's measures per driver and week, for dashboards that read weeks."""
    return _stored(spark, source_dir, "driver_activity_weekly_mart", run, warehouse)


# Reporting range of the range-parameterised mart: the whole period of requests.
FULL_PERIOD = (date(2021, 5, 28), date(2021, 7, 3))


def fct_booking_dispatch(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Each booking's offers, waiting time and accepting drivers, to find bad dispatching."""
    return _stored(spark, source_dir, "fct_booking_dispatch", run, warehouse)


def driver_activity_for_range(
    spark: SparkSession,
    source_dir: str,
    start: date = FULL_PERIOD[0],
    end: date = FULL_PERIOD[1],
    run: RunSettings | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """The mart rebuilt with calendar and spine both set to ``start``..``end``.

    Every table of the mart's chain is written for that range.
    """
    settings = (run or RunSettings()).with_ranges((start, end), (start, end))
    build = build_for(spark, source_dir, settings, warehouse)
    return runs.mart_refresh(build)


# ---------------------------------------------------------------- runs


def full_refresh_run(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Full rebuild: staging views, then every silver, quarantine and gold table; the mart."""
    return runs.full_refresh(build_for(spark, source_dir, run, warehouse))


def repair_orphan_keys(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Replace all stored tables, rescuing rows that only misspell a parent's key; one row per repaired key."""
    return runs.refresh_with_repaired_keys(build_for(spark, source_dir, run, warehouse))


def mart_refresh_run(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Rebuild only the mart and its ancestors; quarantines stay as they were."""
    return runs.mart_refresh(build_for(spark, source_dir, run, warehouse))


def build_with_quality_gate(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Build table by table, checking each at once; failures stop their descendants."""
    return runs.gated_build(build_for(spark, source_dir, run, warehouse))


# ---------------------------------------------------------------- data checks


def _lazy_build(spark, source_dir, run=None) -> Build:
    return Build.from_folder(spark, source_dir, run)


def _answer(spark, source_dir, report: str, names, ask: Callable[[Build], DataFrame], run=None, warehouse=None) -> DataFrame:
    """What ``ask`` finds in the stored tables ``names``.

    Reports and checks scan stored tables instead of deriving each one from raw
    inside a single large plan. They only ask a question, so nothing goes to the
    published tables: the tables are written aside, under the checkpoint folder
    (or, without one, in the warehouse), and deleted once the answer, which
    stays there, is stored.
    """
    needed = set(names)
    for n in names:
        needed |= ancestors(n)
    aside = f"{checkpoint_folder(spark) or warehouse or default_warehouse(spark)}/asked-{uuid.uuid4().hex}"
    build = build_for(spark, source_dir, run, f"{aside}/tables")
    build.store.in_catalog = False
    try:
        runs.publish_tables(build, [t for t in STORED_TABLES if t in needed])
        return TableStore(spark, aside).replace(f"answers/{report}", ask(build), build.run.run_id)
    finally:
        build.clear_staged()
        build.store.drop_all_written()


def _checked(spark, source_dir, report: str, find, checks, run) -> DataFrame:
    """The result of one kind of check over every table that ``checks`` name as child or parent."""
    names = {c.table for c in checks} | {c.parent for c in checks if c.parent}
    return _answer(spark, source_dir, report, names, lambda build: find(build.table, checks), run)


def staging_not_null_check(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """NULL counts of every column staging declares not null."""
    return quality.null_counts(_lazy_build(spark, source_dir, run).table, quality.STAGING_NOT_NULL)


def silver_not_null_check(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """NULL counts of every column silver tables and rule quarantines declare not null."""
    return _checked(spark, source_dir, "silver_not_null_check", quality.null_counts, quality.SILVER_NOT_NULL, run)


def gold_not_null_check(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """NULL counts of every column gold tables declare not null."""
    return _checked(spark, source_dir, "gold_not_null_check", quality.null_counts, quality.GOLD_NOT_NULL, run)


def staging_lineage_unique_check(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Raw-row identities that occur more than once in a staging result."""
    return quality.repeated_lineage(
        _lazy_build(spark, source_dir, run).table, quality.STAGING_LINEAGE_UNIQUE
    )


def silver_key_unique_check(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Key values that repeat in the silver driver, booking and offer tables."""
    return _checked(spark, source_dir, "silver_key_unique_check", quality.repeated_keys, quality.SILVER_UNIQUE, run)


def gold_key_unique_check(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Key values that repeat in gold dimensions and facts."""
    return _checked(spark, source_dir, "gold_key_unique_check", quality.repeated_keys, quality.GOLD_UNIQUE, run)


def accepted_values_check(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Values outside their fixed list, with counts."""
    return _checked(spark, source_dir, "accepted_values_check", quality.unlisted_values, quality.ACCEPTED_VALUES, run)


def silver_range_check(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Silver values outside their declared ranges."""
    return _checked(spark, source_dir, "silver_range_check", quality.out_of_range, quality.SILVER_RANGE, run)


def silver_relationship_check(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Silver rows whose foreign key names no parent row."""
    return _checked(spark, source_dir, "silver_relationship_check", quality.orphan_counts, quality.SILVER_RELATIONSHIPS, run)


def gold_relationship_check(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Gold rows whose foreign key names no parent row."""
    return _checked(spark, source_dir, "gold_relationship_check", quality.orphan_counts, quality.GOLD_RELATIONSHIPS, run)


def schema_contract_check(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Whether each contracted table, as stored, has its declared column names, order and types.

    A table that would break its contract isn't written: the build stops there.
    """
    return _answer(
        spark, source_dir, "schema_contract_check", CONTRACTED,
        lambda build: quality.contract_report(spark, build.store.read), run,
    )


def quality_report(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """All 137 declared checks with their failure counts."""
    return _checked(spark, source_dir, "quality_report", quality.quality_report, quality.CHECKS, run)


# ---------------------------------------------------------------- reports


def raw_row_reconciliation(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Where every raw row went: silver, a quarantine, or dropped as a superseded copy."""
    return _answer(
        spark, source_dir, "raw_row_reconciliation", reports.RECONCILED_TABLES, lambda build: reports.raw_row_reconciliation(build.table), run
    )


def gold_reconciliation(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Silver bookings and offers split into facts, gold quarantine and out-of-calendar rows."""
    return _answer(
        spark, source_dir, "gold_reconciliation", reports.GOLD_RECONCILED_TABLES, lambda build: reports.gold_reconciliation(build.table, build.run), run
    )


def quarantine_reason_summary(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Quarantined rows per quarantine table and reason code."""
    return _answer(
        spark, source_dir, "quarantine_reason_summary", reports.QUARANTINES, lambda build: reports.quarantine_reason_summary(build.table), run
    )


def country_daily_activity(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Marketplace activity per driver country and day."""
    return reports.country_daily_activity(_lazy(spark, source_dir, "driver_activity_daily", run))


def rating_bucket_daily_activity(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Marketplace activity per driver rating bucket and day."""
    return reports.rating_bucket_daily_activity(_lazy(spark, source_dir, "driver_activity_daily", run))


def weekly_driver_activity(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Each driver's activity per ISO week."""
    return reports.weekly_driver_activity(_lazy(spark, source_dir, "driver_activity_daily", run))


def booking_status_daily_summary(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Bookings per request day and status, with assignment and fares."""
    build = _lazy_build(spark, source_dir, run)
    return reports.booking_status_daily_summary(build.table("fct_booking"), build.table("dim_booking_status"))


def daily_marketplace_funnel(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Daily funnel from bookings to offers to assignments."""
    build = _lazy_build(spark, source_dir, run)
    return reports.daily_marketplace_funnel(build.table("fct_booking"), build.table("fct_offer"))


def offers_per_booking_profile(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Distribution of offers received per booking."""
    build = _lazy_build(spark, source_dir, run)
    return reports.offers_per_booking_profile(build.table("fct_booking"), build.table("fct_offer"))


def offer_response_time_profile(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Distribution of seconds between a booking's request and its offers, per request day."""
    build = _lazy_build(spark, source_dir, run)
    return reports.offer_response_time_profile(build.table("fct_booking"), build.table("fct_offer"))


def bronze_load_audit(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Files, rows, load times and rejected rows per raw table and load."""
    build = _lazy_build(spark, source_dir, run)
    staged = {raw: build.table(stg) for raw, stg in zip(BRONZE_TABLES, STAGING_VIEWS)}
    return reports.bronze_load_audit(staged)


def late_arrival_profile(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Rows per table and days between event and load."""
    build = _lazy_build(spark, source_dir, run)
    return reports.late_arrival_profile(build.table("stg_bookings"), build.table("stg_offers"))


def driver_retention_weekly(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Drivers newly active, retained, returning and lapsed, per country and week."""
    return _answer(
        spark, source_dir, "driver_retention_weekly", ("fct_offer", "dim_driver"),
        lambda build: history.driver_retention_weekly(build.table("fct_offer"), build.table("dim_driver"), build.run), run,
    )


def driver_shifts(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Drivers' working shifts by the pauses between their offers, with hours, rest and fares."""
    return _answer(
        spark, source_dir, "driver_shifts", ("fct_offer", "fct_booking"),
        lambda build: dispatch.driver_shifts(build.table("fct_offer"), build.table("fct_booking")), run,
    )


def lost_records_report(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Records of which no version reached silver, to ask the source for them again."""
    return _answer(
        spark, source_dir, "lost_records_report", history.LOST_RECORDS_TABLES, lambda build: history.lost_records(build.table), run
    )


# ---------------------------------------------------------------- approximations


def approx_daily_active_drivers(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Offers and estimated distinct drivers per offer day."""
    return approx.approx_daily_active_drivers(_lazy(spark, source_dir, "fct_offer", run))


def approx_distinct_bookings_offered(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Offers and estimated distinct bookings per driver and offer day."""
    return approx.approx_distinct_bookings_offered(_lazy(spark, source_dir, "fct_offer", run))


def approx_route_distance_percentiles(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Route distance percentiles with bounded rank error per driver and offer day."""
    return approx.approx_route_distance_percentiles(_lazy(spark, source_dir, "fct_offer", run))


# ---------------------------------------------------------------- publishing


def publish_staging_views(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Register the staging results as views computed when read; count each view."""
    return publish.staging_view_counts(_lazy_build(spark, source_dir, run))


def publish_table_replace(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Replace every stored table in one step each; row counts as read back."""
    return publish.replace_all(build_for(spark, source_dir, run, warehouse))


def publish_with_comments(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Replace every stored table with table and column descriptions; list them as stored."""
    return publish.replace_all_with_descriptions(build_for(spark, source_dir, run, warehouse))


def publish_catalog(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Publish every table under its schema and name; rows and NULLs of each column as any user reads them."""
    return publish.publish_catalog(build_for(spark, source_dir, run, warehouse))


class RunStopped(RuntimeError):
    """Raised to stop a run part-way."""


def rerun_after_interruption(
    spark: SparkSession,
    source_dir: str,
    stop_after: int = 12,
    run: RunSettings | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Recovery drill: stop a full rebuild after ``stop_after`` tables, then restart it.

    The restart resumes the same run: tables it already stored are kept, the
    rest are built from them. Returns the mart of the finished run.
    """
    settings = run or RunSettings()
    stored: list[str] = []

    def stop(name: str) -> None:
        stored.append(name)
        if len(stored) >= stop_after:
            raise RunStopped(f"stopped after {name}")

    try:
        runs.full_refresh(build_for(spark, source_dir, settings, warehouse), on_published=stop)
    except RunStopped:
        pass
    return runs.full_refresh(build_for(spark, source_dir, settings, warehouse), resume=True)


# ---------------------------------------------------------------- incremental loads


def _replay(spark, source_dir, run, warehouse, bookings: bool, offers: bool) -> incremental.Replay:
    settings = run or RunSettings()
    raw = read_bronze_tables(spark, source_dir)
    prepare_session(spark)
    store = TableStore(spark, warehouse)
    replay = incremental.Replay(spark, raw, store, settings, f"incremental/{settings.run_id}")
    return replay.replay(bookings=bookings, offers=offers)


def drivers_upsert_by_batch(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """The silver driver table kept current by merging each daily load in turn."""
    replay = _replay(spark, source_dir, run, warehouse, bookings=False, offers=False)
    return replay.silver_drivers()


def bookings_upsert_by_batch(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """The silver booking table kept current load by load, re-checking accepted drivers."""
    replay = _replay(spark, source_dir, run, warehouse, bookings=True, offers=False)
    return replay.silver_bookings()


def offers_append_by_batch(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """The silver offer table grown load by load, holding offers whose parents are missing."""
    replay = _replay(spark, source_dir, run, warehouse, bookings=True, offers=True)
    return silver_ops.silver_offer_rows(replay.published_offers(), replay.run)


def _mart_updates(spark, source_dir, run, warehouse) -> tuple[DataFrame, DataFrame]:
    """The stored updates that each load made to the mart, and the numbered loads."""
    settings = run or RunSettings()
    prepare_session(spark)
    raw = read_bronze_tables(spark, source_dir)
    numbered = late_updates.numbered_loads(spark, raw)
    updates = late_updates.mart_updates(raw, numbered, settings)
    name = f"incremental/{settings.run_id}/driver_activity_updates"
    return TableStore(spark, warehouse).replace(name, updates, settings.run_id), numbered


def late_offer_mart_update(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """The mart kept current load by load, recomputing only the driver-days each load touches."""
    updates, _ = _mart_updates(spark, source_dir, run, warehouse)
    return late_updates.mart_after(updates)


def published_figures_history(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """How each day's totals in the mart changed with later loads, to know when they are final."""
    updates, numbered = _mart_updates(spark, source_dir, run, warehouse)
    return late_updates.figures_over_time(updates, numbered)


def _kept_tables(spark, source_dir, run, warehouse) -> loads.KeptTables:
    return loads.KeptTables(spark, read_bronze_tables(spark, source_dir), warehouse, run or RunSettings())


def _new_warehouse(spark) -> str:
    return f"{default_warehouse(spark)}/kept-{uuid.uuid4().hex}"


def apply_new_loads(
    spark: SparkSession,
    source_dir: str,
    begun_before: tuple[datetime | None, ...] = (datetime(2021, 6, 12, tzinfo=timezone.utc), None),
    run: RunSettings | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Bring all kept tables up to date with the loads that no earlier run applied.

    There is one run for each moment in ``begun_before``; it sees the loads begun
    before that moment (None: all). A daily job passes ``(None,)`` and its
    ``warehouse``, where the tables and the list of applied loads stay; without
    one, the first run starts from nothing. Returns ``run_number, table_name,
    row_count, rows_added, rows_removed``; a run that finds no new load writes nothing.
    """
    root = warehouse or _new_warehouse(spark)
    reports = []
    for number, moment in enumerate(begun_before, 1):
        tables = _kept_tables(spark, source_dir, run, root)
        changes = tables.apply(tables.new_loads(moment))
        reports.append(changes.select(F.lit(number).alias("run_number"), *changes.columns))
    return reduce(DataFrame.unionByName, reports)


def withdraw_load(
    spark: SparkSession,
    source_dir: str,
    begun_on: date = date(2021, 6, 10),
    run: RunSettings | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Take the loads begun on a faulty day (UTC) out of every kept table again; returns the mart.

    Versions of drivers and bookings that the loads had replaced return. Without
    a ``warehouse`` that holds the loads already, all are applied to a new one first.
    The raw tables stay as they are.
    """
    tables = _kept_tables(spark, source_dir, run, warehouse or _new_warehouse(spark))
    if warehouse is None:
        tables.apply(tables.new_loads())
    tables.withdraw(tables.loads_of(begun_on))
    return tables.read(runs.MART)


# ---------------------------------------------------------------- streaming


def _stream_folders(spark: SparkSession, store: TableStore, kind: str, run_id: str) -> tuple[str, str]:
    """Output folder in the warehouse and checkpoint folder for one streaming run."""
    base = checkpoint_folder(spark) or f"{store.root}/_checkpoints"
    return f"{store.root}/streams/{kind}-{run_id}", f"{base.rstrip('/')}/ridemart-{kind}-{run_id}"


def offers_stream_staging(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Raw offers staged continuously; rejected rows also go to a quarantine output."""
    settings = run or RunSettings()
    store = TableStore(spark, warehouse)
    output, checkpoint = _stream_folders(spark, store, "offers-staging", settings.run_id)
    folder, pattern = stream_location(spark, source_dir, "raw_offers")
    offer_streams.stage_offers(spark, folder, output, checkpoint, pattern=pattern)
    return offer_streams.read_batches(spark, f"{output}/staged", "stg_offers")


def offers_stream_daily_counts(spark: SparkSession, source_dir: str, run=None, warehouse=None) -> DataFrame:
    """Per-driver daily offer counts kept current as offers, bookings and drivers stream in."""
    settings = run or RunSettings()
    store = TableStore(spark, warehouse)
    output, checkpoint = _stream_folders(spark, store, "daily-counts", settings.run_id)
    counts = offer_streams.DailyCounts(spark, store, output.split(f"{store.root}/", 1)[1], settings)
    sources = {name: stream_location(spark, source_dir, name) for name in BRONZE_TABLES}
    return counts.run_available(sources, checkpoint)


def quarantine_trend_daily(spark: SparkSession, source_dir: str, run=None) -> DataFrame:
    """Quarantined rows per quarantine table, reason code and load day."""
    return _answer(
        spark, source_dir, "quarantine_trend_daily", list(reports.QUARANTINE_LOAD_TIME), lambda build: reports.quarantine_trend_daily(build.table), run
    )
