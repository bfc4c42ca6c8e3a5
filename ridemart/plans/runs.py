"""Whole runs: full rebuild, mart-only rebuild, and a rebuild gated by checks.

A run publishes tables parents-first. Every stored table is read back from
storage by its children, and any other table that two or more tables of the
run need, but for typed raw rows, is staged once (see ``Build.stage``) just before its first consumer is
written, so no join or grouping is done twice and a retried run recomputes from
stored inputs only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.operators import quality, repairs, silver
from ridemart.plans.build import GRAPH, PICKED_ROWS, SHORT_LISTS, STAGING_VIEWS, STORED_TABLES, Build, ancestors

MART = "driver_activity_daily"


def tables_to_stage(targets: list[str] | tuple[str, ...]) -> list[str]:
    """Tables worth writing once: needed by two or more tables of the run, not published.

    Published tables are read back from storage by their children already;
    anything else with several consumers would be recomputed by each of them.
    Staging results are not written: they only type raw rows, without a shuffle,
    and are twice as large as those. Nor are rows that a stored or staged table gives
    without a shuffle.
    """
    needed = set(targets)
    for t in targets:
        needed |= ancestors(t)
    consumers = Counter(p for t in needed for p in GRAPH.get(t, ()) if p in GRAPH)
    repeated = {*targets, *STAGING_VIEWS, *PICKED_ROWS}
    return [n for n in GRAPH if n in needed and n not in repeated and consumers[n] >= (1 if n in SHORT_LISTS else 2)]


def publish_tables(
    build: Build,
    tables: tuple[str, ...] | list[str],
    resume: bool = False,
    on_published: Callable[[str], None] | None = None,
) -> None:
    """Publish ``tables`` in order, staging shared intermediates just before first use.

    ``on_published`` is told each table's name once it is stored.
    """
    to_stage = tables_to_stage(list(tables))
    staged: set[str] = set()
    for name in tables:
        if not (resume and build.store.current_run_id(name) == build.run.run_id):
            needed = ancestors(name)
            for inter in to_stage:
                if inter in needed and inter not in staged:
                    build.stage(inter)
                    staged.add(inter)
        build.publish(name, resume=resume)
        if on_published is not None:
            on_published(name)


def full_refresh(
    build: Build, resume: bool = False, on_published: Callable[[str], None] | None = None
) -> DataFrame:
    """Publish staging as views and replace all 24 stored tables; return the mart.

    Each table is replaced in one step (see ``TableStore``), so a run stopped
    part-way leaves every table either as it was or fully replaced. Running the
    same ``RunSettings`` again with ``resume`` keeps the tables that run already
    stored and builds the rest from them.
    """
    try:
        build.publish_views()
        publish_tables(build, STORED_TABLES, resume=resume, on_published=on_published)
        return build.table(MART)
    finally:
        build.clear_staged()


def refresh_with_repaired_keys(build: Build) -> DataFrame:
    """A full rebuild that first gives misspelled foreign keys their parent's spelling; lists each repair.

    Bookings are repaired once the drivers are stored, offers once the bookings
    are. Keys that stay unknown are quarantined as in any rebuild. Staging shows
    keys as they were received.
    """
    listed = []

    def repair(table: str, raw_name: str, valid: DataFrame, spread_by: str, parents: dict[str, tuple[str, str]]) -> None:
        repaired = build.table(table)
        for column, (parent, key) in parents.items():
            found = repairs.key_repairs(valid, column, build.table(parent), key)
            found = build.store.replace(f"repaired_keys/{raw_name}_{column}", found, build.run.run_id)
            listed.append(repairs.repaired_rows(valid, raw_name, column, found))
            repaired = repairs.with_repaired_key(repaired, column, found, spread_by)
        build.use(table, repaired)
        if table in STAGING_VIEWS:  # a run doesn't store these itself, and would repeat the repair for each reader
            build.stage(table)

    def after(name: str) -> None:
        if name == "silver_drivers":
            bookings = build.table("_latest_bookings")
            repair("_latest_bookings", "raw_bookings", bookings, "booking_id", {"accepted_driver_id": ("silver_drivers", "driver_id")})
        if name == "silver_bookings":
            offers = silver.valid_offers(build.table("stg_offers"))
            parents = {"driver_id": ("silver_drivers", "driver_id"), "booking_id": ("silver_bookings", "booking_id")}
            repair("stg_offers", "raw_offers", offers, "offer_id", parents)

    full_refresh(build, on_published=after)
    return build.store.replace("repaired_keys/all", reduce(DataFrame.unionByName, listed), build.run.run_id)


def mart_tables() -> list[str]:
    """The stored ancestors of the mart, then the mart, parents first."""
    needed = ancestors(MART) | {MART}
    return [t for t in STORED_TABLES if t in needed]


def mart_refresh(build: Build) -> DataFrame:
    """Rebuild only the mart and the tables it depends on; return the mart."""
    try:
        build.publish_views()
        publish_tables(build, mart_tables())
        return build.table(MART)
    finally:
        build.clear_staged()


def gated_build(build: Build) -> DataFrame:
    """Build each table, run its checks at once, and skip descendants of failures.

    Returns ``table_name, status`` for the three staging results and the 24
    stored tables: 'pass', 'fail' or 'skipped'.
    """
    order = list(STAGING_VIEWS) + list(STORED_TABLES)
    status: dict[str, str] = {}
    staged: set[str] = set()
    to_stage = tables_to_stage(list(STORED_TABLES))
    try:
        for name in order:
            parents = {a for a in ancestors(name) if a in status}
            if any(status[a] != "pass" for a in parents):
                status[name] = "skipped"
                continue
            if name in STAGING_VIEWS:
                build.table(name).createOrReplaceTempView(name)
            else:
                for inter in to_stage:
                    if inter in ancestors(name) and inter not in staged:
                        build.stage(inter)
                        staged.add(inter)
                build.publish(name)
            checks = quality.checks_of(name)
            if not checks:
                status[name] = "pass"
                continue
            failures = quality.quality_report(build.table, checks).agg(F.sum("failures")).first()[0]
            status[name] = "pass" if not failures else "fail"
    finally:
        build.clear_staged()
    rows = [(n, status[n]) for n in order]
    return build.spark.createDataFrame(rows, "table_name string, status string")
