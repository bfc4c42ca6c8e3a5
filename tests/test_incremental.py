"""Load-by-load maintenance equals the full rebuild; merges are idempotent."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ridemart.plans import incremental, late_updates
from ridemart.plans.build import Build
from ridemart.plans.loads import comparable
from ridemart.plans.store import TableStore
from ridemart.settings import RunSettings
from ridemart.sources.bronze import read_bronze_tables
from tests.conftest import data_dir
from tests.fixture_data import raw_frames

RUN = RunSettings(run_id="incremental-test")


def _rows(df, drop=("_processed_at", "_dbt_invocation_id", "_openlineage_run_id")):
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def batch(spark):
    return Build(spark, raw_frames(spark), RUN)


def _replay(spark, scratch_dir):
    return incremental.Replay(spark, raw_frames(spark), TableStore(spark, scratch_dir), RUN, "state")


def test_replay_equals_rebuild(spark, scratch_dir, batch):
    replay = _replay(spark, scratch_dir).replay()
    assert _rows(replay.silver_drivers()) == _rows(batch.table("silver_drivers"))
    assert _rows(replay.silver_bookings()) == _rows(batch.table("silver_bookings"))
    published = incremental.silver.silver_offer_rows(replay.published_offers(), RUN)
    assert _rows(published) == _rows(batch.table("silver_offers"))
    held = incremental.silver.quarantine_offers_fk(
        replay.held_offers(), replay.silver_drivers(), replay.silver_bookings(), RUN
    )
    assert _rows(held, drop=("_quarantined_at",)) == _rows(
        batch.table("quarantine_offers_fk"), drop=("_quarantined_at",)
    )


def test_merging_a_load_twice_changes_nothing(spark, scratch_dir):
    replay = _replay(spark, scratch_dir)
    loads = incremental.load_order(replay.raw)
    assert len(loads) == 2
    replay.apply(loads[0])
    once = (_rows(replay.state.drivers), _rows(replay.state.bookings), _rows(replay.state.offers))
    replay.apply(loads[0])
    twice = (_rows(replay.state.drivers), _rows(replay.state.bookings), _rows(replay.state.offers))
    assert once == twice


def test_late_older_row_never_wins(spark, scratch_dir):
    replay = _replay(spark, scratch_dir)
    first, second = incremental.load_order(replay.raw)
    replay.apply(second)
    replay.apply(first)
    d1 = [r for r in replay.silver_drivers().collect() if r["driver_id"] == "d1"][0]
    assert d1["driver_rating"] == 4.5


def _frames_of_loads(spark, loads):
    """Raw tables of made-up loads: each a dict of raw table to the values before the lineage columns."""
    whole = raw_frames(spark)
    frames = {}
    for name, df in whole.items():
        rows = [
            (*values, f"load-{n:02d}", f"landing://{n}", datetime(2021, 6, 1 + n, tzinfo=timezone.utc), i)
            for n, load in enumerate(loads)
            for i, values in enumerate(load.get(name, []), 1)
        ]
        frames[name] = spark.createDataFrame(rows, df.schema)
    return frames


def test_no_load_rewrites_what_earlier_ones_stored(spark, scratch_dir, monkeypatch):
    booking = lambda n, driver=None: (f"b{n}", "2021-06-02 10:00:00", "CARRIED_OUT", driver, "10.5")
    offer = lambda n, booking, driver: (str(n), "2021-06-02 10:00:01", booking, driver, "900", "ACCEPTED", "1")
    driver = lambda name: (name, "2020-01-01 00:00:00", "4.5", "10", "true", "DE")
    loads = [
        {"raw_drivers": [driver("d1")], "raw_bookings": [booking(0)], "raw_offers": [offer(1, "b0", "d1"), offer(2, "b1", "d1")]},
        {"raw_bookings": [booking(1)], "raw_offers": [offer(3, "b0", "d2"), offer(4, None, "d1")]},
        {"raw_bookings": [booking(0, "d9")]},  # b0 leaves silver, its offers are withdrawn
        {"raw_drivers": [driver("d2")]},
        {"raw_drivers": [driver("d9")]},  # b0 returns
        *({"raw_bookings": [booking(n)], "raw_offers": [offer(n, f"b{n}", "d1")]} for n in range(5, 9)),
    ]
    raw = _frames_of_loads(spark, loads)
    store, written = TableStore(spark, scratch_dir), []
    replace = store.replace
    monkeypatch.setattr(store, "replace", lambda name, df, *args: written.append((name, replace(name, df, *args))) or written[-1][1])
    replay = incremental.Replay(spark, raw, store, RUN, "state")
    published = []
    for load in incremental.load_order(raw):
        replay.apply(load)
        published.append({r.offer_id for r in replay.published_offers().collect()})
        assert {r.offer_id for r in replay.held_offers().collect()}.isdisjoint(published[-1])
    assert published[:5] == [{"1"}, {"1", "2"}, {"2"}, {"2"}, {"1", "2", "3"}]
    assert published[-1] == {"1", "2", "3", "5", "6", "7", "8"}
    assert _rows(replay.silver_bookings()) == _rows(Build(spark, raw, RUN).table("silver_bookings"))
    assert not [name for name, df in written if "offer_id" in df.columns]
    assert len({name for name, _ in written if name.startswith("state/bookings/")}) == len(loads) + 1


def test_bookings_alone_store_no_offers(spark, scratch_dir):
    replay = _replay(spark, scratch_dir).replay(offers=False)
    assert _rows(replay.silver_bookings()) == _rows(Build(spark, replay.raw, RUN).table("silver_bookings"))
    assert replay.store.folders(f"{scratch_dir}/state/loads-{RUN.run_id}") == ["bookings", "drivers"]


def _check_each_load(spark, raw, loads_to_check):
    """The mart and its daily totals after a load equal a rebuild from the loads up to then."""
    numbered = late_updates.numbered_loads(spark, raw)
    updates = late_updates.mart_updates(raw, numbered, RUN).cache()
    figures = late_updates.figures_over_time(updates, numbered).collect()
    order = [(r.load, r._batch_id, r.begun_day) for r in numbered.orderBy("load").collect()]
    for load, _, day in order:
        if load not in loads_to_check:
            continue
        upto = [b for n, b, _ in order if n <= load]
        rebuilt = Build(spark, {n: df.where(F.col("_batch_id").isin(upto)) for n, df in raw.items()}, RUN).table("driver_activity_daily")
        expected = _rows(comparable(rebuilt))
        assert _rows(comparable(late_updates.mart_after(updates, load))) == expected
        if load == max(n for n, _, d in order if d == day):
            totals = rebuilt.groupBy("date_day").agg(
                F.count("*"), F.sum("offers_sent"), F.sum("offers_accepted"), F.sum("bookings_assigned_count_request_anchor"), F.sum("sum_estimated_fare_eur_request_anchor")
            )
            found = sorted(tuple(r)[1:6] for r in figures if r.as_of_day == day)
            assert found == sorted(tuple(r)[:5] for r in totals.collect())
    last = {r.date_day: r for r in figures if r.as_of_day == order[-1][2]}
    for r in figures:
        later = [x for x in figures if x.date_day == r.date_day and x.as_of_day >= r.as_of_day]
        same = all(x[2:6] == last[r.date_day][2:6] and abs(x.fare_eur - last[r.date_day].fare_eur) < 0.005 for x in later)
        assert r.is_settled == same
    updates.unpersist()
    return figures


def test_mart_after_each_load_equals_rebuild(spark):
    assert {r.is_settled for r in _check_each_load(spark, raw_frames(spark), {1, 2})} == {True, False}


def test_repeated_offers_of_a_booking_after_each_load(spark):
    """They count as one booking, whichever of them came first and however often the booking changes."""
    at = "2021-06-01 10:00:00"
    drivers = [("A", "d1", "2021-05-01", "4", "1", "yes", "de")]
    bookings = [("A", "b1", at, "success", "d1", "9"), ("B", "b1", at, "success", None, "9"), ("B", "b2", at, "success", "d1", "5")]
    sent = [("A", "o1", "b1"), ("A", "o1", "b1"), ("B", "o2", "b1"), ("A", "o3", "b2"), ("B", "o4", "b2")]
    offers = [(batch, offer, at, booking, "d1", "100", "canceled", "true") for batch, offer, booking in sent]
    raw = raw_frames(spark, drivers, bookings, offers)
    _check_each_load(spark, raw, {1, 2})
    updates = late_updates.mart_updates(raw, late_updates.numbered_loads(spark, raw), RUN)
    assert updates.where("offers_sent > 0").orderBy("load").select("offers_sent", "distinct_bookings_offered").collect() == [(2, 1), (5, 2)]
    # Grouping by booking as well would hold distances for each booking apart.
    assert "count(distinct" not in updates._jdf.queryExecution().optimizedPlan().toString()


def test_mart_of_irregular_rows_after_some_loads(spark):
    raw = read_bronze_tables(spark, data_dir("odd"))
    _check_each_load(spark, raw, {20, late_updates.numbered_loads(spark, raw).count()})


def test_load_touches_only_its_driver_days(spark):
    raw = raw_frames(spark)
    updates = late_updates.mart_updates(raw, late_updates.numbered_loads(spark, raw), RUN).where("load = 2")
    # The second load also brings booking b7 of d2 again, but with a fare that is rejected.
    assert {r.driver_id for r in updates.collect()} == {"d1"}


def test_no_loads(spark):
    raw = {name: df.limit(0) for name, df in raw_frames(spark).items()}
    loads = late_updates.numbered_loads(spark, raw)
    updates = late_updates.mart_updates(raw, loads, RUN)
    assert late_updates.mart_after(updates).count() == late_updates.figures_over_time(updates, loads).count() == 0
