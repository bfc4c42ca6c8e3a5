"""Driver versions, weekly mart, retention, lost records and the catalog against plain Python over the same rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest

from ridemart.operators import history
from ridemart.plans import jobs, publish, runs
from ridemart.plans.build import STORED_TABLES, Build
from ridemart.plans.store import TableStore
from ridemart.settings import RunSettings
from tests.conftest import data_dir
from tests.fixture_data import OFFERS, raw_frames

VALUES = ("date_registration", "driver_rating", "rating_count", "receive_marketing", "country")


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("tables")))
    store.in_catalog = False
    built = Build.from_folder(spark, data_dir("sf0.001"), RunSettings(), store)
    runs.full_refresh(built)
    return built


def test_driver_history(spark, build):
    rows = [r for r in build.table("stg_drivers").collect() if r.error_code is None]
    expected = {}
    for driver, sent in groupby(sorted(rows, key=lambda r: (r.driver_id, r._ingested_at, r._row_number, r._source_uri, r._batch_id)), lambda r: r.driver_id):
        newest = {r._ingested_at: r for r in sent}
        versions = []
        for at, r in newest.items():
            values = tuple(r[c] for c in VALUES)
            if not versions or versions[-1][1] != values:
                versions.append((at, values))
        expected[driver] = versions
    found = defaultdict(list)
    history_rows = build.table("dim_driver_history").orderBy("driver_id", "version").collect()
    for r in history_rows:
        assert r.version == len(found[r.driver_id]) + 1 and r.is_current == (r.valid_to is None)
        found[r.driver_id].append((r.valid_from, tuple(r[c] for c in VALUES)))
    assert found == expected and max(map(len, expected.values())) > 1
    current = {tuple(r[c] for c in ("driver_id", *VALUES)) for r in history_rows if r.is_current}
    assert current == {tuple(r[c] for c in ("driver_id", *VALUES)) for r in build.table("silver_drivers").collect()}


def test_values_that_return_start_a_version(spark):
    drivers = [("A", "d1", "2021-05-01", "4", "1", "yes", "de"), ("B", "d1", "2021-05-01", "4.0", "1", "1", "DE ")]
    stg = Build(spark, raw_frames(spark, drivers=drivers), RunSettings()).table("stg_drivers")
    assert history.dim_driver_history(stg).count() == 1
    later = stg.where("_row_number = 1").selectExpr("* except (_ingested_at, rating_count)", "explode(array(1, 2, 3, 4)) as n")
    changing = later.selectExpr("*", "timestamp_seconds(n) as _ingested_at", "nullif(n % 2, 0) as rating_count")
    assert [r.version for r in history.dim_driver_history(changing).orderBy("version").collect()] == [1, 2, 3, 4]


def test_weekly_mart(build):
    monday = lambda day: day - timedelta(days=day.weekday())
    days = build.table("driver_activity_daily").collect()
    weeks = defaultdict(list)
    for r in days:
        weeks[r.driver_id, monday(r.date_day)].append(r)
    reported = {(r.driver_id, r.date_key): monday(r.date_day) for r in days}
    offers = defaultdict(list)
    for o in build.table("fct_offer").collect():
        if (o.driver_id, o.date_key) in reported:
            offers[o.driver_id, reported[o.driver_id, o.date_key]].append(o)
    found = build.table("driver_activity_weekly_mart").collect()
    assert len(found) == len(weeks)
    sums = ("offers_sent", "offers_read", "offers_accepted", "bookings_assigned_count_request_anchor", "sum_estimated_fare_eur_request_anchor",
            "bookings_assigned_from_offers_created_anchor", "same_day_conversions")
    for w in found:
        key = w.driver_id, w.week_start_date
        assert w.days == len(weeks[key])
        for c in sums:
            assert w[c] == pytest.approx(sum(r[c] for r in weeks[key]))
        assert w.distinct_bookings_offered == len({o.booking_id for o in offers[key]})
        metres = [o.route_distance_m for o in offers[key] if o.route_distance_m is not None]
        if metres:
            expected = [np.mean(metres), *np.percentile(metres, [50, 75, 90])]
            assert [w.avg_route_distance_m, w.p50_route_distance_m, w.p75_route_distance_m, w.p90_route_distance_m] == pytest.approx(expected)
        else:
            assert w.p50_route_distance_m is None


def test_a_booking_offered_on_two_days_counts_once_a_week(spark):
    again = ("A", "o99", "2021-06-02 10:00:05", "b1", "d1", "300", "canceled", "true")
    built = Build(spark, raw_frames(spark, offers=[*OFFERS, again]), RunSettings())
    daily = built.table("driver_activity_daily").where("driver_id = 'd1' and date_day < '2021-06-07'").collect()
    weekly = built.table("driver_activity_weekly_mart").where("driver_id = 'd1' and week_start_date = '2021-05-31'").first()
    assert weekly.distinct_bookings_offered == sum(r.distinct_bookings_offered for r in daily) - 1


def test_retention(build):
    monday = {r.date_key: r.week_start_date for r in build.table("dim_date").collect()}
    country = {r.driver_id: r.country for r in build.table("dim_driver").collect()}
    active = defaultdict(set)
    for o in build.table("fct_offer").where("is_accepted").collect():
        active[o.driver_id].add(monday[o.date_key])
    expected = defaultdict(Counter)
    for driver, weeks in active.items():
        for week in set(monday.values()):
            before, row = week - timedelta(days=7), (country[driver], week)
            if week in weeks:
                kind = "retained" if before in weeks else "returning" if min(weeks) < week else "new"
                expected[row].update(["active", kind])
            elif before in weeks:
                expected[row].update(["lapsed"])
    found = history.driver_retention_weekly(build.table("fct_offer"), build.table("dim_driver"), build.run).collect()
    kinds = ("active", "new", "retained", "returning", "lapsed")
    assert {(r.country, r.week_start_date): tuple(r[f"{k}_drivers"] for k in kinds) for r in found} == {
        key: tuple(count[k] for k in kinds) for key, count in expected.items()
    }


def test_lost_records(build):
    found = {(r.table_name, r.record_id): r for r in history.lost_records(build.table).collect()}
    expected = {}
    for raw, (silver_table, key, quarantines) in history.RECORDS.items():
        known = {r[0] for r in build.table(silver_table).select(key).collect()}
        sent = Counter(r.id for r in build.table(raw).select("id").collect())
        lost = {i for i in sent if i is not None and i.strip(" ").lower() not in ("", "null") and i not in known}
        rejected = [r for q in quarantines for r in build.table(q).collect() if r.id in lost]
        for r in sorted(rejected, key=lambda r: (r._ingested_at, r._row_number, r._source_uri, r._batch_id)):
            expected[raw, r.id] = (sent[r.id], r.error_code, r._batch_id, r._source_uri, r._row_number)
        assert {i for t, i in expected if t == raw} == lost
    assert {k: tuple(r)[2:] for k, r in found.items()} == expected and all(r.error_code for r in found.values())


def test_catalog(spark, scratch_dir):
    for name, frame in raw_frames(spark).items():
        frame.write.parquet(f"{scratch_dir}/raw/{name}.parquet")
    build = Build.from_folder(spark, f"{scratch_dir}/raw", RunSettings(), TableStore(spark, f"{scratch_dir}/tables"))
    profile = publish.publish_catalog(build).collect()
    places = {(r.schema_name, r.table_name): r.row_count for r in profile}
    assert Counter(schema for schema, _ in places) == {"staging": 3, "silver": 9, "gold": 15}
    assert {r.table_name: r.null_count for r in profile if r.column_name == "_openlineage_run_id"}["drivers"] == places["silver", "drivers"]
    # Views show files that came later, to any session.
    raw_frames(spark)["raw_offers"].write.mode("append").parquet(f"{scratch_dir}/raw/raw_offers.parquet")
    assert spark.newSession().table("staging.stg_offers").count() == 2 * places["staging", "stg_offers"]


def test_a_table_query_writes_its_table_and_nothing_else(spark, scratch_dir):
    for name, frame in raw_frames(spark).items():
        frame.write.parquet(f"{scratch_dir}/raw/{name}.parquet")
    for name in (*STORED_TABLES, "dim_driver_history", "driver_activity_weekly_mart"):
        rows = getattr(jobs, name)(spark, f"{scratch_dir}/raw", warehouse=f"{scratch_dir}/tables").count()
        assert TableStore(spark, f"{scratch_dir}/tables").read(name).count() == rows, name
    folders = set(os.listdir(f"{scratch_dir}/tables"))
    assert folders == {*STORED_TABLES, "dim_driver_history", "driver_activity_weekly_mart"}
