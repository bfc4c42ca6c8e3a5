"""Tables kept load by load equal a full rebuild over the same loads."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from ridemart.plans import jobs, runs
from ridemart.plans.build import STORED_TABLES, Build
from ridemart.plans.loads import KeptTables, comparable
from ridemart.plans.store import TableStore
from ridemart.settings import RunSettings
from ridemart.sources.bronze import read_bronze_tables
from tests.fixture_data import BATCHES, raw_frames

A, B = (BATCHES[b][0] for b in "AB")


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    for name, frame in raw_frames(spark).items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def raw(spark, source_dir):
    return read_bronze_tables(spark, source_dir)


@pytest.fixture(scope="module")
def rebuilt(spark, raw, tmp_path_factory):
    """Rows of every table of a full rebuild over some loads."""

    def rebuild(*loads):
        chosen = {name: df.where(F.col("_batch_id").isin(*loads)) for name, df in raw.items()}
        store = TableStore(spark, str(tmp_path_factory.mktemp("rebuilt")))
        store.in_catalog = False
        build = Build(spark, chosen, RunSettings(), store)
        runs.full_refresh(build)
        return {name: rows_of(build.table(name)) for name in STORED_TABLES}

    return {loads: rebuild(*loads) for loads in ((A,), (B,), (A, B))}


def rows_of(df):
    return sorted(map(tuple, comparable(df).collect()), key=repr)


def all_rows(tables):
    return {name: rows_of(tables.read(name)) for name in STORED_TABLES}


def test_loads_come_and_go(spark, source_dir, raw, rebuilt, scratch_dir, monkeypatch):
    open_again = lambda: KeptTables(spark, raw, scratch_dir, RunSettings())
    assert open_again().new_loads() == [A, B]
    # The second run sees no load that the first one didn't.
    moment = datetime(2021, 7, 3, 12, tzinfo=timezone.utc)
    report = jobs.apply_new_loads(spark, source_dir, (moment, moment), warehouse=scratch_dir).collect()
    first = {r.table_name: r for r in report if r.run_number == 1}
    assert all_rows(open_again()) == rebuilt[A,]
    assert all(r.rows_added == r.row_count == len(rebuilt[A,][name]) and r.rows_removed == 0 for name, r in first.items())
    assert len(report) == 48 and not any(r.rows_added or r.rows_removed for r in report if r.run_number == 2)

    tables = open_again()
    before = tables.now
    with monkeypatch.context() as stopping:
        stopping.setattr(tables, "_commit", lambda after: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.apply([B])
    tables = open_again()
    assert tables.now == before and tables.new_loads() == [B]

    second = {r.table_name: r for r in tables.apply([A, B]).collect()}
    assert all_rows(tables) == rebuilt[A, B]
    for name, r in second.items():
        assert r.row_count == first[name].row_count + r.rows_added - r.rows_removed
    assert (second["silver_drivers"].rows_added, second["silver_drivers"].rows_removed) == (1, 1)

    mart = jobs.withdraw_load(spark, source_dir, date(2021, 7, 3), warehouse=scratch_dir)
    assert rows_of(mart) == rebuilt[B,]["driver_activity_daily"]
    tables = open_again()
    assert all_rows(tables) == rebuilt[B,]
    tables.withdraw([A, "unknown"])
    assert open_again().now == tables.now
