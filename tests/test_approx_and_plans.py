"""Approximate aggregates stay within their bounds; plans stay JVM-side and skew-safe."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridemart.operators import approx
from ridemart.plans.build import Build
from ridemart.settings import RunSettings
from tests.conftest import data_dir
from tests.fixture_data import raw_frames


@pytest.fixture(scope="module")
def fct_offer(spark):
    return Build.from_folder(spark, data_dir("sf0.001"), RunSettings()).table("fct_offer")


def test_approx_distinct_within_tolerance(fct_offer):
    exact = fct_offer.groupBy("date_key").agg(F.countDistinct("driver_id").alias("n"))
    est = approx.approx_daily_active_drivers(fct_offer).join(exact, "date_key")
    for r in est.collect():
        assert abs(r["approx_active_drivers"] - r["n"]) <= 0.1 * r["n"] and r["approx_active_drivers"] >= 1
    exact_b = fct_offer.groupBy("driver_id", "date_key").agg(F.countDistinct("booking_id").alias("n"))
    est_b = approx.approx_distinct_bookings_offered(fct_offer).join(exact_b, ["driver_id", "date_key"])
    for r in est_b.collect():
        assert abs(r["approx_distinct_bookings"] - r["n"]) <= 0.1 * r["n"]


def test_approx_percentile_rank_bound(fct_offer):
    est = {(r["driver_id"], r["date_key"]): r for r in approx.approx_route_distance_percentiles(fct_offer).collect()}
    groups = {}
    for r in fct_offer.where(F.col("route_distance_m").isNotNull()).collect():
        groups.setdefault((r["driver_id"], r["date_key"]), []).append(r["route_distance_m"])
    assert set(groups) == set(est)
    for key, values in groups.items():
        n = len(values)
        row = est[key]
        assert row["n_distances"] == n
        assert row["p50_route_distance_m"] <= row["p75_route_distance_m"] <= row["p90_route_distance_m"]
        for q, col in ((0.5, "p50_route_distance_m"), (0.75, "p75_route_distance_m"), (0.9, "p90_route_distance_m")):
            v = row[col]
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["silver_bookings", "silver_offers", "fct_offer", "driver_activity_daily", "quarantine_drivers_dup"]
)
def test_plans_have_no_cartesian_product_or_python(spark, name):
    plan = _plan(Build(spark, raw_frames(spark), RunSettings()).table(name))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plan has {bad}"


def test_newest_version_is_not_a_window(spark):
    plan = _plan(Build(spark, raw_frames(spark), RunSettings()).table("silver_drivers"))
    assert "Window" not in plan


def test_hot_driver_with_a_third_of_offers(spark):
    # one invented driver receives a third of all offers; results must stay whole
    base = list(raw_frames.__defaults__[2])
    hot = [("A", f"h{i}", "2021-06-01 10:00:05", "b1", "d1", str(i), "CANCELED", "true") for i in range(len(base) * 2)]
    build = Build(spark, raw_frames(spark, offers=base + hot), RunSettings())
    agg = {(r["driver_id"], r["date_key"]): r for r in build.table("agg_driver_offer_daily").collect()}
    assert agg[("d1", 20210601)]["offers_sent"] == 4 + len(hot)
