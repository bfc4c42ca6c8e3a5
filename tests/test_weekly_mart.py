"""How the weekly mart meets its reportable days."""

from __future__ import annotations

from ridemart.operators import metrics
from ridemart.plans.build import Build
from ridemart.settings import RunSettings
from tests.fixture_data import raw_frames


def test_weekly_mart_gathers_no_days_on_one_machine(spark, scratch_dir):
    build, run = Build(spark, raw_frames(spark)), RunSettings()
    stored = []
    for name in ("_spine", "_fct_offer_rows", "fct_booking"):
        build.table(name).write.parquet(f"{scratch_dir}/{name}")
        stored.append(spark.read.parquet(f"{scratch_dir}/{name}"))
    plan = metrics.driver_activity_weekly_mart(*stored, run)._jdf.queryExecution().executedPlan().toString()
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi and all("SortMergeJoin" in line for line in semi)
