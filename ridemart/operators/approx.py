"""Approximate aggregates over the offer fact, for dashboards at any scale.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which count
  small groups exactly: a sketch of bounded size per group that merges
  map-side, so a hot driver or day costs no more memory than a cold one.
* Percentiles use Spark's Greenwald-Khanna summary (``percentile_approx``),
  whose answer is one of the group's values with rank error at most
  ``1 / accuracy`` of the group size; accuracy 1,000 keeps it within 0.1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of a sketch's registers; 12 gives a relative standard deviation of 1.6%.
SKETCH_SIZE = 12
PERCENTILE_ACCURACY = 1_000
PERCENTILES = (0.5, 0.75, 0.9)


def approx_daily_active_drivers(fct_offer: DataFrame) -> DataFrame:
    """Per offer day: exact offers and an estimate of distinct drivers offered."""
    return fct_offer.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("offers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", SKETCH_SIZE)).cast("double").alias("approx_active_drivers"),
    )


def approx_distinct_bookings_offered(fct_offer: DataFrame) -> DataFrame:
    """Per driver and offer day: exact offers and an estimate of distinct bookings."""
    return fct_offer.groupBy("driver_id", "date_key").agg(
        F.count(F.lit(1)).alias("offers_sent"),
        F.hll_sketch_estimate(F.hll_sketch_agg("booking_id", SKETCH_SIZE)).cast("double").alias("approx_distinct_bookings"),
    )


def approx_route_distance_percentiles(fct_offer: DataFrame) -> DataFrame:
    """Per driver and offer day with a known distance: p50, p75, p90 with bounded rank error."""
    known = fct_offer.where(F.col("route_distance_m").isNotNull())
    agg = known.groupBy("driver_id", "date_key").agg(
        F.count(F.lit(1)).alias("n_distances"),
        F.percentile_approx("route_distance_m", list(PERCENTILES), PERCENTILE_ACCURACY).alias("_p"),
    )
    return agg.select(
        "driver_id",
        "date_key",
        "n_distances",
        *[F.col("_p")[i].cast("double").alias(f"p{int(q * 100)}_route_distance_m") for i, q in enumerate(PERCENTILES)],
    )
