"""ridemart: a Spark pipeline for ride-hailing marketplace data.

Raw driver, booking and offer records are typed and validated (staging),
deduplicated and key-checked (silver, with quarantines for rejected rows),
modelled as a star schema (gold) and summarised in a driver-by-day mart.
Every step is a DataFrame transformation; ``ridemart.plans.build.Build`` wires
them into one run and ``ridemart.plans.jobs`` exposes each table as a job.
"""

from ridemart.settings import RunSettings

__all__ = ["RunSettings"]
