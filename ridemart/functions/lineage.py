"""Lineage and run-stamp columns.

A raw row is named by ``(_batch_id, _source_uri, _row_number)``. When several
versions of a record compete, the newest wins: the largest ``_ingested_at``,
then ``_row_number``, then ``_source_uri``, then ``_batch_id``. Lineage is never
NULL, so this is a total order and the winner is always the same row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemart.settings import RunSettings

LINEAGE = ("_batch_id", "_source_uri", "_ingested_at", "_row_number")
RAW_ROW_ID = ("_batch_id", "_source_uri", "_row_number")
# Newest-first order of competing versions, most significant first.
RECENCY = ("_ingested_at", "_row_number", "_source_uri", "_batch_id")


def run_time(run: RunSettings) -> Column:
    return F.timestamp_micros(F.lit(run.run_time_micros))


def run_id(run: RunSettings) -> Column:
    return F.lit(run.run_id)


def run_columns(run: RunSettings, with_lineage_run: bool = True) -> list[Column]:
    """``_processed_at``, ``_dbt_invocation_id`` and the always-NULL ``_openlineage_run_id``."""
    cols = [run_time(run).alias("_processed_at"), run_id(run).alias("_dbt_invocation_id")]
    if with_lineage_run:
        cols.append(F.lit(None).cast("string").alias("_openlineage_run_id"))
    return cols


def source_columns() -> list[Column]:
    """The winner's lineage, renamed as silver tables carry it."""
    return [
        F.col("_batch_id").alias("_source_batch_id"),
        F.col("_source_uri"),
        F.col("_ingested_at").alias("_bronze_ingested_at"),
    ]
