"""Foreign keys that miss their parent only because they are spelled differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions.lineage import RAW_ROW_ID

#: White space that may surround a key.
OUTER = "\t\n\x0b\x0c\r "
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def spelling(key: Column) -> Column:
    """A key without outer white space, with A to Z in lower case; equal for all its spellings."""
    return F.translate(F.btrim(key, F.lit(OUTER)), UPPER, UPPER.lower())


def key_repairs(rows: DataFrame, column: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """``found_key, repaired_key`` for each key in ``column`` that only another spelling of one parent key explains.

    Keys that a parent has exactly, blank keys, the text 'null' in any spelling,
    and keys that fit several parents aren't repaired.
    """
    known = parents.select(F.col(parent_key).alias("found_key"))
    unknown = rows.select(F.col(column).alias("found_key")).where(F.col("found_key").isNotNull()).distinct().join(known, "found_key", "left_anti")
    spelled = unknown.withColumn("spelling", spelling(F.col("found_key"))).where(~F.col("spelling").isin("", "null"))
    only = known.groupBy(spelling(F.col("found_key")).alias("spelling")).agg(F.min("found_key").alias("repaired_key"), F.count(F.lit(1)).alias("n"))
    return spelled.join(only.where("n = 1"), "spelling").select("found_key", "repaired_key")


def with_repaired_key(rows: DataFrame, column: str, repairs: DataFrame, spread_by: str) -> DataFrame:
    """``rows`` with the repaired key where there is one.

    Rows without a key are dealt by ``spread_by``, so they don't meet in one task.
    """
    key = F.col(column)
    left = rows.withColumns({"_none": key.isNull(), "_key": F.coalesce(key, F.col(spread_by))})
    right = repairs.select(F.lit(False).alias("_none"), F.col("found_key").alias("_key"), F.col("repaired_key").alias("_repaired"))
    repaired = left.join(right, ["_none", "_key"], "left").withColumn(column, F.coalesce("_repaired", column))
    return repaired.select(*rows.columns)


def repaired_rows(rows: DataFrame, table: str, column: str, repairs: DataFrame) -> DataFrame:
    """One row for each repaired key in ``column``, with its raw row."""
    found = rows.withColumnRenamed(column, "found_key").join(repairs, "found_key")
    return found.select(F.lit(table).alias("table_name"), *RAW_ROW_ID, F.lit(column).alias("column_name"), "found_key", "repaired_key")
