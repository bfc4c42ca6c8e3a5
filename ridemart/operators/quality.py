"""Declared data checks over built tables, run as Spark jobs.

Every check returns a DataFrame, so a whole report is one Spark plan:

* not null: one aggregation per table counts NULLs in all its checked columns;
* unique and unique combinations: ``groupBy(key).count()`` keeps keys seen twice;
* accepted values: values outside a fixed list, grouped with their counts;
* range: rows outside inclusive bounds (NULL passes);
* relationships: child keys are counted per value first, so a hot key is one
  row before it meets the parent's distinct keys in an anti join.

``CHECKS`` lists all 137 declared checks; ``enforce_contract`` refuses a table
whose columns differ from its declared names, order and types.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.schemas import schema_of

LINEAGE_TUPLE = ("_batch_id", "_source_uri", "_row_number")
OFFER_STATES = ("ACCEPTED", "CANCELED")
RATING_BUCKETS = ("0-3", "3-4", "4-4.5", "4.5-5")


class ContractError(ValueError):
    """A table's columns differ from its declared contract."""


def contract_matches(df: DataFrame, name: str) -> bool:
    declared = [(f.name, f.dataType) for f in schema_of(name).fields]
    actual = [(f.name, f.dataType) for f in df.schema.fields]
    return declared == actual


def enforce_contract(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` unchanged if its columns equal the contract, else raise."""
    if not contract_matches(df, name):
        declared = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema_of(name).fields)
        actual = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
        raise ContractError(f"{name}: columns [{actual}] differ from contract [{declared}]")
    return df


@dataclass(frozen=True)
class Check:
    kind: str
    table: str
    columns: tuple[str, ...]
    values: tuple[str, ...] = ()
    low: float | None = None
    high: float | None = None
    parent: str | None = None
    parent_column: str | None = None

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def _nn(table: str, *cols: str) -> list[Check]:
    return [Check("not_null", table, (c,)) for c in cols]


_LINEAGE = ("_batch_id", "_source_uri", "_ingested_at", "_row_number")
_SRC = ("_source_batch_id", "_source_uri", "_bronze_ingested_at")

STAGING_NOT_NULL = (
    _nn("stg_drivers", "driver_id")
    + _nn("stg_bookings", "booking_id", "status")
    + _nn("stg_offers", "offer_id", "booking_id", "driver_id", "state")
    + _nn("stg_drivers", *_LINEAGE)
    + _nn("stg_bookings", *_LINEAGE)
    + _nn("stg_offers", *_LINEAGE)
)

SILVER_NOT_NULL = (
    _nn("silver_drivers", "driver_id", "date_registration")
    + _nn("silver_bookings", "booking_id", "request_date_ts", "status")
    + _nn("silver_offers", "offer_id", "created_date_ts", "booking_id", "driver_id", "state")
    + _nn("silver_drivers", *_SRC)
    + _nn("silver_bookings", *_SRC)
    + _nn("silver_offers", *_SRC)
    + _nn("quarantine_drivers", "error_code")
    + _nn("quarantine_bookings", "error_code")
    + _nn("quarantine_offers", "error_code")
)

GOLD_NOT_NULL = (
    _nn(
        "dim_date",
        "date_key",
        "date_day",
        "day_of_week",
        "day_name",
        "is_weekend",
        "week_of_year",
        "month",
        "month_name",
        "quarter",
        "year",
    )
    + _nn("dim_driver", "driver_key", "driver_id", "date_registration")
    + _nn("dim_offer_state", "offer_state_key", "offer_state")
    + _nn("dim_booking_status", "booking_status_key", "booking_status")
    + _nn("fct_booking", "booking_id", "request_date_ts", "date_key", "booking_status_key")
    + _nn(
        "fct_offer",
        "offer_id",
        "booking_id",
        "driver_id",
        "created_date_ts",
        "date_key",
        "offer_state_key",
        "is_accepted",
        "is_canceled",
        "is_read",
    )
    + _nn(
        "agg_driver_offer_created_daily",
        "driver_id",
        "date_key",
        "offers_sent",
        "bookings_assigned_from_offers",
        "distinct_bookings_offered",
    )
    + _nn("agg_driver_booking_request_daily", "driver_id", "date_key", "bookings_assigned_count")
    + _nn("agg_driver_same_day_conversion", "driver_id", "date_key", "offers_sent", "same_day_conversions")
    + _nn(
        "driver_activity_daily",
        "driver_id",
        "date_key",
        "date_day",
        "offers_sent",
        "offers_read",
        "offers_accepted",
        "offers_canceled",
        "distinct_bookings_offered",
        "bookings_assigned_count_request_anchor",
        "bookings_assigned_from_offers_created_anchor",
        "distinct_bookings_offered_created_anchor",
        "same_day_conversions",
    )
)

STAGING_LINEAGE_UNIQUE = [
    Check("unique_combination", t, LINEAGE_TUPLE) for t in ("stg_drivers", "stg_bookings", "stg_offers")
]

SILVER_UNIQUE = [
    Check("unique", "silver_drivers", ("driver_id",)),
    Check("unique", "silver_bookings", ("booking_id",)),
    Check("unique", "silver_offers", ("offer_id",)),
]

GOLD_UNIQUE = [
    Check("unique", t, (c,))
    for t, c in (
        ("dim_date", "date_key"),
        ("dim_date", "date_day"),
        ("dim_driver", "driver_key"),
        ("dim_driver", "driver_id"),
        ("dim_offer_state", "offer_state_key"),
        ("dim_offer_state", "offer_state"),
        ("dim_booking_status", "booking_status_key"),
        ("dim_booking_status", "booking_status"),
        ("fct_booking", "booking_id"),
        ("fct_offer", "offer_id"),
    )
]

ACCEPTED_VALUES = [
    Check("accepted_values", "stg_offers", ("state",), OFFER_STATES),
    Check("accepted_values", "silver_offers", ("state",), OFFER_STATES),
    Check("accepted_values", "dim_offer_state", ("offer_state",), OFFER_STATES),
    Check("accepted_values", "dim_driver", ("rating_bucket",), RATING_BUCKETS),
]

SILVER_RANGE = [
    Check("range", "silver_drivers", ("driver_rating",), low=0, high=5),
    Check("range", "silver_drivers", ("rating_count",), low=0),
    Check("range", "silver_bookings", ("estimated_route_fare_eur",), low=0),
    Check("range", "silver_offers", ("route_distance_m",), low=0),
]


def _rel(table: str, column: str, parent: str, parent_column: str) -> Check:
    return Check("relationships", table, (column,), parent=parent, parent_column=parent_column)


SILVER_RELATIONSHIPS = [
    _rel("silver_bookings", "accepted_driver_id", "silver_drivers", "driver_id"),
    _rel("silver_offers", "booking_id", "silver_bookings", "booking_id"),
    _rel("silver_offers", "driver_id", "silver_drivers", "driver_id"),
]

GOLD_RELATIONSHIPS = [
    _rel("fct_booking", "date_key", "dim_date", "date_key"),
    _rel("fct_booking", "booking_status_key", "dim_booking_status", "booking_status_key"),
    _rel("fct_booking", "accepted_driver_id", "dim_driver", "driver_id"),
    _rel("fct_offer", "booking_id", "fct_booking", "booking_id"),
    _rel("fct_offer", "driver_id", "dim_driver", "driver_id"),
    _rel("fct_offer", "date_key", "dim_date", "date_key"),
    _rel("fct_offer", "offer_state_key", "dim_offer_state", "offer_state_key"),
] + [
    _rel(t, c, p, c)
    for t in (
        "agg_driver_offer_created_daily",
        "agg_driver_booking_request_daily",
        "agg_driver_same_day_conversion",
        "driver_activity_daily",
    )
    for c, p in (("driver_id", "dim_driver"), ("date_key", "dim_date"))
]

CHECKS: list[Check] = (
    list(STAGING_NOT_NULL)
    + list(SILVER_NOT_NULL)
    + list(GOLD_NOT_NULL)
    + STAGING_LINEAGE_UNIQUE
    + SILVER_UNIQUE
    + GOLD_UNIQUE
    + ACCEPTED_VALUES
    + SILVER_RANGE
    + SILVER_RELATIONSHIPS
    + GOLD_RELATIONSHIPS
)

Tables = Callable[[str], DataFrame]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------------ violations


def _null_rows(tables: Tables, checks: Sequence[Check], order: dict[Check, int]) -> DataFrame:
    """``_order, table_name, column_name, failures``; one aggregation per table."""
    frames = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    for table, group in by_table.items():
        counts = tables(table).agg(
            *[F.count_if(F.col(c.columns[0]).isNull()).alias(f"_n{i}") for i, c in enumerate(group)]
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(order[c]).alias("_order"),
                    F.lit(table).alias("table_name"),
                    F.lit(c.columns[0]).alias("column_name"),
                    F.col(f"_n{i}").cast("bigint").alias("failures"),
                )
                for i, c in enumerate(group)
            ]
        )
        frames.append(counts.select(F.explode(rows).alias("r")).select("r.*"))
    return _union(frames)


def null_counts(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """``table_name, column_name, failures`` for not-null checks, in declared order."""
    order = {c: i for i, c in enumerate(checks)}
    return _null_rows(tables, checks, order).orderBy("_order").drop("_order")


def repeated_tuples(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Tuples of ``columns`` (NULLs equal) that occur more than once, with ``n``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def repeated_keys(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """``table_name, column_name, key_value, n`` for single-column unique checks."""
    frames = []
    for c in checks:
        col = c.columns[0]
        df = tables(c.table).where(F.col(col).isNotNull())
        frames.append(
            repeated_tuples(df, [col]).select(
                F.lit(c.table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("key_value"),
                "n",
            )
        )
    return _union(frames)


def repeated_lineage(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    frames = [
        repeated_tuples(tables(c.table), list(c.columns)).select(
            F.lit(c.table).alias("table_name"), *c.columns, "n"
        )
        for c in checks
    ]
    return _union(frames)


def unlisted_values(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """``table_name, column_name, value, n`` for values outside their accepted list."""
    frames = []
    for c in checks:
        col = F.col(c.columns[0])
        df = tables(c.table).where(col.isNotNull() & ~col.isin(*c.values))
        frames.append(
            df.groupBy(col.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(c.table).alias("table_name"), F.lit(c.columns[0]).alias("column_name"), "value", "n")
        )
    return _union(frames)


def out_of_range(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """``table_name, column_name, failures``: rows outside inclusive bounds."""
    frames = []
    for c in checks:
        col = F.col(c.columns[0])
        bad = col < F.lit(c.low)
        if c.high is not None:
            bad = bad | (col > F.lit(c.high))
        frames.append(
            tables(c.table).agg(F.count_if(bad).alias("failures")).select(
                F.lit(c.table).alias("table_name"), F.lit(c.columns[0]).alias("column_name"), "failures"
            )
        )
    return _union(frames)


def orphan_counts(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """``table_name, column_name, parent_table, failures``: child rows with no parent."""
    frames = []
    for c in checks:
        col = c.columns[0]
        child = (
            tables(c.table)
            .where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("_key"))
            .agg(F.count(F.lit(1)).alias("_rows"))
        )
        parent = tables(c.parent).select(F.col(c.parent_column).alias("_key")).distinct()
        orphans = child.join(parent, "_key", "left_anti")
        frames.append(
            orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("failures")).select(
                F.lit(c.table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit(c.parent).alias("parent_table"),
                "failures",
            )
        )
    return _union(frames)


# ------------------------------------------------------------------ report


def quality_report(tables: Tables, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """``check_kind, table_name, column_name, failures`` per check; a check passes at 0."""
    order = {c: i for i, c in enumerate(checks)}
    not_null = [c for c in checks if c.kind == "not_null"]
    parts = []
    if not_null:
        parts.append(
            _null_rows(tables, not_null, order).select(
                "_order", F.lit("not_null").alias("check_kind"), "table_name", "column_name", "failures"
            )
        )
    for c in checks:
        if c.kind == "not_null":
            continue
        parts.append(
            _check_failures(tables, c).select(
                F.lit(order[c]).alias("_order"),
                F.lit(c.kind).alias("check_kind"),
                F.lit(c.table).alias("table_name"),
                F.lit(c.column_name).alias("column_name"),
                F.col("failures").cast("bigint").alias("failures"),
            )
        )
    return _union(parts).orderBy("_order").drop("_order")


def _check_failures(tables: Tables, c: Check) -> DataFrame:
    """A one-row DataFrame with the check's ``failures``."""
    df = tables(c.table)
    col = F.col(c.columns[0])
    if c.kind == "not_null":
        return df.agg(F.count_if(col.isNull()).alias("failures"))
    if c.kind in ("unique", "unique_combination"):
        src = df.where(col.isNotNull()) if c.kind == "unique" else df
        return repeated_tuples(src, list(c.columns)).agg(F.count(F.lit(1)).alias("failures"))
    if c.kind == "accepted_values":
        bad = df.where(col.isNotNull() & ~col.isin(*c.values)).select(col).distinct()
        return bad.agg(F.count(F.lit(1)).alias("failures"))
    if c.kind == "range":
        return out_of_range(tables, [c]).select("failures")
    if c.kind == "relationships":
        return orphan_counts(tables, [c]).select("failures")
    raise ValueError(f"unknown check kind {c.kind!r}")


def checks_of(table: str) -> list[Check]:
    """The declared checks that belong to one table (a relationship belongs to the child)."""
    return [c for c in CHECKS if c.table == table]


def violations(tables: Tables, table: str) -> DataFrame:
    """Failure counts of one table's checks (empty list gives an empty frame)."""
    checks = checks_of(table)
    return quality_report(tables, checks) if checks else None


def contract_report(spark, table: Callable[[str], DataFrame]) -> DataFrame:
    """``table_name, passed`` for each contracted table, as ``table`` gives it."""
    from ridemart.schemas import CONTRACTED

    rows = []
    for name in CONTRACTED:
        try:
            passed = contract_matches(table(name), name)
        except ContractError:
            passed = False
        rows.append((name, passed))
    return spark.createDataFrame(rows, "table_name string, passed boolean")
