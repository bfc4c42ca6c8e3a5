"""One build of the whole table graph.

``Build`` defines every table lazily as a DataFrame of its parents, so asking
for one table plans only what it needs and Catalyst sees the whole chain
(filters, column pruning and exchange reuse work across layers). Publishing a
table writes it through ``TableStore`` and swaps the in-memory definition for
the written copy, so downstream tables read the stored result instead of
recomputing it; this also keeps every lineage short.

Intermediate results that feed several published tables (newest versions per
key, offers paired with their booking, the per-driver-day measures) can be
staged: written once as Parquet under the cluster's checkpoint folder
(``spark.checkpoint.dir``) and read back by every consumer. Without a
checkpoint folder they stay lazy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridemart.descriptions import TABLES as TABLE_DESCRIPTIONS
from ridemart.descriptions import column_description
from ridemart.operators import dispatch, history, metrics, silver, staging, star
from ridemart.operators.quality import enforce_contract
from ridemart.plans.store import TableStore
from ridemart.schemas import CONTRACTED
from ridemart.settings import RunSettings
from ridemart.sources.bronze import bronze_path, read_bronze_tables

# Parents of each table; names starting with "_" are internal intermediates. Some
# parents are declared although the table computes what they hold (a calendar range,
# keys, shared measures): a reader who joins the two must find both up to date.
GRAPH: dict[str, tuple[str, ...]] = {
    "stg_drivers": ("raw_drivers",),
    "stg_bookings": ("raw_bookings",),
    "stg_offers": ("raw_offers",),
    "_latest_drivers": ("stg_drivers",),
    "silver_drivers": ("_latest_drivers",),
    "quarantine_drivers": ("stg_drivers",),
    "quarantine_drivers_dup": ("stg_drivers", "_latest_drivers"),
    "_latest_bookings": ("stg_bookings",),
    "silver_bookings": ("_latest_bookings", "silver_drivers"),
    "quarantine_bookings": ("stg_bookings",),
    "quarantine_bookings_fk": ("_latest_bookings", "silver_drivers"),
    "_unknown_drivers": ("stg_offers", "silver_drivers"),
    "_offers_with_parents": ("stg_offers", "_unknown_drivers", "silver_drivers", "silver_bookings"),
    "silver_offers": ("_offers_with_parents",),
    "quarantine_offers": ("stg_offers",),
    "quarantine_offers_fk": ("_offers_with_parents",),
    "dim_date": (),
    "dim_driver": ("silver_drivers",),
    "dim_booking_status": ("silver_bookings",),
    "dim_offer_state": ("silver_offers",),
    "fct_booking": ("silver_bookings", "dim_date", "dim_booking_status"),
    "_fct_offer_rows": ("_offers_with_parents", "silver_offers", "fct_booking"),
    "fct_offer": ("_fct_offer_rows", "dim_date", "dim_offer_state"),
    "quarantine_offer_invalid_booking": ("_offers_with_parents", "silver_offers", "fct_booking"),
    "_offer_measures": ("_fct_offer_rows",),
    "_booking_measures": ("fct_booking",),
    "agg_driver_offer_daily": ("_offer_measures", "fct_offer"),
    "agg_driver_booking_request_daily": ("_booking_measures",),
    "agg_driver_booking_daily": ("_booking_measures",),
    "agg_driver_booking_status_daily": ("fct_booking",),
    "agg_driver_offer_created_daily": ("_offer_measures", "fct_offer"),
    "agg_driver_same_day_conversion": ("_offer_measures", "fct_offer"),
    "_spine": ("dim_driver",),
    "spine_driver_day": ("_spine", "dim_date"),
    "driver_activity_daily": (
        "_spine",
        "_offer_measures",
        "_booking_measures",
        "spine_driver_day",
        "agg_driver_offer_daily",
        "agg_driver_booking_request_daily",
        "agg_driver_offer_created_daily",
        "agg_driver_same_day_conversion",
    ),
    # Not part of a full rebuild; each has a job of its own.
    "dim_driver_history": ("stg_drivers",),
    "driver_activity_weekly_mart": ("_spine", "_fct_offer_rows", "fct_booking"),
    "fct_booking_dispatch": ("_fct_offer_rows", "fct_booking"),
}

STAGING_VIEWS = ("stg_drivers", "stg_bookings", "stg_offers")

# Short lists that spare their readers a shuffle, so even one reader is worth storing them.
SHORT_LISTS = ("_unknown_drivers",)

# Rows that a stored table gives without a shuffle, so reading that again costs less than storing them: offers are
# picked from ``_offers_with_parents``, and each driver's days, many times the drivers, are listed from ``dim_driver``.
PICKED_ROWS = ("silver_offers", "_fct_offer_rows", "_spine")

# Large day-grained tables stored in day order, so date filters skip files and row groups.
ORDERED_BY = {
    "fct_booking": "date_key",
    "fct_offer": "date_key",
    "driver_activity_daily": "date_key",
}

# The 24 stored tables of a full rebuild, in an order where parents come first.
STORED_TABLES = (
    "silver_drivers",
    "quarantine_drivers",
    "quarantine_drivers_dup",
    "silver_bookings",
    "quarantine_bookings",
    "quarantine_bookings_fk",
    "silver_offers",
    "quarantine_offers",
    "quarantine_offers_fk",
    "dim_date",
    "dim_driver",
    "dim_booking_status",
    "dim_offer_state",
    "fct_booking",
    "fct_offer",
    "quarantine_offer_invalid_booking",
    "agg_driver_offer_daily",
    "agg_driver_booking_request_daily",
    "agg_driver_booking_daily",
    "agg_driver_booking_status_daily",
    "agg_driver_offer_created_daily",
    "agg_driver_same_day_conversion",
    "spine_driver_day",
    "driver_activity_daily",
)

def ancestors(name: str) -> set[str]:
    """Every table ``name`` depends on, directly or not (raw tables excluded)."""
    seen: set[str] = set()
    todo = list(GRAPH.get(name, ()))
    while todo:
        t = todo.pop()
        if t in seen or t not in GRAPH:
            continue
        seen.add(t)
        todo.extend(GRAPH[t])
    return seen


def prepare_session(spark: SparkSession) -> None:
    """Session settings the pipeline relies on.

    Timestamp text without an offset means UTC, and adaptive execution re-plans
    joins and shuffle sizes from runtime statistics (including skewed keys).
    Tables are compressed with zstd, as most of their bytes are ids and repeated text.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    return spark.conf.get("spark.checkpoint.dir", None)


def with_descriptions(df: DataFrame, name: str) -> DataFrame:
    """``df`` with each column's description (and the table's) in its field metadata."""
    table = TABLE_DESCRIPTIONS.get(name, "")
    return df.select(
        *[
            df[c].alias(c, metadata={"comment": column_description(name, c), "table_comment": table})
            for c in df.columns
        ]
    )


def select_text(df: DataFrame, path: str) -> str:
    """SQL text of a chain of projections over the Parquet files in ``path``.

    A view needs text: one made from a DataFrame is temporary and keeps the list
    of files that were there when it was made.
    """
    plan, levels = df._jdf.queryExecution().analyzed(), []
    while plan.nodeName() == "Project":
        columns = plan.projectList()
        levels.append(", ".join(columns.apply(i).sql() for i in range(columns.size())))
        plan = plan.child()
    text = f"parquet.`{path}`"
    for columns in reversed(levels):
        text = f"(SELECT {columns} FROM {text})"
    # Spark prints raise_error with an error class, which SQL text can't hold.
    return text[1:-1].replace("raise_error('USER_RAISED_EXCEPTION', map('errorMessage', ", "raise_error(coalesce(")


class Build:
    """Lazily defined tables of one run over one set of raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        raw: dict[str, DataFrame],
        run: RunSettings | None = None,
        store: TableStore | None = None,
    ):
        prepare_session(spark)
        self.spark = spark
        self.run = run or RunSettings()
        self.store = store
        self._tables: dict[str, DataFrame] = dict(raw)
        self._raw_names = set(raw)
        self.published: list[str] = []
        self._stage_root: str | None = None
        self.source_dir: str | None = None

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        source_dir: str,
        run: RunSettings | None = None,
        store: TableStore | None = None,
    ) -> "Build":
        build = cls(spark, read_bronze_tables(spark, source_dir), run, store)
        build.source_dir = source_dir
        return build

    # ------------------------------------------------------------ definitions
    def _definitions(self) -> dict[str, Callable[[], DataFrame]]:
        t, run = self.table, self.run
        return {
            "stg_drivers": lambda: staging.stg_drivers(t("raw_drivers")),
            "stg_bookings": lambda: staging.stg_bookings(t("raw_bookings")),
            "stg_offers": lambda: staging.stg_offers(t("raw_offers")),
            "_latest_drivers": lambda: silver.latest_drivers(t("stg_drivers")),
            "silver_drivers": lambda: silver.silver_drivers(t("_latest_drivers"), run),
            "quarantine_drivers": lambda: silver.quarantine_drivers(t("stg_drivers"), run),
            "quarantine_drivers_dup": lambda: silver.quarantine_drivers_dup(
                t("stg_drivers"), t("_latest_drivers"), run
            ),
            "_latest_bookings": lambda: silver.latest_bookings(t("stg_bookings")),
            "silver_bookings": lambda: silver.silver_bookings(
                t("_latest_bookings"), t("silver_drivers"), run
            ),
            "quarantine_bookings": lambda: silver.quarantine_bookings(t("stg_bookings"), run),
            "quarantine_bookings_fk": lambda: silver.quarantine_bookings_fk(
                t("_latest_bookings"), t("silver_drivers"), run
            ),
            "_offers_with_parents": lambda: silver.offers_with_parents(
                t("stg_offers"), t("_unknown_drivers"), t("silver_bookings")
            ),
            "silver_offers": lambda: silver.silver_offer_rows(silver.offers_with_known_parents(t("_offers_with_parents")), run)
            if self._offers_meet_parents_once()
            else silver.silver_offers(t("stg_offers"), t("silver_drivers"), t("silver_bookings"), run),
            "quarantine_offers": lambda: silver.quarantine_offers(t("stg_offers"), run),
            "quarantine_offers_fk": lambda: silver.offers_with_unknown_parents(t("_offers_with_parents"), run)
            if self._offers_meet_parents_once()
            else silver.quarantine_offers_fk(t("stg_offers"), t("silver_drivers"), t("silver_bookings"), run),
            "_unknown_drivers": lambda: silver.unknown_keys(silver.valid_offers(t("stg_offers")), "driver_id", t("silver_drivers")),
            "dim_date": lambda: star.dim_date(self.spark, run.calendar_start, run.calendar_end),
            "dim_driver": lambda: star.dim_driver(t("silver_drivers"), run),
            "dim_booking_status": lambda: star.dim_booking_status(t("silver_bookings")),
            "dim_offer_state": lambda: star.dim_offer_state(t("silver_offers")),
            "fct_booking": lambda: star.fct_booking(t("silver_bookings"), run),
            "_fct_offer_rows": lambda: star.fct_offer_rows(
                star.offers_paired(silver.offers_with_known_parents(t("_offers_with_parents")), run)
                if self._offers_meet_parents_once()
                else star.offers_with_booking(t("silver_offers"), t("fct_booking")),
                run,
            ),
            "fct_offer": lambda: star.fct_offer(t("_fct_offer_rows")),
            "quarantine_offer_invalid_booking": lambda: star.offers_outside_fact(
                silver.offers_with_known_parents(t("_offers_with_parents")), run
            )
            if self._offers_meet_parents_once()
            else star.quarantine_offer_invalid_booking(t("silver_offers"), t("fct_booking"), run),
            "_offer_measures": lambda: metrics.offer_measures(t("_fct_offer_rows")),
            "_booking_measures": lambda: metrics.booking_measures(t("fct_booking")),
            "agg_driver_offer_daily": lambda: metrics.agg_driver_offer_daily(
                t("_offer_measures"), run
            ),
            "agg_driver_booking_request_daily": lambda: metrics.agg_driver_booking_request_daily(
                t("_booking_measures"), run
            ),
            "agg_driver_booking_daily": lambda: metrics.agg_driver_booking_daily(
                t("_booking_measures"), run
            ),
            "agg_driver_booking_status_daily": lambda: metrics.agg_driver_booking_status_daily(
                t("fct_booking"), run
            ),
            "agg_driver_offer_created_daily": lambda: metrics.agg_driver_offer_created_daily(
                t("_offer_measures"), run
            ),
            "agg_driver_same_day_conversion": lambda: metrics.agg_driver_same_day_conversion(
                t("_offer_measures"), run
            ),
            "_spine": lambda: metrics.spine_rows(t("dim_driver"), run),
            "spine_driver_day": lambda: metrics.spine_driver_day(t("_spine")),
            "driver_activity_daily": lambda: metrics.driver_activity_daily(
                t("_spine"), t("_offer_measures"), t("_booking_measures"), run
            ),
            "dim_driver_history": lambda: history.dim_driver_history(t("stg_drivers")),
            "fct_booking_dispatch": lambda: dispatch.fct_booking_dispatch(t("_fct_offer_rows"), t("fct_booking")),
            "driver_activity_weekly_mart": lambda: metrics.driver_activity_weekly_mart(
                t("_spine"), t("_fct_offer_rows"), t("fct_booking"), run
            ),
        }

    def _offers_meet_parents_once(self) -> bool:
        """Whether this is a run that has stored the short lists which this takes."""
        return all(n in self._tables for n in SHORT_LISTS)

    def table(self, name: str) -> DataFrame:
        """The DataFrame of a table: written copy if published, else its definition."""
        if name not in self._tables:
            definitions = self._definitions()
            if name not in definitions:
                raise KeyError(f"unknown table {name!r}")
            df = definitions[name]()
            if name in CONTRACTED:
                df = enforce_contract(df, name)
            self._tables[name] = df
        return self._tables[name]

    def definition(self, name: str) -> DataFrame:
        """A table as planned from its parents, before its contract is enforced."""
        return self._definitions()[name]()

    def use(self, name: str, df: DataFrame) -> None:
        """Replace a table's definition, e.g. with a stored copy."""
        self._tables[name] = df

    # ------------------------------------------------------------ writing
    def publish(self, name: str, resume: bool = False) -> DataFrame:
        """Replace the stored table and read the rest of the run from the stored copy.

        The table and its columns carry their descriptions. With ``resume``, a
        table whose current version this same run already wrote is reused, so a
        restarted run continues where it stopped.
        """
        if self.store is None:
            raise RuntimeError("this build has no table store")
        df = with_descriptions(self.table(name), name)
        if resume and self.store.current_run_id(name) == self.run.run_id:
            stored = self.store.read(name, df.schema)
        else:
            # Tables written aside for one question are read whole, so their order isn't worth a shuffle.
            ordered_by = ORDERED_BY.get(name) if self.store.in_catalog else None
            stored = self.store.replace(name, df, self.run.run_id, ordered_by)
        self._tables[name] = stored
        self.published.append(name)
        return stored

    def publish_views(self, schema: str | None = None) -> None:
        """Expose the staging results as views, computed when read and not stored.

        With a source folder they read the files that are there at that moment.
        They are temporary, or permanent ones in ``schema``, if given.
        """
        for name in STAGING_VIEWS:
            if self.source_dir is None:
                self.table(name).createOrReplaceTempView(name)
                continue
            text = select_text(self.table(name), bronze_path(self.source_dir, name.replace("stg_", "raw_")))
            view = f"TEMPORARY VIEW {name}" if schema is None else f"VIEW {schema}.{name}"
            self.spark.sql(f"CREATE OR REPLACE {view} AS {text}")

    def read_view(self, name: str) -> DataFrame:
        """A staging view over the raw files that are there now."""
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def stage(self, name: str) -> DataFrame:
        """Write an intermediate once under the checkpoint folder and read it back."""
        folder = checkpoint_folder(self.spark)
        if folder is None:
            return self.table(name)
        if self._stage_root is None:
            self._stage_root = f"{folder.rstrip('/')}/ridemart-{self.run.run_id}"
        path = f"{self._stage_root}/{name.lstrip('_')}"
        self.table(name).write.mode("overwrite").parquet(path)
        staged = self.spark.read.parquet(path)
        self._tables[name] = staged
        return staged

    def clear_staged(self) -> None:
        """Remove the staging folder this run created, if any.

        Definitions that may read staged files are forgotten, so later requests
        derive them again from the raw tables or the stored copies.
        """
        if self._stage_root is None:
            return
        keep = self._raw_names | set(self.published)
        self._tables = {k: v for k, v in self._tables.items() if k in keep}
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self._stage_root)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(p, True)
        self._stage_root = None
