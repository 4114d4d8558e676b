"""Keeping a stored lake current from successive deliveries of source rows.

A delivery brings new raw rows of any tables.  Its rows join the raw layer, and
only the keys that they touch are cleaned again, from all raw rows of those keys.
What changed in the clean tables names the purchases whose model rows are built
again.  Every cleaner and model step treats keys apart from each other, so the
tables end up as a full refresh would leave them, however the rows were cut.

Tables consist of segments, folders that are written once and never changed.  A
delivery writes its changed rows, with the other rows of the segments that held
the old ones, as new segments.  It counts once its line is in the ledger, which
lists the segments of every table: a stop before that leaves the lake as it was,
and a delivery that the ledger knows is not applied again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from marketlake.functions import DEFAULT_YEARS, trim_ws
from marketlake.plans import clean, model
from marketlake.plans.pipeline import CLEAN_ORDER, run_concurrently
from marketlake.session import materialize, write_table
from marketlake.sources.raw import apply_null_tokens

# The column by which rows of a clean table belong together.  The few category names are cleaned whole.
CLEAN_KEYS = {"buyers": "customer_id", "merchants": "seller_id", "purchases": "order_id",
              "purchase_lines": "order_id", "payments": "order_id", "reviews": "review_id",
              "products": "product_id", "geo_points": "geolocation_zip_code_prefix"}
MODEL_TABLES = ("order_customers", "order_products", "sales")
LEDGER = ("delivery string, layer string, table_name string, segments array<string>, "
          "rows_read bigint, rows_dropped bigint, rows_written bigint")


@dataclass
class Entry:
    """A table's segments, and what the latest delivery read, dropped for a bad amount and wrote."""

    segments: list[str] = field(default_factory=list)
    rows_read: int | None = None
    rows_dropped: int | None = None
    rows_written: int | None = None


class DeliveredLake:
    """The tables of a lake as of its last complete delivery."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.number, self.entries = 0, {}
        ledger = self.ledger()
        if ledger is not None:
            self.number = ledger.agg(F.max("number")).first()[0]
            for row in ledger.where(F.col("number") == self.number).collect():
                self.entries[row.layer, row.table_name] = Entry(list(row.segments))

    def ledger(self) -> DataFrame | None:
        """One row per delivery and table, or None before the first delivery."""
        try:
            return self.spark.read.parquet(os.path.join(self.root, "ledger"))
        except AnalysisException:
            return None

    def entry(self, layer: str, table: str) -> Entry:
        return self.entries.setdefault((layer, table), Entry())

    def segment_path(self, segment: str) -> str:
        return os.path.join(self.root, segment)

    def read_segments(self, segments: list[str]) -> DataFrame:
        return self.spark.read.parquet(*map(self.segment_path, segments))

    def read(self, layer: str, table: str) -> DataFrame:
        """A stored table of the raw, clean or model layer."""
        return self.read_segments(self.entry(layer, table).segments)

    def add_segment(self, layer: str, table: str, rows: DataFrame) -> str:
        segment = f"{layer}/{table}/{uuid.uuid4().hex}"
        write_table(rows, self.segment_path(segment))
        self.entry(layer, table).segments.append(segment)
        return segment

    def commit(self, delivery: str) -> None:
        """Make the new segments count; the ledger's one new file appears whole or not at all."""
        rows = [(delivery, layer, table, e.segments, e.rows_read, e.rows_dropped, e.rows_written)
                for (layer, table), e in self.entries.items()]
        (self.spark.createDataFrame(rows, LEDGER).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(self.root, "ledger", f"number={self.number + 1}")))


def _having(rows: DataFrame, keys: DataFrame, column: str | None = None) -> DataFrame:
    """Rows whose ``column`` is among the keys.  The keys are the small side: rows are only scanned."""
    column = column or keys.columns[0]
    return rows.join(keys.select(F.col(keys.columns[0]).alias(column)), column, "left_semi")


def _any_of(*keys: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, keys).distinct()


def _replace(lake: DeliveredLake, layer: str, table: str, key: str, touched: DataFrame, fresh: DataFrame) -> int:
    """Put ``fresh`` in place of the stored rows of the touched keys; how many rows it has.

    Only segments that hold a touched key are written again.
    """
    entry, rewritten = lake.entry(layer, table), []
    if entry.segments:
        stored = lake.read(layer, table).select(key, F.col("_metadata.file_path").alias("_file"))
        files = _having(stored, touched, key).select(F.regexp_extract("_file", r"([0-9a-f]{32})/[^/]+$", 1).alias("id")).distinct()
        ids = {row.id for row in files.collect()}
        rewritten = [s for s in entry.segments if s.rsplit("/", 1)[1] in ids]
    entry.segments = [s for s in entry.segments if s not in rewritten]
    added = lake.add_segment(layer, table, fresh)
    if rewritten:
        lake.add_segment(layer, table, lake.read_segments(rewritten).join(touched, key, "left_anti"))
    return lake.read_segments([added]).count()


def _differing(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keys whose rows are not the same on both sides, repeats included."""
    sides = left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
    return sides.groupBy(*left.columns).agg(F.sum("_side").alias("_more")).where("_more <> 0").select(key).distinct()


def _raw_key(table: str) -> Column:
    key = CLEAN_KEYS[table]
    return trim_ws(key) if table == "geo_points" else F.col(key)     # ids are never trimmed


def _dropped(cleaner: Callable, rows: DataFrame) -> int:
    """How many different rows cleaning drops for a bad amount."""
    seen = Observation()
    cleaner(rows, seen).write.format("noop").mode("overwrite").save()
    return seen.get["dropped"]


def _clean(lake: DeliveredLake, table: str, delivered: str | None, years: tuple[int, int],
           also: DataFrame | None = None) -> DataFrame:
    """Clean a table's delivered keys, and again those in ``also``; the keys that changed.

    Most delivered keys are new.  Their rows are cleaned on their own and stored at
    once; only keys that earlier deliveries brought too are looked up in the raw
    layer and compared with what is stored.
    """
    key, cleaners = CLEAN_KEYS[table], {
        "buyers": clean.clean_buyers, "merchants": clean.clean_merchants, "geo_points": clean.clean_geolocation,
        "purchases": lambda rows: clean.clean_purchases(rows, years),
        "reviews": lambda rows: clean.clean_reviews(rows, years),
        "purchase_lines": lambda rows, seen=None: clean.clean_purchase_lines(rows, years, seen),
        "payments": clean.clean_payments,
        "products": lambda rows: clean.clean_products(rows, lake.read("clean", "category_names"))}
    cleaner, entry, counted = cleaners[table], lake.entry("clean", table), table in ("purchase_lines", "payments")

    def raw(segments: list[str]) -> DataFrame:
        return lake.read_segments(segments).withColumn("_key", _raw_key(table))

    earlier = [s for s in lake.entry("raw", table).segments if s != delivered]
    named = [] if also is None else [also]
    if delivered:
        named.append(raw([delivered]).select(F.col("_key").alias(key)))
    written = dropped = 0

    def store(rows: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Clean and write rows; the written ones."""
        nonlocal written, dropped
        seen = [Observation()] if counted else []
        stored = write(cleaner(rows.drop("_key"), *seen))
        written += stored.count()
        dropped += sum(one.get["dropped"] for one in seen)
        return stored

    changed, new = [], raw([delivered]) if delivered else None
    if earlier:
        before = raw(earlier).select(F.col("_key").alias(key))
        known = materialize(_having(before, reduce(DataFrame.union, named)).distinct(), f"known-{table}")
        fresh = store(_having(raw(lake.entry("raw", table).segments), known, "_key"), lambda rows: materialize(rows, f"fresh-{table}"))
        if counted:
            dropped -= _dropped(cleaner, _having(raw(earlier), known, "_key").drop("_key"))
        differing = materialize(_differing(fresh, _having(lake.read("clean", table), known), key), f"changed-{table}")
        _replace(lake, "clean", table, key, differing, _having(fresh, differing))
        changed.append(differing)
        if delivered:
            new = new.join(known.withColumnRenamed(key, "_key"), "_key", "left_anti")
    if delivered:
        added = store(new, lambda rows: lake.read_segments([lake.add_segment("clean", table, rows)]))
        changed.append(added.select(key))
    entry.rows_written, entry.rows_dropped = written, dropped if counted else None
    return reduce(DataFrame.union, changed)


def _clean_category_names(lake: DeliveredLake) -> DataFrame:
    """Clean all category names; the categories whose label changed."""
    entry = lake.entry("clean", "category_names")
    before = clean.category_lookup(lake.read("clean", "category_names")) if entry.segments else None
    entry.segments = []
    lake.add_segment("clean", "category_names", clean.clean_category_names(lake.read("raw", "category_names")))
    stored = lake.read("clean", "category_names")
    entry.rows_written, after = stored.count(), clean.category_lookup(stored)
    changed = after if before is None else after.exceptAll(before)
    return changed.select("product_category_name")


def _model(lake: DeliveredLake, changed: Mapping[str, DataFrame]) -> None:
    """Build the model rows of every purchase that a change reaches."""
    stored = {t: lake.read("clean", t) for t in ("buyers", "merchants", "purchases", "purchase_lines", "products")}
    touched: dict[str, DataFrame] = {}

    def build(table: str, rows: DataFrame, make: Callable[[DataFrame], DataFrame],
              *reasons: tuple[str, DataFrame | None, str | None]) -> None:
        """Make a table's rows again from those ``rows`` whose purchase changed, or holds another changed key."""
        found = [keys.select("order_id") if other is None else _having(other, keys, column).select("order_id")
                 for name, other, column in reasons if (keys := {**changed, **touched}.get(name)) is not None]
        if not found:
            return
        entry = lake.entry("model", table)
        if entry.segments:
            orders = materialize(_any_of(*found), "touched-purchases")
            rows = _having(rows, orders)
        else:       # the first delivery reaches all
            orders = rows.select("order_id")
        entry.rows_written = _replace(lake, "model", table, "order_id", orders, make(rows))
        touched[table] = orders

    run_concurrently({
        "order_customers": lambda: build(
            "order_customers", stored["purchases"], lambda rows: model.order_customers(rows, stored["buyers"]),
            ("purchases", None, None), ("buyers", stored["purchases"], "customer_id")),
        "order_products": lambda: build(
            "order_products", stored["purchase_lines"], lambda rows: model.order_products(rows, stored["products"]),
            ("purchase_lines", None, None), ("products", stored["purchase_lines"], "product_id"))})
    lines = lake.read("model", "order_products")
    build("sales", lines, lambda rows: model.sales_fact(rows, lake.read("model", "order_customers"), stored["merchants"]),
          ("order_products", None, None), ("order_customers", None, None), ("merchants", lines, "seller_id"))


def apply_delivery(spark: SparkSession, root: str, delivery: str, tables: Mapping[str, DataFrame],
                   years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Bring the lake's clean and model tables up to date with a delivery of raw rows.

    ``delivery`` names it; one that was applied before changes nothing.  The first
    delivery must bring every table, if only without rows.  Returns the delivery's part of the
    ledger: for each table the rows read, dropped for a bad price or payment value,
    and written.  Deliveries must be applied one at a time.
    """
    lake = DeliveredLake(spark, root)
    known = lake.ledger()
    if known is not None and known.where(F.col("delivery") == delivery).count():
        return _report(lake, delivery)
    arrived = {}

    def store(table: str) -> None:
        rows = tables[table]
        arrived[table] = lake.add_segment("raw", table, apply_null_tokens(rows))
        lake.entry("raw", table).rows_read = lake.read_segments([arrived[table]]).count()

    run_concurrently({t: (lambda t=t: store(t)) for t in tables})
    changed: dict[str, DataFrame] = {}
    relabelled = None
    if "category_names" in tables:
        categories = _clean_category_names(lake)
        if lake.entry("clean", "products").segments:
            relabelled = _having(lake.read("clean", "products"), categories).select("product_id")
    work = {t: None for t in CLEAN_ORDER if t in tables and t != "category_names"}
    if relabelled is not None:
        work["products"] = relabelled
    run_concurrently({t: (lambda t=t, also=also: changed.update({t: _clean(lake, t, arrived.get(t), years, also)}))
                      for t, also in work.items()})
    _model(lake, changed)
    lake.commit(delivery)
    return _report(lake, delivery)


def _report(lake: DeliveredLake, delivery: str) -> DataFrame:
    return lake.ledger().where(F.col("delivery") == delivery).select(
        "layer", "table_name", "rows_read", "rows_dropped", "rows_written")
