"""The layered refresh: raw -> clean -> model -> reports.

Each stage reads what the previous stage stored and replaces its own
tables, so a rerun, or a restart after a stop, leaves the same tables.
The raw layer is kept.  Stored tables also cut the lineage between
stages: a lost executor costs a re-read of the stored input, not a
recomputation from the source files.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from marketlake.functions import DEFAULT_YEARS
from marketlake.functions.ids import pack_ids, unpack_ids
from marketlake.plans import clean, model, reports
from marketlake.plans.lake import RawLake
from marketlake.sources.csv_ingest import ingest_raw_layer
from marketlake.sources.exports import write_json_lines
from marketlake.sources.layers import Lake, counts_frame
from marketlake.sources.raw import RAW_TABLES, read_raw

PARALLEL_WRITES = 4


def run_concurrently(tasks: Mapping[str, Callable[[], int]],
                     workers: int = PARALLEL_WRITES) -> list[tuple[str, int]]:
    """Run independent table writes as concurrent Spark jobs; results in task order.

    Small tables leave most of a cluster idle when written one after
    another; submitting independent writes from a few threads lets Spark
    schedule their tasks side by side.
    """
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return [(name, futures[name].result()) for name in tasks]


CLEAN_ORDER = ("buyers", "merchants", "purchases", "purchase_lines", "payments", "reviews",
               "category_names", "products", "geo_points")


# The clean tables that the model layer and the reports are built from.
MODEL_SOURCES = ("buyers", "merchants", "purchases", "purchase_lines", "category_names", "products")
# Tables whose cleaning drops or merges rows for their values, and the stored table of their counts.
COUNTED = ("purchase_lines", "payments", "geo_points")
COUNTS = "cleaning_counts"

log = logging.getLogger(__name__)


def clean_tables_from(spark: SparkSession, raw_root: str, lake: Lake,
                      years: tuple[int, int] = DEFAULT_YEARS,
                      tables: Sequence[str] = CLEAN_ORDER) -> list[tuple[str, int]]:
    """Run the cleaners of the given tables on a raw folder and store each clean table.

    Category names are cleaned and stored before products, which read the
    stored copy.  For lines, payments and geo points the rows read, dropped for
    a missing or bad price or value, and written are counted while the table is
    written; they are logged, and stored as ``cleaning_counts`` in the clean layer.
    """
    dropped = {t: Observation(f"{t}_dropped") for t in ("purchase_lines", "payments")}
    read = {t: Observation(f"{t}_read") for t in COUNTED}

    def raw(t: str) -> DataFrame:
        df = pack_ids(read_raw(spark, raw_root, t))
        return df.observe(read[t], F.count(F.lit(1)).alias("rows")) if t in read else df

    cleaners = {
        "buyers": lambda: clean.clean_buyers(raw("buyers")),
        "merchants": lambda: clean.clean_merchants(raw("merchants")),
        "purchases": lambda: clean.clean_purchases(raw("purchases"), years),
        "purchase_lines": lambda: clean.clean_purchase_lines(raw("purchase_lines"), years,
                                                             dropped["purchase_lines"]),
        "payments": lambda: clean.clean_payments(raw("payments"), dropped["payments"]),
        "reviews": lambda: clean.clean_reviews(raw("reviews"), years),
        "category_names": lambda: clean.clean_category_names(raw("category_names")),
        "products": lambda: clean.clean_products(raw("products"),
                                                 lake.read("clean", "category_names")),
        "geo_points": lambda: clean.clean_geolocation(raw("geo_points")),
    }
    def store(t: str) -> int:
        return lake.write("clean", t, unpack_ids(cleaners[t]()))

    done = {}
    if "category_names" in tables:    # first, as products read the stored copy
        done["category_names"] = store("category_names")
    rest = {t: (lambda t=t: store(t))
            for t in tables if t != "category_names"}
    done.update(run_concurrently(rest))
    counts = [(t, read[t].get["rows"], dropped[t].get["dropped"] if t in dropped else None, done[t])
              for t in COUNTED if t in tables]
    if counts:
        lake.write("clean", COUNTS, counts_frame(
            spark, counts, "table_name string, rows_read bigint, rows_dropped bigint, rows_written bigint"))
    for table, rows, bad, written in counts:
        log.warning("%s: %d rows read, %s%d written", table, rows,
                    "" if bad is None else f"{bad} dropped for a missing or bad amount, ", written)
    return [(table, done[table]) for table in CLEAN_ORDER if table in tables]


def clean_layer(spark: SparkSession, lake_root: str,
                years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Clean the lake's raw layer into its clean layer; rows written per table."""
    lake = Lake(spark, lake_root)
    rows = clean_tables_from(spark, lake.layer_root("raw"), lake, years)
    return counts_frame(spark, rows, "table_name string, row_count bigint")


def build_model_layer(spark: SparkSession, lake_root: str) -> DataFrame:
    """Store order_customers, order_products and sales from the clean layer."""
    lake = Lake(spark, lake_root)

    def read(layer: str, table: str) -> DataFrame:
        return pack_ids(lake.read(layer, table))

    def store(table: str, df: DataFrame) -> int:
        return lake.write("model", table, unpack_ids(df))

    rows = run_concurrently({
        "order_customers": lambda: store("order_customers", model.order_customers(
            read("clean", "purchases"), read("clean", "buyers"))),
        "order_products": lambda: store("order_products", model.order_products(
            read("clean", "purchase_lines"), read("clean", "products"))),
    })
    sales = model.sales_fact(read("model", "order_products"), read("model", "order_customers"),
                             read("clean", "merchants"))
    rows.append(("sales", store("sales", sales)))
    return counts_frame(spark, rows, "table_name string, row_count bigint")


def read_model_sales(spark: SparkSession, raw_root: str, lake: Lake,
                     years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Store order_customers, order_products and sales built from a raw folder.

    Returns the stored sales table.
    """
    src = RawLake(spark, raw_root, years)
    run_concurrently({
        "order_customers": lambda: lake.write("model", "order_customers", src.order_customers()),
        "order_products": lambda: lake.write("model", "order_products", src.order_products()),
    })
    lake.write("model", "sales", model.sales_fact(lake.read("model", "order_products"),
                                                  lake.read("model", "order_customers"),
                                                  src.merchants()))
    return lake.read("model", "sales")


def build_reports_layer(spark: SparkSession, lake_root: str) -> DataFrame:
    """Compute the eight stored reports from the stored sales table."""
    lake = Lake(spark, lake_root)
    sales = pack_ids(lake.read("model", "sales"), ["order_id"])     # only counted; other ids also break ties
    rows = run_concurrently({
        name: (lambda name=name, report=report: lake.write("reports", name, report(sales)))
        for name, report in reports.STORED_REPORTS.items()})
    return counts_frame(spark, rows, "report string, row_count bigint")


def read_report(spark: SparkSession, lake_root: str, name: str) -> DataFrame:
    """A stored report in its stated row order."""
    df = Lake(spark, lake_root).read("reports", name)
    order = reports.report_order(name)
    return df.orderBy(*order) if order else df


def export_reports_json(spark: SparkSession, lake_root: str, out_root: str) -> DataFrame:
    """Write each stored report as a JSON Lines folder; rows written per report."""
    def export(name: str) -> int:
        path = os.path.join(out_root, name)
        write_json_lines(read_report(spark, lake_root, name), path)
        return spark.read.text(path).count()

    rows = run_concurrently({name: (lambda name=name: export(name))
                             for name in reports.STORED_REPORTS})
    return counts_frame(spark, rows, "report string, row_count bigint")


def refresh_lake(spark: SparkSession, sources: Mapping[str, str], lake_root: str,
                 years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Rebuild every layer from the source files, in order; rows per table written."""
    raw = ingest_raw_layer(spark, sources, lake_root).collect()
    cleaned = clean_layer(spark, lake_root, years).collect()
    modelled = build_model_layer(spark, lake_root).collect()
    reported = build_reports_layer(spark, lake_root).collect()
    rows = ([("raw", r.table_name, r.row_count) for r in raw]
            + [("clean", r.table_name, r.row_count) for r in cleaned]
            + [("model", r.table_name, r.row_count) for r in modelled]
            + [("reports", r.report, r.row_count) for r in reported])
    return counts_frame(spark, rows, "layer string, table_name string, row_count bigint")


__all__ = ["clean_layer", "build_model_layer", "build_reports_layer", "refresh_lake",
           "export_reports_json", "read_report", "RAW_TABLES"]


# ---- SQL twins (DuckDB), over the raw tables registered as views ----

def _counts_sql(label: str, parts: list[tuple[str, str]], extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {extra}'{name}' AS {label}, count(*) AS row_count FROM ({sql})"
        for name, sql in parts)


_CLEAN_PARTS = [
    ("buyers", clean.CLEAN_BUYERS_SQL), ("merchants", clean.CLEAN_MERCHANTS_SQL),
    ("purchases", clean.CLEAN_PURCHASES_SQL), ("purchase_lines", clean.CLEAN_PURCHASE_LINES_SQL),
    ("payments", clean.CLEAN_PAYMENTS_SQL), ("reviews", clean.CLEAN_REVIEWS_SQL),
    ("category_names", clean.CLEAN_CATEGORY_NAMES_SQL), ("products", clean.CLEAN_PRODUCTS_SQL),
    ("geo_points", clean.CLEAN_GEOLOCATION_SQL),
]
_MODEL_PARTS = [("order_customers", model.ORDER_CUSTOMERS_SQL),
                ("order_products", model.ORDER_PRODUCTS_SQL), ("sales", model.SALES_FACT_SQL)]
_REPORT_PARTS = [
    ("sales_by_city", reports.SALES_BY_CITY_SQL), ("top_products", reports.TOP_PRODUCTS_SQL),
    ("top_customers", reports.TOP_CUSTOMERS_SQL), ("sales_by_month", reports.SALES_BY_MONTH_SQL),
    ("sales_by_category", reports.SALES_BY_CATEGORY_SQL),
    ("average_order_value", reports.AVERAGE_ORDER_VALUE_SQL),
    ("top_sellers", reports.TOP_SELLERS_SQL), ("repeat_customers", reports.REPEAT_CUSTOMERS_SQL),
]
_RAW_PARTS = [(t, f"SELECT * FROM {t}") for t in RAW_TABLES]

CLEAN_LAYER_SQL = _counts_sql("table_name", _CLEAN_PARTS)
BUILD_MODEL_LAYER_SQL = _counts_sql("table_name", _MODEL_PARTS)
BUILD_REPORTS_LAYER_SQL = _counts_sql("report", _REPORT_PARTS)
EXPORT_REPORTS_JSON_SQL = BUILD_REPORTS_LAYER_SQL
INGEST_RAW_LAYER_SQL = _counts_sql("table_name", _RAW_PARTS)
REFRESH_LAKE_SQL = " UNION ALL ".join([
    _counts_sql("table_name", _RAW_PARTS, "'raw' AS layer, "),
    _counts_sql("table_name", _CLEAN_PARTS, "'clean' AS layer, "),
    _counts_sql("table_name", _MODEL_PARTS, "'model' AS layer, "),
    _counts_sql("table_name", _REPORT_PARTS, "'reports' AS layer, "),
])

CAPPED_GEO_POINTS_SQL = f"""
SELECT * FROM ({clean.S.raw_sql('geo_points', clean.GEO_COLUMNS)}) ORDER BY load_seq LIMIT 20000"""
