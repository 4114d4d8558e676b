"""Runnable jobs: each takes a session and the folder of raw extracts.

Every job reads the whole raw tables (``<root>/<table>.parquet``) and
returns a DataFrame; nothing is collected to the driver except per-table
row counts.  Jobs that store tables write them below a fresh folder in
the session's shared checkpoint location (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import (
    approx, audit, baskets, customers, forecast, geo, influence, ml, nearest, orders, periods, pipeline, profile,
    publish, reports, trends,
)
from marketlake.plans.lake import RawLake
from marketlake.session import scratch_path
from marketlake.sources import exports
from marketlake.sources.csv_ingest import first_rows
from marketlake.sources.layers import Lake
from marketlake.sources.raw import ORDERED_TABLES, RAW_KEYS, RAW_TABLES, read_raw


def _lake(spark: SparkSession) -> Lake:
    return Lake(spark, scratch_path(spark, "lake"))


def _raw_tables(spark: SparkSession, root: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    return {t: read_raw(spark, root, t) for t in tables}


# ---- clean layer ----

def clean_buyers(spark: SparkSession, root: str) -> DataFrame:
    return RawLake(spark, root).buyers()


def clean_merchants(spark: SparkSession, root: str) -> DataFrame:
    return RawLake(spark, root).merchants()


def clean_purchases(spark: SparkSession, root: str) -> DataFrame:
    return RawLake(spark, root).purchases()


def _cleaned(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Store one clean table, with its ``cleaning_counts`` beside it, and return it."""
    lake = _lake(spark)
    pipeline.clean_tables_from(spark, root, lake, tables=(table,))
    return lake.read("clean", table)


def clean_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines; logs and stores how many rows a missing or bad price dropped."""
    return _cleaned(spark, root, "purchase_lines")


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Clean payments; logs and stores how many rows a missing or bad value dropped."""
    return _cleaned(spark, root, "payments")


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    return RawLake(spark, root).reviews()


def clean_category_names(spark: SparkSession, root: str) -> DataFrame:
    return RawLake(spark, root).category_names()


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return RawLake(spark, root).products()


def clean_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Clean geo points; logs and stores the rows read and the prefixes written."""
    return _cleaned(spark, root, "geo_points")


def clean_layer(spark: SparkSession, root: str) -> DataFrame:
    """Clean all nine raw tables and store them; rows per clean table."""
    lake = _lake(spark)
    rows = pipeline.clean_tables_from(spark, root, lake)
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# ---- model layer (stored) ----

def _clean_lake(spark: SparkSession, root: str) -> Lake:
    lake = _lake(spark)
    pipeline.clean_tables_from(spark, root, lake, tables=pipeline.MODEL_SOURCES)
    return lake


def build_model_layer(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.build_model_layer(spark, _clean_lake(spark, root).root)


def build_reports_layer(spark: SparkSession, root: str) -> DataFrame:
    lake = _clean_lake(spark, root)
    pipeline.build_model_layer(spark, lake.root).collect()
    return pipeline.build_reports_layer(spark, lake.root)


def export_reports_json(spark: SparkSession, root: str) -> DataFrame:
    lake = _clean_lake(spark, root)
    pipeline.build_model_layer(spark, lake.root).collect()
    pipeline.build_reports_layer(spark, lake.root).collect()
    return pipeline.export_reports_json(spark, lake.root, lake.layer_root("exports"))


def _stored(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    lake = _lake(spark)
    lake.write("model", table, df)
    return lake.read("model", table)


def order_customers(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "order_customers", RawLake(spark, root).order_customers())


def order_products(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "order_products", RawLake(spark, root).order_products())


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.read_model_sales(spark, root, _lake(spark))


# ---- reports over sales ----

def _on_sales(report, *columns: str):
    """A job for a report over sales that needs, beside the line columns, ``columns``."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        return report(RawLake(spark, root).sales(*columns))
    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


sales_by_city = _on_sales(reports.sales_by_city, "customer_city")
top_products = _on_sales(reports.top_products, "product_category_name_en")
top_customers = _on_sales(reports.top_customers, "customer_unique_id")
sales_by_month = _on_sales(reports.sales_by_month, "year_month")
sales_by_category = _on_sales(reports.sales_by_category, "product_category_name_en")
average_order_value = _on_sales(reports.average_order_value, "order_id")
top_sellers = _on_sales(reports.top_sellers, "seller_id")
repeat_customers = _on_sales(reports.repeat_customers, "customer_unique_id")
sales_by_customer_state = _on_sales(reports.sales_by_customer_state, "customer_state")
sales_by_seller_state = _on_sales(reports.sales_by_seller_state, "seller_state")
sales_by_state_month = _on_sales(reports.sales_by_state_month, "customer_state", "year_month")
sales_by_category_month = _on_sales(reports.sales_by_category_month, "product_category_name_en", "year_month")
seller_monthly_sales = _on_sales(reports.seller_monthly_sales, "year_month")
running_monthly_sales = _on_sales(reports.running_monthly_sales, "year_month")
product_rank_in_category = _on_sales(reports.product_rank_in_category, "product_category_name_en")
freight_share_by_category = _on_sales(reports.freight_share_by_category, "product_category_name_en")
basket_size_distribution = _on_sales(reports.basket_size_distribution, "order_id")
cohort_retention = _on_sales(customers.cohort_retention, "customer_unique_id", "year_month")
customer_rfm = _on_sales(customers.customer_rfm, "customer_unique_id", "order_purchase_timestamp")
buyer_segments = _on_sales(customers.buyer_segments, "customer_unique_id", "order_purchase_timestamp")
product_pairs = _on_sales(baskets.product_pairs, "product_id")
product_copurchase_components = _on_sales(baskets.copurchase_components, "product_id")
product_recommendations = _on_sales(baskets.product_recommendations, "customer_unique_id")
approx_distinct_buyers_by_month = _on_sales(approx.approx_distinct_buyers_by_month, "customer_unique_id", "year_month")
approx_order_value_quantiles = _on_sales(approx.approx_order_value_quantiles, "order_id")
approx_heavy_products = _on_sales(approx.approx_heavy_products, "product_id")
product_abc_classes = _on_sales(reports.product_abc_classes, "product_id")
monthly_sales_forecast = _on_sales(forecast.monthly_sales_forecast, "year_month")
price_at_time = _on_sales(trends.price_at_time, "order_purchase_timestamp")
sales_change_points = _on_sales(trends.sales_change_points, "order_purchase_timestamp")
merchant_influence = _on_sales(influence.merchant_influence, "customer_unique_id")


def seller_rank_in_state(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return reports.seller_rank_in_state(lake.sales("seller_id"), lake.merchants())


# ---- purchases, payments, reviews, geography ----

def order_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_payment_totals(RawLake(spark, root).payments())


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return orders.payment_reconciliation(lake.sales("order_id"), lake.payments())


def payment_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return orders.payment_type_summary(RawLake(spark, root).payments())


def delivery_time_by_state(spark: SparkSession, root: str) -> DataFrame:
    return orders.delivery_time_by_state(RawLake(spark, root).order_customers())


def late_delivery_by_month(spark: SparkSession, root: str) -> DataFrame:
    return orders.late_delivery_by_month(RawLake(spark, root).purchases())


def order_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_status_by_month(RawLake(spark, root).purchases())


def review_score_by_category(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return orders.review_score_by_category(lake.reviews(),
                                           lake.sales("product_category_name_en"))


def review_score_by_seller(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return orders.review_score_by_seller(lake.reviews(), lake.sales("seller_id"))


def customer_geolocation(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return geo.customer_geolocation(lake.buyers(), lake.geolocation())


def seller_customer_distance(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return geo.seller_customer_distance(lake.sales("order_id"), lake.order_customers(),
                                        lake.merchants(), lake.geolocation())


def geo_region_clusters(spark: SparkSession, root: str) -> DataFrame:
    return geo.region_clusters(RawLake(spark, root).geolocation())


def sample_orders_by_state(spark: SparkSession, root: str) -> DataFrame:
    return approx.sample_orders_by_state(RawLake(spark, root).order_customers())


def city_spelling_map(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return geo.city_spelling_map(lake.buyers(), lake.merchants())


def daily_open_purchases(spark: SparkSession, root: str) -> DataFrame:
    return orders.daily_open_purchases(RawLake(spark, root).purchases())


def person_address_history(spark: SparkSession, root: str) -> DataFrame:
    return customers.person_address_history(RawLake(spark, root).order_customers())


def review_terms(spark: SparkSession, root: str) -> DataFrame:
    return orders.review_terms(RawLake(spark, root).reviews())


def publishable_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store the sales table for outside readers and return the stored table."""
    sales = RawLake(spark, root).sales("customer_unique_id", "year_month", "product_category_name_en")
    return _stored(spark, "publishable_sales", publish.publishable_sales(sales))


# ---- data quality ----

def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return audit.orders_without_items(lake.purchases(), lake.lines())


def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return audit.orphan_lines(lake.lines(), lake.purchases(), lake.products(), lake.merchants())


def untranslated_categories(spark: SparkSession, root: str) -> DataFrame:
    return audit.untranslated_categories(RawLake(spark, root).products())


def prefix_coverage(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return audit.prefix_coverage(lake.buyers(), lake.merchants(), lake.geolocation())


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.cleaning_audit(_raw_tables(spark, root))


def quarantine_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Store every rejected raw line with its reason and return the stored table."""
    lake = _lake(spark)
    lake.write("clean", "quarantine_lines",
               audit.quarantine_lines(read_raw(spark, root, "purchase_lines")))
    return lake.read("clean", "quarantine_lines")


def duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return profile.duplicate_keys({t: (read_raw(spark, root, t), k) for t, k in RAW_KEYS.items()})


# ---- raw-layer profiles and publishing ----

def profile_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.row_counts(_raw_tables(spark, root))


def profile_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_counts(_raw_tables(spark, root))


def profile_order_preview(spark: SparkSession, root: str) -> DataFrame:
    return profile.preview(read_raw(spark, root, "purchases"),
                           ["load_seq", "order_id", "customer_id", "order_status",
                            "order_purchase_timestamp"], 10)


def profile_product_preview(spark: SparkSession, root: str) -> DataFrame:
    return profile.preview(read_raw(spark, root, "products"),
                           ["load_seq", "product_id", "product_category_name",
                            "product_weight_g"], 5)


def profile_order_statuses(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_values(read_raw(spark, root, "purchases"), "order_status")


def profile_city_sample(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_sample(read_raw(spark, root, "buyers"), "customer_city", 10)


def export_table_snapshots(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "snapshots")
    return exports.table_snapshots(_raw_tables(spark, root, ORDERED_TABLES), out, 50)


def ingest_capped_geolocation(spark: SparkSession, root: str, n: int = 20000) -> DataFrame:
    """Replace the raw geo table with its first n rows in load order."""
    lake = _lake(spark)
    lake.write("raw", "geo_points", first_rows(read_raw(spark, root, "geo_points"), n))
    return lake.read("raw", "geo_points")


# ---- learned models ----

def late_delivery_classifier(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return ml.late_delivery_classifier(lake.purchases(),
                                       lake.sales("product_weight_g", "seller_state"),
                                       lake.order_customers())


def review_score_classifier(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return ml.review_score_classifier(lake.reviews(), lake.purchases(), lake.sales("order_id"))


def freight_quotes(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return ml.freight_quotes(lake.sales(), lake.order_customers(), lake.merchants(), lake.geolocation())


# ---- further analyses ----

def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return orders.seller_delivery_performance(lake.sales("seller_id"), lake.purchases())


def review_response_time(spark: SparkSession, root: str) -> DataFrame:
    return orders.review_response_time(RawLake(spark, root).reviews())


def category_price_bands(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return reports.category_price_bands(lake.lines(), lake.products())


def time_to_next_purchase(spark: SparkSession, root: str) -> DataFrame:
    return trends.time_to_next_purchase(RawLake(spark, root).order_customers())


def nearest_merchants(spark: SparkSession, root: str) -> DataFrame:
    lake = RawLake(spark, root)
    return nearest.nearest_merchants(lake.buyers(), lake.merchants(), lake.geolocation())


def people_in_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of each day's buyers, then count people over periods from the summaries alone."""
    path = scratch_path(spark, "daily-people")
    sales = RawLake(spark, root).sales("customer_unique_id", "order_purchase_timestamp")
    periods.store_days(spark, path, periods.daily_people(sales))
    return periods.people_in_periods(spark.read.parquet(path))
