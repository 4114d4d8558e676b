"""The nine raw extracts and how to read them.

A raw table holds every source column as text, exactly as the source
file held it, plus ``load_seq`` (the row's position in its extract) where
the extract has one.  Reading a raw table turns the missing-value markers
into null and changes nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.functions.text import ident, tokens_sql

# Source columns of each extract, in file order (without load_seq).
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "buyers": ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
               "customer_city", "customer_state"),
    "merchants": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "products": ("product_id", "product_category_name", "product_name_lenght",
                 "product_description_lenght", "product_photos_qty", "product_weight_g",
                 "product_length_cm", "product_height_cm", "product_width_cm"),
    "category_names": ("product_category_name", "product_category_name_english"),
    "purchases": ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                  "order_approved_at", "order_delivered_carrier_date",
                  "order_delivered_customer_date", "order_estimated_delivery_date"),
    "purchase_lines": ("order_id", "order_item_id", "product_id", "seller_id",
                       "shipping_limit_date", "price", "freight_value"),
    "payments": ("order_id", "payment_sequential", "payment_type",
                 "payment_installments", "payment_value"),
    "reviews": ("review_id", "order_id", "review_score", "review_comment_title",
                "review_comment_message", "review_creation_date", "review_answer_timestamp"),
    "geo_points": ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                   "geolocation_city", "geolocation_state"),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)

# Extracts whose rows carry a load position.  The other two keep file
# order only, which no job relies on.
ORDERED_TABLES: tuple[str, ...] = tuple(
    t for t in RAW_TABLES if t not in ("purchase_lines", "payments"))

# The key of each extract that cleaning keeps one row for.
RAW_KEYS: dict[str, str] = {
    "buyers": "customer_id",
    "merchants": "seller_id",
    "products": "product_id",
    "purchases": "order_id",
    "reviews": "review_id",
}

ORDER_COLUMN = "load_seq"


def table_path(root: str, table: str) -> str:
    """Location of a raw table below a folder of Parquet extracts."""
    return os.path.join(root, f"{table}.parquet")


def apply_null_tokens(df: DataFrame) -> DataFrame:
    """Turn missing-value markers into null in every text column."""
    return df.selectExpr(*[
        f"{tokens_sql(ident(f.name))} AS {ident(f.name)}"
        if isinstance(f.dataType, StringType) else ident(f.name)
        for f in df.schema.fields
    ])


def raw_schema(table: str) -> StructType:
    """All-text source columns, plus load_seq where the extract has one."""
    fields = [StructField(ORDER_COLUMN, LongType(), True)] if table in ORDERED_TABLES else []
    return StructType(fields + [StructField(c, StringType(), True) for c in RAW_COLUMNS[table]])


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw table with missing-value markers already null.

    The schema is declared, so building a plan reads no file footers.
    """
    df = spark.read.schema(raw_schema(table)).parquet(table_path(root, table))
    return apply_null_tokens(df)
