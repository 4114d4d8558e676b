"""The model layer: order_customers, order_products and the sales fact.

All joins are left equi-joins onto a side that cleaning made unique, so
no join adds or removes rows.  Lines are rolled up before they are
joined, and the sales table is written once and shared by every report.
Join strategy is left to adaptive execution: it broadcasts a side only
when its measured shuffle output is small and splits skewed partitions
(one merchant or a few best sellers may hold a large share of the lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlake.functions import year_month
from marketlake.operators.aggregate import sum0
from marketlake.plans import clean
from marketlake.plans.clean import PRODUCT_SIZES, PURCHASE_TIMES

BUYER_COLUMNS = ("customer_unique_id", "customer_zip_code_prefix", "customer_city",
                 "customer_state", "customer_location_code")
PRODUCT_COLUMNS = ("product_category_name", *PRODUCT_SIZES, "product_category_name_en")
LINE_KEY = ("order_id", "product_id", "seller_id")
# What purchases, buyers and merchants add to sales.
PURCHASE_COLUMNS = ("customer_id", "order_status", "order_purchase_timestamp")
SALES_BUYER_COLUMNS = ("customer_unique_id", "customer_city", "customer_state",
                       "customer_location_code")
MERCHANT_COLUMNS = ("seller_city", "seller_state", "seller_location_code")

ORDER_CUSTOMERS_COLUMNS = ("order_id", "customer_id", "order_status", *PURCHASE_TIMES,
                           *BUYER_COLUMNS)
ORDER_PRODUCTS_COLUMNS = (*LINE_KEY, "quantity", "unit_price", "freight_total",
                          "line_total", *PRODUCT_COLUMNS)
SALES_COLUMNS = (*ORDER_PRODUCTS_COLUMNS, "customer_id", "customer_unique_id",
                 "customer_city", "customer_state", "customer_location_code",
                 "order_status", "order_purchase_timestamp", "seller_city",
                 "seller_state", "seller_location_code", "year_month")


def order_customers(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Every clean purchase with its buyer's columns (null when missing)."""
    return (purchases.join(buyers.select("customer_id", *BUYER_COLUMNS), "customer_id", "left")
            .select(*ORDER_CUSTOMERS_COLUMNS))


def rollup_lines(lines: DataFrame) -> DataFrame:
    """Unit lines to one row per (order, product, merchant).

    quantity counts lines with an item number, unit_price averages all
    lines, and line_total = sum(price) * quantity / lines, which equals the
    price sum only when no item number is missing.
    """
    return (lines.groupBy(*LINE_KEY)
            .agg(F.count("order_item_id").alias("quantity"),
                 F.avg("price").alias("unit_price"),
                 sum0("freight_value").cast("double").alias("freight_total"),
                 (F.sum("price") * F.count("order_item_id") / F.count(F.lit(1)))
                 .alias("line_total")))


def order_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rolled-up lines with the product's columns (null for an unknown product)."""
    return (rollup_lines(lines)
            .join(products.select("product_id", *PRODUCT_COLUMNS), "product_id", "left")
            .select(*ORDER_PRODUCTS_COLUMNS))


def with_purchases(sold: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add each purchase's sales columns, as far as ``purchases`` holds them, and its month."""
    held = [c for c in (*PURCHASE_COLUMNS, *SALES_BUYER_COLUMNS) if c in purchases.columns]
    return (sold.join(purchases.select("order_id", *held), "order_id", "left")
            .withColumn("year_month", year_month("order_purchase_timestamp")))


def with_merchants(sold: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add each merchant's place."""
    return sold.join(merchants.select("seller_id", *MERCHANT_COLUMNS), "seller_id", "left")


def sales_fact(products_by_order: DataFrame, customers_by_order: DataFrame,
               merchants: DataFrame) -> DataFrame:
    """The 27-column sales table: one row per order_products row.

    No status filter: cancelled purchases stay; purchases without lines
    are absent.  Freight is kept apart from line_total.  Merchants come first, as
    they add fewer columns to the rows that the next join shuffles.
    """
    return (with_purchases(with_merchants(products_by_order, merchants), customers_by_order)
            .select(*SALES_COLUMNS))


# ---- SQL twins (DuckDB), over the raw tables registered as views ----

ORDER_CUSTOMERS_SQL = f"""
SELECT p.*, b.customer_unique_id, b.customer_zip_code_prefix, b.customer_city,
       b.customer_state, b.customer_location_code
FROM ({clean.CLEAN_PURCHASES_SQL}) p LEFT JOIN ({clean.CLEAN_BUYERS_SQL}) b USING (customer_id)
"""

ORDER_PRODUCTS_SQL = f"""
WITH r AS (
  SELECT order_id, product_id, seller_id, count(order_item_id) AS quantity,
         avg(price) AS unit_price, coalesce(sum(freight_value), 0) AS freight_total,
         sum(price) * count(order_item_id) / count(*) AS line_total
  FROM ({clean.CLEAN_PURCHASE_LINES_SQL}) GROUP BY order_id, product_id, seller_id)
SELECT r.*, {', '.join('p.' + c for c in PRODUCT_COLUMNS)}
FROM r LEFT JOIN ({clean.CLEAN_PRODUCTS_SQL}) p USING (product_id)
"""

SALES_FACT_SQL = f"""
SELECT op.*, oc.customer_id, oc.customer_unique_id, oc.customer_city, oc.customer_state,
       oc.customer_location_code, oc.order_status, oc.order_purchase_timestamp,
       m.seller_city, m.seller_state, m.seller_location_code,
       strftime(oc.order_purchase_timestamp, '%Y-%m') AS year_month
FROM ({ORDER_PRODUCTS_SQL}) op
LEFT JOIN ({ORDER_CUSTOMERS_SQL}) oc USING (order_id)
LEFT JOIN ({clean.CLEAN_MERCHANTS_SQL}) m USING (seller_id)
"""
