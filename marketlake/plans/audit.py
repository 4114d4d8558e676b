"""Data-quality audits: what cleaning removed and what does not join.

Counts come from one aggregate per table over flags, not from a chain of
separate count jobs.  Removed rows are re-created without collecting
groups: exact repeats are counted map-side and replayed with a generator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlake.functions import transform_columns
from marketlake.plans import clean
from marketlake.operators.aggregate import union_all
from marketlake.sources.raw import RAW_COLUMNS

COPY_BLOCK = 100_000  # copies of one rejected line that a task writes out at a time

AUDIT_COLUMNS = ("table_name", "rows_in", "exact_repeats", "null_keys", "later_repeats",
                 "bad_measure", "rows_out")


def _audit_row(name: str, counts: DataFrame) -> DataFrame:
    return counts.select(F.lit(name).alias("table_name"),
                         *[F.col(c).cast("long").alias(c) for c in AUDIT_COLUMNS[1:]])


def keep_first_audit(name: str, raw: DataFrame, keys: list[str], kept_key: str) -> DataFrame:
    """Audit of a cleaner that drops null keys, then keeps the first row per key."""
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 \
        else F.col(keys[0]).isNull()
    valid_key = F.when(~any_null, F.col(kept_key))
    counts = raw.agg(F.count(F.lit(1)).alias("rows_in"),
                     F.count_if(any_null).alias("null_keys"),
                     F.count_distinct(valid_key).alias("rows_out"))
    return _audit_row(name, counts.select(
        "rows_in", F.lit(0).alias("exact_repeats"), "null_keys",
        (F.col("rows_in") - F.col("null_keys") - F.col("rows_out")).alias("later_repeats"),
        F.lit(0).alias("bad_measure"), "rows_out"))


def measured_audit(name: str, raw: DataFrame, cols: list[str], ids: list[str],
                   typed, measure: str) -> DataFrame:
    """Audit of a cleaner that removes exact repeats, null ids and bad measures."""
    distinct = raw.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    id_null = F.greatest(*[F.col(k).isNull() for k in ids]) if len(ids) > 1 \
        else F.col(ids[0]).isNull()
    flagged = typed(distinct.withColumn("_id_null", id_null)
                    .select(*cols, "_copies", "_id_null"))
    counts = flagged.agg(
        F.sum("_copies").alias("rows_in"),
        F.sum(F.col("_copies") - 1).alias("exact_repeats"),
        F.count_if(F.col("_id_null")).alias("null_keys"),
        F.count_if(~F.col("_id_null") & F.col(measure).isNull()).alias("bad_measure"),
        F.count_if(~F.col("_id_null") & F.col(measure).isNotNull()).alias("rows_out"))
    return _audit_row(name, counts.select(
        F.coalesce("rows_in", F.lit(0)).alias("rows_in"),
        F.coalesce("exact_repeats", F.lit(0)).alias("exact_repeats"), "null_keys",
        F.lit(0).alias("later_repeats"), "bad_measure", "rows_out"))


def _typed_lines_with_flags(df: DataFrame) -> DataFrame:
    return transform_columns(df, {"price": clean.MONEY})


def _typed_payments_with_flags(df: DataFrame) -> DataFrame:
    return transform_columns(df, {"payment_value": clean.MONEY})


def category_audit(raw: DataFrame) -> DataFrame:
    names = ["product_category_name", "product_category_name_english"]
    counts = raw.agg(F.count(F.lit(1)).alias("rows_in"),
                     F.count_distinct(F.struct(*names)).alias("rows_out"))
    return _audit_row("category_names", counts.select(
        "rows_in", (F.col("rows_in") - F.col("rows_out")).alias("exact_repeats"),
        F.lit(0).alias("null_keys"), F.lit(0).alias("later_repeats"),
        F.lit(0).alias("bad_measure"), "rows_out"))


def geo_audit(raw: DataFrame) -> DataFrame:
    typed = clean.typed_geo_points(raw)
    invalid = (F.col("geolocation_zip_code_prefix").isNull()
               | F.col("geolocation_lat").isNull() | F.col("geolocation_lng").isNull())
    counts = typed.agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(invalid).alias("null_keys"),
        F.count_distinct(F.when(~invalid, F.col("geolocation_zip_code_prefix")))
        .alias("rows_out"))
    return _audit_row("geo_points", counts.select(
        "rows_in", F.lit(0).alias("exact_repeats"), "null_keys",
        (F.col("rows_in") - F.col("null_keys") - F.col("rows_out")).alias("later_repeats"),
        F.lit(0).alias("bad_measure"), "rows_out"))


def cleaning_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows read, removed at each step and written, for each of the nine cleaners.

    rows_in minus the four removal counts equals rows_out.
    """
    return union_all([
        keep_first_audit("buyers", raw["buyers"], ["customer_id"], "customer_id"),
        keep_first_audit("merchants", raw["merchants"], ["seller_id"], "seller_id"),
        keep_first_audit("purchases", raw["purchases"], ["order_id", "customer_id"],
                         "order_id"),
        measured_audit("purchase_lines", raw["purchase_lines"], list(clean.LINE_COLUMNS),
                       list(clean.LINE_IDS), _typed_lines_with_flags, "price"),
        measured_audit("payments", raw["payments"], list(clean.PAYMENT_COLUMNS), ["order_id"],
                       _typed_payments_with_flags, "payment_value"),
        keep_first_audit("reviews", raw["reviews"], ["review_id", "order_id"], "review_id"),
        category_audit(raw["category_names"]),
        keep_first_audit("products", raw["products"], ["product_id"], "product_id"),
        geo_audit(raw["geo_points"]),
    ])


def quarantine_lines(raw_lines: DataFrame) -> DataFrame:
    """Every raw line the cleaner does not pass on, once per occurrence, with a reason.

    'repeat' for each extra copy of an exact repeat, else 'missing_id' for
    a null order, product or merchant id, else 'bad_price'.  Equal lines are
    counted in one aggregate and only the rejected ones written out again,
    in blocks of copies that different tasks expand.
    """
    cols = list(clean.LINE_COLUMNS)
    priced = transform_columns(raw_lines.select(*cols, F.col("price").alias("_price")),
                               {"_price": clean.MONEY})
    counted = priced.groupBy(*cols).agg(F.first("_price").alias("_price"),
                                        F.count(F.lit(1)).alias("_copies"))
    id_null = F.greatest(*[F.col(c).isNull() for c in clean.LINE_IDS])
    first_reason = (F.when(id_null, F.lit("missing_id"))
                    .when(F.col("_price").isNull(), F.lit("bad_price")))
    # the first copy is rejected only if it has a reason of its own
    rejected = (counted.withColumn("_reason", first_reason)
                .withColumn("_from", F.when(F.col("_reason").isNull(), 2).otherwise(1).cast("long"))
                .where(F.col("_from") <= F.col("_copies")))
    blocks = rejected.withColumn("_block", F.explode(F.sequence(
        F.col("_from"), F.col("_copies"), F.lit(COPY_BLOCK).cast("long")))).repartition("order_id", "product_id", "_block")
    copies = blocks.withColumn("_copy", F.explode(F.sequence(
        F.col("_block"), F.least(F.col("_block") + (COPY_BLOCK - 1), F.col("_copies")))))
    return copies.select(*cols, F.when(F.col("_copy") > 1, F.lit("repeat"))
                         .otherwise(F.col("_reason")).alias("reason"))


def orphan_lines(lines: DataFrame, purchases: DataFrame, products: DataFrame,
                 merchants: DataFrame) -> DataFrame:
    """Clean lines whose purchase, product or merchant is missing from the clean tables."""
    def present(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(key).distinct().withColumn(flag, F.lit(True))
    flagged = (lines
               .join(present(purchases, "order_id", "_has_order"), "order_id", "left")
               .join(present(products, "product_id", "_has_product"), "product_id", "left")
               .join(present(merchants, "seller_id", "_has_seller"), "seller_id", "left"))
    return (flagged.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price",
        F.col("_has_order").isNull().alias("missing_order"),
        F.col("_has_product").isNull().alias("missing_product"),
        F.col("_has_seller").isNull().alias("missing_seller"))
        .where(F.col("missing_order") | F.col("missing_product") | F.col("missing_seller")))


def orders_without_items(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Clean purchases with no clean line (absent from the sales table)."""
    return (purchases.join(lines.select("order_id"), "order_id", "left_anti")
            .select("order_id", "order_status", "order_purchase_timestamp"))


def untranslated_categories(products: DataFrame) -> DataFrame:
    """Categories whose English label is 'unknown', with their product counts."""
    return (products.where(F.col("product_category_name_en") == clean.NO_TRANSLATION)
            .groupBy(F.col("product_category_name").alias("category"))
            .agg(F.count(F.lit(1)).alias("product_count")))


def prefix_coverage(buyers: DataFrame, merchants: DataFrame, geo: DataFrame) -> DataFrame:
    """Share of clean buyers and merchants whose postal prefix has coordinates."""
    prefixes = geo.select(F.col("geolocation_zip_code_prefix").alias("_prefix"),
                          F.lit(True).alias("_matched"))

    def coverage(name: str, df: DataFrame, zip_col: str) -> DataFrame:
        joined = df.join(prefixes, F.col(zip_col) == F.col("_prefix"), "left")
        return (joined.agg(F.count(F.lit(1)).alias("rows"),
                           F.count_if(F.col(zip_col).isNull()).alias("null_prefix"),
                           F.count_if(F.col("_matched").isNotNull()).alias("matched"))
                .select(F.lit(name).alias("table_name"), "rows", "null_prefix", "matched",
                        F.try_divide(F.col("matched"), F.col("rows")).alias("matched_share")))
    return coverage("buyers", buyers, "customer_zip_code_prefix").unionByName(
        coverage("merchants", merchants, "seller_zip_code_prefix"))


# ---- SQL twins (DuckDB), over the raw tables registered as views ----

ORDERS_WITHOUT_ITEMS_SQL = f"""
SELECT order_id, order_status, order_purchase_timestamp FROM ({clean.CLEAN_PURCHASES_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM ({clean.CLEAN_PURCHASE_LINES_SQL}) l
                  WHERE l.order_id = p.order_id)"""

ORPHAN_LINES_SQL = f"""
WITH l AS ({clean.CLEAN_PURCHASE_LINES_SQL}),
o AS (SELECT DISTINCT order_id FROM ({clean.CLEAN_PURCHASES_SQL})),
p AS (SELECT DISTINCT product_id FROM ({clean.CLEAN_PRODUCTS_SQL})),
m AS (SELECT DISTINCT seller_id FROM ({clean.CLEAN_MERCHANTS_SQL})),
f AS (SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price,
             o.order_id IS NULL AS missing_order, p.product_id IS NULL AS missing_product,
             m.seller_id IS NULL AS missing_seller
      FROM l LEFT JOIN o ON l.order_id = o.order_id
             LEFT JOIN p ON l.product_id = p.product_id
             LEFT JOIN m ON l.seller_id = m.seller_id)
SELECT * FROM f WHERE missing_order OR missing_product OR missing_seller"""

UNTRANSLATED_CATEGORIES_SQL = f"""
SELECT product_category_name AS category, count(*) AS product_count
FROM ({clean.CLEAN_PRODUCTS_SQL}) WHERE product_category_name_en = 'unknown' GROUP BY 1"""

PREFIX_COVERAGE_SQL = f"""
WITH g AS (SELECT geolocation_zip_code_prefix AS z FROM ({clean.CLEAN_GEOLOCATION_SQL}))
SELECT 'buyers' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS null_prefix,
       count(*) FILTER (WHERE customer_zip_code_prefix IN (SELECT z FROM g)) AS matched,
       count(*) FILTER (WHERE customer_zip_code_prefix IN (SELECT z FROM g)) / count(*)
         AS matched_share
FROM ({clean.CLEAN_BUYERS_SQL})
UNION ALL
SELECT 'merchants', count(*), count(*) FILTER (WHERE seller_zip_code_prefix IS NULL),
       count(*) FILTER (WHERE seller_zip_code_prefix IN (SELECT z FROM g)),
       count(*) FILTER (WHERE seller_zip_code_prefix IN (SELECT z FROM g)) / count(*)
FROM ({clean.CLEAN_MERCHANTS_SQL})"""

_RAW_LINES = clean.S.raw_sql("purchase_lines", clean.LINE_COLUMNS, False)

QUARANTINE_REJECTED_LINES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(clean.LINE_COLUMNS)}) AS copy
           FROM ({_RAW_LINES}))
SELECT {', '.join(clean.LINE_COLUMNS)},
       CASE WHEN copy > 1 THEN 'repeat'
            WHEN order_id IS NULL OR product_id IS NULL OR seller_id IS NULL THEN 'missing_id'
            ELSE 'bad_price' END AS reason
FROM r
WHERE copy > 1 OR order_id IS NULL OR product_id IS NULL OR seller_id IS NULL
   OR {clean.S.non_negative_sql(clean.S.number_sql('price'))} IS NULL"""


def _keep_first_audit_sql(table: str, keys: list[str], kept: str) -> str:
    null = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows_in, 0 AS exact_repeats,
       count(*) FILTER (WHERE {null}) AS null_keys,
       count(*) - count(*) FILTER (WHERE {null})
         - count(DISTINCT CASE WHEN NOT ({null}) THEN {kept} END) AS later_repeats,
       0 AS bad_measure, count(DISTINCT CASE WHEN NOT ({null}) THEN {kept} END) AS rows_out
FROM ({clean.S.raw_sql(table, RAW_COLUMNS[table])})"""


def _measured_audit_sql(table: str, cols, ids: list[str], measure: str) -> str:
    null = " OR ".join(f"{k} IS NULL" for k in ids)
    value = clean.S.non_negative_sql(clean.S.number_sql(measure))
    return f"""
SELECT '{table}' AS table_name, sum(copies) AS rows_in, sum(copies - 1) AS exact_repeats,
       count(*) FILTER (WHERE {null}) AS null_keys, 0 AS later_repeats,
       count(*) FILTER (WHERE NOT ({null}) AND {value} IS NULL) AS bad_measure,
       count(*) FILTER (WHERE NOT ({null}) AND {value} IS NOT NULL) AS rows_out
FROM (SELECT *, count(*) AS copies FROM ({clean.S.raw_sql(table, cols, False)})
      GROUP BY ALL)"""


CLEANING_AUDIT_SQL = " UNION ALL ".join([
    _keep_first_audit_sql("buyers", ["customer_id"], "customer_id"),
    _keep_first_audit_sql("merchants", ["seller_id"], "seller_id"),
    _keep_first_audit_sql("purchases", ["order_id", "customer_id"], "order_id"),
    _measured_audit_sql("purchase_lines", clean.LINE_COLUMNS, list(clean.LINE_IDS), "price"),
    _measured_audit_sql("payments", clean.PAYMENT_COLUMNS, ["order_id"], "payment_value"),
    _keep_first_audit_sql("reviews", ["review_id", "order_id"], "review_id"),
    f"""
SELECT 'category_names', count(*), count(*) - count(DISTINCT (product_category_name,
       product_category_name_english)), 0, 0, 0,
       count(DISTINCT (product_category_name, product_category_name_english))
FROM ({clean.S.raw_sql('category_names', ['product_category_name',
                                          'product_category_name_english'])})""",
    _keep_first_audit_sql("products", ["product_id"], "product_id"),
    f"""
SELECT 'geo_points', count(*), 0,
       count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL OR geolocation_lat IS NULL
                        OR geolocation_lng IS NULL),
       count(*) - count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL
                                   OR geolocation_lat IS NULL OR geolocation_lng IS NULL)
         - count(DISTINCT CASE WHEN geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
                          THEN geolocation_zip_code_prefix END),
       0,
       count(DISTINCT CASE WHEN geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
                      THEN geolocation_zip_code_prefix END)
FROM ({clean.TYPED_GEO_POINTS_SQL})""",
])
