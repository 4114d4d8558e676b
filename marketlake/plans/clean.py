"""The nine cleaners: raw text tables in, typed clean tables out.

Each cleaner is a chain of DataFrame transformations over a raw table
whose missing-value markers are already null (``sources.raw.read_raw``).
Steps run in a fixed order: exact-repeat removal works on raw text, the
null-key filter runs before keep-first (so an invalid first row never
hides a valid later one), and normalisation comes last.  Ids are never
trimmed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, functions as F

from marketlake.functions import (
    COUNT_STEPS, DEFAULT_YEARS, INTEGER_STEPS, NON_NEGATIVE_STEPS, NUMBER_STEPS, fill_default,
    fill_default_sql, in_range_step, location_code, lower_label, lower_sql, timestamp_steps,
    title_sql, transform_columns, trim_sql, trim_ws, upper_sql,
)
from marketlake.functions import sql as S
from marketlake.sources.raw import RAW_COLUMNS
from marketlake.operators.quality import (
    dedup_exact, dedup_exact_typed, keep_first, require_columns,
)

ORDER = "load_seq"

RAW_PURCHASE_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                        "order_approved_at", "order_delivered_carrier_date",
                        "order_delivered_customer_date", "order_estimated_delivery_date")
PURCHASE_TIMES = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)
PRODUCT_SIZES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
)
NO_CATEGORY = "sem_categoria"
NO_TRANSLATION = "unknown"

# Column rules shared by the cleaners, as ordered steps.
TEXT = (trim_sql,)
CITY = (title_sql,)
STATE = (upper_sql,)
LABEL = (lower_sql,)
MONEY = NON_NEGATIVE_STEPS
COUNT = COUNT_STEPS


def _place_rules(zip_col: str, city_col: str, state_col: str) -> dict:
    return {zip_col: TEXT, city_col: CITY, state_col: STATE}


def clean_buyers(raw: DataFrame, country_prefix: str = "BR-") -> DataFrame:
    """One row per customer_id: the first valid row, with a tidy address."""
    df = keep_first(require_columns(raw, ["customer_id"]), "customer_id", ORDER)
    df = transform_columns(df, _place_rules("customer_zip_code_prefix", "customer_city",
                                            "customer_state"))
    return df.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                     "customer_city", "customer_state",
                     location_code("customer_state", country_prefix)
                     .alias("customer_location_code"))


def clean_merchants(raw: DataFrame, country_prefix: str = "BR-") -> DataFrame:
    """One row per seller_id, cleaned as buyers are."""
    df = keep_first(require_columns(raw, ["seller_id"]), "seller_id", ORDER)
    df = transform_columns(df, _place_rules("seller_zip_code_prefix", "seller_city",
                                            "seller_state"))
    return df.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
                     location_code("seller_state", country_prefix)
                     .alias("seller_location_code"))


def clean_purchases(raw: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """One row per order_id with a lower-case status and five bounded times.

    A null time never drops the row.
    """
    df = keep_first(require_columns(raw, ["order_id", "customer_id"]), "order_id", ORDER)
    times = timestamp_steps(years)
    return transform_columns(
        df, {"order_status": LABEL, **{c: times for c in PURCHASE_TIMES}},
        output=["order_id", "customer_id", "order_status", *PURCHASE_TIMES])


LINE_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id",
                "shipping_limit_date", "price", "freight_value")
LINE_IDS = ("order_id", "product_id", "seller_id")


def line_rules(years: tuple[int, int] = DEFAULT_YEARS) -> dict:
    """Typing steps of the purchase-line columns."""
    return {"order_item_id": INTEGER_STEPS, "shipping_limit_date": timestamp_steps(years),
            "price": MONEY, "freight_value": MONEY}


def type_purchase_lines(df: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Typed columns of raw purchase lines (no rows removed)."""
    return transform_columns(df.select(*LINE_COLUMNS), line_rules(years))


def _drop_null_measure(df: DataFrame, measure: str,
                       observation: Observation | None) -> DataFrame:
    if observation is not None:
        df = df.observe(observation, F.count_if(F.col(measure).isNull()).alias("dropped"))
    return df.where(F.col(measure).isNotNull())


def clean_purchase_lines(raw: DataFrame, years: tuple[int, int] = DEFAULT_YEARS,
                         observation: Observation | None = None) -> DataFrame:
    """One row per surviving raw line: exact repeats once, ids present, a valid price.

    Repeat removal compares the raw text, so ``58.9`` and ``58.90`` both
    stay.  A bad freight becomes null; a bad price drops the row.  When an
    observation is given it receives ``dropped``, the rows removed for a
    missing or bad price, counted on the same pass.
    """
    df = dedup_exact_typed(raw.select(*LINE_COLUMNS), LINE_COLUMNS, line_rules(years))
    return _drop_null_measure(require_columns(df, LINE_IDS), "price", observation)


PAYMENT_COLUMNS = ("order_id", "payment_sequential", "payment_type", "payment_installments",
                   "payment_value")


PAYMENT_NUMBER_RULES = {"payment_sequential": INTEGER_STEPS, "payment_installments": COUNT,
                        "payment_value": MONEY}


def clean_payments(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One row per surviving raw payment with typed sequence, instalments and value.

    A missing or bad value drops the row (counted as ``dropped`` in the
    optional observation).
    """
    df = dedup_exact_typed(raw.select(*PAYMENT_COLUMNS), PAYMENT_COLUMNS, PAYMENT_NUMBER_RULES)
    df = require_columns(df, ["order_id"]).withColumn("payment_type",
                                                      lower_label("payment_type"))
    return _drop_null_measure(df, "payment_value", observation)


REVIEW_COLUMNS = ("review_id", "order_id", "review_score", "review_comment_title",
                  "review_comment_message", "review_creation_date", "review_answer_timestamp")


def clean_reviews(raw: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """One row per review_id: score 1-5 or null, trimmed texts, two times."""
    df = keep_first(require_columns(raw, ["review_id", "order_id"]), "review_id", ORDER)
    times = timestamp_steps(years)
    return transform_columns(
        df, {"review_score": (*INTEGER_STEPS, in_range_step(1, 5)),
             "review_comment_title": TEXT, "review_comment_message": TEXT,
             "review_creation_date": times, "review_answer_timestamp": times},
        output=list(REVIEW_COLUMNS))


def clean_category_names(raw: DataFrame) -> DataFrame:
    """Exact repeats once (the first kept), then both names trimmed.

    No row is dropped for a null and no key is enforced, so a name may
    keep several labels; the lookup takes the last one.
    """
    names = ["product_category_name", "product_category_name_english"]
    df = dedup_exact(raw.select(ORDER, *names), names, order_col=ORDER)
    return df.select(ORDER, *[trim_ws(c).alias(c) for c in names])


def category_lookup(clean_names: DataFrame) -> DataFrame:
    """One row per category name: the label of its last row in load order."""
    return (clean_names.where(F.col("product_category_name").isNotNull())
            .groupBy("product_category_name")
            .agg(F.max_by("product_category_name_english", ORDER)
                 .alias("product_category_name_en")))


def clean_products(raw: DataFrame, clean_names: DataFrame) -> DataFrame:
    """One row per product_id with a defaulted, translated category and sizes.

    The lookup has one row per category name; adaptive execution
    broadcasts it once its measured size is known to be small.
    """
    df = keep_first(require_columns(raw, ["product_id"]), "product_id", ORDER)
    df = transform_columns(
        df.select("product_id", "product_category_name", *PRODUCT_SIZES),
        {"product_category_name": (trim_sql, partial(fill_default_sql, label=NO_CATEGORY)),
         **{c: COUNT for c in PRODUCT_SIZES}})
    return (df.join(category_lookup(clean_names), "product_category_name", "left")
              .withColumn("product_category_name_en",
                          fill_default("product_category_name_en", NO_TRANSLATION))
              .select("product_id", "product_category_name", *PRODUCT_SIZES,
                      "product_category_name_en"))


GEO_COLUMNS = ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
               "geolocation_city", "geolocation_state")


def typed_geo_points(raw: DataFrame) -> DataFrame:
    """Geo points with typed coordinates and tidy names (no rows removed)."""
    return transform_columns(
        raw.select(*GEO_COLUMNS),
        {"geolocation_zip_code_prefix": TEXT, "geolocation_lat": NUMBER_STEPS,
         "geolocation_lng": NUMBER_STEPS, "geolocation_city": CITY,
         "geolocation_state": STATE})


GEO_REQUIRED = ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")


def clean_geolocation(raw: DataFrame, country_prefix: str = "BR-") -> DataFrame:
    """One row per postal prefix: mean coordinates, modal city and state.

    Repeated points are not removed, so they weigh the result.  Points
    without both coordinates are left out of every aggregate (rather than
    filtered, which would inline the number parsing into a pushed-down
    condition), and a prefix with no such point gives no row.  The mode
    ignores nulls and breaks ties toward the smallest value; city and
    state are chosen independently.  Spark combines the per-prefix counts
    map-side, so a prefix with many points does not land whole on one task.
    """
    typed = typed_geo_points(raw).where(F.col("geolocation_zip_code_prefix").isNotNull())
    valid = F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()

    def when_valid(c: str) -> F.Column:
        return F.when(valid, F.col(c))

    return (typed.groupBy("geolocation_zip_code_prefix")
              .agg(F.count_if(valid).alias("_points"),
                   F.avg(when_valid("geolocation_lat")).alias("geolocation_lat"),
                   F.avg(when_valid("geolocation_lng")).alias("geolocation_lng"),
                   F.mode(when_valid("geolocation_city"), True).alias("geolocation_city"),
                   F.mode(when_valid("geolocation_state"), True).alias("geolocation_state"))
              .where(F.col("_points") > 0).drop("_points")
              .withColumn("geolocation_location_code",
                          location_code("geolocation_state", country_prefix)))


# ---- SQL twins (DuckDB), over the raw tables registered as views ----

def _raw(table: str) -> str:
    return S.raw_sql(table, RAW_COLUMNS[table], table not in ("purchase_lines", "payments"))


def _keep_first_sql(table: str, key: str, required: list[str]) -> str:
    cond = " AND ".join(f"{c} IS NOT NULL" for c in required)
    return (f"SELECT * FROM ({_raw(table)}) WHERE {cond} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY load_seq) = 1")


CLEAN_BUYERS_SQL = f"""
SELECT customer_id, customer_unique_id,
       {S.trim_sql('customer_zip_code_prefix')} AS customer_zip_code_prefix,
       {S.title_sql('customer_city')} AS customer_city,
       upper({S.trim_sql('customer_state')}) AS customer_state,
       'BR-' || upper({S.trim_sql('customer_state')}) AS customer_location_code
FROM ({_keep_first_sql('buyers', 'customer_id', ['customer_id'])})
"""

CLEAN_MERCHANTS_SQL = f"""
SELECT seller_id,
       {S.trim_sql('seller_zip_code_prefix')} AS seller_zip_code_prefix,
       {S.title_sql('seller_city')} AS seller_city,
       upper({S.trim_sql('seller_state')}) AS seller_state,
       'BR-' || upper({S.trim_sql('seller_state')}) AS seller_location_code
FROM ({_keep_first_sql('merchants', 'seller_id', ['seller_id'])})
"""

CLEAN_PURCHASES_SQL = f"""
SELECT order_id, customer_id, lower({S.trim_sql('order_status')}) AS order_status,
       {', '.join(f"{S.timestamp_sql(c)} AS {c}" for c in PURCHASE_TIMES)}
FROM ({_keep_first_sql('purchases', 'order_id', ['order_id', 'customer_id'])})
"""

TYPED_LINES_SQL = f"""
SELECT order_id, {S.integer_sql('order_item_id')} AS order_item_id, product_id, seller_id,
       {S.timestamp_sql('shipping_limit_date')} AS shipping_limit_date,
       {S.non_negative_sql(S.number_sql('price'))} AS price,
       {S.non_negative_sql(S.number_sql('freight_value'))} AS freight_value
FROM (SELECT DISTINCT * FROM ({_raw('purchase_lines')}))
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
"""

CLEAN_PURCHASE_LINES_SQL = f"SELECT * FROM ({TYPED_LINES_SQL}) WHERE price IS NOT NULL"

CLEAN_PAYMENTS_SQL = f"""
SELECT * FROM (
  SELECT order_id, {S.integer_sql('payment_sequential')} AS payment_sequential,
         lower({S.trim_sql('payment_type')}) AS payment_type,
         {S.non_negative_sql(S.integer_sql('payment_installments'))} AS payment_installments,
         {S.non_negative_sql(S.number_sql('payment_value'))} AS payment_value
  FROM (SELECT DISTINCT * FROM ({_raw('payments')})) WHERE order_id IS NOT NULL)
WHERE payment_value IS NOT NULL
"""

CLEAN_REVIEWS_SQL = f"""
SELECT review_id, order_id,
       CASE WHEN {S.integer_sql('review_score')} BETWEEN 1 AND 5
            THEN {S.integer_sql('review_score')} END AS review_score,
       {S.trim_sql('review_comment_title')} AS review_comment_title,
       {S.trim_sql('review_comment_message')} AS review_comment_message,
       {S.timestamp_sql('review_creation_date')} AS review_creation_date,
       {S.timestamp_sql('review_answer_timestamp')} AS review_answer_timestamp
FROM ({_keep_first_sql('reviews', 'review_id', ['review_id', 'order_id'])})
"""

CLEAN_CATEGORY_NAMES_SQL = f"""
SELECT load_seq, {S.trim_sql('product_category_name')} AS product_category_name,
       {S.trim_sql('product_category_name_english')} AS product_category_name_english
FROM ({_raw('category_names')})
QUALIFY row_number() OVER (PARTITION BY product_category_name, product_category_name_english
                           ORDER BY load_seq) = 1
"""

CLEAN_PRODUCTS_SQL = f"""
WITH names AS ({CLEAN_CATEGORY_NAMES_SQL}),
lookup AS (
  SELECT product_category_name, product_category_name_english AS label FROM names
  WHERE product_category_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY load_seq DESC) = 1),
p AS (
  SELECT product_id,
         coalesce({S.trim_sql('product_category_name')}, 'sem_categoria') AS product_category_name,
         {', '.join(f"{S.non_negative_sql(S.integer_sql(c))} AS {c}" for c in PRODUCT_SIZES)}
  FROM ({_keep_first_sql('products', 'product_id', ['product_id'])}))
SELECT p.*, coalesce(lookup.label, 'unknown') AS product_category_name_en
FROM p LEFT JOIN lookup USING (product_category_name)
"""

TYPED_GEO_POINTS_SQL = f"""
SELECT {S.trim_sql('geolocation_zip_code_prefix')} AS geolocation_zip_code_prefix,
       {S.number_sql('geolocation_lat')} AS geolocation_lat,
       {S.number_sql('geolocation_lng')} AS geolocation_lng,
       {S.title_sql('geolocation_city')} AS geolocation_city,
       upper({S.trim_sql('geolocation_state')}) AS geolocation_state
FROM ({_raw('geo_points')})
"""

CLEAN_GEOLOCATION_SQL = f"""
WITH g AS (SELECT * FROM ({TYPED_GEO_POINTS_SQL})
           WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL
             AND geolocation_lng IS NOT NULL),
c AS (SELECT geolocation_zip_code_prefix, geolocation_city AS v FROM g
      WHERE geolocation_city IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                                 ORDER BY count(*) DESC, geolocation_city) = 1),
s AS (SELECT geolocation_zip_code_prefix, geolocation_state AS v FROM g
      WHERE geolocation_state IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                                 ORDER BY count(*) DESC, geolocation_state) = 1),
m AS (SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
             avg(geolocation_lng) AS geolocation_lng FROM g GROUP BY 1)
SELECT m.geolocation_zip_code_prefix, m.geolocation_lat, m.geolocation_lng,
       c.v AS geolocation_city, s.v AS geolocation_state,
       'BR-' || s.v AS geolocation_location_code
FROM m LEFT JOIN c USING (geolocation_zip_code_prefix)
       LEFT JOIN s USING (geolocation_zip_code_prefix)
"""
