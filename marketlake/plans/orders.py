"""Purchase-level analyses: payments, delivery performance, reviews.

Per-purchase totals are aggregated before any join, so each join meets
at most one row per purchase on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlake.functions import year_month
from marketlake.operators.aggregate import sum0
from marketlake.plans import clean, model
from marketlake.session import materialize

DAY_SECONDS = 86400


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per purchase: payments, total paid, largest instalment count, payment types.

    The type list holds distinct values only, so it stays small however
    many payments a purchase has.
    """
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        sum0("payment_value").cast("double").alias("total_paid"),
        F.max("payment_installments").alias("max_installments"),
        F.array_sort(F.collect_set("payment_type")).alias("payment_types"))


def payment_reconciliation(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """What each purchase was charged (items, freight) against what was paid.

    Both sides are aggregated by order_id first, so the full outer join
    reuses their hash partitioning and moves no extra data.
    """
    charged = sales.groupBy("order_id").agg(
        sum0("line_total").cast("double").alias("items_total"),
        sum0("freight_total").cast("double").alias("freight_total"))
    paid = payments.groupBy("order_id").agg(
        sum0("payment_value").cast("double").alias("paid_total"))
    joined = charged.join(paid, "order_id", "full_outer")
    return joined.select(
        "order_id",
        F.coalesce("items_total", F.lit(0.0)).alias("items_total"),
        F.coalesce("freight_total", F.lit(0.0)).alias("freight_total"),
        F.coalesce("paid_total", F.lit(0.0)).alias("paid_total"),
    ).withColumn("difference",
                 F.col("paid_total") - F.col("items_total") - F.col("freight_total"))


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Payments, value, distinct purchases and mean instalments by payment type."""
    return (payments.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 sum0("payment_value").cast("double").alias("total_value"),
                 F.count_distinct("order_id").alias("order_count"),
                 F.avg("payment_installments").alias("avg_installments"))
            .orderBy(F.desc("total_value"), F.asc_nulls_first("payment_type")))


def _delivered(df: DataFrame) -> DataFrame:
    return df.where((F.col("order_status") == "delivered")
                    & F.col("order_purchase_timestamp").isNotNull()
                    & F.col("order_delivered_customer_date").isNotNull())


def _late() -> F.Column:
    return (F.col("order_estimated_delivery_date").isNotNull()
            & (F.col("order_estimated_delivery_date") < F.col("order_delivered_customer_date")))


def delivery_time_by_state(order_customers: DataFrame) -> DataFrame:
    """Delivered purchases, mean days to deliver and late share by buyer state."""
    seconds = F.expr("timestampdiff(SECOND, order_purchase_timestamp, "
                     "order_delivered_customer_date)")
    return (_delivered(order_customers)
            .groupBy(F.col("customer_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.avg(seconds / DAY_SECONDS).alias("avg_days"),
                 F.count_if(_late()).alias("late_orders"))
            .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
            .select("state", "delivered_orders", "avg_days", "late_orders", "late_share"))


def late_delivery_by_month(purchases: DataFrame) -> DataFrame:
    """Delivered purchases and the late share by purchase month."""
    return (_delivered(purchases)
            .groupBy(year_month("order_purchase_timestamp").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count_if(_late()).alias("late_orders"))
            .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders")))


def order_status_by_month(purchases: DataFrame) -> DataFrame:
    """Purchases by purchase month and cleaned status (null is a value of either)."""
    return (purchases.groupBy(year_month("order_purchase_timestamp").alias("year_month"),
                              "order_status")
            .agg(F.count(F.lit(1)).alias("order_count")))


def _scored_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")


def review_score_by_category(reviews: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean score and review count for each English category bought in the purchase."""
    cats = sales.select("order_id", F.col("product_category_name_en").alias("category")) \
        .distinct()
    return (_scored_reviews(reviews).join(cats, "order_id")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.avg("review_score").alias("avg_score")))


def review_score_by_seller(reviews: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean score, review count and share of low scores (1 or 2) per merchant."""
    sellers = sales.select("order_id", "seller_id").distinct()
    return (_scored_reviews(reviews).join(sellers, "order_id")
            .groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.avg("review_score").alias("avg_score"),
                 F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0))
                 .alias("low_share")))


def under_way(purchases: DataFrame) -> DataFrame:
    """Purchases that were delivered at a known time or can still be."""
    status = F.coalesce("order_status", F.lit(""))
    return purchases.where(
        F.col("order_purchase_timestamp").isNotNull() & ~status.isin("canceled", "unavailable")
        & ((status != "delivered") | F.col("order_delivered_customer_date").isNotNull()))


def daily_open_purchases(purchases: DataFrame) -> DataFrame:
    """For each calendar day the purchases placed, delivered and open at its end.

    Cancelled and unavailable purchases are left out, and so are delivered ones
    without a delivery date.  Days without any purchase are listed too.
    """
    placed, delivered = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date")
    events = under_way(purchases).select(F.explode(F.array(
        F.struct(placed.alias("day"), F.lit(1).alias("placed"), F.lit(0).alias("delivered")),
        F.struct(delivered.alias("day"), F.lit(0).alias("placed"), F.lit(1).alias("delivered")))).alias("event"))
    days = (events.select("event.*").where(F.col("day").isNotNull())
            .groupBy("day").agg(F.sum("placed").alias("placed"), F.sum("delivered").alias("delivered")))
    calendar = days.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    so_far = Window.orderBy("day")     # one row per day
    return (calendar.join(days, "day", "left").fillna(0, ["placed", "delivered"])
            .select("day", "placed", "delivered",
                    F.sum(F.col("placed") - F.col("delivered")).over(so_far).alias("open_at_end")))


WORD = r"[\p{L}\p{M}\p{N}]+"


def review_terms(reviews: DataFrame) -> DataFrame:
    """For each word the scored reviews that hold it, the low ones (1 or 2) and their lift.

    Lift is the word's share of low reviews over that of all reviews with a word.
    Those totals are counted in the same pass, as the null word that every
    review with a word also gets.
    """
    def words(column: str) -> F.Column:
        return F.regexp_extract_all(F.lower(F.coalesce(column, F.lit(""))), F.lit(WORD), 0)

    held = F.array_distinct(F.concat(words("review_comment_title"), words("review_comment_message")))
    low = (F.col("review_score") <= 2).cast("int")
    counted = materialize(
        reviews.where(F.col("review_score").isNotNull()).select(low.alias("low"), held.alias("held"))
        .where(F.size("held") > 0)
        .select("low", F.explode(F.array_append("held", F.lit(None).cast("string"))).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("review_count"), F.sum("low").alias("low_count")), "review-words")
    overall = counted.where(F.col("word").isNull()).select(
        F.when(F.col("low_count") > 0, F.col("low_count") / F.col("review_count"))).scalar()
    return counted.where(F.col("word").isNotNull()).select(
        "word", "review_count", "low_count", (F.col("low_count") / F.col("review_count") / overall).alias("lift"))


# ---- SQL twins (DuckDB), over the raw tables registered as views ----

_PAY = f"WITH payments AS ({clean.CLEAN_PAYMENTS_SQL})"

ORDER_PAYMENT_TOTALS_SQL = f"""{_PAY}
SELECT order_id, count(*) AS payment_count, coalesce(sum(payment_value), 0) AS total_paid,
       max(payment_installments) AS max_installments,
       coalesce(list_sort(list_distinct(list(payment_type))), []) AS payment_types
FROM payments GROUP BY 1"""

PAYMENT_RECONCILIATION_SQL = f"""{_PAY}, sales AS ({model.SALES_FACT_SQL}),
charged AS (SELECT order_id, coalesce(sum(line_total), 0) AS items_total,
                   coalesce(sum(freight_total), 0) AS freight_total FROM sales GROUP BY 1),
paid AS (SELECT order_id, coalesce(sum(payment_value), 0) AS paid_total FROM payments GROUP BY 1)
SELECT order_id, coalesce(items_total, 0) AS items_total,
       coalesce(freight_total, 0) AS freight_total, coalesce(paid_total, 0) AS paid_total,
       coalesce(paid_total, 0) - coalesce(items_total, 0) - coalesce(freight_total, 0)
         AS difference
FROM charged FULL OUTER JOIN paid USING (order_id)"""

PAYMENT_TYPE_SUMMARY_SQL = f"""{_PAY}
SELECT payment_type, count(*) AS payment_count, coalesce(sum(payment_value), 0) AS total_value,
       count(DISTINCT order_id) AS order_count, avg(payment_installments) AS avg_installments
FROM payments GROUP BY 1 ORDER BY total_value DESC, payment_type ASC NULLS FIRST"""

_DELIVERED = """order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
  AND order_delivered_customer_date IS NOT NULL"""
_LATE = """count(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL
  AND order_estimated_delivery_date < order_delivered_customer_date)"""

DELIVERY_TIME_BY_STATE_SQL = f"""
SELECT customer_state AS state, count(*) AS delivered_orders,
       avg(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)
         AS avg_days,
       {_LATE} AS late_orders, {_LATE} / count(*) AS late_share
FROM ({model.ORDER_CUSTOMERS_SQL}) WHERE {_DELIVERED} GROUP BY 1"""

LATE_DELIVERY_BY_MONTH_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, count(*) AS delivered_orders,
       {_LATE} AS late_orders, {_LATE} / count(*) AS late_share
FROM ({clean.CLEAN_PURCHASES_SQL}) WHERE {_DELIVERED} GROUP BY 1"""

ORDER_STATUS_BY_MONTH_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, order_status,
       count(*) AS order_count
FROM ({clean.CLEAN_PURCHASES_SQL}) GROUP BY 1, 2"""

_SCORED = f"""(SELECT order_id, review_score FROM ({clean.CLEAN_REVIEWS_SQL})
  WHERE review_score IS NOT NULL)"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""
WITH cats AS (SELECT DISTINCT order_id, product_category_name_en AS category
              FROM ({model.SALES_FACT_SQL}))
SELECT category, count(*) AS review_count, avg(review_score) AS avg_score
FROM {_SCORED} r JOIN cats USING (order_id) GROUP BY 1"""

REVIEW_SCORE_BY_SELLER_SQL = f"""
WITH sellers AS (SELECT DISTINCT order_id, seller_id FROM ({model.SALES_FACT_SQL}))
SELECT seller_id, count(*) AS review_count, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM {_SCORED} r JOIN sellers USING (order_id) GROUP BY 1"""


# ---- further analyses ----

def seller_delivery_performance(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per merchant: delivered purchases, mean days to the carrier and to the buyer,
    and the share delivered after the estimate.

    A purchase counts once for each merchant with lines in it.
    """
    pairs = sales.select("order_id", "seller_id").distinct()
    delivered = _delivered(purchases).select(
        "order_id",
        F.expr("timestampdiff(SECOND, order_purchase_timestamp, order_delivered_carrier_date)").alias("_to_carrier"),
        F.expr("timestampdiff(SECOND, order_purchase_timestamp, order_delivered_customer_date)").alias("_to_buyer"),
        _late().alias("_late"))
    # whole seconds add up exactly, so the order of rows can't change a mean
    return (pairs.join(delivered, "order_id")
            .groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 (F.avg("_to_carrier") / DAY_SECONDS).alias("avg_days_to_carrier"),
                 (F.avg("_to_buyer") / DAY_SECONDS).alias("avg_days_to_buyer"),
                 F.avg(F.col("_late").cast("double")).alias("late_share")))


def review_response_time(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per review month: reviews answered, mean and approximate 90th percentile
    hours from review creation to answer."""
    hours = F.expr("timestampdiff(SECOND, review_creation_date, review_answer_timestamp)") / 3600
    return (reviews.where(F.col("review_creation_date").isNotNull()
                          & F.col("review_answer_timestamp").isNotNull())
            .groupBy(year_month("review_creation_date").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("answered"),
                 F.avg(hours).alias("avg_hours"),
                 F.percentile_approx(hours, 0.9, accuracy).alias("p90_hours"))
            .orderBy("year_month"))

SELLER_DELIVERY_PERFORMANCE_SQL = f"""
WITH pairs AS (SELECT DISTINCT order_id, seller_id FROM ({model.SALES_FACT_SQL})),
d AS (SELECT order_id,
             epoch(order_delivered_carrier_date - order_purchase_timestamp) / 86400 AS carrier_days,
             epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS days,
             CASE WHEN order_estimated_delivery_date IS NOT NULL
                   AND order_estimated_delivery_date < order_delivered_customer_date
                  THEN 1.0 ELSE 0.0 END AS late
      FROM ({clean.CLEAN_PURCHASES_SQL}) WHERE {_DELIVERED})
SELECT seller_id, count(*) AS delivered_orders, avg(carrier_days) AS avg_days_to_carrier,
       avg(days) AS avg_days_to_buyer, avg(late) AS late_share
FROM pairs JOIN d USING (order_id) GROUP BY 1"""

DAILY_OPEN_PURCHASES_SQL = f"""
WITH counted AS (
  SELECT order_purchase_timestamp::DATE AS placed, order_delivered_customer_date::DATE AS delivered
  FROM ({clean.CLEAN_PURCHASES_SQL})
  WHERE order_purchase_timestamp IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    AND (coalesce(order_status, '') <> 'delivered' OR order_delivered_customer_date IS NOT NULL)),
days AS (SELECT unnest(generate_series(
           (SELECT least(min(placed), min(delivered)) FROM counted),
           (SELECT greatest(max(placed), max(delivered)) FROM counted), INTERVAL 1 DAY))::DATE AS day),
per_day AS (SELECT day, (SELECT count(*) FROM counted WHERE placed = day) AS placed,
                   (SELECT count(*) FROM counted WHERE delivered = day) AS delivered FROM days)
SELECT *, (sum(placed - delivered) OVER (ORDER BY day))::BIGINT AS open_at_end FROM per_day"""

REVIEW_TERMS_SQL = f"""
WITH r AS (SELECT review_score <= 2 AS low, list_distinct(
             regexp_extract_all(lower(coalesce(review_comment_title, '')), '{WORD}')
             || regexp_extract_all(lower(coalesce(review_comment_message, '')), '{WORD}')) AS words
           FROM ({clean.CLEAN_REVIEWS_SQL}) WHERE review_score IS NOT NULL),
w AS (SELECT unnest(words) AS word, low FROM r)
SELECT word, count(*) AS review_count, count(*) FILTER (WHERE low) AS low_count,
       low_count / review_count / nullif((SELECT avg(low::INT) FROM r WHERE len(words) > 0), 0) AS lift
FROM w GROUP BY word"""
