"""People (customer_unique_id): cohorts, recency-frequency-spend, segments.

A person's months are gathered with ``collect_set``; the set is bounded
by the number of calendar months in the data, not by how many rows the
person has, and is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlake.operators.aggregate import sum0
from marketlake.plans import model
from marketlake.session import materialize

PERSON = "customer_unique_id"


def _month_index(c: str) -> F.Column:
    """Months since year 0 of a 'yyyy-MM' string."""
    return (F.substring(F.col(c), 1, 4).cast("int") * 12
            + F.substring(F.col(c), 6, 2).cast("int"))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """For each first-purchase month, people active in each later month."""
    months = (sales.where(F.col(PERSON).isNotNull() & F.col("year_month").isNotNull())
              .groupBy(PERSON).agg(F.array_sort(F.collect_set("year_month")).alias("_months")))
    active = months.select(F.col("_months")[0].alias("cohort_month"),
                           F.explode("_months").alias("_month"))
    counts = (active.withColumn("months_since",
                                (_month_index("_month") - _month_index("cohort_month"))
                                .cast("long"))
              .groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_people")))
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_people").alias("cohort_size"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_people"))


def customer_rfm(sales: DataFrame) -> DataFrame:
    """Recency (whole days before the latest purchase in sales), frequency and spend.

    One row per person (the null person included) is stored once; the output
    and the as-of time, the latest purchase over all of sales, both read it,
    so sales is built once.
    """
    per_person = materialize(
        sales.groupBy(PERSON).agg(F.max("order_purchase_timestamp").alias("last_purchase"),
                                  F.count_distinct("order_id").alias("frequency"),
                                  sum0("line_total").cast("double").alias("monetary")),
        "people")
    as_of = per_person.agg(F.max("last_purchase")).scalar()
    seconds = F.timestamp_diff("SECOND", F.col("last_purchase"), as_of)
    return (per_person.where(F.col(PERSON).isNotNull() & F.col("last_purchase").isNotNull())
            .select(PERSON, "last_purchase",
                    F.floor(seconds / 86400).cast("long").alias("recency_days"),
                    "frequency", "monetary"))


SEGMENT_RULES = (
    # (segment, condition on r/f/m scores 1..4, 4 best), first match wins
    ("champions", "r_score >= 3 AND f_score >= 3 AND m_score >= 3"),
    ("loyal", "f_score >= 3"),
    ("big_spenders", "m_score >= 4"),
    ("new", "r_score >= 4 AND f_score <= 1"),
    ("at_risk", "r_score <= 2 AND (f_score >= 2 OR m_score >= 3)"),
    ("promising", "r_score >= 3"),
)


def buyer_segments(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Segment people by recency, frequency and spend quartiles.

    Quartile cut points are approximate percentiles computed in one pass
    and inlined as scalars; each person is then scored 1-4 on each axis
    (4 = most recent, most frequent, highest spend) and named by the first
    matching rule, 'hibernating' when none matches.
    """
    rfm = customer_rfm(sales)
    cuts = rfm.agg(F.struct(*[F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(c)
                              for c in ("recency_days", "frequency", "monetary")])).scalar()

    def score(c: str, higher_is_better: bool) -> F.Column:
        q = cuts[c]
        bucket = (F.when(F.col(c) <= q[0], 1).when(F.col(c) <= q[1], 2)
                  .when(F.col(c) <= q[2], 3).otherwise(4))
        return bucket if higher_is_better else (5 - bucket)

    scored = rfm.select(PERSON, "recency_days", "frequency", "monetary",
                        score("recency_days", False).alias("r_score"),
                        score("frequency", True).alias("f_score"),
                        score("monetary", True).alias("m_score"))
    case = " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in SEGMENT_RULES)
    return scored.withColumn("segment", F.expr(f"CASE {case} ELSE 'hibernating' END"))


def person_address_history(order_customers: DataFrame) -> DataFrame:
    """The postal prefixes a person ordered to, as periods of successive purchases.

    A period lasts until the next one begins; the latest has no end.
    """
    prefix, time = "customer_zip_code_prefix", "order_purchase_timestamp"
    in_order = Window.partitionBy(PERSON).orderBy(time, "order_id")
    known = order_customers.where(F.col(PERSON).isNotNull() & F.col(prefix).isNotNull() & F.col(time).isNotNull())
    moved = F.coalesce((F.lag(prefix).over(in_order) != F.col(prefix)).cast("int"), F.lit(1))
    periods = (known.select(PERSON, "order_id", prefix, time).withColumn("_moved", moved)
               .withColumn("period", F.sum("_moved").over(in_order))
               .groupBy(PERSON, "period", prefix)
               .agg(F.min(time).alias("valid_from"), F.count(F.lit(1)).alias("order_count")))
    following = Window.partitionBy(PERSON).orderBy("period")
    return periods.select(PERSON, "period", prefix, "valid_from",
                          F.lead("valid_from").over(following).alias("valid_to"), "order_count")


# ---- SQL twins (DuckDB), over the raw tables registered as views ----

COHORT_RETENTION_SQL = f"""
WITH pm AS (SELECT DISTINCT customer_unique_id AS p, year_month AS m
            FROM ({model.SALES_FACT_SQL})
            WHERE customer_unique_id IS NOT NULL AND year_month IS NOT NULL),
c AS (SELECT p, min(m) AS cohort_month FROM pm GROUP BY 1),
a AS (SELECT cohort_month,
             (CAST(m[1:4] AS INT) * 12 + CAST(m[6:7] AS INT))
             - (CAST(cohort_month[1:4] AS INT) * 12 + CAST(cohort_month[6:7] AS INT))
               AS months_since, p
      FROM pm JOIN c USING (p)),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(months_since AS BIGINT) AS months_since, cohort_size,
       count(*) AS active_people
FROM a JOIN s USING (cohort_month) GROUP BY 1, 2, 3"""

CUSTOMER_RFM_SQL = f"""
WITH sales AS ({model.SALES_FACT_SQL}),
latest AS (SELECT max(order_purchase_timestamp) AS t FROM sales)
SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase,
       CAST(floor(epoch((SELECT t FROM latest) - max(order_purchase_timestamp)) / 86400)
            AS BIGINT) AS recency_days,
       count(DISTINCT order_id) AS frequency, coalesce(sum(line_total), 0) AS monetary
FROM sales WHERE customer_unique_id IS NOT NULL GROUP BY 1
HAVING max(order_purchase_timestamp) IS NOT NULL"""

PERSON_ADDRESS_HISTORY_SQL = f"""
WITH o AS (
  SELECT customer_unique_id, customer_zip_code_prefix, order_purchase_timestamp AS t,
         row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
         - row_number() OVER (PARTITION BY customer_unique_id, customer_zip_code_prefix
                              ORDER BY order_purchase_timestamp, order_id) AS run, order_id
  FROM ({model.ORDER_CUSTOMERS_SQL})
  WHERE customer_unique_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL),
p AS (SELECT customer_unique_id, customer_zip_code_prefix, min(t) AS valid_from, count(*) AS order_count,
             min((t, order_id)) AS first_order
      FROM o GROUP BY customer_unique_id, customer_zip_code_prefix, run)
SELECT customer_unique_id, row_number() OVER w AS period, customer_zip_code_prefix, valid_from,
       lead(valid_from) OVER w AS valid_to, order_count
FROM p WINDOW w AS (PARTITION BY customer_unique_id ORDER BY first_order)"""
