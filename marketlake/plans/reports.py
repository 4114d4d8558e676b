"""Reports over the sales fact table.

Sales means item revenue (``line_total``); freight is reported apart.
No status filter applies, so cancelled purchases count.  A null group
value forms its own group.  Every sort ends with the group key so ties
are broken the same way on every run, and top-k reports keep exactly k
rows.  Each report is one partial aggregate, one exchange on its group
key and a final aggregate; top-k reports finish with a take-ordered step
instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlake.operators.aggregate import rank_within, ranked_totals, sum0, top_k
from marketlake.plans import model

LINE_TOTAL = "line_total"


def _sales_total() -> F.Column:
    return sum0(LINE_TOTAL).cast("double").alias("total_sales")


def _units() -> F.Column:
    return sum0("quantity").cast("long").alias("units")


def _orders() -> F.Column:
    return F.count_distinct("order_id").alias("order_count")


def sales_by_city(sales: DataFrame) -> DataFrame:
    """Sales and distinct purchases by buyer city name (namesakes merged)."""
    return (sales.groupBy(F.col("customer_city").alias("city"))
            .agg(_sales_total(), _orders())
            .orderBy(F.desc("total_sales"), F.asc_nulls_first("city")))


def top_products(sales: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most units, with English category and revenue."""
    agg = (sales.groupBy("product_id", F.col("product_category_name_en").alias("category"))
           .agg(_units(), sum0(LINE_TOTAL).cast("double").alias("revenue")))
    return top_k(agg, [F.desc("units"), F.asc_nulls_first("product_id"),
                       F.asc_nulls_first("category")], k)


def customer_totals(sales: DataFrame) -> DataFrame:
    """Distinct purchases and spend per person (customer_unique_id)."""
    return (sales.groupBy("customer_unique_id")
            .agg(_orders(), sum0(LINE_TOTAL).cast("double").alias("total_spent")))


def customer_order() -> list:
    """Most purchases first, then highest spend, then the person id."""
    return [F.desc("order_count"), F.desc("total_spent"),
            F.asc_nulls_first("customer_unique_id")]


def top_customers(sales: DataFrame, k: int = 20) -> DataFrame:
    """The k people with the most distinct purchases, then the highest spend."""
    return top_k(customer_totals(sales), customer_order(), k)


def repeat_customers(sales: DataFrame, k: int = 10, min_orders: int = 2) -> DataFrame:
    """The k people with at least ``min_orders`` purchases, ranked as top_customers."""
    return top_k(customer_totals(sales).where(F.col("order_count") >= min_orders),
                 customer_order(), k)


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Sales and distinct purchases by purchase month; empty months get no row."""
    return (sales.groupBy("year_month").agg(_sales_total(), _orders())
            .orderBy(F.asc_nulls_first("year_month")))


def sales_by_category(sales: DataFrame) -> DataFrame:
    """Sales and units by English category, largest sales first."""
    return (sales.groupBy(F.col("product_category_name_en").alias("category"))
            .agg(_sales_total(), _units())
            .orderBy(F.desc("total_sales"), F.asc_nulls_first("category")))


def order_totals(sales: DataFrame) -> DataFrame:
    """One row per purchase: its item total and units."""
    return sales.groupBy("order_id").agg(sum0(LINE_TOTAL).cast("double").alias("order_total"),
                                         _units())


def average_order_value(sales: DataFrame) -> DataFrame:
    """Mean purchase total and the number of purchases; no row on empty input."""
    return (order_totals(sales)
            .agg(F.avg("order_total").alias("avg_order_value"),
                 F.count(F.lit(1)).alias("order_count"))
            .where(F.col("order_count") > 0))


def top_sellers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the highest sales; a shared purchase counts for each."""
    agg = sales.groupBy("seller_id").agg(_sales_total(), _units(), _orders())
    return top_k(agg, [F.desc("total_sales"), F.asc_nulls_first("seller_id")], k)


# The eight stored reports and their default parameters.
STORED_REPORTS = {
    "sales_by_city": sales_by_city,
    "top_products": top_products,
    "top_customers": top_customers,
    "sales_by_month": sales_by_month,
    "sales_by_category": sales_by_category,
    "average_order_value": average_order_value,
    "top_sellers": top_sellers,
    "repeat_customers": repeat_customers,
}


def report_order(name: str) -> list:
    """Sort order each stored report keeps when read back."""
    return {
        "sales_by_city": lambda: [F.desc("total_sales"), F.asc_nulls_first("city")],
        "top_products": lambda: [F.desc("units"), F.asc_nulls_first("product_id"),
                                 F.asc_nulls_first("category")],
        "top_customers": customer_order,
        "sales_by_month": lambda: [F.asc_nulls_first("year_month")],
        "sales_by_category": lambda: [F.desc("total_sales"), F.asc_nulls_first("category")],
        "average_order_value": lambda: [],
        "top_sellers": lambda: [F.desc("total_sales"), F.asc_nulls_first("seller_id")],
        "repeat_customers": customer_order,
    }[name]()


# ---- further breakdowns of the sales table ----

def sales_by_customer_state(sales: DataFrame) -> DataFrame:
    """Sales, units and distinct purchases by buyer state."""
    return (sales.groupBy(F.col("customer_state").alias("state"))
            .agg(_sales_total(), _units(), _orders())
            .orderBy(F.desc("total_sales"), F.asc_nulls_first("state")))


def sales_by_seller_state(sales: DataFrame) -> DataFrame:
    """Sales, units and distinct purchases by merchant state."""
    return (sales.groupBy(F.col("seller_state").alias("state"))
            .agg(_sales_total(), _units(), _orders())
            .orderBy(F.desc("total_sales"), F.asc_nulls_first("state")))


def sales_by_state_month(sales: DataFrame) -> DataFrame:
    """Sales and distinct purchases by buyer state and purchase month."""
    return (sales.groupBy(F.col("customer_state").alias("state"), "year_month")
            .agg(_sales_total(), _orders()))


def sales_by_category_month(sales: DataFrame) -> DataFrame:
    """Sales and units by English category and purchase month."""
    return (sales.groupBy(F.col("product_category_name_en").alias("category"), "year_month")
            .agg(_sales_total(), _units()))


def seller_monthly_sales(sales: DataFrame) -> DataFrame:
    """Sales, units and distinct purchases of every merchant in every month it sold."""
    return sales.groupBy("seller_id", "year_month").agg(_sales_total(), _units(), _orders())


def running_monthly_sales(sales: DataFrame) -> DataFrame:
    """Monthly sales with the running total since the first month.

    The monthly table has one row per month, so the un-partitioned running
    window works on a few hundred rows at any data size.
    """
    monthly = (sales.where(F.col("year_month").isNotNull())
               .groupBy("year_month").agg(_sales_total()))
    w = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.withColumn("cumulative_sales", F.sum("total_sales").over(w))
            .orderBy("year_month"))


def product_rank_in_category(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products by units within each English category."""
    agg = (sales.groupBy(F.col("product_category_name_en").alias("category"), "product_id")
           .agg(_units(), sum0(LINE_TOTAL).cast("double").alias("revenue")))
    return rank_within(agg, ["category"], [F.desc("units"), F.asc_nulls_first("product_id")], k)


def seller_rank_in_state(sales: DataFrame, merchants: DataFrame, k: int = 3) -> DataFrame:
    """The k merchants with the highest sales within each merchant state.

    Sales are totalled per merchant before merchants are joined, so a
    merchant with many sales meets the join as one row.
    """
    places = merchants.select("seller_id", F.col("seller_state").alias("state"))
    agg = (sales.groupBy("seller_id").agg(_sales_total()).join(places, "seller_id", "left")
           .select("state", "seller_id", "total_sales"))
    return rank_within(agg, ["state"], [F.desc("total_sales"), F.asc_nulls_first("seller_id")], k)


def freight_share_by_category(sales: DataFrame) -> DataFrame:
    """Freight charged relative to item revenue per English category."""
    agg = (sales.groupBy(F.col("product_category_name_en").alias("category"))
           .agg(sum0(LINE_TOTAL).cast("double").alias("revenue"),
                sum0("freight_total").cast("double").alias("freight")))
    return agg.withColumn("freight_share",
                          F.when(F.col("revenue") != 0, F.col("freight") / F.col("revenue")))


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """How many purchases hold each number of units."""
    return (order_totals(sales).groupBy("units")
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy("units"))


def product_abc_classes(sales: DataFrame, a: float = 0.8, b: float = 0.95) -> DataFrame:
    """Each product's revenue, rank and class by the share of revenue of the products above it.

    Class A begins at the top and ends where that share reaches ``a``, class B
    where it reaches ``b``; the long tail is C.
    """
    products = sales.groupBy("product_id").agg(sum0("line_total").cast("double").alias("revenue"))
    ranked = ranked_totals(products, [F.desc(F.round("revenue", 2)), F.asc("product_id")], "revenue")
    share = F.when(F.col("_total") != 0, F.col("before") / F.col("_total")).otherwise(0.0)
    return (ranked.withColumn("_total", ranked.agg(F.sum("revenue")).scalar())
            .select("product_id", "revenue", F.col("rank").alias("revenue_rank"), share.alias("share_before"))
            .withColumn("abc_class", F.when(F.col("share_before") < a, "A")
                        .when(F.col("share_before") < b, "B").otherwise("C")))


# ---- SQL twins (DuckDB), over the raw tables registered as views ----

_SALES = f"WITH sales AS ({model.SALES_FACT_SQL})"

SALES_BY_CITY_SQL = f"""{_SALES}
SELECT customer_city AS city, coalesce(sum(line_total), 0) AS total_sales,
       count(DISTINCT order_id) AS order_count
FROM sales GROUP BY 1 ORDER BY total_sales DESC, city ASC NULLS FIRST"""

TOP_PRODUCTS_SQL = f"""{_SALES}
SELECT product_id, product_category_name_en AS category,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       coalesce(sum(line_total), 0) AS revenue
FROM sales GROUP BY 1, 2
ORDER BY units DESC, product_id ASC NULLS FIRST, category ASC NULLS FIRST LIMIT 20"""

_CUSTOMER_TOTALS = """
SELECT customer_unique_id, count(DISTINCT order_id) AS order_count,
       coalesce(sum(line_total), 0) AS total_spent
FROM sales GROUP BY 1"""

TOP_CUSTOMERS_SQL = f"""{_SALES}
SELECT * FROM ({_CUSTOMER_TOTALS})
ORDER BY order_count DESC, total_spent DESC, customer_unique_id ASC NULLS FIRST LIMIT 20"""

REPEAT_CUSTOMERS_SQL = f"""{_SALES}
SELECT * FROM ({_CUSTOMER_TOTALS}) WHERE order_count >= 2
ORDER BY order_count DESC, total_spent DESC, customer_unique_id ASC NULLS FIRST LIMIT 10"""

SALES_BY_MONTH_SQL = f"""{_SALES}
SELECT year_month, coalesce(sum(line_total), 0) AS total_sales,
       count(DISTINCT order_id) AS order_count
FROM sales GROUP BY 1 ORDER BY year_month ASC NULLS FIRST"""

SALES_BY_CATEGORY_SQL = f"""{_SALES}
SELECT product_category_name_en AS category, coalesce(sum(line_total), 0) AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM sales GROUP BY 1 ORDER BY total_sales DESC, category ASC NULLS FIRST"""

AVERAGE_ORDER_VALUE_SQL = f"""{_SALES}
SELECT avg(t) AS avg_order_value, count(*) AS order_count
FROM (SELECT order_id, sum(line_total) AS t FROM sales GROUP BY 1) HAVING count(*) > 0"""

TOP_SELLERS_SQL = f"""{_SALES}
SELECT seller_id, coalesce(sum(line_total), 0) AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(DISTINCT order_id) AS order_count
FROM sales GROUP BY 1 ORDER BY total_sales DESC, seller_id ASC NULLS FIRST LIMIT 10"""

SALES_BY_CUSTOMER_STATE_SQL = f"""{_SALES}
SELECT customer_state AS state, coalesce(sum(line_total), 0) AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(DISTINCT order_id) AS order_count
FROM sales GROUP BY 1 ORDER BY total_sales DESC, state ASC NULLS FIRST"""

SALES_BY_SELLER_STATE_SQL = f"""{_SALES}
SELECT seller_state AS state, coalesce(sum(line_total), 0) AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(DISTINCT order_id) AS order_count
FROM sales GROUP BY 1 ORDER BY total_sales DESC, state ASC NULLS FIRST"""

SALES_BY_STATE_MONTH_SQL = f"""{_SALES}
SELECT customer_state AS state, year_month, coalesce(sum(line_total), 0) AS total_sales,
       count(DISTINCT order_id) AS order_count
FROM sales GROUP BY 1, 2"""

SALES_BY_CATEGORY_MONTH_SQL = f"""{_SALES}
SELECT product_category_name_en AS category, year_month,
       coalesce(sum(line_total), 0) AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM sales GROUP BY 1, 2"""

SELLER_MONTHLY_SALES_SQL = f"""{_SALES}
SELECT seller_id, year_month, coalesce(sum(line_total), 0) AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(DISTINCT order_id) AS order_count
FROM sales GROUP BY 1, 2"""

RUNNING_MONTHLY_SALES_SQL = f"""{_SALES}
SELECT year_month, total_sales,
       sum(total_sales) OVER (ORDER BY year_month ROWS UNBOUNDED PRECEDING) AS cumulative_sales
FROM (SELECT year_month, coalesce(sum(line_total), 0) AS total_sales FROM sales
      WHERE year_month IS NOT NULL GROUP BY 1)
ORDER BY year_month"""

PRODUCT_RANK_IN_CATEGORY_SQL = f"""{_SALES}
SELECT * FROM (
  SELECT product_category_name_en AS category, product_id,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
         coalesce(sum(line_total), 0) AS revenue,
         row_number() OVER (PARTITION BY product_category_name_en
                            ORDER BY coalesce(sum(quantity), 0) DESC, product_id) AS rank
  FROM sales GROUP BY 1, 2) WHERE rank <= 5"""

SELLER_RANK_IN_STATE_SQL = f"""{_SALES}
SELECT * FROM (
  SELECT seller_state AS state, seller_id, coalesce(sum(line_total), 0) AS total_sales,
         row_number() OVER (PARTITION BY seller_state
                            ORDER BY coalesce(sum(line_total), 0) DESC, seller_id) AS rank
  FROM sales GROUP BY 1, 2) WHERE rank <= 3"""

FREIGHT_SHARE_BY_CATEGORY_SQL = f"""{_SALES}
SELECT category, revenue, freight,
       CASE WHEN revenue <> 0 THEN freight / revenue END AS freight_share
FROM (SELECT product_category_name_en AS category, coalesce(sum(line_total), 0) AS revenue,
             coalesce(sum(freight_total), 0) AS freight FROM sales GROUP BY 1)"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""{_SALES}
SELECT units, count(*) AS order_count
FROM (SELECT order_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
      FROM sales GROUP BY 1)
GROUP BY 1 ORDER BY 1"""


def category_price_bands(lines: DataFrame, products: DataFrame,
                         accuracy: int = 10000) -> DataFrame:
    """Per English category: sold lines and approximate quartiles of their price.

    Quantiles come from a mergeable sketch per category, so a category
    holding most lines costs one small buffer per task.
    """
    priced = lines.select("product_id", "price").join(
        products.select("product_id", F.col("product_category_name_en").alias("category")),
        "product_id", "left")
    return (priced.groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("_q"))
            .select("category", "lines", F.col("_q")[0].alias("p25_price"),
                    F.col("_q")[1].alias("median_price"), F.col("_q")[2].alias("p75_price")))

PRODUCT_ABC_CLASSES_SQL = f"""
WITH p AS (SELECT product_id, sum(line_total) AS revenue FROM ({model.SALES_FACT_SQL}) GROUP BY 1),
r AS (SELECT *, row_number() OVER w AS revenue_rank,
             coalesce(sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             / sum(revenue) OVER () AS share_before
      FROM p WINDOW w AS (ORDER BY round(revenue, 2) DESC, product_id))
SELECT *, CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r"""
