"""Sketch-based summaries and sampling for very large sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlake.plans.reports import order_totals
from marketlake.session import materialize


def approx_distinct_buyers_by_month(sales: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct people per month (relative sd ``rsd``).

    The default uses 2^16 registers (about 52 KB per month and task, fixed
    however many rows the month has).  Large months sit far inside a
    5 percent error; small months are counted by linear counting, which is
    exact unless people share a register, rare at this width.
    """
    return (sales.where(F.col("year_month").isNotNull())
            .groupBy("year_month")
            .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double")
                 .alias("approx_people")))


def approx_order_value_quantiles(sales: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of purchase totals (rank error about 1/accuracy)."""
    qs = [float(q) for q in quantiles]
    values = order_totals(sales).agg(
        F.percentile_approx("order_total", qs, accuracy).alias("_v"))
    return values.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("quantile"),
        F.col("value").cast("double").alias("value"))


def approx_heavy_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products each selling at least ``share`` of all units, with their units.

    Per-product units come from a partial (map-side) aggregate, which is
    exact and as cheap as a sketch here; they are stored once and their total
    is a scalar subquery over the stored rows.
    """
    units = materialize(sales.groupBy("product_id").agg(F.sum("quantity").alias("_units")),
                        "product-units")
    total = units.agg(F.sum("_units")).scalar()
    return (units.where(F.col("_units") >= F.lit(share) * total)
            .select("product_id", F.col("_units").cast("double").alias("est_units")))


def sample_orders_by_state(order_customers: DataFrame, fraction: float = 0.1,
                           seed: int = 42) -> DataFrame:
    """Keep each purchase independently with probability ``fraction``."""
    return (order_customers.select("order_id", "customer_state")
            .sample(withReplacement=False, fraction=fraction, seed=seed))
