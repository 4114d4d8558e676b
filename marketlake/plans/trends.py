"""Prices and sales over time: earlier prices, shifts in weekly sales, waits between purchases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from marketlake.operators.earlier import last_before
from marketlake.plans import model

DAY_SECONDS = 86400


def price_at_time(sales: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each sold line's price beside the price in force ``gap_days`` before.

    That is the price of the latest sale of the same product by the same merchant at
    or before that time; of several at one time, the one with the greatest order_id.
    """
    sold = sales.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "product_id", "seller_id", "unit_price", F.col("order_purchase_timestamp").alias("at"))
    sale = F.struct("at", F.lit(False).alias("asks"), F.struct("at", "unit_price").alias("sale"))
    question = F.struct((F.col("at") - F.make_dt_interval(F.lit(gap_days))).alias("at"), F.lit(True).alias("asks"),
                        F.lit(None).cast("struct<at: timestamp_ntz, unit_price: double>").alias("sale"))
    events = sold.select("product_id", "seller_id", "order_id", "unit_price", F.inline(F.array(sale, question)))
    # sales come before the questions of the same time
    asked = last_before(events, ["product_id", "seller_id"], ["at", "asks", "order_id"], "sale", "earlier").where("asks")
    return asked.select("order_id", "product_id", "seller_id", "unit_price", F.col("earlier.at").alias("earlier_at"),
                        F.col("earlier.unit_price").alias("earlier_price"))


def time_to_next_purchase(order_customers: DataFrame) -> DataFrame:
    """How long people take to buy again, with those who haven't returned yet (Kaplan-Meier).

    For every length in whole days at which a wait ended: the waits of at least
    that length, those that ended then, and the estimated share of longer waits.
    """
    purchases = order_customers.where("customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL").select(
        F.col("customer_unique_id").alias("person"), F.col("order_purchase_timestamp").alias("at"))
    times = purchases.groupBy("person", "at").agg(F.count(F.lit(1)).alias("purchases"))
    times = last_before(times.withColumn("own", F.col("at")), ["person"], ["at"], "own", "before")
    days = lambda start, end: F.floor(F.timestamp_diff("SECOND", F.col(start), F.col(end)) / DAY_SECONDS)
    ended = times.select(F.inline(F.array(
        F.struct(F.lit(0).cast("long").alias("days"), (F.col("purchases") - 1).alias("returned")),
        F.struct(days("before", "at").alias("days"), F.lit(1).cast("long").alias("returned"))))).where("days IS NOT NULL")
    end = purchases.agg(F.max("at").alias("end"))     # one row
    still_open = (purchases.groupBy("person").agg(F.max("at").alias("at")).join(F.broadcast(end))
                  .select(days("at", "end").alias("days"), F.lit(0).cast("long").alias("returned"), F.lit(1).alias("open")))
    lengths = (ended.withColumn("open", F.lit(0)).unionByName(still_open)
               .groupBy("days").agg(F.sum("returned").alias("returned"), F.sum("open").alias("open")))
    longest_first = Window.orderBy(F.desc("days"))    # one row per length
    waiting = lengths.withColumn("waiting", F.sum(F.col("returned") + F.col("open")).over(longest_first))
    return waiting.where("returned > 0").select(
        "days", "waiting", "returned",
        F.product(1 - F.col("returned") / F.col("waiting")).over(Window.orderBy("days")).alias("share_waiting"))


def cuts(units: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series of counts into runs so that its cost is least.

    A run of m weeks with s units costs -s ln(s / m), and each cut ``penalty``.
    """
    total = np.r_[0.0, np.cumsum(units)]
    best, start = np.r_[-penalty, np.zeros(len(units))], np.zeros(len(units) + 1, int)
    for end in range(1, len(total)):
        held, weeks = total[end] - total[:end], end - np.arange(end)
        cost = best[:end] + penalty - held * np.log(np.maximum(held, 1) / weeks)
        start[end] = cost.argmin()
        best[end] = cost[start[end]]
    found, at = [], start[-1]
    while at > 0:
        found.append(int(at))
        at = start[at]
    return found[::-1]


SHIFTS = "array<struct<week: int, before: double, after: double>>"


def sales_change_points(sales: DataFrame, penalty: float = 10.0) -> DataFrame:
    """The weeks in which a product's weekly units moved to a new level.

    Series run from a product's first week with units to the last whole week of
    the data.  Units are summed per week first, so a series is as long as the calendar.
    """
    sold = sales.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "product_id", "quantity", F.to_date("order_purchase_timestamp").alias("day"))
    monday = F.to_date(F.date_trunc("week", "day"))
    weekly = sold.groupBy("product_id", monday.alias("week")).agg(F.sum("quantity").alias("units")).where("units > 0")
    end = sold.agg(F.date_sub(F.to_date(F.date_trunc("week", F.date_add(F.max("day"), 1))), 7).alias("last"))   # one row
    series = (weekly.join(F.broadcast(end)).where("week <= last").groupBy("product_id", "last")
              .agg(F.min("week").alias("first"), F.collect_list(F.struct("week", "units")).alias("sold"))
              .select("product_id", "first", (F.date_diff("last", "first") / 7 + 1).cast("int").alias("weeks"),
                      F.transform("sold", lambda s: F.struct((F.date_diff(s["week"], F.col("first")) / 7).cast("int").alias("at"),
                                                             s["units"].alias("units"))).alias("sold")))

    def shifts(weeks: pa.Array, sold: pa.Array) -> pa.Array:
        out = []
        for count, some in zip(weeks.to_pylist(), sold.to_pylist()):
            units = np.zeros(count)
            for week in some:
                units[week["at"]] = week["units"]
            edges = [0, *cuts(units, penalty), count]
            level = [float(units[a:b].mean()) for a, b in zip(edges, edges[1:])]
            out.append([{"week": at, "before": a, "after": b} for at, a, b in zip(edges[1:-1], level, level[1:])])
        return pa.array(out, pa.list_(pa.struct([("week", pa.int32()), ("before", pa.float64()), ("after", pa.float64())])))

    found = series.select("product_id", "first", F.explode(F.arrow_udf(shifts, SHIFTS)("weeks", "sold")).alias("shift"))
    return found.select("product_id", F.expr("date_add(first, shift.week * 7)").alias("week"),
                        F.col("shift.before").alias("units_before"), F.col("shift.after").alias("units_after"))


# ---- SQL twins (DuckDB), over the raw tables registered as views ----

PRICE_AT_TIME_SQL = f"""
WITH sold AS (SELECT order_id, product_id, seller_id, unit_price, order_purchase_timestamp AS sold_at
              FROM ({model.SALES_FACT_SQL}) WHERE order_purchase_timestamp IS NOT NULL)
SELECT s.order_id, s.product_id, s.seller_id, s.unit_price,
       max(e.sold_at) AS earlier_at, arg_max(e.unit_price, (e.sold_at, e.order_id)) AS earlier_price
FROM sold s LEFT JOIN sold e ON s.product_id = e.product_id AND s.seller_id = e.seller_id
                            AND e.sold_at <= s.sold_at - INTERVAL 30 DAY
GROUP BY ALL"""

TIME_TO_NEXT_PURCHASE_SQL = f"""
WITH p AS (SELECT customer_unique_id AS person, order_purchase_timestamp AS bought
           FROM ({model.ORDER_CUSTOMERS_SQL})
           WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
following AS (SELECT bought, lead(bought) OVER (PARTITION BY person ORDER BY bought) AS next FROM p),
waits AS (SELECT next IS NOT NULL AS ended,
                 epoch(coalesce(next, (SELECT max(bought) FROM p)) - bought)::BIGINT // 86400 AS days FROM following),
steps AS (SELECT days, (SELECT count(*) FROM waits w WHERE w.days >= e.days) AS waiting, count(*) AS returned
          FROM waits e WHERE ended GROUP BY days)
SELECT *, product(1 - returned / waiting) OVER (ORDER BY days) AS share_waiting FROM steps"""
