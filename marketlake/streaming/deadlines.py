"""Purchases that something should reach before a deadline: a delivery, or a payment.

Streams bring purchases and answers in time order.  A purchase waits until an
answer meets its deadline or stream time has passed it, and is then forgotten; in
the second case it is reported, once, while the stream runs.  Each batch reads what
was waiting after the batch before it and writes what waits now, so a batch
that runs again after a stop gives the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from marketlake.plans import clean
from marketlake.streaming.source import run_to_end
from marketlake.streaming.tables import BATCH, BatchTable

PLACED, ANSWERED, CLOCK = "placed", "answered", "clock"
KEPT_DAYS = 365     # an answer waits this long for a purchase that comes after it
WAITING = ("kind string, source string, order_id string, customer_id string, at timestamp_ntz, "
           "placed_at timestamp_ntz, deadline timestamp_ntz")


class MissedDeadlines:
    """Purchases whose deadline passed without an answer."""

    def __init__(self, spark: SparkSession, path: str, sources: int, kept_days: int = KEPT_DAYS):
        self.spark, self.sources, self.kept_days = spark, sources, kept_days
        self.waiting = BatchTable(spark, os.path.join(path, "waiting"))
        self.missed = BatchTable(spark, os.path.join(path, "missed"))

    def _after(self, batch_id: int) -> DataFrame:
        """What waited after a batch; nothing before the first."""
        if batch_id < 0:
            return self.spark.createDataFrame([], WAITING)
        return self.spark.read.schema(WAITING).parquet(f"{self.waiting.path}/{BATCH}={batch_id}")

    def _known(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """A batch and what waited before it, dealt by purchase: a batch may be one file, which few tasks read."""
        return self._after(batch_id - 1).unionByName(batch.select(*StructType.fromDDL(WAITING).names)).repartition("order_id")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of rows (WAITING): purchases and answers with their time and source."""
        known = self._known(batch, batch_id).persist()
        clocks = known.groupBy("source").agg(F.max("at").alias("at")).collect()    # one row per source
        # stream time: how far every source has come
        now = min(row.at for row in clocks) if len(clocks) == self.sources else None
        answers = known.where(F.col("kind") == ANSWERED)
        first = answers.groupBy("order_id").agg(F.min("at").alias("answered_at"))
        purchases = known.where(F.col("kind") == PLACED)
        unanswered = purchases.join(first, "order_id", "left").where(
            F.col("answered_at").isNull() | (F.col("answered_at") > F.col("deadline"))).drop("answered_at").persist()
        passed = F.coalesce(F.col("deadline") < F.lit(now).cast("timestamp_ntz"), F.lit(False))
        self.missed.write_batch(unanswered.where(passed).select("order_id", "customer_id", "placed_at", "deadline"), batch_id)
        early = answers.join(purchases, "order_id", "left_anti")
        if now is not None:
            early = early.where(F.col("at") >= F.lit(now).cast("timestamp_ntz") - F.make_dt_interval(F.lit(self.kept_days)))
        times = self.spark.createDataFrame([(CLOCK, row.source, row.at) for row in clocks],
                                           "kind string, source string, at timestamp_ntz")
        self.waiting.write_batch(unanswered.where(~passed).unionByName(early).unionByName(times, allowMissingColumns=True)
                                 .select(*StructType.fromDDL(WAITING).names), batch_id)
        unanswered.unpersist()
        known.unpersist()

    def read(self, ended: bool = False) -> DataFrame:
        """Purchases reported so far; if all streams ended, also those whose deadline the latest event passed."""
        missed = self.missed.read("order_id string, customer_id string, placed_at timestamp_ntz, deadline timestamp_ntz")
        batches = self.waiting._all() if ended else None
        if batches is None:
            return missed
        last = batches.agg(F.max(BATCH)).first()[0]
        waiting = self._after(last)
        end = waiting.where(F.col("kind") == CLOCK).agg(F.max("at").alias("end"))    # one row
        return missed.unionByName(waiting.where(F.col("kind") == PLACED).join(F.broadcast(end), F.col("deadline") < F.col("end"))
                                  .select(*missed.columns))


def _events(spark: SparkSession, folder: str, files_per_batch: int | None, kind: Column, source: str,
            schema: str, **columns: Column) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    none = {name: F.lit(None).cast("timestamp_ntz") for name in ("placed_at", "deadline")}
    return reader.parquet(folder).select(
        kind.alias("kind"), F.lit(source).alias("source"), "order_id",
        columns.pop("customer_id", F.col("customer_id")).alias("customer_id"), "at",
        *(value.alias(name) for name, value in (none | columns).items()))


def _run(events: DataFrame, table: MissedDeadlines, state: str) -> None:
    run_to_end(events.writeStream.foreachBatch(table.add)
               .option("checkpointLocation", os.path.join(state, "checkpoint")).trigger(availableNow=True).start())


def overdue_deliveries(spark: SparkSession, events: str, state: str, files_per_batch: int | None = 1) -> DataFrame:
    """One alert per purchase that no delivery reached by its estimated time, as the stream passes it.

    ``events`` is a folder of Parquet files in time order with ``event`` (placed or delivered),
    ``order_id``, ``customer_id``, ``at``, and ``due_at``, the estimated time, which deliveries repeat.
    """
    schema = "event string, order_id string, customer_id string, at timestamp_ntz, due_at timestamp_ntz"
    table = MissedDeadlines(spark, state, sources=1)
    placed = F.col("event") == "placed"
    stream = _events(spark, events, files_per_batch, F.when(placed, PLACED).otherwise(ANSWERED), "purchases", schema,
                     placed_at=F.when(placed, F.col("at")), deadline=F.col("due_at"))
    # a late delivery answers nothing, but moves the time on
    late = (F.col("kind") == ANSWERED) & (F.col("at") > F.col("deadline"))
    _run(stream.withColumn("kind", F.when(late, CLOCK).otherwise(F.col("kind"))), table, state)
    return table.read().select("order_id", "customer_id", F.col("deadline").alias("due_at"))


def unpaid_purchases(spark: SparkSession, purchases: str, payments: str, state: str, limit_hours: int = 24,
                     ended: bool = False, files_per_batch: int | None = 1) -> DataFrame:
    """Purchases that no payment reached within the limit, from two streams of which either may be ahead.

    Both folders hold Parquet files in time order with ``order_id`` and ``at``, purchases also ``customer_id``.
    A purchase is reported once both streams have passed its limit.  If they ended (``ended``), those
    whose limit lies before the latest event of either are reported too.
    """
    table = MissedDeadlines(spark, state, sources=2)
    pay_by = F.col("at") + F.make_dt_interval(hours=F.lit(limit_hours))
    bought = _events(spark, purchases, files_per_batch, F.lit(PLACED), "purchases",
                     "order_id string, customer_id string, at timestamp_ntz", placed_at=F.col("at"), deadline=pay_by)
    paid = _events(spark, payments, files_per_batch, F.lit(ANSWERED), "payments", "order_id string, at timestamp_ntz",
                   customer_id=F.lit(None).cast("string"))
    _run(bought.unionByName(paid), table, state)
    return table.read(ended).select("order_id", "customer_id", F.col("placed_at").alias("order_purchase_timestamp"),
                                    F.col("deadline").alias("pay_by"))


# ---- SQL twins (DuckDB): what was reported once the streams have ended ----

OVERDUE_DELIVERIES_SQL = f"""
WITH counted AS (
  SELECT * FROM ({clean.CLEAN_PURCHASES_SQL})
  WHERE order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
    AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    AND (coalesce(order_status, '') <> 'delivered' OR order_delivered_customer_date IS NOT NULL))
SELECT order_id, customer_id, order_estimated_delivery_date AS due_at FROM counted
WHERE (order_delivered_customer_date IS NULL OR order_delivered_customer_date > order_estimated_delivery_date)
  AND order_estimated_delivery_date
      < (SELECT greatest(max(order_purchase_timestamp), max(order_delivered_customer_date)) FROM counted)"""

UNPAID_PURCHASES_SQL = f"""
WITH bought AS (SELECT * FROM ({clean.CLEAN_PURCHASES_SQL})),
paid AS (SELECT order_id, min(order_approved_at) AS first_paid, max(order_approved_at) AS last_paid
         FROM bought WHERE order_approved_at IS NOT NULL
           AND order_id IN (SELECT order_id FROM ({clean.CLEAN_PAYMENTS_SQL})) GROUP BY 1)
SELECT order_id, customer_id, order_purchase_timestamp, order_purchase_timestamp + INTERVAL 24 HOUR AS pay_by
FROM bought LEFT JOIN paid USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL AND (first_paid IS NULL OR first_paid > order_purchase_timestamp + INTERVAL 24 HOUR)
  AND order_purchase_timestamp + INTERVAL 24 HOUR
      < greatest((SELECT max(order_purchase_timestamp) FROM bought), (SELECT max(last_paid) FROM paid))"""
