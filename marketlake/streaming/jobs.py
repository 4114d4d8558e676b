"""Streaming jobs.  Each reads raw files from a folder as they arrive.

Every job takes the session, the folder (or folders) of raw files, a
state folder for checkpoints and maintained tables, and an optional
``files_per_batch``; it runs with an ``availableNow`` trigger, processing
everything present, and returns the maintained result.  Run again with
the same state folder after new files arrive (or after a stop) and it
resumes from its checkpoint without losing or double counting rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.functions import timestamp_steps, transform_columns
from marketlake.plans import clean
from marketlake.plans.model import rollup_lines
from marketlake.plans.reports import SALES_BY_MONTH_SQL, sales_by_month
from marketlake.sources.raw import raw_schema
from marketlake.streaming.late import late_arrivals
from marketlake.streaming.source import raw_stream, run_to_end
from marketlake.streaming.tables import BatchTable, DeltaTotals, FirstRowTable

ORDER = "load_seq"


def _run(stream: DataFrame, state: str, name: str, handler, mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler)
             .option("checkpointLocation", os.path.join(state, "checkpoints", name))
             .trigger(availableNow=True).start())
    run_to_end(query)


def _purchases_table(spark: SparkSession, state: str) -> FirstRowTable:
    return FirstRowTable(spark, os.path.join(state, "tables", "purchases"),
                         ["order_id", "customer_id"], ORDER, clean.clean_purchases)


def _reviews_table(spark: SparkSession, state: str) -> FirstRowTable:
    return FirstRowTable(spark, os.path.join(state, "tables", "reviews"),
                         ["review_id", "order_id"], ORDER, clean.clean_reviews)


def _keep_first(spark: SparkSession, table: FirstRowTable, raw_table: str, source: str,
                state: str, name: str, files_per_batch: int | None, handler=None) -> None:
    """Feed a keep-first table from its raw stream; ``handler`` replaces the plain merge."""
    stream = raw_stream(spark, source, raw_schema(raw_table), files_per_batch)
    _run(table.first_rows(stream), state, name, handler or table.merge, "update")


def incremental_clean_purchases(spark: SparkSession, source: str, state: str,
                                files_per_batch: int | None = 1) -> DataFrame:
    """Keep the clean purchases table current by upsert from the raw stream."""
    table = _purchases_table(spark, state)
    _keep_first(spark, table, "purchases", source, state, "purchases", files_per_batch)
    return table.read()


def stream_dedup_reviews(spark: SparkSession, source: str, state: str,
                         files_per_batch: int | None = 1) -> DataFrame:
    """Maintain clean reviews from the raw stream, first row per review kept."""
    table = _reviews_table(spark, state)
    _keep_first(spark, table, "reviews", source, state, "reviews", files_per_batch)
    return table.read()


def _counted_purchases(spark: SparkSession, source: str, state: str, name: str,
                       group: F.Column, files_per_batch: int | None) -> DataFrame:
    """Per-batch counts of newly stored purchases, summed over batches."""
    table = _purchases_table(spark, os.path.join(state, name))
    deltas = DeltaTotals(spark, os.path.join(state, name, "deltas"), ["_g"], ["order_count"])

    def handle(df: DataFrame, bid: int) -> None:
        new = table.merge(df, bid)
        deltas.write_batch(new.groupBy(group.alias("_g"))
                           .agg(F.count(F.lit(1)).alias("order_count")), bid)

    _keep_first(spark, table, "purchases", source, state, name, files_per_batch, handle)
    return deltas.totals()


def stream_order_status_counts(spark: SparkSession, source: str, state: str,
                               files_per_batch: int | None = 1) -> DataFrame:
    """Purchases per cleaned status, each counted once with its first valid row."""
    return _counted_purchases(spark, source, state, "status_counts", F.col("order_status"),
                              files_per_batch).select(
        F.col("_g").alias("order_status"), F.col("order_count").cast("long"))


def stream_daily_orders(spark: SparkSession, source: str, state: str,
                        files_per_batch: int | None = 1) -> DataFrame:
    """Purchases per purchase date (null included), late rows counted too."""
    return _counted_purchases(spark, source, state, "daily_orders",
                              F.to_date("order_purchase_timestamp"), files_per_batch).select(
        F.col("_g").alias("purchase_date"), F.col("order_count").cast("long"))


def stream_review_scores_daily(spark: SparkSession, source: str, state: str,
                               files_per_batch: int | None = 1) -> DataFrame:
    """Daily review counts and mean scores, each review counted once."""
    table = _reviews_table(spark, os.path.join(state, "scores"))
    deltas = DeltaTotals(spark, os.path.join(state, "scores", "deltas"), ["review_date"],
                         ["review_count", "scored", "score_sum", "low_count"])

    def handle(df: DataFrame, bid: int) -> None:
        new = table.merge(df, bid)
        deltas.write_batch(
            new.groupBy(F.to_date("review_creation_date").alias("review_date"))
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.count("review_score").alias("scored"),
                 F.coalesce(F.sum("review_score"), F.lit(0)).alias("score_sum"),
                 F.count_if(F.col("review_score") <= 2).alias("low_count")), bid)

    _keep_first(spark, table, "reviews", source, state, "review_scores", files_per_batch, handle)
    t = deltas.totals()
    return t.select("review_date", F.col("review_count").cast("long"),
                    F.col("scored").cast("long"),
                    F.when(F.col("scored") > 0, F.col("score_sum") / F.col("scored"))
                    .alias("avg_score"),
                    F.col("low_count").cast("long"))


def stream_seller_totals(spark: SparkSession, source: str, state: str,
                         files_per_batch: int | None = 1) -> DataFrame:
    """Units, revenue and lines per merchant from the raw line stream.

    Exact repeats are removed by Spark's streaming de-duplication, whose
    state (every distinct raw line) is kept in the checkpoint, so a copy
    arriving batches later still counts once.  The per-merchant totals are
    a streaming aggregate; each trigger replaces the stored result.
    """
    lines = raw_stream(spark, source, raw_schema("purchase_lines"),
                       files_per_batch)
    distinct = lines.dropDuplicates(list(clean.LINE_COLUMNS))
    cleaned = clean.type_purchase_lines(
        clean.require_columns(distinct, clean.LINE_IDS)).where(F.col("price").isNotNull())
    totals = cleaned.groupBy("seller_id").agg(
        F.count("order_item_id").alias("units"), F.sum("price").alias("revenue"),
        F.count(F.lit(1)).alias("lines"))
    out = os.path.join(state, "tables", "seller_totals")
    query = (totals.writeStream.outputMode("complete")
             .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(out))
             .option("checkpointLocation", os.path.join(state, "checkpoints", "seller_totals"))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(out)


def stream_sales_by_month(spark: SparkSession, purchases_source: str, lines_source: str,
                          state: str, files_per_batch: int | None = 1) -> DataFrame:
    """Monthly sales and distinct purchases from streaming purchases and lines.

    The clean purchases (first row per order) and the distinct raw lines
    are maintained as tables; every row counts however late it arrives,
    because the monthly figures are recomputed from the maintained tables
    rather than closed by a watermark.  Buyers, merchants and products
    only add columns through left joins onto unique keys, so they do not
    change these totals.
    """
    purchases = _purchases_table(spark, os.path.join(state, "sales"))
    lines = BatchTable(spark, os.path.join(state, "sales", "lines"))
    _keep_first(spark, purchases, "purchases", purchases_source, state, "sales_purchases",
                files_per_batch)
    distinct = raw_stream(spark, lines_source, raw_schema("purchase_lines"),
                          files_per_batch).dropDuplicates(list(clean.LINE_COLUMNS))
    _run(distinct, state, "sales_lines", lines.write_batch)
    typed = clean.type_purchase_lines(
        clean.require_columns(lines.read(), clean.LINE_IDS)).where(F.col("price").isNotNull())
    bought = rollup_lines(typed).join(
        purchases.read().select("order_id", "order_purchase_timestamp"), "order_id", "left")
    sales = bought.withColumn("year_month",
                              F.date_format("order_purchase_timestamp", "yyyy-MM"))
    return sales_by_month(sales)


def stream_late_arrivals(spark: SparkSession, source: str, state: str,
                         delay_seconds: int = 3 * 86400,
                         files_per_batch: int | None = 1) -> DataFrame:
    """Raw purchases whose time is well behind the latest time seen before them.

    The latest time seen so far is carried from batch to batch in a small
    state table; late rows are written to a side table.
    """
    side = BatchTable(spark, os.path.join(state, "late", "rows"))
    high = BatchTable(spark, os.path.join(state, "late", "high_water"))

    def handle(df: DataFrame, bid: int) -> None:
        earlier = high.before(bid)
        seed = None if earlier is None else earlier.agg(F.max("max_time")).scalar()
        parsed = transform_columns(
            df.select(ORDER, "order_id", "order_purchase_timestamp"),
            {"order_purchase_timestamp": timestamp_steps()})
        late, batch_max = late_arrivals(parsed, delay_seconds, seed)
        side.write_batch(late, bid)
        high.write_batch(batch_max, bid)

    _run(raw_stream(spark, source, raw_schema("purchases"), files_per_batch), state,
         "late_arrivals", handle)
    return side.read("load_seq bigint, order_id string, "
                     "order_purchase_timestamp timestamp_ntz, lag_seconds bigint")


def stream_hourly_orders_watermarked(spark: SparkSession, source: str, state: str,
                                     watermark: str = "2 days",
                                     files_per_batch: int | None = 1) -> DataFrame:
    """Purchases per purchase hour, leaving out those that arrive too late.

    Rows more than ``watermark`` behind the latest purchase time of earlier
    batches are dropped.  A purchase repeated within the watermark counts once,
    and rows without a purchase or buyer id don't count.  Every batch writes
    the counts of the hours it changed, so hours still open when the input
    ends are part of the result.
    """
    stream = raw_stream(spark, source, raw_schema("purchases"), files_per_batch)
    parsed = transform_columns(clean.require_columns(stream, ["order_id", "customer_id"])
                               .select("order_id", "order_purchase_timestamp"),
                               {"order_purchase_timestamp": timestamp_steps()})
    # Event time as an instant at the same wall-clock reading in UTC, so the
    # windows do not depend on the session's time zone.
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    timed = (parsed.where(F.col("order_purchase_timestamp").isNotNull())
             .select("order_id", F.expr(f"timestamp_seconds(timestampdiff(SECOND, {epoch}, "
                            "order_purchase_timestamp))").alias("ts")))
    hourly = (timed.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["order_id"])
              .groupBy(F.window("ts", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("order_count"))
              .select(F.expr(f"timestampadd(SECOND, unix_seconds(w.start), {epoch})")
                      .alias("hour_start"), "order_count"))
    out = BatchTable(spark, os.path.join(state, "hourly", "rows"))
    _run(hourly, state, "hourly", out.write_batch, "update")
    # counts only grow, so the largest one written for an hour is its latest
    return (out.read("hour_start timestamp_ntz, order_count bigint")
            .groupBy("hour_start").agg(F.max("order_count").alias("order_count")))


# ---- SQL twins (DuckDB): what each stream holds once every row has arrived ----

INCREMENTAL_CLEAN_PURCHASES_SQL = clean.CLEAN_PURCHASES_SQL
STREAM_DEDUP_REVIEWS_SQL = clean.CLEAN_REVIEWS_SQL

STREAM_ORDER_STATUS_COUNTS_SQL = f"""
SELECT order_status, count(*) AS order_count FROM ({clean.CLEAN_PURCHASES_SQL}) GROUP BY 1"""

STREAM_DAILY_ORDERS_SQL = f"""
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS order_count
FROM ({clean.CLEAN_PURCHASES_SQL}) GROUP BY 1"""

STREAM_REVIEW_SCORES_DAILY_SQL = f"""
SELECT CAST(review_creation_date AS DATE) AS review_date, count(*) AS review_count,
       count(review_score) AS scored, avg(review_score) AS avg_score,
       count(*) FILTER (WHERE review_score <= 2) AS low_count
FROM ({clean.CLEAN_REVIEWS_SQL}) GROUP BY 1"""

STREAM_SELLER_TOTALS_SQL = f"""
SELECT seller_id, count(order_item_id) AS units, sum(price) AS revenue, count(*) AS lines
FROM ({clean.CLEAN_PURCHASE_LINES_SQL}) GROUP BY 1"""

STREAM_SALES_BY_MONTH_SQL = SALES_BY_MONTH_SQL

STREAM_LATE_ARRIVALS_SQL = f"""
WITH t AS (
  SELECT load_seq, order_id, {clean.S.timestamp_sql('order_purchase_timestamp')} AS ts
  FROM ({clean.S.raw_sql('purchases', clean.RAW_PURCHASE_COLUMNS)})),
s AS (SELECT load_seq, order_id, ts,
             max(ts) OVER (ORDER BY load_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS seen
      FROM t WHERE ts IS NOT NULL)
SELECT load_seq, order_id, ts AS order_purchase_timestamp,
       CAST(epoch(seen - ts) AS BIGINT) AS lag_seconds
FROM s WHERE ts < seen - INTERVAL 3 DAY"""
