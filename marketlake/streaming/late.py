"""Late-arrival detection as a parallel prefix maximum over load order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BLOCK_ROWS = 1 << 20


def late_arrivals(rows: DataFrame, delay_seconds: int, seed_max=None,
                  block_rows: int = BLOCK_ROWS,
                  order_col: str = "load_seq",
                  time_col: str = "order_purchase_timestamp") -> tuple[DataFrame, DataFrame]:
    """Rows whose time is more than the delay behind every earlier row's maximum.

    The running maximum over load order is computed without sending all
    rows to one task: rows are cut into blocks of consecutive load
    positions, each block computes its own running maximum in parallel,
    and the block maxima (one row per block) give each block the maximum
    of all blocks before it.  ``seed_max`` carries the maximum of earlier
    input.  Rows with a null time are skipped.

    Returns the late rows (load_seq, order_id, time, lag_seconds) and a
    one-row frame with the new overall maximum (``max_time``).
    """
    timed = rows.where(F.col(time_col).isNotNull()).withColumn(
        "_block", F.floor(F.col(order_col) / block_rows))
    in_block = Window.partitionBy("_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    with_running = timed.withColumn("_run", F.max(time_col).over(in_block))
    block_max = timed.groupBy("_block").agg(F.max(time_col).alias("_bmax"))
    before_block = block_max.withColumn(
        "_prior", F.max("_bmax").over(Window.orderBy("_block").rowsBetween(
            Window.unboundedPreceding, -1))).select("_block", "_prior")
    seed: Column = F.lit(seed_max).cast("timestamp_ntz") if not isinstance(seed_max, Column) \
        else seed_max
    seen = (with_running.join(before_block, "_block")
            .withColumn("_seen", F.greatest("_run", "_prior", seed)))
    lag = F.timestamp_diff("SECOND", F.col(time_col), F.col("_seen"))
    late = (seen.where(F.col(time_col) < F.col("_seen") - F.make_dt_interval(
                secs=F.lit(delay_seconds)))
            .select(order_col, "order_id", time_col, lag.cast("long").alias("lag_seconds")))
    new_max = timed.agg(F.greatest(F.max(time_col), seed).alias("max_time"))
    return late, new_max
