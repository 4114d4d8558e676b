"""People counted over any period, from one small stored summary per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from marketlake.session import materialize

PRECISION = 14      # 2^14 registers: a standard error below 1 percent in at most 16 KB a day


def daily_people(sales: DataFrame) -> DataFrame:
    """A sketch of the people who bought on each day; sketches of days can be merged."""
    return (sales.where("customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL")
            .groupBy(F.to_date("order_purchase_timestamp").alias("day"))
            .agg(F.hll_sketch_agg("customer_unique_id", PRECISION).alias("people")))


def store_days(spark: SparkSession, path: str, days: DataFrame) -> None:
    """Add daily summaries to a stored table; a day that is there already is replaced.

    The table is partitioned by month, and only the months of the new days are written again.
    """
    days = materialize(days.withColumn("month", F.date_format("day", "yyyy-MM")), "days")
    try:
        stored = spark.read.schema("day date, people binary, month string").parquet(path)
        stored.isEmpty()
    except AnalysisException:
        stored = None
    if stored is not None:
        others = stored.join(days.select("month").distinct(), "month", "left_semi").join(days.select("day"), "day", "left_anti")
        days = materialize(days.unionByName(others), "months")
    (days.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def people_in_periods(days: DataFrame, lengths: Sequence[int] = (1, 7, 30, 90, 365)) -> DataFrame:
    """Estimated people in the period of each length that ends with each day, from daily summaries.

    Summaries of 2, 4, 8, ... days are made by merging two neighbours.  Every other
    length is covered by two of them, which may overlap, as merging counts people once.
    """
    calendar = days.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    span = materialize(calendar.join(days.select("day", "people"), "day", "left"), "days")

    def merged(part: DataFrame, back: int) -> DataFrame:
        """Each day's summary with the one of ``back`` days before."""
        earlier = part.select(F.date_add("day", back).alias("day"), F.col("people").alias("earlier"))
        return part.join(earlier, "day", "left").select("day", F.coalesce(
            F.hll_union("people", "earlier"), "people", "earlier").alias("people"))

    width, out = 1, None
    for length in sorted(lengths):
        while 2 * width <= length:
            span, width = materialize(merged(span, width), "periods"), 2 * width
        period = merged(span, length - width) if length > width else span
        counted = period.select("day", F.lit(length).cast("long").alias("period_days"), F.coalesce(
            F.hll_sketch_estimate("people"), F.lit(0)).cast("double").alias("approx_people"))
        out = counted if out is None else out.unionByName(counted)
    return out
