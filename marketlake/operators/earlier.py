"""Looking back along an order, whatever the size of a key's group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from marketlake.session import materialize


def last_before(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """rows with ``name``: the last non-null ``value`` among the earlier rows of the same key.

    Rows are stored in ranges of keys and order, so the group of a frequent key
    spreads over several.  Each range looks back on its own; only its last value,
    one row per range, is handed to the ranges after it.  Keys must not be null.
    """
    order_by = [*keys, *order]
    ranges = materialize(rows.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()), "ranges")
    found = F.when(F.col(value).isNotNull(), F.struct(*keys, F.col(value).alias("_value")))
    place = F.when(F.col(value).isNotNull(), F.struct(*order_by))
    ends = ranges.groupBy("_range").agg(F.max_by(found, place).alias("_end"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)      # one row per range
    carried = ends.select("_range", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    within = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    last = ranges.withColumn("_last", F.last(found, ignorenulls=True).over(within)).join(carried, "_range")
    last = last.withColumn("_last", F.coalesce("_last", "_carried"))
    same = F.lit(True)
    for key in keys:
        same &= F.col(f"_last.{key}") == F.col(key)
    return last.select(*rows.columns, F.when(same, F.col("_last._value")).alias(name))
