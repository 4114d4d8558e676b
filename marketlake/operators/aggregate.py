"""Grouping, ranking and top-k operators.

Sums follow the source convention that an all-null sum is 0.  Sorts end
with the group key so that ties are broken the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlake.session import materialize


def sum0(c: Column | str) -> Column:
    """Sum where an empty or all-null group gives 0 instead of null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in the given order; ties at rank ``k`` add none.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best
    rows and only those meet in one place.
    """
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of every partition, numbered from 1."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("long"))
              .where(F.col(rank_col) <= k))


def ranked_totals(df: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """All rows with ``rank`` (1, 2, ... in the given order) and ``before``, the sum of
    ``value`` over the rows ranked above.

    Rows are stored in ranges of the order; ranks and sums run within each range,
    in parallel, and start from the totals of the ranges before it.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)   # one row per range
    starts = (ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
              .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"),
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum")))
    within = Window.partitionBy("_range").orderBy(*order)
    before = F.coalesce(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (ranges.withColumn("_rank", F.row_number().over(within)).withColumn("_before", before)
            .join(starts, "_range")
            .select(*df.columns, (F.col("_rows") + F.col("_rank")).alias("rank"),
                    (F.col("_sum") + F.col("_before")).alias("before")))


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Stack frames with the same columns (matched by name)."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
