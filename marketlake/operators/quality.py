"""Row filters and de-duplication.

"First" always means the smallest value of an explicit order column
(``load_seq``), never the order rows happen to arrive in, so results do
not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from marketlake.functions.columns import transform_columns


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row when any listed column is null."""
    return df.na.drop(how="any", subset=list(cols))


def dedup_exact(df: DataFrame, cols: Sequence[str] | None = None,
                order_col: str | None = None) -> DataFrame:
    """Keep one row per distinct value of ``cols`` (nulls compare equal).

    With an order column the earliest row of each group survives and keeps
    its order value; without one, any copy will do because the copies are
    equal.  Spark aggregates map-side before the shuffle, so a value
    repeated many times costs one row per task in the exchange.
    """
    cols = list(cols) if cols is not None else [c for c in df.columns if c != order_col]
    if order_col is None:
        return df.select(*cols).distinct() if len(cols) != len(df.columns) else df.distinct()
    return df.groupBy(*cols).agg(F.min(order_col).alias(order_col)).select(df.columns)


def keep_first(df: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """Keep, for each key, the row with the smallest ``order_col``.

    Planned as a window rank with a group limit, which Spark applies on
    both sides of the shuffle, so each task sends at most one row per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return (df.withColumn("_first_rank", F.row_number().over(w))
              .where(F.col("_first_rank") == 1)
              .drop("_first_rank"))


def dedup_exact_typed(df: DataFrame, cols: Sequence[str], rules) -> DataFrame:
    """Remove exact repeats of ``cols`` (raw text) and type some of them once per row.

    ``rules`` maps a column to its typing steps (``transform_columns``);
    the typed value must be fixed-width (number or time).  The typed values
    are computed before the shuffle and travel through the de-duplication
    as aggregate results (``first`` of identical values), so a later filter
    on them stays above the aggregate.  Were they computed after it, the
    optimizer would push such a filter below the aggregate and inline every
    typing step into it, re-evaluating the regular expressions per raw row.
    """
    alias = {c: f"_typed_{c}" for c in rules}
    staged = transform_columns(
        df.select(*cols, *[F.col(c).alias(a) for c, a in alias.items()]),
        {alias[c]: steps for c, steps in rules.items()})
    deduped = staged.groupBy(*cols).agg(*[F.first(a).alias(a) for a in alias.values()])
    return deduped.select(*[F.col(alias[c]).alias(c) if c in alias else F.col(c) for c in cols])
