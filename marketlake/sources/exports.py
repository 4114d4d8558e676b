"""Publishing: JSON Lines exports of reports and raw-table snapshots."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, functions as F

from marketlake.operators.aggregate import union_all


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines; a null field is written as null, not left out."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def snapshot(name: str, df: DataFrame, n: int = 50, order_col: str = "load_seq") -> DataFrame:
    """A table's total row count with its first n rows by load order as JSON.

    Only n rows per task reach the final ordering step, and the position
    window runs over those n rows.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    first = df.orderBy(order_col).limit(n)
    as_json = first.select(
        F.col(order_col).alias("_ord"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                  {"ignoreNullFields": "false"}).alias("row_json"))
    numbered = as_json.withColumn(
        "position", F.row_number().over(Window.orderBy("_ord")).cast("long"))
    sized = numbered.withColumn("sample_size", F.count(F.lit(1)).over(Window.partitionBy()))
    return (sized.select(F.lit(name).alias("table_name"), total.alias("total_rows"),
                    F.col("sample_size").cast("long").alias("sample_size"), "position",
                    "row_json"))


def table_snapshots(tables: Mapping[str, DataFrame], out_root: str | None = None,
                    n: int = 50) -> DataFrame:
    """Snapshots of several tables; each is also written as JSON when a folder is given."""
    parts = []
    for name, df in tables.items():
        snap = snapshot(name, df, n)
        if out_root is not None:
            write_json_lines(snap, os.path.join(out_root, name))
            snap = snap.sparkSession.read.schema(snap.schema).json(os.path.join(out_root, name))
        parts.append(snap)
    return union_all(parts)
