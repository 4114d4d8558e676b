"""Layer storage: one Parquet folder per table under ``<root>/<layer>/``.

Every write replaces the table and reports the rows written, counted from
the written files (Parquet footers hold the row counts, so this reads no
data pages).
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import write_table

LAYERS = ("raw", "clean", "model", "reports")


class Lake:
    """Tables of the four layers below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def layer_root(self, layer: str) -> str:
        return os.path.join(self.root, layer)

    def path(self, layer: str, table: str) -> str:
        return os.path.join(self.layer_root(layer), f"{table}.parquet")

    def write(self, layer: str, table: str, df: DataFrame) -> int:
        """Replace a table and return the rows written (0 leaves an empty table)."""
        write_table(df, self.path(layer, table), "overwrite")
        return self.read(layer, table).count()

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(layer, table))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path))


def counts_frame(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    """A small DataFrame of per-table metrics (one row per table written)."""
    return spark.createDataFrame(list(rows), columns)
