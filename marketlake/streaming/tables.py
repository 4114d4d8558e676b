"""Tables maintained micro-batch by micro-batch with ``foreachBatch``.

Each batch writes only to ``<path>/batch_id=<n>``, replacing that folder,
so running a batch again after a failure gives the same table.  What a batch
needs to know of the past comes from Spark's streaming state or from one
small row per earlier batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from marketlake.operators.quality import require_columns

BATCH = "batch_id"


class BatchTable:
    """A Parquet table whose rows are written one batch folder at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def _all(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def before(self, batch_id: int) -> DataFrame | None:
        """Rows written by batches earlier than ``batch_id``."""
        df = self._all()
        return None if df is None else df.where(F.col(BATCH) < batch_id).drop(BATCH)

    def read(self, schema: str | None = None) -> DataFrame:
        """All rows written so far (an empty frame of ``schema`` before any batch)."""
        df = self._all()
        if df is None:
            if schema is None:
                raise FileNotFoundError(self.path)
            return self.spark.createDataFrame([], schema)
        return df.drop(BATCH)


class FirstRowTable(BatchTable):
    """Keeps one row per key: the first in load order of the batch that brought the key.

    Spark's streaming state holds the first valid raw row of every key and when
    the key was seen first and last.  Both times agree only in the batch that
    brings a key, so new keys are known without reading what is stored, also
    from files that arrive late.  ``clean`` turns their raw rows into clean ones.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: str,
                 clean: Callable[[DataFrame], DataFrame]):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.order = order
        self.clean = clean

    def first_rows(self, stream: DataFrame) -> DataFrame:
        """The first row so far of each ``keys[0]`` among rows that hold every key, and whether the key is new."""
        seen = require_columns(stream, self.keys).withColumn("_batch_time", F.current_timestamp())
        return (seen.groupBy(self.keys[0])
                .agg(F.min_by(F.struct(*stream.columns), self.order).alias("_first"),
                     (F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
                .select("_first.*", "_new"))

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the clean rows of the batch's new keys and return them as stored."""
        self.write_batch(self.clean(batch.where("_new").drop("_new")), batch_id)
        return self.spark.read.parquet(f"{self.path}/{BATCH}={batch_id}")


class DeltaTotals(BatchTable):
    """Additive per-batch totals; reading sums the deltas of every batch."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 measures: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.measures = list(measures)

    def totals(self) -> DataFrame:
        return (self.read().groupBy(*self.keys)
                .agg(*[F.sum(m).alias(m) for m in self.measures]))
