"""What changed in a table between two of its versions, so that readers load only that."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType, NumericType

SALES_KEY = ("order_id", "product_id", "seller_id")
CLOSE = 1e-9    # numbers that differ by less than this part of the larger are equal


def _same(a: Column, b: Column, kind: DataType) -> Column:
    equal = a.eqNullSafe(b)
    if not isinstance(kind, NumericType):
        return equal
    a, b = a.cast("double"), b.cast("double")
    return equal | F.coalesce(F.abs(a - b) < CLOSE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def _same_key(left: str, right: str, key: Sequence[str]) -> Column:
    return reduce(Column.__and__, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in key))


def table_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key whose rows differ: the key, change, changed_columns and later.

    change is added, removed or changed; changed_columns names what differs in a
    changed row, in alphabetical order; later holds the whole row of the later
    version, null if it was removed.  Both versions have the same columns and
    at most one row per key.  Null equals only null, in keys too.
    """
    old, new = (df.select(F.struct(*after.columns).alias(name)) for df, name in ((before, "old"), (after, "new")))
    differs = [F.when(~_same(F.col(f"old.{c}"), F.col(f"new.{c}"), after.schema[c].dataType), c)
               for c in sorted(after.columns) if c not in key]
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    names = F.when(both, F.array_compact(F.array(*differs))).otherwise(F.array()).cast("array<string>")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (old.join(new, _same_key("old", "new", key), "full_outer")
            .select(*(F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in key),
                    change.alias("change"), names.alias("changed_columns"), F.col("new").alias("later"))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))


def apply_changes(before: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The later version of a table, from its earlier one and the changes between them."""
    gone = changes.where("change != 'added'").select(*key).alias("gone")
    kept = before.alias("kept").join(gone, _same_key("kept", "gone", key), "left_anti")
    return kept.unionByName(changes.where("change != 'removed'").select("later.*"))


def store_changes(before: DataFrame, after: DataFrame, path: str, key: Sequence[str] = SALES_KEY) -> DataFrame:
    """Write the changes between two versions of a table, by default sales, to a new folder and read them back."""
    table_changes(before, after, key).write.parquet(path)
    return after.sparkSession.read.parquet(path)
