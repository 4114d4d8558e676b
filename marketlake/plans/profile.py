"""Profiles of the raw layer: counts, previews, distinct values, nulls.

All of them read raw text with missing-value markers already null and
change nothing else.  Previews use a take-ordered step on ``load_seq``,
so each task sends only its own first n rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

from marketlake.functions.sql import raw_sql
from marketlake.operators.aggregate import union_all
from marketlake.operators.quality import require_columns
from marketlake.sources.raw import ORDERED_TABLES, RAW_COLUMNS, RAW_TABLES


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (every row, dirty ones included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return union_all(parts)


def preview(df: DataFrame, columns: Sequence[str], n: int,
            order_col: str = "load_seq") -> DataFrame:
    """The first n rows by load order; a requested column the table lacks is null."""
    present = set(df.columns)
    picked = [F.col(c) if c in present else F.lit(None).cast("string").alias(c)
              for c in columns]
    return df.orderBy(F.col(order_col)).limit(n).select(*picked)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Each distinct exact value (null included) with the rows holding it."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def distinct_sample(df: DataFrame, column: str, n: int) -> DataFrame:
    """The n smallest distinct non-null values, by code point."""
    return (df.where(F.col(column).isNotNull()).select(column).distinct()
            .orderBy(column).limit(n))


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: nulls in it and rows of the table.

    One aggregate per table counts every column at once; the wide result
    row is then unpivoted.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                        for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        parts.append(wide.select(
            F.lit(name).alias("table_name"),
            F.expr(f"stack({len(cols)}, {stack}) AS (column_name, null_count)"),
            F.col("_rows").alias("row_count")))
    return union_all(parts)


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, str]],
                   order_col: str = "load_seq") -> DataFrame:
    """Raw keys found on two or more rows, with rows, versions and first position.

    versions counts distinct rows among a key's rows, ignoring the load
    position (1 means exact repeats only).  Rows are compared by the digests of
    their JSON text, so long texts aren't shuffled.
    """
    parts = []
    for name, (df, key) in tables.items():
        data_cols = [c for c in df.columns if c != order_col]
        version = F.unhex(F.sha2(F.to_json(F.struct(*data_cols), {"ignoreNullFields": "false"}), 256))
        parts.append(
            df.where(F.col(key).isNotNull())
              .groupBy(F.col(key).alias("key_value"))
              .agg(F.count(F.lit(1)).alias("row_count"),
                   F.count_distinct(version).alias("versions"),
                   F.min(order_col).alias("first_load_seq"))
              .where(F.col("row_count") >= 2)
              .select(F.lit(name).alias("table_name"), "key_value", "row_count",
                      "versions", "first_load_seq"))
    return union_all(parts)


# Columns that cleaning requires of a row beside its key.
ALSO_REQUIRED = {"purchases": ("customer_id",), "reviews": ("order_id",)}


def kept_positions(tables: Mapping[str, tuple[DataFrame, str]], order_col: str = "load_seq") -> DataFrame:
    """For each raw key the position of the row that cleaning keeps: its first valid one."""
    return union_all([
        require_columns(df, (key, *ALSO_REQUIRED.get(name, ())))
        .groupBy(F.col(key).alias("key_value")).agg(F.min(order_col).alias("position"))
        .select(F.lit(name).alias("table_name"), "key_value", "position")
        for name, (df, key) in tables.items()])


__all__ = ["row_counts", "preview", "distinct_values", "distinct_sample", "null_counts",
           "duplicate_keys", "kept_positions"]


# ---- SQL twins (DuckDB), over the raw tables registered as views ----

def _raw_sql(table: str) -> str:
    return raw_sql(table, RAW_COLUMNS[table], table in ORDERED_TABLES)


PROFILE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)

PROFILE_ORDER_PREVIEW_SQL = f"""
SELECT load_seq, order_id, customer_id, order_status, order_purchase_timestamp
FROM ({_raw_sql('purchases')}) ORDER BY load_seq LIMIT 10"""

PROFILE_PRODUCT_PREVIEW_SQL = f"""
SELECT load_seq, product_id, product_category_name, product_weight_g
FROM ({_raw_sql('products')}) ORDER BY load_seq LIMIT 5"""

PROFILE_ORDER_STATUSES_SQL = f"""
SELECT order_status, count(*) AS row_count FROM ({_raw_sql('purchases')}) GROUP BY 1"""

PROFILE_CITY_SAMPLE_SQL = f"""
SELECT DISTINCT customer_city FROM ({_raw_sql('buyers')}) WHERE customer_city IS NOT NULL
ORDER BY customer_city LIMIT 10"""


def _null_counts_sql(table: str) -> str:
    cols = (["load_seq"] if table in ORDERED_TABLES else []) + list(RAW_COLUMNS[table])
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count "
        f"FROM ({_raw_sql(table)})" for c in cols)


PROFILE_NULL_COUNTS_SQL = " UNION ALL ".join(_null_counts_sql(t) for t in RAW_TABLES)


def _duplicate_keys_sql(table: str, key: str) -> str:
    cols = ", ".join(RAW_COLUMNS[table])
    return f"""
SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
       count(DISTINCT ({cols})) AS versions, min(load_seq) AS first_load_seq
FROM ({_raw_sql(table)}) WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2"""


DUPLICATE_KEY_AUDIT_SQL = " UNION ALL ".join(
    _duplicate_keys_sql(t, k) for t, k in [
        ("buyers", "customer_id"), ("merchants", "seller_id"), ("products", "product_id"),
        ("purchases", "order_id"), ("reviews", "review_id")])
