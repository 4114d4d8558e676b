"""A lake fed by deliveries holds what a full refresh would build."""

import math

import pytest
from pyspark.sql import functions as F

from marketlake.plans import deliveries
from marketlake.plans.deliveries import DeliveredLake, apply_delivery
from marketlake.plans.lake import RawLake
from marketlake.sources.raw import ORDERED_TABLES, RAW_TABLES, raw_schema, read_raw


def rows_of(df):
    """Rows in a fixed order, numbers apart from the last digits."""
    shown = lambda v: "" if v is None else f"{v:.9g}" if isinstance(v, float) and math.isfinite(v) else str(v)
    return sorted(tuple(map(shown, row)) for row in df.select(*sorted(df.columns)).collect())


def test_deliveries_end_like_a_full_refresh(spark, small, tmp_path, monkeypatch):
    """Whatever the cut, with one delivery stopped before its end and one applied twice."""
    root, parts = str(tmp_path / "lake"), 3
    cut = {}
    for at, table in enumerate(RAW_TABLES):
        raw = read_raw(spark, small, table)
        order = F.col("load_seq") if table in ORDERED_TABLES else F.monotonically_increasing_id()
        # purchases come before or after their lines, and repeated rows are parted
        part = F.least(F.lit(parts - 1), F.floor(order * parts / raw.count() * (1 + at % 3 / 2))).cast("int")
        cut[table] = raw.withColumn("part", part).persist()
    given = lambda number: {t: rows.where(F.col("part") == number).drop("part") for t, rows in cut.items()}

    apply_delivery(spark, root, "first", given(0))
    before = rows_of(DeliveredLake(spark, root).read("model", "sales"))
    with monkeypatch.context() as stopped:
        stopped.setattr(DeliveredLake, "commit", lambda self, delivery: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            apply_delivery(spark, root, "second", given(1))
    assert rows_of(DeliveredLake(spark, root).read("model", "sales")) == before
    report = apply_delivery(spark, root, "second", given(1)).collect()
    assert apply_delivery(spark, root, "second", given(1)).collect() == report
    apply_delivery(spark, root, "third", given(2))

    lake, full = DeliveredLake(spark, root), RawLake(spark, small)
    expected = {"buyers": full.buyers(), "merchants": full.merchants(), "purchases": full.purchases(),
                "purchase_lines": full.lines(), "payments": full.payments(), "reviews": full.reviews(),
                "category_names": full.category_names(), "products": full.products(), "geo_points": full.geolocation()}
    for table, df in expected.items():
        assert rows_of(lake.read("clean", table)) == rows_of(df), table
    for table, df in (("order_customers", full.order_customers()), ("order_products", full.order_products()),
                      ("sales", full.sales())):
        assert rows_of(lake.read("model", table)) == rows_of(df), table
    # rows dropped for a bad amount add up to those of the whole tables
    ledger = lake.ledger().groupBy("table_name").agg(F.sum("rows_dropped").alias("dropped"), F.sum("rows_read").alias("read"))
    counts = {row.table_name: row for row in ledger.collect()}
    whole = deliveries._dropped(lambda rows, seen: deliveries.clean.clean_purchase_lines(rows, observation=seen),
                                read_raw(spark, small, "purchase_lines"))
    assert counts["purchase_lines"].dropped == whole > 0
    assert counts["geo_points"].read == read_raw(spark, small, "geo_points").count()


def test_rows_of_new_keys_are_written_once(spark, tmp_path, monkeypatch):
    """Made-up payments: a delivery with only new keys copies none of its clean rows before storing them."""
    root = str(tmp_path / "lake")
    payment = lambda order: spark.createDataFrame([(order, "1", "boleto", "1", "10.0")], raw_schema("payments"))
    nothing = {t: spark.createDataFrame([], raw_schema(t)) for t in RAW_TABLES}
    apply_delivery(spark, root, "first", {**nothing, "payments": payment("a")})
    copied, materialize = [], deliveries.materialize

    def watched(df, name):
        stored = materialize(df, name)
        if len(stored.columns) > 1:     # more than keys
            copied.extend(stored.collect())
        return stored

    monkeypatch.setattr(deliveries, "materialize", watched)
    apply_delivery(spark, root, "second", {"payments": payment("b")})
    assert copied == []
    assert {row.order_id for row in DeliveredLake(spark, root).read("clean", "payments").collect()} == {"a", "b"}
