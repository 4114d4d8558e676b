"""People are erased from all layers of a lake, and nobody else is."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.plans import erasure, pipeline
from marketlake.sources.layers import Lake
from marketlake.sources.raw import RAW_TABLES, read_raw


def contents(lake, layer, table):
    """Rows in a fixed order, numbers apart from the last digits."""
    shown = lambda v: f"{v:.9g}" if isinstance(v, float) else str(v)
    return sorted(tuple(map(shown, row)) for row in lake.read(layer, table).collect())


def build(spark, lake, raw):
    for table, rows in raw.items():
        lake.write("raw", table, rows)
    pipeline.clean_layer(spark, lake.root)
    pipeline.build_model_layer(spark, lake.root)
    pipeline.build_reports_layer(spark, lake.root)


def kept_by_hand(raw):
    """The remaining rows, found row by row."""
    rows = {t: df.collect() for t, df in raw.items()}
    asked = lambda r: (r.customer_unique_id or "").endswith("0")
    accounts = {r.customer_id for r in rows["buyers"] if asked(r)} - {None}
    orders = {r.order_id for r in rows["purchases"] if r.customer_id in accounts} - {None}
    rows["buyers"] = [r for r in rows["buyers"] if not asked(r) and r.customer_id not in accounts]
    rows["purchases"] = [r for r in rows["purchases"] if r.customer_id not in accounts and r.order_id not in orders]
    for table in ("purchase_lines", "payments", "reviews"):
        rows[table] = [r for r in rows[table] if r.order_id not in orders]
    return rows, accounts | orders


def test_erased_lake_equals_a_refresh_without_the_people(spark, odd, tmp_path, monkeypatch):
    raw = {t: read_raw(spark, odd, t) for t in RAW_TABLES}
    # an account of two people, and a purchase of two accounts
    first, second, *_ = raw["buyers"].where("customer_unique_id LIKE '%0'").collect()
    other = raw["buyers"].where("customer_unique_id LIKE '%1' AND customer_id IS NOT NULL").first()
    shared = other.asDict() | {"customer_id": first.customer_id, "load_seq": 10**9}
    raw["buyers"] = raw["buyers"].unionByName(spark.createDataFrame([shared], raw["buyers"].schema))
    bought = raw["purchases"].join(raw["buyers"].where("customer_unique_id LIKE '%0'"), "customer_id", "left_semi").first()
    moved = bought.asDict() | {"customer_id": other.customer_id, "load_seq": 10**9}
    raw["purchases"] = raw["purchases"].unionByName(spark.createDataFrame([moved], raw["purchases"].schema))

    lake, expected = Lake(spark, str(tmp_path / "lake")), Lake(spark, str(tmp_path / "expected"))
    build(spark, lake, raw)
    rows, erased = kept_by_hand(raw)
    build(spark, expected, {t: spark.createDataFrame(rows[t], raw[t].schema) for t in RAW_TABLES})
    before = {(layer, t): lake.read(layer, t).count() for layer, names in erasure.STORED.items() for t in names}

    people = lambda: lake.read("raw", "buyers").where(F.col("customer_unique_id").endswith("0"))
    asked = spark.createDataFrame(people().collect(), raw["buyers"].schema)
    with monkeypatch.context() as stopped:
        stopped.setattr(erasure, "build_model_layer", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_people(spark, lake.root, people())
    report = erasure.erase_people(spark, lake.root, asked).collect()

    for layer, names in {**erasure.STORED, "clean": (*erasure.STORED["clean"], pipeline.COUNTS)}.items():
        for table in names:
            assert contents(lake, layer, table) == contents(expected, layer, table), (layer, table)
    assert {(r.layer, r.table_name): (r.rows_before, r.rows_after) for r in report} == {
        at: (rows, expected.read(*at).count()) for at, rows in before.items()}
    for path in glob.glob(f"{lake.root}/**/*.parquet/*.parquet", recursive=True):
        table = pq.ParquetFile(path).read()
        for column in {"customer_id", "order_id"} & set(table.column_names):
            assert not erased & set(table[column].to_pylist()), path
    again = erasure.erase_people(spark, lake.root, asked).collect()
    assert [r.rows_after for r in again] == [r.rows_before for r in again] == [r.rows_after for r in report]


def test_rows_whose_ids_only_share_a_hash_stay(spark, tmp_path):
    ids = spark.range(300_000).select(F.concat(F.lit("order-"), "id").alias("order_id"))
    same_hash = ids.groupBy(F.hash("order_id")).agg(F.sort_array(F.collect_list("order_id")).alias("ids")).where("size(ids) > 1")
    erased, other = same_hash.first().ids[:2]
    orders = erasure.StoredIds(Lake(spark, str(tmp_path)), "orders", spark.createDataFrame([(erased,), (None,)], "order_id string"))
    rows = spark.createDataFrame([(erased, 1), (other, 2), (None, 3), ("else", 4), (erased, 5)], "order_id string, n int")
    assert sorted(r.n for r in orders.rows_without(rows).collect()) == [2, 3, 4]
    assert sorted(r.n for r in orders.rows_with(rows).collect()) == [1, 5]


def test_rows_that_stay_are_not_shuffled_for_many_ids(spark, tmp_path):
    """The ids are too many to send to all tasks; the list of their hashes isn't."""
    lake, setting = Lake(spark, str(tmp_path)), "spark.sql.autoBroadcastJoinThreshold"
    gone = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("customer_unique_id"))
    accounts = gone.select("customer_unique_id", F.md5("customer_unique_id").alias("customer_id"))
    purchases = accounts.select("customer_id", F.md5("customer_id").alias("order_id"))
    for table in erasure.PERSONAL:
        lake.write("raw", table, {"buyers": accounts, "purchases": purchases}.get(table, purchases.select("order_id")))
    before = spark.conf.get(setting)
    spark.conf.set(setting, "200k")
    try:
        lines = erasure.remaining_rows(lake, erasure.StoredIds(lake, "people", gone))["purchase_lines"]
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "SortMergeJoin [order_id" in plan
    assert "BroadcastHashJoin [hash(order_id" in plan and "SortMergeJoin [hash(order_id" not in plan
