"""Changes between two versions of a table, and the later version made from them."""

import math

from pyspark.sql import functions as F

from marketlake.plans.changes import SALES_KEY, apply_changes, store_changes, table_changes
from marketlake.plans.lake import RawLake

COLUMNS = "id string, part int, price double, change string"


def test_kinds_of_change(spark):
    before = spark.createDataFrame([
        ("same", 1, 10.0, "x"), ("close", 1, 3.0, None), ("price", 1, 3.0, "x"), ("both", 1, None, "x"),
        ("gone", 1, 1.0, "x"), (None, 1, 1.0, "x"), (None, None, 1.0, "x"), ("endless", 1, math.inf, "x")], COLUMNS)
    after = spark.createDataFrame([
        ("same", 1, 10.0, "x"), ("close", 1, 3.000000001, None), ("price", 1, 3.00000001, "x"), ("both", 1, 0.0, "X"),
        ("new", 1, 1.0, "x"), (None, 1, 1.0, "x"), (None, None, 1.0, None), ("endless", 1, 5.0, "x")], COLUMNS)
    found = table_changes(before, after, ("id", "part"))
    assert {(r[0], r[1]): (r[2], r[3]) for r in found.collect()} == {
        ("price", 1): ("changed", ["price"]), ("both", 1): ("changed", ["change", "price"]), ("gone", 1): ("removed", []),
        ("new", 1): ("added", []), (None, None): ("changed", ["change"]), ("endless", 1): ("changed", ["price"])}
    later = {tuple(r) for r in apply_changes(before, found, ("id", "part")).collect()}
    assert later == {tuple(r) for r in after.collect()} - {("close", 1, 3.000000001, None)} | {("close", 1, 3.0, None)}
    assert table_changes(after, after, ("id", "part")).count() == 0
    assert table_changes(before.limit(0), after, ("id", "part")).count() == after.count()


def test_stored_sales_changes_lead_to_the_later_version(spark, odd, tmp_path):
    sales = RawLake(spark, odd).sales()
    before = sales.where("order_id NOT LIKE '%a'").withColumn("line_total", F.expr(
        "CASE WHEN order_id LIKE '%c' THEN line_total + 1 ELSE line_total END"))
    after = sales.where("order_id NOT LIKE '%b'")
    changes = store_changes(before, after, str(tmp_path / "changes"))
    assert {r.change for r in changes.select("change").distinct().collect()} == {"added", "removed", "changed"}
    made = apply_changes(before, changes, SALES_KEY)
    assert table_changes(made, after, SALES_KEY).count() == 0 and made.count() == after.count()
