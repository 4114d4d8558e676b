"""Missed deadlines are reported once, whatever the batches, the leading stream and the stops."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketlake.streaming import deadlines

START = datetime(2024, 1, 1)
EVENTS = "event string, order_id string, customer_id string, at timestamp_ntz, due_at timestamp_ntz"


def hour(n):
    return START + timedelta(hours=n)


def write(spark, folder, rows, schema):
    """Add one file of events to the stream's folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def cut(rows, parts):
    size = -(-len(rows) // parts)
    return [rows[i:i + size] for i in range(0, len(rows), size)]


@pytest.mark.parametrize("parts", [1, 5])
def test_overdue_deliveries(spark, tmp_path, parts):
    rng = random.Random(1)
    events, expected = [], []
    for i in range(60):
        placed, due = rng.randrange(100), rng.randrange(150)     # some are due before they were placed
        delivered = rng.choice([None, due, due + 1, rng.randrange(200)])
        own = (f"o{i}", f"c{i}")
        events.append(("placed", *own, hour(placed), hour(due)))
        if delivered is not None:
            events.append(("delivered", *own, hour(delivered), hour(due)))
        if delivered is None or delivered > due:
            expected.append((*own, hour(due)))
    events.sort(key=lambda e: e[3])
    end = events[-1][3]
    seen = 0
    for some in cut(events, parts):       # the job stops after each file and starts again
        write(spark, tmp_path / "in", some, EVENTS)
        alerts = [tuple(r) for r in deadlines.overdue_deliveries(spark, str(tmp_path / "in"), str(tmp_path / "state")).collect()]
        assert len(alerts) == len(set(alerts)) >= seen
        seen = len(alerts)
    assert sorted(alerts) == sorted(e for e in expected if e[2] < end)


@pytest.mark.parametrize("ahead", ["purchases", "payments"])
def test_unpaid_purchases(spark, tmp_path, ahead):
    rng = random.Random(2)
    purchases, payments, expected = [], [], []
    for i in range(60):
        at = rng.randrange(30, 200)
        paid = [at + rng.choice([-20, 0, 5, 24, 25, 60]) for _ in range(rng.randrange(3))]
        purchases.append((f"o{i}", f"c{i}", hour(at)))
        payments += [(f"o{i}", hour(p)) for p in paid]
        if not any(p <= at + 24 for p in paid):
            expected.append((f"o{i}", f"c{i}", hour(at), hour(at + 24)))
    purchases.sort(key=lambda r: r[2])
    payments.sort(key=lambda r: r[1])
    files = {"purchases": (cut(purchases, 3), "order_id string, customer_id string, at timestamp_ntz"),
             "payments": (cut(payments, 3), "order_id string, at timestamp_ntz")}
    run = lambda **more: [tuple(r) for r in deadlines.unpaid_purchases(
        spark, *(str(tmp_path / name) for name in ("purchases", "payments", "state")), **more).collect()]
    other = ({*files} - {ahead}).pop()
    for name in files:
        write(spark, tmp_path / name, files[name][0][0], files[name][1])
    early = run()
    for name in (ahead, other):           # one stream comes to its end before the other goes on
        for some in files[name][0][1:]:
            write(spark, tmp_path / name, some, files[name][1])
        assert set(early) <= set(run())
    end = max(purchases[-1][2], payments[-1][1])
    final = run(ended=True)
    assert set(early) <= set(final)
    assert sorted(final) == sorted(e for e in expected if e[3] < end)


@pytest.mark.parametrize("kinds", ["'placed'", "'placed', 'answered'"])
def test_a_batch_of_one_file_is_dealt_to_many_tasks(spark, tmp_path, monkeypatch, kinds):
    """Made-up events."""
    time = "timestamp_ntz '2024-01-01'"
    batch = spark.range(1000).coalesce(1).selectExpr(
        f"explode(array({kinds})) AS kind", "'purchases' AS source", "string(id) AS order_id", "'c' AS customer_id",
        f"{time} AS at", f"{time} AS placed_at", "timestamp_ntz '2023-12-31' AS deadline")     # answers come too late
    tasks, persist = [], type(batch).persist

    def watched(df):
        tasks.append(df.select(F.spark_partition_id()).distinct().count())
        return persist(df)

    monkeypatch.setattr(type(batch), "persist", watched)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")    # so few rows would be put together again
    try:
        deadlines.MissedDeadlines(spark, str(tmp_path), sources=1).add(batch, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert min(tasks) > 1
