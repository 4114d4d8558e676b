"""Streaming jobs: results equal the batch jobs, across stops and restarts."""

from pyspark.sql import Window, functions as F

from marketlake import jobs
from marketlake.sources.raw import RAW_COLUMNS, table_path
from marketlake.streaming import jobs as streaming
from marketlake.streaming.tables import FirstRowTable


def _write_batches(spark, root, table, folder, batches):
    """Split a raw table into ``batches`` files in load order; returns writers per batch."""
    df = spark.read.parquet(table_path(root, table))
    ordered = "load_seq" in df.columns
    if not ordered:
        df = df.withColumn("load_seq", F.monotonically_increasing_id())
    cols = (["load_seq"] if ordered else []) + list(RAW_COLUMNS[table])
    n = df.count()
    ranked = df.withColumn("_k", F.percent_rank().over(Window.orderBy("load_seq")))
    writers = []
    for i in range(batches):
        part = ranked.where((F.col("_k") >= i / batches) & (F.col("_k") < (i + 1) / batches)
                            if i < batches - 1 else F.col("_k") >= i / batches)

        def write(part=part):
            part.orderBy("load_seq").coalesce(1).select(*cols).write.mode("append") \
                .parquet(str(folder))
        writers.append(write)
    assert n > 0
    return writers


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_incremental_purchases_survive_restart(spark, small, tmp_path):
    src, state = tmp_path / "src", str(tmp_path / "state")
    writers = _write_batches(spark, small, "purchases", src, 4)
    for w in writers[:2]:
        w()
    streaming.incremental_clean_purchases(spark, str(src), state).count()
    for w in writers[2:]:
        w()
    out = streaming.incremental_clean_purchases(spark, str(src), state)
    again = streaming.incremental_clean_purchases(spark, str(src), state)
    expected = _rows(jobs.clean_purchases(spark, small), ["order_id"])
    assert _rows(out, ["order_id"]) == expected
    assert _rows(again, ["order_id"]) == expected


def test_status_counts_and_daily_orders(spark, small, tmp_path):
    src = tmp_path / "src"
    for w in _write_batches(spark, small, "purchases", src, 3):
        w()
    purchases = jobs.clean_purchases(spark, small)
    status = streaming.stream_order_status_counts(spark, str(src), str(tmp_path / "a"))
    assert _rows(status, ["order_status"]) == _rows(
        purchases.groupBy("order_status").agg(F.count(F.lit(1)).alias("n")), ["order_status"])
    daily = streaming.stream_daily_orders(spark, str(src), str(tmp_path / "b"))
    assert _rows(daily, ["purchase_date"]) == _rows(
        purchases.groupBy(F.to_date("order_purchase_timestamp").alias("d"))
        .agg(F.count(F.lit(1)).alias("n")), ["d"])


def test_reviews_dedup_and_daily_scores(spark, small, tmp_path):
    src = tmp_path / "src"
    for w in _write_batches(spark, small, "reviews", src, 3):
        w()
    reviews = jobs.clean_reviews(spark, small)
    out = streaming.stream_dedup_reviews(spark, str(src), str(tmp_path / "a"))
    assert _rows(out, ["review_id"]) == _rows(reviews, ["review_id"])
    daily = streaming.stream_review_scores_daily(spark, str(src), str(tmp_path / "b"))
    expected = reviews.groupBy(F.to_date("review_creation_date").alias("d")).agg(
        F.count(F.lit(1)), F.count("review_score"), F.avg("review_score"),
        F.count_if(F.col("review_score") <= 2))
    got = {r[0]: tuple(r[1:]) for r in daily.collect()}
    want = {r[0]: tuple(r[1:]) for r in expected.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and got[k][3] == want[k][3]
        assert (got[k][2] is None) == (want[k][2] is None)
        assert want[k][2] is None or abs(got[k][2] - want[k][2]) < 1e-9


def test_seller_totals_count_repeats_once_across_batches(spark, small, tmp_path):
    src, state = tmp_path / "src", str(tmp_path / "state")
    writers = _write_batches(spark, small, "purchase_lines", src, 3)
    writers[0]()
    streaming.stream_seller_totals(spark, str(src), state).count()
    for w in writers[1:]:
        w()
    writers[0]()  # the first file arrives a second time: its lines are exact repeats
    out = streaming.stream_seller_totals(spark, str(src), state)
    lines = jobs.clean_purchase_lines(spark, small)
    expected = lines.groupBy("seller_id").agg(F.count("order_item_id"), F.sum("price"),
                                              F.count(F.lit(1)))
    got = {r.seller_id: (r.units, round(r.revenue, 6), r.lines) for r in out.collect()}
    want = {r[0]: (r[1], round(r[2], 6), r[3]) for r in expected.collect()}
    assert got == want


def test_sales_by_month_stream_matches_batch(spark, small, tmp_path):
    p, l = tmp_path / "p", tmp_path / "l"
    for w in _write_batches(spark, small, "purchases", p, 3):
        w()
    for w in _write_batches(spark, small, "purchase_lines", l, 3):
        w()
    out = streaming.stream_sales_by_month(spark, str(p), str(l), str(tmp_path / "s"))
    want = [tuple(r) for r in jobs.sales_by_month(spark, small).collect()]
    got = [tuple(r) for r in out.collect()]
    assert [(m, c) for m, _, c in got] == [(m, c) for m, _, c in want]
    assert all(abs(a[1] - b[1]) < 1e-6 for a, b in zip(got, want))


def test_late_arrivals_stream_matches_batch(spark, small, tmp_path):
    from marketlake.functions import timestamp_steps, transform_columns
    from marketlake.sources.raw import read_raw
    from marketlake.streaming.late import late_arrivals
    src = tmp_path / "src"
    for w in _write_batches(spark, small, "purchases", src, 4):
        w()
    out = streaming.stream_late_arrivals(spark, str(src), str(tmp_path / "s"))
    raw = transform_columns(
        read_raw(spark, small, "purchases").select("load_seq", "order_id",
                                                   "order_purchase_timestamp"),
        {"order_purchase_timestamp": timestamp_steps()})
    want, _ = late_arrivals(raw, 3 * 86400)
    assert _rows(out, ["load_seq"]) == _rows(want, ["load_seq"])
    assert out.count() > 0


def test_hourly_counts_leave_out_repeats_and_late_rows_and_keep_the_last_hours(spark, tmp_path):
    # Purchases made up for this test.
    batches = [
        [("a", "c1", "2024-05-01 10:05:00"), ("b", "c2", "2024-05-01 10:50:00"),
         ("a", "c1", "2024-05-01 10:05:00"), (None, "c3", "2024-05-01 10:10:00")],
        [("b", "c2", "2024-05-01 10:50:00"), ("c", "c4", "2024-05-01 10:59:00"),
         ("d", "c5", "2024-05-09 08:00:00")],
        [("e", "c6", "2024-05-01 10:30:00"),  # eight days behind
         ("f", "c7", "2024-05-09 08:30:00"), ("g", None, "2024-05-09 08:31:00"),
         ("h", "c8", "not a time")],
    ]
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    names = ["load_seq", *RAW_COLUMNS["purchases"]]
    for i, rows in enumerate(batches):
        full = [{"load_seq": 10 * i + j, "order_id": o, "customer_id": c,
                 "order_purchase_timestamp": t} for j, (o, c, t) in enumerate(rows)]
        schema = ", ".join(f"{n} {'bigint' if n == 'load_seq' else 'string'}" for n in names)
        frame = spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], schema)
        frame.coalesce(1).write.mode("append").parquet(src)
        out = streaming.stream_hourly_orders_watermarked(spark, src, state)
    got = {str(r.hour_start): r.order_count for r in out.collect()}
    assert got == {"2024-05-01 10:00:00": 3, "2024-05-09 08:00:00": 2}


def test_keep_first_batches_do_not_read_stored_rows(spark, tmp_path):
    # A key that comes back in a later batch keeps its first row, also when that batch is rerun.
    table = FirstRowTable(spark, str(tmp_path / "t"), ["id"], "load_seq", lambda df: df)
    first = spark.createDataFrame([("a", 0, True), ("b", 1, True)], "id string, load_seq bigint, _new boolean")
    again = spark.createDataFrame([("a", 0, False), ("c", 2, True)], "id string, load_seq bigint, _new boolean")
    table.merge(first, 0)
    for _ in range(2):
        assert [r.id for r in table.merge(again, 1).collect()] == ["c"]
    assert sorted(r.id for r in table.read().collect()) == ["a", "b", "c"]


def test_late_files_bring_their_new_keys(spark, small, tmp_path):
    """A file with earlier load positions than those stored adds its keys, each once."""
    src, state = tmp_path / "src", str(tmp_path / "state")
    writers = _write_batches(spark, small, "purchases", src, 3)
    for write in (writers[2], writers[0], writers[1]):
        write()
        out = streaming.incremental_clean_purchases(spark, str(src), state)
    ids = [r.order_id for r in out.select("order_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.order_id for r in jobs.clean_purchases(spark, small).select("order_id").collect()}


def test_hourly_counts_do_not_depend_on_session_zone(spark, small, tmp_path):
    src = tmp_path / "src"
    for w in _write_batches(spark, small, "purchases", src, 2):
        w()
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for i, zone in enumerate(["UTC", "America/Sao_Paulo", "Asia/Kolkata"]):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out = streaming.stream_hourly_orders_watermarked(spark, str(src),
                                                             str(tmp_path / f"s{i}"))
            results.append(sorted(tuple(r) for r in out.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert all(r[0].minute == 0 and r[0].second == 0 for r in results[0])
