"""Ingestion, the layered refresh and the exports."""

import json
import os

from pyspark.sql import functions as F

from marketlake.plans import pipeline
from marketlake.sources import csv_ingest
from marketlake.sources.csv_ingest import ingest_raw_layer, one_record_a_line, read_source_csv
from marketlake.sources.exports import snapshot
from marketlake.sources.layers import Lake
from marketlake.sources.raw import RAW_COLUMNS, RAW_TABLES, apply_null_tokens, table_path


def test_csv_dialect(spark, tmp_path):
    # made-up rows: quoted line breaks, commas, doubled quotes, a BOM, leading zeros, markers
    path = tmp_path / "reviews.csv"
    path.write_text(
        "﻿review_id,order_id,review_score,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp\n"
        'r1,o1,5,,"linha um\nlinha dois, com ""aspas""",2021-01-01 00:00:00,NA\n'
        "r2,o2,Na,null,00420,2021-01-02 00:00:00,\n", encoding="utf-8")
    rows = read_source_csv(spark, str(path)).orderBy("load_seq").collect()
    assert [r.review_id for r in rows] == ["r1", "r2"]
    assert rows[0].review_comment_message == 'linha um\nlinha dois, com "aspas"'
    assert rows[0].review_comment_title is None and rows[0].review_answer_timestamp is None
    assert rows[1].review_score == "Na" and rows[1].review_comment_title is None
    assert rows[1].review_comment_message == "00420"
    assert rows[0].load_seq < rows[1].load_seq


def _write_csvs(spark, root, folder, tables=RAW_TABLES):
    sources = {}
    for t in tables:
        df = spark.read.parquet(table_path(root, t))
        order = "load_seq" if "load_seq" in df.columns else F.monotonically_increasing_id()
        out = os.path.join(folder, t)
        (df.orderBy(order).coalesce(1).select(*RAW_COLUMNS[t])
         .write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .mode("overwrite").csv(out))
        sources[t] = out
    return sources


def test_ingest_skips_missing_file_and_keeps_old_table(spark, small, tmp_path):
    lake_root = str(tmp_path / "lake")
    sources = _write_csvs(spark, small, str(tmp_path / "csv"), ["buyers", "merchants"])
    first = {r.table_name: r.row_count for r in ingest_raw_layer(spark, sources, lake_root)
             .collect()}
    assert first == {"buyers": 427, "merchants": 33}
    again = ingest_raw_layer(spark, {"buyers": str(tmp_path / "missing.csv"),
                                     "merchants": sources["merchants"]}, lake_root).collect()
    assert [r.table_name for r in again] == ["merchants"]
    assert Lake(spark, lake_root).read("raw", "buyers").count() == 427


def test_row_cap_keeps_first_rows(spark, small, tmp_path):
    sources = _write_csvs(spark, small, str(tmp_path / "csv"), ["geo_points"])
    lake_root = str(tmp_path / "lake")
    counts = ingest_raw_layer(spark, sources, lake_root, row_caps={"geo_points": 100}).collect()
    assert [(r.table_name, r.row_count) for r in counts] == [("geo_points", 100)]
    capped = Lake(spark, lake_root).read("raw", "geo_points").orderBy("load_seq")
    expected = apply_null_tokens(spark.read.parquet(table_path(small, "geo_points"))) \
        .orderBy("load_seq").limit(100)
    assert [r.geolocation_lat for r in capped.collect()] == \
        [r.geolocation_lat for r in expected.collect()]


def test_refresh_is_repeatable_and_matches_direct_cleaning(spark, small, tmp_path):
    from marketlake import jobs
    sources = _write_csvs(spark, small, str(tmp_path / "csv"))
    lake_root = str(tmp_path / "lake")
    first = sorted(tuple(r) for r in pipeline.refresh_lake(spark, sources, lake_root).collect())
    second = sorted(tuple(r) for r in pipeline.refresh_lake(spark, sources, lake_root).collect())
    assert first == second
    counts = {(r[0], r[1]): r[2] for r in first}
    assert counts[("clean", "purchases")] == jobs.clean_purchases(spark, small).count()
    assert counts[("clean", "purchase_lines")] == jobs.clean_purchase_lines(spark, small).count()
    assert counts[("model", "sales")] == jobs.sales_fact(spark, small).count()
    lake = Lake(spark, lake_root)
    stored = [tuple(r) for r in pipeline.read_report(spark, lake_root, "sales_by_month")
              .collect()]
    direct = [tuple(r) for r in jobs.sales_by_month(spark, small).collect()]
    assert [(a[0], a[2]) for a in stored] == [(b[0], b[2]) for b in direct]
    assert lake.read("raw", "buyers").count() == 427


def test_export_writes_nulls(spark, small, tmp_path):
    lake_root = str(tmp_path / "lake")
    lake = Lake(spark, lake_root)
    pipeline.clean_tables_from(spark, small, lake)
    pipeline.build_model_layer(spark, lake_root).collect()
    pipeline.build_reports_layer(spark, lake_root).collect()
    out = str(tmp_path / "json")
    counts = {r.report: r.row_count for r in
              pipeline.export_reports_json(spark, lake_root, out).collect()}
    assert counts["top_products"] == 20
    lines = [json.loads(line) for f in sorted(os.listdir(os.path.join(out, "sales_by_month")))
             if f.endswith(".json")
             for line in open(os.path.join(out, "sales_by_month", f), encoding="utf-8")]
    assert any(row["year_month"] is None for row in lines)
    assert all(set(row) == {"year_month", "total_sales", "order_count"} for row in lines)


def test_snapshot_first_rows_in_load_order(spark, small):
    df = spark.read.parquet(table_path(small, "purchases"))
    rows = snapshot("purchases", df, 50).orderBy("position").collect()
    assert len(rows) == 50 and rows[0].total_rows == df.count()
    seqs = [json.loads(r.row_json)["load_seq"] for r in rows]
    assert seqs == sorted(seqs) == [r.load_seq for r in df.orderBy("load_seq").limit(50)
                                    .collect()]
    assert any(v is None for r in rows for v in json.loads(r.row_json).values())


def test_load_position_follows_file_order(spark, tmp_path):
    """A short first file and a long second one, read by one task or by many."""
    (tmp_path / "part-0.csv").write_text("seller_id,seller_city\ns1,first\n")
    (tmp_path / "part-1.csv").write_text(
        "seller_id,seller_city\n" + "".join(f"s1,later {i}\n" for i in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for multiline in (True, False):
            rows = read_source_csv(spark, str(tmp_path), multiline).orderBy("load_seq").collect()
            assert [r.seller_city for r in rows] == ["first", *(f"later {i}" for i in range(5000))]
            assert [r.load_seq for r in rows] == list(range(5001))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_counts_of_cleaning_are_stored_and_logged(spark, odd, tmp_path, caplog):
    from marketlake import jobs
    lake = Lake(spark, str(tmp_path / "lake"))
    tables = ("purchase_lines", "payments", "geo_points")
    pipeline.clean_tables_from(spark, odd, lake, tables=tables)
    got = {r.table_name: r for r in lake.read("clean", "cleaning_counts").collect()}
    audit = {r.table_name: r.bad_measure for r in jobs.cleaning_audit(spark, odd).collect()}
    for t in tables:
        assert got[t].rows_read == spark.read.parquet(table_path(odd, t)).count()
        assert got[t].rows_written == lake.read("clean", t).count()
    assert {t: got[t].rows_dropped for t in tables} == {
        "purchase_lines": audit["purchase_lines"], "payments": audit["payments"], "geo_points": None}
    assert got["payments"].rows_dropped > 0 and f"{got['payments'].rows_dropped} dropped" in caplog.text


def test_only_whole_lines_allow_splits(spark, tmp_path):
    """Made-up lines: quoted commas and doubled quotes stay on a line, quoted breaks don't."""
    whole = ['a,b', 'x,"1, 2"', '"say ""hi""",y', '"""","",z', ',', '"a","b"']
    for i, (lines, expected) in enumerate([
            (whole, True), ([*whole, 'p,"two', 'lines"'], False), ([*whole, '5" pipe,"open', 'end"'], False),
            ([*whole, 'x,"ends in quotes""', '"'], False), ([*whole, "", "c,d"], False)]):
        for end in ("\n", "\r\n"):
            path = tmp_path / f"{i}-{len(end)}.csv"
            path.write_bytes((end.join(lines) + end).encode())
            assert one_record_a_line(spark, str(path)) is expected, (lines, end)


def test_large_sources_are_split_and_give_the_same_rows(spark, odd, tmp_path, monkeypatch):
    for table, source in _write_csvs(spark, odd, str(tmp_path), ["buyers", "reviews"]).items():
        whole = sorted(map(str, read_source_csv(spark, source).collect()))
        monkeypatch.setattr(csv_ingest, "ONE_TASK_BYTES", 0)
        assert sorted(map(str, read_source_csv(spark, source).collect())) == whole
        monkeypatch.undo()


def test_quoted_line_breaks_are_read_in_splits(spark, tmp_path, monkeypatch):
    """Made-up reviews of up to many lines, cut into splits anywhere, also inside fields."""
    texts = ["plain", '"one\nline, more"', '"says ""no""\n\n""\r\n"', '"""\n"', '""', '"a,\n\nb\n"', '"' + "long\n" * 300 + '"', "NA"]
    for name, count in (("a", 7), ("b", 900)):
        rows = [f"{name}{i},{texts[i * i % 11 % 8]},{texts[i % 8]}\n" + "\n" * (i % 50 == 3) for i in range(count)]
        (tmp_path / f"{name}.csv").write_bytes(f"id,title,text\n{''.join(rows)}".encode())
    whole = read_source_csv(spark, str(tmp_path)).orderBy("load_seq").collect()
    tasks = []
    store = csv_ingest.materialize
    monkeypatch.setattr(csv_ingest, "materialize", lambda df, name: tasks.append(df.rdd.getNumPartitions()) or store(df, name))
    monkeypatch.setattr(csv_ingest, "ONE_TASK_BYTES", 0)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert read_source_csv(spark, str(tmp_path)).orderBy("load_seq").collect() == whole
        assert len(whole) == 907 and [r.load_seq for r in whole] == list(range(907)) and tasks[0] > 10
        # a quotation mark inside an unquoted field leaves open where fields end
        (tmp_path / "c.csv").write_text('id,title,text\n1,5" pipe,"two\nlines"\n2,b,c\n')
        assert read_source_csv(spark, str(tmp_path / "c.csv")).count() == 2
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_stored_tables_are_compressed_for_ids(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    assert lake.write("raw", "ids", spark.range(3)) == 3
    assert all(name.endswith(".zstd.parquet") for name in lake.read("raw", "ids").inputFiles())


def test_rows_of_several_files_stay_in_their_tasks(spark, tmp_path):
    """Positions are added to the rows where they are, however large a source is."""
    for name, rows in (("a", "1\n2\n"), ("b", "3\n")):
        (tmp_path / f"{name}.csv").write_text(f"id\n{rows}")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        rows = read_source_csv(spark, str(tmp_path))
        assert [(r.id, r.load_seq) for r in rows.orderBy("load_seq").collect()] == [("1", 0), ("2", 1), ("3", 2)]
        plan = rows._jdf.queryExecution().toString()
    finally:
        spark.conf.set(setting, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
