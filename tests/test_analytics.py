"""Jobs without a SQL twin, checked against brute force or their stated bounds."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import approx, customers, forecast
from marketlake.plans.lake import RawLake
from marketlake.session import materialize
from marketlake.streaming.late import late_arrivals


@pytest.fixture(scope="module")
def sales(spark, small):
    return RawLake(spark, small).sales().cache()


def test_late_arrivals_across_blocks(spark):
    # made-up purchase times, in load order, with a few rows arriving late
    base = dt.datetime(2022, 1, 1)
    hours = [0, 5, 200, 10, 300, 301, 150, None, 299, 20, 400, 330, 100]
    rows = [(i, f"o{i}", None if h is None else base + dt.timedelta(hours=h))
            for i, h in enumerate(hours)]
    df = spark.createDataFrame(rows, "load_seq bigint, order_id string, "
                                     "order_purchase_timestamp timestamp_ntz")
    delay = 3 * 86400
    expected, high = [], None
    for i, o, t in rows:
        if t is None:
            continue
        if high is not None and t < high - dt.timedelta(seconds=delay):
            expected.append((i, int((high - t).total_seconds())))
        high = t if high is None else max(high, t)
    for block in (1, 3, 1 << 20):
        late, top = late_arrivals(df, delay, block_rows=block)
        assert sorted((r.load_seq, r.lag_seconds) for r in late.collect()) == expected
        assert top.first().max_time == base + dt.timedelta(hours=400)


def test_approx_distinct_within_five_percent(sales):
    exact = {r.year_month: r.n for r in sales.where("year_month is not null")
             .groupBy("year_month").agg(F.count_distinct("customer_unique_id").alias("n"))
             .collect()}
    got = {r.year_month: r.approx_people
           for r in approx.approx_distinct_buyers_by_month(sales).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_rank_bound(sales):
    totals = sorted(r.t for r in sales.groupBy("order_id")
                    .agg(F.sum("line_total").alias("t")).collect())
    n = len(totals)
    for r in approx.approx_order_value_quantiles(sales).collect():
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, v in enumerate(totals) if abs(v - r.value) < 1e-9]
        assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)


def test_heavy_products_bounds(sales):
    units = {r.product_id: r.u for r in sales.groupBy("product_id")
             .agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    got = {r.product_id: r.est_units for r in approx.approx_heavy_products(sales).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(got)
    assert all(units[p] >= 0.005 * total and abs(v - units[p]) <= 0.001 * total
               for p, v in got.items())


def test_sample_within_bounds(spark, small):
    oc = RawLake(spark, small).order_customers()
    n = oc.count()
    kept = approx.sample_orders_by_state(oc, 0.1).count()
    assert abs(kept - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 2


def test_segments_cover_every_person(sales):
    seg = customers.buyer_segments(sales)
    rfm = customers.customer_rfm(sales)
    assert seg.count() == rfm.count()
    assert seg.where("segment is null").count() == 0


def test_forecast_extends_history(sales):
    out = forecast.monthly_sales_forecast(sales, horizon=3).collect()
    assert [r.kind for r in out[-3:]] == ["forecast"] * 3
    assert all(r.forecast_sales is not None for r in out)


def test_recommendations_exclude_owned(spark, small):
    recs = jobs.product_recommendations(spark, small)
    owned = RawLake(spark, small).sales().select("customer_unique_id", "product_id")
    assert recs.join(owned, ["customer_unique_id", "product_id"]).count() == 0
    assert recs.groupBy("customer_unique_id").count().where("count != 5").count() == 0
    people = owned.where("customer_unique_id IS NOT NULL").select("customer_unique_id").distinct()
    assert people.join(recs, "customer_unique_id", "left_anti").count() == 0


def _within_rank(values, q, got, n_tol):
    values = sorted(values)
    target = math.ceil(q * len(values))
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
    return any(abs(k - target) <= n_tol for k in ranks)


def test_category_price_bands(spark, small):
    lake = RawLake(spark, small)
    out = {r.category: r for r in jobs.category_price_bands(spark, small).collect()}
    prices = defaultdict(list)
    for r in lake.lines().join(lake.products(), "product_id", "left") \
            .select("product_category_name_en", "price").collect():
        prices[r.product_category_name_en].append(r.price)
    assert set(out) == set(prices)
    for cat, vals in prices.items():
        row = out[cat]
        assert row.lines == len(vals)
        for q, got in ((0.25, row.p25_price), (0.5, row.median_price), (0.75, row.p75_price)):
            assert _within_rank(vals, q, got, 0.01 * len(vals) + 1)


def test_review_response_time(spark, small):
    lake = RawLake(spark, small)
    out = {r.year_month: r for r in jobs.review_response_time(spark, small).collect()}
    hours = defaultdict(list)
    for r in lake.reviews().collect():
        if r.review_creation_date and r.review_answer_timestamp:
            hours[r.review_creation_date.strftime("%Y-%m")].append(
                (r.review_answer_timestamp - r.review_creation_date).total_seconds() / 3600)
    assert set(out) == set(hours)
    for m, hs in hours.items():
        assert out[m].answered == len(hs)
        assert out[m].avg_hours == pytest.approx(sum(hs) / len(hs))
        assert _within_rank(hs, 0.9, out[m].p90_hours, 0.01 * len(hs) + 1)


def test_forecast_matches_least_squares(sales):
    import numpy as np
    out = forecast.monthly_sales_forecast(sales, horizon=2).collect()
    hist = [r for r in out if r.kind == "history"]

    def feats(ym):
        t = int(ym[:4]) * 12 + int(ym[5:7]) - 1
        a = 2 * math.pi / 12 * (t % 12)
        return [1.0, float(t), math.sin(a), math.cos(a)]

    x = np.array([feats(r.year_month) for r in hist])
    y = np.array([r.total_sales for r in hist])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    for r in out:
        want = float(np.dot(feats(r.year_month), coef))
        assert r.forecast_sales == pytest.approx(want, rel=1e-4, abs=1e-3)
    months = [r.year_month for r in out]
    assert months == sorted(months) and len(set(months)) == len(months)


def test_region_clusters_assign_every_prefix_once(spark, small):
    first = {r.geolocation_zip_code_prefix: r.region_id
             for r in jobs.geo_region_clusters(spark, small).collect()}
    again = {r.geolocation_zip_code_prefix: r.region_id
             for r in jobs.geo_region_clusters(spark, small).collect()}
    prefixes = {r.geolocation_zip_code_prefix for r in jobs.clean_geolocation(spark, small)
                .collect()}
    assert set(first) == prefixes and first == again
    assert set(first.values()) <= set(range(8))
