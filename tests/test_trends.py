"""Analyses over time, places and the graph of buyers, against direct computations."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from marketlake.operators.earlier import last_before
from marketlake.plans import influence, nearest, periods, trends
from marketlake.session import materialize

SALES = "order_id string, seller_id string, customer_unique_id string, order_purchase_timestamp timestamp_ntz"


def test_last_before_spreads_a_frequent_key(spark):
    """One key holds most rows and lies in several ranges; values are found across them."""
    rng = random.Random(1)
    rows = [(rng.choice("aaaaaab"), at, rng.choice([None, at])) for at in range(400)]
    table = spark.createDataFrame(rows, "key string, at int, value int")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = last_before(table, ["key"], ["at"], "value", "last").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    latest, expected = {}, {}
    for key, at, value in rows:
        expected[at] = latest.get(key)
        latest[key] = latest.get(key) if value is None else value
    assert {row.at: row.last for row in got} == expected


def test_cuts_equal_a_search_over_all_cuttings():
    rng = np.random.default_rng(2)

    def cost(units, at):
        edges = [0, *at, len(units)]
        runs = [units[a:b] for a, b in zip(edges, edges[1:])]
        return 3 * len(at) - sum(r.sum() * math.log(r.sum() / len(r)) for r in runs if r.sum())

    for _ in range(60):
        units = rng.poisson(rng.choice([0.3, 4, 12], 9)).astype(float)
        best = min(cost(units, at) for n in range(9) for at in combinations(range(1, 9), n))
        assert cost(units, trends.cuts(units, 3)) == pytest.approx(best, abs=1e-9)


def test_planted_shifts_are_found_and_flat_series_left_alone(spark):
    rng = np.random.default_rng(3)
    monday, rows = date(2022, 1, 3), []
    for product in range(40):
        for week in range(100):
            level = 2 if product % 2 or week < 60 else 8
            at = datetime.combine(monday + timedelta(weeks=week, days=int(rng.integers(7))), datetime.min.time())
            rows.append((f"p{product}", int(rng.poisson(level)), at))
    table = spark.createDataFrame(rows, "product_id string, quantity long, order_purchase_timestamp timestamp_ntz")
    found = trends.sales_change_points(table).collect()
    shifted = [r for r in found if int(r.product_id[1:]) % 2 == 0]
    assert len(found) - len(shifted) <= 1
    near = [r for r in shifted if abs((r.week - monday).days / 7 - 60) <= 3 and r.units_after > 2 * r.units_before]
    assert len(near) >= 19


def test_people_in_periods(spark, tmp_path):
    """Estimates stay near the exact numbers, for any length, also once a day is loaded again."""
    rng, first = random.Random(4), datetime(2023, 1, 28)
    sales = [(f"o{i}", "s", f"person {rng.randrange(3000)}", first + timedelta(days=rng.choice([0, 1, 2, 3, 9, 10, 40])))
             for i in range(9000)]
    path, frame = str(tmp_path / "days"), lambda rows: spark.createDataFrame(rows, SALES)
    wrong = [(order, seller, "nobody", at) if at.day == 30 else (order, seller, person, at) for order, seller, person, at in sales]
    periods.store_days(spark, path, periods.daily_people(frame(wrong)))
    periods.store_days(spark, path, periods.daily_people(frame([s for s in sales if s[3].day == 30])))
    got = {(r.day, r.period_days): r.approx_people for r in periods.people_in_periods(
        spark.read.parquet(path), (1, 2, 5, 12, 365)).collect()}
    assert len(got) == 41 * 5
    for (day, length), people in got.items():
        exact = len({p for _, _, p, at in sales if 0 <= (day - at.date()).days < length})
        assert abs(people - exact) <= 0.05 * exact, (day, length)


def test_influence_equals_the_dense_solution(spark):
    rng = random.Random(5)
    sales = [(f"o{i}", f"s{min(rng.randrange(12), rng.randrange(12))}", f"p{rng.randrange(150)}", None) for i in range(260)]
    sales += sales[:30] + [(f"x{i}", "p1", "s1", None) for i in range(3)]        # a merchant and a person share ids
    got = {r.seller_id: r.influence for r in influence.merchant_influence(spark.createDataFrame(sales, SALES)).collect()}
    nodes = sorted({("person", p) for _, _, p, _ in sales} | {("seller", s) for _, s, _, _ in sales})
    at, weight = {n: i for i, n in enumerate(nodes)}, np.zeros((len(nodes), len(nodes)))
    for _, seller, person in {s[:3] for s in sales}:
        a, b = at["person", person], at["seller", seller]
        weight[a, b] += 1
        weight[b, a] += 1
    passed = (weight / weight.sum(1, keepdims=True)).T
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * passed, np.full(len(nodes), 0.15 / len(nodes)))
    assert set(got) == {name for kind, name in nodes if kind == "seller"}
    assert all(score == pytest.approx(exact[at["seller", seller]], rel=1e-3) for seller, score in got.items())


def test_nearest_merchants_across_the_meridian(spark):
    """Made-up places over the whole globe; many merchants share one place, and distances tie."""
    rng = random.Random(6)
    places = [(f"{i:05d}", rng.uniform(-90, 90), rng.choice([rng.uniform(-180, 180), 179.99, -179.99])) for i in range(150)]
    places += [("off", 91.0, 0.0), ("twin", *places[0][1:])]
    shops = [(f"s{i:04d}", rng.choice(["00000", "twin", rng.choice(places)[0]])) for i in range(300)] + [("none", None)]
    buyers = [(p[0],) for p in places] * 2 + [(None,), ("unknown",)]
    got = nearest.nearest_merchants(
        spark.createDataFrame(buyers, "customer_zip_code_prefix string"),
        spark.createDataFrame(shops, "seller_id string, seller_zip_code_prefix string"),
        spark.createDataFrame(places, "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double"), 4)
    at = {name: (math.radians(lat), math.radians(lng)) for name, lat, lng in places if abs(lat) <= 90}

    def distance(a, b):
        half = math.sin((a[0] - b[0]) / 2) ** 2 + math.cos(a[0]) * math.cos(b[0]) * math.sin((a[1] - b[1]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(half))

    expected = {(name, rank, shop) for name, here in at.items() for rank, (_, shop) in enumerate(sorted(
        (round(distance(here, at[p]), 3), s) for s, p in shops if p in at)[:4], 1)}
    assert {(r.customer_zip_code_prefix, r.merchant_rank, r.seller_id) for r in got.collect()} == expected


def test_influence_rounds_send_numbers_for_ids(spark, monkeypatch):
    """Made-up purchases of two people from two merchants."""
    stored = {}
    monkeypatch.setattr(influence, "materialize", lambda df, name: stored.setdefault(name, materialize(df, name))
                        if name != "influence" else materialize(df, name))
    sales = [("o1", "s1", "ann", None), ("o2", "s2", "ann", None), ("o3", "s2", "bob", None)]
    got = {r.seller_id: r.influence for r in influence.merchant_influence(spark.createDataFrame(sales, SALES)).collect()}
    assert set(got) == {"s1", "s2"} and got["s1"] < got["s2"]
    assert stored["shared-links"].count() == 2
    assert "string" not in dict(stored["shared-links"].dtypes).values()
