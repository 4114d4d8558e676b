"""The model layer and reports on a small hand-written case (made-up rows).

It covers a repeated unit, a purchase with two merchants, a cancelled
purchase, a purchase with no lines (o4), a line whose product is missing
(p9) and a line whose purchase is missing (o9).
"""

import datetime as dt

import pytest

from marketlake.plans import model, reports
from marketlake.plans.clean import PRODUCT_SIZES, PURCHASE_TIMES


@pytest.fixture(scope="module")
def sales(spark):
    buyers = spark.createDataFrame(
        [("c1", "u1", None, "Recife", "PE", "BR-PE"), ("c2", "u1", None, "Natal", "RN", "BR-RN"),
         ("c3", "u2", None, "Recife", "PE", "BR-PE")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string, customer_location_code string")
    times = ", ".join(f"{c} timestamp_ntz" for c in PURCHASE_TIMES)
    purchases = spark.createDataFrame(
        [(o, c, s, dt.datetime(*d), None, None, None, None) for o, c, s, d in [
            ("o1", "c1", "delivered", (2018, 1, 5)), ("o2", "c2", "canceled", (2018, 3, 9)),
            ("o3", "c3", "delivered", (2018, 1, 20)), ("o4", "c3", "created", (2018, 2, 1))]],
        f"order_id string, customer_id string, order_status string, {times}")
    sizes = ", ".join(f"{c} bigint" for c in PRODUCT_SIZES)
    products = spark.createDataFrame(
        [("p1", "brinquedos", *[None] * 7, "toys"), ("p2", "x", *[None] * 7, "unknown")],
        f"product_id string, product_category_name string, {sizes}, "
        "product_category_name_en string")
    merchants = spark.createDataFrame(
        [("s1", None, None, None, None), ("s2", None, None, None, None)],
        "seller_id string, seller_zip_code_prefix string, seller_city string, "
        "seller_state string, seller_location_code string")
    lines = spark.createDataFrame(
        [(o, i, p, s, None, float(pr), None) for o, i, p, s, pr in [
            ("o1", 1, "p1", "s1", 10), ("o1", 2, "p1", "s1", 10), ("o1", 3, "p2", "s2", 5),
            ("o2", 1, "p1", "s2", 12), ("o3", 1, "p9", "s1", 40), ("o9", 1, "p2", "s1", 3)]],
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double")
    return model.sales_fact(model.order_products(lines, products),
                            model.order_customers(purchases, buyers), merchants).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_shape(sales):
    assert sales.count() == 5
    assert sales.agg({"line_total": "sum"}).first()[0] == 80.0


def test_sales_by_city(sales):
    assert rows(reports.sales_by_city(sales)) == [("Recife", 65.0, 2), ("Natal", 12.0, 1),
                                                  (None, 3.0, 1)]


def test_top_products(sales):
    assert rows(reports.top_products(sales)) == [("p1", "toys", 3, 32.0),
                                                 ("p2", "unknown", 2, 8.0), ("p9", None, 1, 40.0)]


def test_top_and_repeat_customers(sales):
    assert rows(reports.top_customers(sales)) == [("u1", 2, 37.0), ("u2", 1, 40.0),
                                                  (None, 1, 3.0)]
    assert rows(reports.repeat_customers(sales)) == [("u1", 2, 37.0)]


def test_sales_by_month_and_category(sales):
    assert rows(reports.sales_by_month(sales)) == [(None, 3.0, 1), ("2018-01", 65.0, 2),
                                                   ("2018-03", 12.0, 1)]
    assert rows(reports.sales_by_category(sales)) == [(None, 40.0, 1), ("toys", 32.0, 3),
                                                      ("unknown", 8.0, 2)]


def test_average_order_value_and_sellers(sales):
    assert rows(reports.average_order_value(sales)) == [(20.0, 4)]
    assert rows(reports.top_sellers(sales)) == [("s1", 63.0, 4, 3), ("s2", 17.0, 2, 2)]


def test_average_order_value_empty(spark, sales):
    assert reports.average_order_value(sales.limit(0)).count() == 0


def test_line_total_with_missing_item_number(spark):
    lines = spark.createDataFrame(
        [("o1", 1, "p", "s", None, 10.0, None), ("o1", None, "p", "s", None, 10.0, None),
         ("o1", 2, "p", "s", None, 10.01, None)],
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double")
    r = model.rollup_lines(lines).first()
    assert r.quantity == 2 and r.freight_total == 0.0
    assert abs(r.line_total - 20.006667) < 1e-6
