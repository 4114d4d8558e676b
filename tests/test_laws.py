"""Relations that must hold between jobs, on the small and odd tables."""

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import reports
from marketlake.plans.lake import RawLake


@pytest.fixture(scope="module", params=["small", "odd"])
def lake(request, spark):
    return RawLake(spark, request.getfixturevalue(request.param))


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_sales_totals_agree(lake):
    sales = lake.sales().cache()
    total = _total(sales, "line_total")
    orders = sales.select("order_id").distinct().count()
    by_month = reports.sales_by_month(sales)
    assert _total(by_month, "total_sales") == pytest.approx(total)
    assert _total(reports.sales_by_category(sales), "total_sales") == pytest.approx(total)
    assert _total(reports.sales_by_city(sales), "total_sales") == pytest.approx(total)
    assert _total(by_month, "order_count") == orders
    assert reports.average_order_value(sales).first().order_count == orders
    assert _total(reports.basket_size_distribution(sales), "order_count") == orders
    units = lake.lines().join(sales.select("order_id").distinct(), "order_id", "left_semi") \
        .where(F.col("order_item_id").isNotNull()).count()
    assert _total(reports.sales_by_category(sales), "units") == units


def test_joins_keep_row_counts(lake):
    assert lake.order_customers().count() == lake.purchases().count()
    assert lake.sales().count() == lake.order_products().count()


def test_repeat_customers_is_filtered_top_customers(lake):
    sales = lake.sales()
    top = [tuple(r) for r in reports.customer_totals(sales)
           .where("order_count >= 2").orderBy(*reports.customer_order()).limit(10).collect()]
    assert [tuple(r) for r in reports.repeat_customers(sales).collect()] == top


def test_orders_without_items_law(spark, lake):
    without = jobs.orders_without_items(spark, lake.root).count()
    in_sales = lake.sales().select("order_id").join(lake.purchases(), "order_id",
                                                    "left_semi").distinct().count()
    assert lake.purchases().count() - without == in_sales


def test_cleaning_audit_law(spark, lake):
    audit = {r.table_name: r for r in jobs.cleaning_audit(spark, lake.root).collect()}
    outputs = {"buyers": lake.buyers(), "merchants": lake.merchants(),
               "purchases": lake.purchases(), "purchase_lines": lake.lines(),
               "payments": lake.payments(), "reviews": lake.reviews(),
               "category_names": lake.category_names(), "products": lake.products(),
               "geo_points": lake.geolocation()}
    for name, out in outputs.items():
        r = audit[name]
        assert r.rows_in - r.exact_repeats - r.null_keys - r.later_repeats - r.bad_measure \
            == r.rows_out == out.count(), name
        assert r.rows_in == lake.raw(name).count()


def test_quarantine_plus_clean_is_raw(spark, lake):
    quarantined = jobs.quarantine_rejected_lines(spark, lake.root).count()
    assert quarantined + lake.lines().count() == lake.raw("purchase_lines").count()


def test_payment_reconciliation_sums(spark, lake):
    rec = jobs.payment_reconciliation(spark, lake.root)
    paid = _total(lake.payments(), "payment_value")
    charged = _total(lake.sales(), "line_total") + _total(lake.sales(), "freight_total")
    assert _total(rec, "difference") == pytest.approx(paid - charged)


def test_partitioning_does_not_change_results(spark, lake):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([tuple(round(x, 6) if isinstance(x, float) else x for x in r)
                            for r in jobs.top_customers(spark, lake.root).collect()]
                           + [tuple(r) for r in jobs.clean_purchases(spark, lake.root)
                              .orderBy("order_id").collect()])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_results_do_not_depend_on_session_zone(spark, small):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            # double sums may differ in the last bits with summation order
            results.append([sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r)
                                    for r in getattr(jobs, name)(spark, small).collect()),
                                   key=lambda r: tuple((x is None, str(x)) for x in r))
                            for name in ("clean_purchases", "sales_by_month", "customer_rfm",
                                         "delivery_time_by_state")])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
