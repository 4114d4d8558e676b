"""Physical plans have the intended shape."""

import pytest

from marketlake import jobs
from marketlake.plans import audit
from marketlake.plans.lake import RawLake
from marketlake.sources.raw import read_raw

NO_SLOW_PATH = ["sales_fact", "sales_by_month", "top_products", "top_customers",
                "clean_purchase_lines", "clean_geolocation", "cleaning_audit",
                "seller_customer_distance", "cohort_retention", "product_pairs",
                "quarantine_rejected_lines", "payment_reconciliation"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NO_SLOW_PATH)
def test_no_python_udf_and_no_cartesian(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


@pytest.mark.parametrize("name", ["top_products", "top_customers", "top_sellers",
                                  "repeat_customers", "profile_order_preview"])
def test_top_k_is_take_ordered(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.payment_type_summary(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<order_id:string,payment_sequential:string,payment_type:string" \
        in scan


def test_key_filter_runs_before_the_shuffle(spark, small):
    lines = _plan(jobs.clean_purchases(spark, small)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    key_filter = next(i for i, line in enumerate(lines)
                      if "Filter" in line and "atleastnnonnulls" in line)
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line)
    assert exchange < key_filter < scan


def test_keep_first_limits_rows_on_both_sides_of_the_shuffle(spark, small):
    plan = _plan(jobs.clean_buyers(spark, small))
    lines = plan.splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert len(limits) == 2 and limits[0] < exchange < limits[1]


@pytest.mark.parametrize("name", ["sales_by_city", "top_sellers", "clean_geolocation",
                                  "clean_purchase_lines", "cohort_retention"])
def test_aggregates_combine_before_the_shuffle(spark, small, name):
    # the cleaning jobs return stored tables, so the plan that fills them is read instead
    cleaners = {"clean_geolocation": RawLake.geolocation, "clean_purchase_lines": RawLake.lines}
    df = cleaners[name](RawLake(spark, small)) if name in cleaners else getattr(jobs, name)(spark, small)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_" in plan or "mode(" in plan


@pytest.mark.parametrize("name", ["customer_rfm", "buyer_segments"])
def test_sales_is_built_once_for_people(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "people-" in plan and "purchase_lines" not in plan


@pytest.mark.parametrize("name, joins", [
    ("average_order_value", 0), ("basket_size_distribution", 0), ("top_sellers", 0),
    ("approx_order_value_quantiles", 0), ("sales_by_month", 1), ("seller_monthly_sales", 1),
    ("top_customers", 2)])
def test_reports_join_only_tables_whose_columns_they_use(spark, small, name, joins):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == joins


@pytest.mark.parametrize("name", ["top_sellers", "seller_monthly_sales"])
def test_merchant_totals_are_shuffled_after_combining(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "Exchange hashpartitioning(seller_id" in plan


def test_quarantine_scans_the_lines_once(spark, small):
    plan = _plan(audit.quarantine_lines(read_raw(spark, small, "purchase_lines")))
    assert plan.count("FileScan parquet") == 1


def test_no_broadcast_hints(spark, small):
    plan = jobs.sales_fact(spark, small)._jdf.queryExecution().logical().toString()
    assert "broadcast" not in plan.lower()
