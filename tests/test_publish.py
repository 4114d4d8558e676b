"""Published sales on made-up rows, and freight quotes on held-out purchases."""

from collections import defaultdict

from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import publish
from marketlake.plans.lake import RawLake


def _rows(spark, places):
    rows = [(f"o{i}", person, state, city, "2024-01", "toys", 1, 2.0) for i, (person, state, city) in enumerate(places)]
    return spark.createDataFrame(rows, "order_id string, customer_unique_id string, customer_state string, "
                                       "customer_city string, year_month string, product_category_name_en string, "
                                       "quantity long, line_total double")


def test_rare_places_are_generalised_step_by_step(spark):
    places = [("a", "SP", "Big"), ("b", "SP", "Big"), ("b", "SP", "Big"),        # two people: published
              ("c", "SP", "Tiny"), ("d", "SP", None),                            # only the state has two
              ("a", "RJ", "Big"),                                                # a namesake with one person
              ("e", None, "Big"), (None, "SP", "Big")]
    out = publish.publishable_sales(_rows(spark, places), k=2).collect()
    shown = sorted((str(r.state), str(r.city), r.person_ref is None) for r in out)
    assert shown == sorted([("SP", "Big", False)] * 3 + [("SP", "None", False)] * 2
                           + [("None", "None", False)] * 2 + [("None", "None", True)])
    assert len({r.order_ref for r in out}) == len(places) and len({r.person_ref for r in out}) == 6


def test_people_left_without_company_are_left_out(spark):
    alone = _rows(spark, [("a", "SP", "Big"), ("b", "SP", "Big"), ("c", "RJ", "Big"), (None, None, None)])
    assert sorted(str(r.state) for r in publish.publishable_sales(alone, k=2).collect()) == ["None", "SP", "SP"]
    assert publish.publishable_sales(alone.limit(0), k=2).count() == 0


def test_ids_depend_on_the_secret_and_plans_do_not_show_it(spark):
    sales = _rows(spark, [("a", "SP", "Big"), ("a", "SP", "Big")])
    ids = [{r.person_ref for r in publish.publishable_sales(sales, k=1, secret=s).collect()}
           for s in ("one", "one", "two")] + [{r.person_ref for r in publish.publishable_sales(sales, k=1).collect()}]
    assert ids[0] == ids[1] and len(ids[0]) == 1 and len(set.union(*ids)) == 3
    plan = publish.publishable_sales(sales, k=1, secret="made-up-secret")._jdf.queryExecution().toString()
    assert "made-up-secret" not in plan


def test_every_published_place_has_enough_people(spark, odd):
    people = defaultdict(set)
    for r in jobs.publishable_sales(spark, odd).where("person_ref IS NOT NULL").collect():
        people[r.state, r.city].add(r.person_ref)
    assert min(map(len, people.values())) >= 5


def test_freight_quotes_beat_the_median(spark, odd):
    sold = RawLake(spark, odd).sales().where("order_purchase_timestamp IS NOT NULL AND freight_total > 0")
    old = F.col("order_purchase_timestamp") < F.lit("2024-01-01").cast("timestamp_ntz")
    median = sold.where(old).agg(F.median("freight_total")).first()[0]
    quotes = jobs.freight_quotes(spark, odd)
    error, plain, rows, quoted = (
        sold.where(~old).join(quotes, ["order_id", "product_id", "seller_id"], "left")
        .agg(F.avg(F.abs(F.col("freight_quote") - F.col("freight_total"))), F.avg(F.abs(F.col("freight_total") - median)),
             F.count(F.lit(1)), F.count_if(F.col("freight_quote") >= 0)).first())
    assert error <= 0.7 * plain and rows == quoted == quotes.count()
