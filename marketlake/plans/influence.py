"""Merchants ranked by how strongly shared buyers lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlake.session import materialize

FOLLOWED = 0.85     # share of a score that is passed along links


def merchant_influence(sales: DataFrame, tolerance: float = 1e-3, most_rounds: int = 200) -> DataFrame:
    """Each merchant's score in the graph of people and the merchants they bought from.

    A link weighs as many purchases as the two have in common.  A node passes 85
    percent of its score along its links by weight, and 15 percent is spread evenly.
    Scores go back and forth between merchants and people until no merchant's
    changes by more than a small part of the tolerance.
    """
    links = materialize(sales.where("customer_unique_id IS NOT NULL").groupBy(
        F.col("customer_unique_id").alias("person"), "seller_id").agg(F.count_distinct("order_id").alias("weight")), "links")
    # both get numbers, which are shorter than ids: every round sends the links between tasks
    people = materialize(links.groupBy("person").agg(
        F.sum("weight").alias("person_total"), F.count(F.lit(1)).alias("merchants")).withColumn(
        "person_no", F.monotonically_increasing_id()), "people")
    merchants = materialize(links.groupBy("seller_id").agg(F.sum("weight").alias("seller_total")).withColumn(
        "seller_no", F.monotonically_increasing_id()), "numbered-merchants")
    weighed = links.join(people, "person").join(merchants, "seller_id").select(
        "person_no", "seller_no", "merchants", (F.col("weight") / F.col("seller_total")).alias("to_person"),
        (F.col("weight") / F.col("person_total")).alias("to_seller"))
    weighed = materialize(weighed, "weighed-links")
    nodes = people.count() + merchants.count()
    spread = (1 - FOLLOWED) / nodes
    # who bought from one merchant only returns to it what it gave, so these people need no links of their own
    alone = weighed.where("merchants = 1").groupBy("seller_no").agg(
        F.count(F.lit(1)).alias("regulars"), F.sum("to_person").alias("returned"))
    shared = materialize(weighed.where("merchants > 1").select("person_no", "seller_no", "to_person", "to_seller"), "shared-links")
    fixed = materialize(merchants.select("seller_no").join(alone, "seller_no", "left").select(
        "seller_no", (spread + FOLLOWED * spread * F.coalesce("regulars", F.lit(0))).alias("own"),
        (1 - FOLLOWED ** 2 * F.coalesce("returned", F.lit(0.0))).alias("kept")), "merchants")
    scores = fixed.select("seller_no", (F.col("own") / F.col("kept")).alias("influence"))
    for done in range(1, most_rounds + 1):
        given = shared.join(scores, "seller_no").groupBy("person_no").agg(
            (spread + FOLLOWED * F.sum(F.col("influence") * F.col("to_person"))).alias("score"))
        received = shared.join(given, "person_no").groupBy("seller_no").agg(
            (FOLLOWED * F.sum(F.col("score") * F.col("to_seller"))).alias("received"))
        new = fixed.join(received, "seller_no", "left").select("seller_no", (
            (F.col("own") + F.coalesce("received", F.lit(0.0))) / F.col("kept")).alias("influence"))
        new = materialize(new, "influence")
        if done % 4 == 0:
            change = new.join(scores.withColumnRenamed("influence", "before"), "seller_no").agg(
                F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()[0]
            if change is None or change < tolerance / 20:
                return merchants.join(new, "seller_no").select("seller_id", "influence")
        scores = new
    raise ArithmeticError(f"scores still change after {most_rounds} rounds")
