"""Sales for outside readers: new ids, and no place that only few people share."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, functions as F

from marketlake.session import materialize

PERSON, STATE, CITY = "customer_unique_id", "customer_state", "customer_city"


def _with_people(people: DataFrame, place: list[str], k: int) -> DataFrame:
    """Places (null is a value) that at least k of the different people share."""
    return (people.select(PERSON, *place).distinct().groupBy(*place).agg(F.count(F.lit(1)).alias("_people"))
            .where(F.col("_people") >= k).select(*(F.col(c).alias(f"_{c}") for c in place), F.lit(True).alias("_shown")))


def _same(place: list[str]) -> Column:
    condition = F.lit(True)
    for c in place:
        condition &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return condition


def generalised_places(people: DataFrame, k: int) -> DataFrame:
    """For each state and city of ``people``: what to publish, and whether to publish at all.

    The city goes where fewer than k people share it, then the state where fewer
    than k people without a published city share that, and then the rows
    themselves if fewer than k people are left without any place.
    """
    cities = _with_people(people.where(F.col(CITY).isNotNull()), [STATE, CITY], k)
    cityless = people.join(cities, _same([STATE, CITY]), "left_anti")
    states = _with_people(cityless.where(F.col(STATE).isNotNull()), [STATE], k)
    placeless = cityless.join(states, _same([STATE]), "left_anti")
    enough = placeless.agg(F.count_distinct(PERSON) >= k).scalar()
    return (people.select(STATE, CITY).distinct()
            .join(cities.withColumnRenamed("_shown", "_city_shown"), _same([STATE, CITY]), "left").drop(f"_{STATE}", f"_{CITY}")
            .join(states.withColumnRenamed("_shown", "_state_shown"), _same([STATE]), "left")
            .select(F.col(STATE).alias(f"_{STATE}"), F.col(CITY).alias(f"_{CITY}"),
                    F.when(F.col("_city_shown") | F.col("_state_shown"), F.col(STATE)).alias("state"),
                    F.when(F.col("_city_shown"), F.col(CITY)).alias("city"),
                    (F.coalesce("_city_shown", "_state_shown", F.lit(False)) | enough).alias("_published")))


def publishable_sales(sales: DataFrame, k: int = 5, secret: str | None = None) -> DataFrame:
    """Sales rows with new ids for purchases and people, and only places that k people share.

    Rows without a person are published without a place.  Ids are keyed hashes:
    equal where the originals are, and not to be recomputed without the secret,
    which is drawn anew for each call unless given.  It reaches the tasks as a
    row of data, so that plans and event logs don't show it.
    """
    spark = sales.sparkSession
    sales = materialize(sales.select("order_id", PERSON, STATE, CITY, "year_month", "product_category_name_en",
                                     "quantity", "line_total"), "sales-to-publish")
    people = materialize(sales.where(F.col(PERSON).isNotNull()).select(PERSON, STATE, CITY).distinct(), "people-places")
    key = spark.createDataFrame([(secret or secrets.token_hex(32),)], "key string").scalar()

    def new_id(column: str) -> Column:
        inner = F.sha2(F.concat(key, F.lit(f":{column}:"), F.col(column)), 256)
        return F.sha2(F.concat(key, inner), 256)

    known = sales.where(F.col(PERSON).isNotNull()).join(
        generalised_places(people, k), _same([STATE, CITY])).where("_published")
    unknown = sales.where(F.col(PERSON).isNull()).select(
        "*", F.lit(None).cast("string").alias("state"), F.lit(None).cast("string").alias("city"))
    rows = known.select(*unknown.columns).unionByName(unknown)
    return rows.select(new_id("order_id").alias("order_ref"), new_id(PERSON).alias("person_ref"), "year_month",
                       "state", "city", F.col("product_category_name_en").alias("category"), "quantity", "line_total")
