"""The merchants nearest to every place where buyers live.

Places lie on the unit sphere in space, where neither the 180th meridian nor the
poles are special.  Merchants are counted in a grid of cubes that is refined step
by step: each place keeps only the cubes that can hold one of its nearest
merchants, and looks into the smaller cubes within them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlake.operators.aggregate import rank_within
from marketlake.plans import clean
from marketlake.plans.geo import EARTH_RADIUS_KM, haversine_km
from marketlake.session import materialize

AXES = ("x", "y", "z")
LEVELS = (2, 4, 6, 8, 10, 12)           # cubes have an edge of 2 / 2^level; the last is about 3 km
ROUNDING = 0.002 / EARTH_RADIUS_KM      # distances are ranked in metres, so a little farther may still tie


def _on_sphere(points: DataFrame) -> DataFrame:
    """Points with their place in space; those off the map are left out."""
    return points.where("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180").select(
        "*", F.expr("cos(radians(lat)) * cos(radians(lng))").alias("x"),
        F.expr("cos(radians(lat)) * sin(radians(lng))").alias("y"), F.expr("sin(radians(lat))").alias("z"))


def _cube(level: int, name: str) -> list[Column]:
    return [F.floor((F.col(a) + 1) * 2 ** (level - 1)).alias(f"{name}_{a}") for a in AXES]


def _distance(parts: list[Column]) -> Column:
    return F.sqrt(sum(part * part for part in parts))


def nearest_merchants(buyers: DataFrame, merchants: DataFrame, geo: DataFrame, k: int = 5) -> DataFrame:
    """For each postal prefix of buyers, the k nearest merchants by rounded distance, then seller_id."""
    centres = geo.select(F.col("geolocation_zip_code_prefix").alias("prefix"), F.col("geolocation_lat").alias("lat"),
                         F.col("geolocation_lng").alias("lng"))
    places = materialize(_on_sphere(buyers.select(F.col("customer_zip_code_prefix").alias("prefix")).distinct()
                                    .join(centres, "prefix")), "buyer-places")
    # merchants of one prefix are equally far from everywhere, so only its first k can be wanted
    shops = rank_within(merchants.select("seller_id", F.col("seller_zip_code_prefix").alias("prefix")).where("prefix IS NOT NULL"),
                        ["prefix"], [F.col("seller_id")], k).groupBy("prefix").agg(F.collect_list("seller_id").alias("sellers"))
    shops = materialize(_on_sphere(shops.join(centres, "prefix")), "merchant-places")

    near: DataFrame | None = None
    for above, level in zip((None, *LEVELS), LEVELS):
        cubes = shops.groupBy(*_cube(level, "own"), *(_cube(above, "outer") if above else [])).agg(
            F.sum(F.size("sellers")).alias("held"),
            *(f(a).alias(f"{n}_{a}") for a in AXES for f, n in ((F.min, "low"), (F.max, "high"))))
        if near is None:     # at most 4 x 4 x 4 cubes
            pairs = places.select("prefix", *AXES).join(F.broadcast(cubes))
        else:
            pairs = near.join(cubes, [f"outer_{a}" for a in AXES])
        least = _distance([F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) for a in AXES])
        most = _distance([F.greatest(F.abs(F.col(a) - F.col(f"low_{a}")), F.abs(F.col(a) - F.col(f"high_{a}"))) for a in AXES])
        measured = pairs.withColumn("least", least).withColumn("most", most)
        surely = measured.withColumn("within", F.sum("held").over(Window.partitionBy("prefix").orderBy("most")))
        # k merchants are no farther than this
        reach = F.min(F.when(F.col("within") >= k, F.col("most"))).over(Window.partitionBy("prefix"))
        kept = surely.withColumn("reach", reach).where(F.col("reach").isNull() | (F.col("least") <= F.col("reach") + ROUNDING))
        near = materialize(kept.select("prefix", *AXES, *(F.col(f"own_{a}").alias(f"outer_{a}") for a in AXES)), "near-cubes")

    inside = shops.select(*_cube(LEVELS[-1], "outer"), F.col("lat").alias("shop_lat"), F.col("lng").alias("shop_lng"), "sellers")
    found = (near.drop(*AXES).join(inside, [f"outer_{a}" for a in AXES]).join(places.select("prefix", "lat", "lng"), "prefix")
             .select("prefix", haversine_km("lat", "lng", "shop_lat", "shop_lng").alias("distance_km"),
                     F.explode("sellers").alias("seller_id")))
    return rank_within(found, ["prefix"], [F.round("distance_km", 3), F.col("seller_id")], k, "merchant_rank").select(
        F.col("prefix").alias("customer_zip_code_prefix"), "merchant_rank", "seller_id", "distance_km")


# ---- SQL twin (DuckDB), over the raw tables registered as views ----

NEAREST_MERCHANTS_SQL = f"""
WITH centres AS (
  SELECT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng
  FROM ({clean.CLEAN_GEOLOCATION_SQL})
  WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180),
places AS (SELECT DISTINCT prefix, lat, lng FROM ({clean.CLEAN_BUYERS_SQL}) JOIN centres ON prefix = customer_zip_code_prefix),
shops AS (SELECT seller_id, lat, lng FROM ({clean.CLEAN_MERCHANTS_SQL}) JOIN centres ON prefix = seller_zip_code_prefix),
pairs AS (
  SELECT p.prefix, s.seller_id,
         2 * {EARTH_RADIUS_KM} * asin(sqrt(pow(sin(radians(p.lat - s.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(p.lng - s.lng) / 2), 2))) AS distance_km
  FROM places p CROSS JOIN shops s)
SELECT prefix AS customer_zip_code_prefix,
       row_number() OVER (PARTITION BY prefix ORDER BY round(distance_km, 3), seller_id) AS merchant_rank,
       seller_id, distance_km
FROM pairs QUALIFY merchant_rank <= 5"""
