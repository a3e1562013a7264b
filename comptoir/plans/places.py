"""Where things are: neighbours of new addresses and sites for delivery depots."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.geo import great_circle_m, sphere_point
from comptoir.operators.joins import row_count_at_most
from comptoir.operators.nearest import nearest_places
from comptoir.plans.addresses import USABLE_SQL, coordinates
from comptoir.session import written


def inserted_address_neighbours(addresses: DataFrame, changes: DataFrame) -> DataFrame:
    """Per inserted address with usable coordinates: the nearest address of the dump with another id, and its distance.

    A distance of a few metres hints at an insertion that repeats a known place.
    """
    lat, lon, usable = coordinates()
    position = [lat.alias("lat"), lon.alias("lon")]
    inserted = changes.filter(F.col("change_type") == "I").filter(usable).select("change_id", "id_bano", *position).distinct()
    known = addresses.filter(usable).select(F.col("id_bano").alias("place"), *position)
    found = nearest_places(inserted.select(F.col("change_id").alias("id"), F.col("id_bano").alias("own"), "lat", "lon"), known)
    found = found.select(F.col("id").alias("change_id"), F.col("place").alias("neighbour_id"), "distance_m")
    return inserted.select("change_id", "id_bano").join(found, "change_id")


_POSITION_SQL = """CAST(trim(latitude) AS DOUBLE) AS lat,
  CASE CAST(trim(longitude) AS DOUBLE) WHEN -180 THEN 180 ELSE CAST(trim(longitude) AS DOUBLE) END AS lon"""
INSERTED_ADDRESS_NEIGHBOURS_SQL = f"""
WITH k AS (SELECT DISTINCT id_bano, {_POSITION_SQL} FROM addresses WHERE {USABLE_SQL}),
n AS (SELECT DISTINCT change_id, id_bano, {_POSITION_SQL} FROM address_changes WHERE change_type = 'I' AND {USABLE_SQL}),
d AS (
  SELECT n.change_id, n.id_bano, k.id_bano AS neighbour_id,
         2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(k.lat - n.lat) / 2), 2)
           + cos(radians(n.lat)) * cos(radians(k.lat)) * pow(sin(radians(k.lon - n.lon) / 2), 2)))) AS distance_m
  FROM n LEFT JOIN k ON k.id_bano <> n.id_bano)
SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY distance_m, neighbour_id) = 1
"""


def _by_depot(places: DataFrame, sites: list[tuple[float, float]]) -> DataFrame:
    """``places`` with the number of the nearest of a few sites, counted from 1, and its distance in km."""
    km = [great_circle_m(F.col("lat"), F.col("lon"), F.lit(lat), F.lit(lon)) / 1000 for lat, lon in sites]
    nearest = F.array_min(F.array(*[F.struct(d.alias("km"), F.lit(n).alias("depot")) for n, d in enumerate(km, 1)]))
    return places.withColumn("nearest", nearest).select("lat", "lon", "orders", "nearest.*")


def _position(x: float, y: float, z: float) -> tuple[float, float]:
    """Latitude and longitude in degrees of the direction (x, y, z) from the centre of the globe."""
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def _best_sites(places: DataFrame, k: int, starts: int) -> list[tuple[float, float]]:
    """Centres of the best of several k-means runs, as positions in degrees."""
    points = places.withColumns(sphere_point(F.col("lat"), F.col("lon")))
    if k == 1:
        # KMeans asks for two clusters or more; one has its centre at the mean.
        return [_position(*points.agg(*[F.sum(F.col("orders") * F.col(axis)) for axis in "xyz"]).first())]
    points = points.select(array_to_vector(F.array("x", "y", "z")).alias("features"), F.col("orders").cast("double").alias("weight")).cache()
    models = [KMeans(k=k, seed=seed, maxIter=50, weightCol="weight").fit(points) for seed in range(starts)]
    points.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    return [_position(*centre) for centre in best.clusterCenters()]


def delivery_depots(placed: DataFrame, k: int = 10, starts: int = 8) -> DataFrame:
    """Sites for ``k`` depots close to the orders (lat, lon), with the orders nearest to each and their mean distance.

    K-means over the places of orders, weighted by their number, so that a large
    city is one row. A run may end at a solution that is best only nearby, so the
    best of ``starts`` runs is taken. With no more than ``k`` different places,
    each has its own depot. Orders without a position are left out.
    """
    places = placed.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("orders"))
    places = written(places, "order-places")
    if row_count_at_most(places, k):
        sites = [(row["lat"], row["lon"]) for row in places.collect()]
        if not sites:
            return places.select(F.lit(0).alias("depot"), "lat", "lon", "orders", F.lit(0.0).alias("mean_km"))
    else:
        sites = _best_sites(places, k, starts)
    while True:
        nearest = _by_depot(places, sites)
        used = [row["depot"] for row in nearest.select("depot").distinct().collect()]
        if len(used) == k or row_count_at_most(places, len(used)):
            break
        # Two centres that fell together leave one without orders: it moves to the place that is worst served.
        worst = nearest.orderBy(F.desc(F.col("orders") * F.col("km") * F.col("km")), "lat", "lon").first()
        sites = [sites[n - 1] for n in sorted(used)] + [(worst["lat"], worst["lon"])]
    site = lambda part: F.element_at(F.array(*[F.lit(s[part]) for s in sites]), F.col("depot"))
    per_depot = nearest.groupBy("depot").agg(F.sum("orders").alias("orders"), F.sum(F.col("orders") * F.col("km")).alias("km"))
    return per_depot.select("depot", site(0).alias("lat"), site(1).alias("lon"), "orders", (F.col("km") / F.col("orders")).alias("mean_km"))
