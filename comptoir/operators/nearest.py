"""The nearest of many places to each of many points, however far it is.

The unit sphere lies in a cube that is cut into 8 x 8 x 8 cells, each of them
into 8 x 8 x 8 again, and so on down to cells of six metres. A cell is described
by the box around the places in it. From the whole cube downwards, each point
keeps the cells that may hold its nearest place: those whose box begins no
farther away than the nearest box ends. Dense towns are cut finely, so a point
meets few places however many there are around it, and an empty sea costs a
point no more than a few steps.

All steps are joins on cell numbers, which adaptive execution can split where
very many points share a cell. Cells of the two coarsest levels are broadcast:
the sphere touches at most some 20,000 of them, whatever the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.geo import great_circle_m, sphere_point
from comptoir.session import written

LEVELS, BITS = 7, 3
SIDE = 1 << BITS * LEVELS
BROADCAST_LEVELS = 2
# Squared distances on the unit sphere closer than this may differ by rounding alone (20 cm).
ROUNDING = 1e-15
AXES = ("x", "y", "z")


def _cell(level: int) -> Column:
    """Number of the cell of a level that holds (x, y, z); level 0 is the whole cube."""
    number = F.lit(0).cast("long")
    for axis in AXES:
        step = F.least(F.floor((F.col(axis) + 1) * (SIDE // 2)), F.lit(SIDE - 1)).cast("long")
        number = number * SIDE + F.shiftright(step, BITS * (LEVELS - level))
    return number


def _located(df: DataFrame) -> DataFrame:
    """``df`` with its place on the sphere; positions that have two spellings get one."""
    lon = F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == -180, 180.0).otherwise(F.col("lon"))
    df = df.withColumn("lon", lon)
    return df.withColumns(sphere_point(F.col("lat"), F.col("lon")))


def _squares(distance) -> Column:
    """Sum of the squared ``distance`` along each axis."""
    return sum((F.pow(distance(F.col(f"point.{a}"), F.col(f"low_{a}"), F.col(f"high_{a}")), 2) for a in AXES), F.lit(0.0))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """(id, place, distance_m): the nearest place to each point, ties by the smallest name.

    ``points`` has (id, own, lat, lon), one row per id, where ``own`` names a
    place that doesn't count for the point, or is NULL. ``places`` has (place,
    lat, lon); repeated rows don't matter. Every point gives one row; place and
    distance are NULL when no place counts. Positions are in degrees and not NULL.
    """
    # Of places at one position the two first names suffice: one of them is not the point's own.
    first = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("place"))
    known = _located(places.select("place", "lat", "lon")).distinct().withColumn("n", first).filter("n <= 2").drop("n")
    known = written(known.withColumn("name", F.xxhash64("place")), "places")

    located = _located(points.select("id", "own", "lat", "lon"))
    # Computed, not a literal: joined to a constant, every point would be paired in a nested loop.
    open_cells = located.select(F.struct("*").alias("point"), _cell(0).alias("cell"))
    for level in range(1, LEVELS + 1):
        ends = [end(axis).alias(f"{name}_{axis}") for axis in AXES for name, end in (("low", F.min), ("high", F.max))]
        names = [F.min("name").alias("least_name"), F.max("name").alias("last_name")]
        boxes = known.groupBy(_cell(level - 1).alias("cell"), _cell(level).alias("inner")).agg(*ends, *names)
        if level <= BROADCAST_LEVELS:
            boxes = F.broadcast(boxes)
        begins = _squares(lambda at, low, high: F.greatest(low - at, at - high, F.lit(0.0)))
        ends_at = _squares(lambda at, low, high: F.greatest(F.abs(at - low), F.abs(at - high)))
        # A box with nothing but the point's own place promises no neighbour.
        own = F.xxhash64("point.own")
        promised = F.when(~((F.col("least_name") == own) & (F.col("last_name") == own)), ends_at)
        met = open_cells.join(boxes, "cell").select("point", F.struct("inner", begins.alias("begins")).alias("box"), promised.alias("promised"))
        met = met.groupBy("point").agg(F.collect_list("box").alias("boxes"), F.coalesce(F.min("promised"), F.lit(4.0)).alias("limit"))
        near = F.filter("boxes", lambda box: box["begins"] <= F.col("limit") * (1 + 1e-9) + ROUNDING)
        open_cells = met.select("point", F.explode(near).alias("box")).select("point", F.col("box.inner").alias("cell"))

    candidates = open_cells.join(known.withColumn("cell", _cell(LEVELS)), "cell").filter(~F.col("place").eqNullSafe(F.col("point.own")))
    distance = great_circle_m(F.col("point.lat"), F.col("point.lon"), F.col("lat"), F.col("lon"))
    found = candidates.groupBy(F.col("point.id").alias("id")).agg(F.min(F.struct(distance.alias("distance_m"), "place")).alias("nearest"))
    return points.select("id").join(found, "id", "left").select("id", "nearest.place", "nearest.distance_m")
