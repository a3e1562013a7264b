"""Nearest places and depot sites, against plain Python over all pairs and small made-up maps."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from comptoir.jobs.addresses import delivery_depots as depots_job
from comptoir.jobs.addresses import order_geocoding
from comptoir.operators.nearest import nearest_places
from comptoir.plans.places import delivery_depots

POINTS, PLACES = "id long, own string, lat double, lon double", "place string, lat double, lon double"


def metres(a, b):
    (lat, lon), (other_lat, other_lon) = a, b
    lat, lon, other_lat, other_lon = map(math.radians, (lat, lon, other_lat, other_lon))
    h = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_nearest_place_anywhere_on_the_globe(spark):
    rng = random.Random(7)
    town = lambda lat, lon, n, width: [(lat + rng.gauss(0, width), lon + rng.gauss(0, width)) for _ in range(n)]
    spots = town(48.8, 2.3, 300, 0.01) + town(-21, 55.4, 100, 0.2) + town(60, 179.9, 20, 0.01) + [(90.0, 12.0), (-89.5, 0.0)]
    places = [(f"p{n}", *spot) for n, spot in enumerate(spots)]
    asked = town(48.8, 2.3, 60, 0.05) + town(60, -179.95, 10, 0.01) + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(80)]
    asked += spots[:20]
    points = [(n, f"p{n % 300}", *spot) for n, spot in enumerate(asked)]
    found = {r["id"]: r for r in nearest_places(spark.createDataFrame(points, POINTS), spark.createDataFrame(places * 2, PLACES)).collect()}
    assert len(found) == len(points)
    for n, own, *spot in points:
        best = min(metres(spot, place[1:]) for place in places if place[0] != own)
        assert found[n]["place"] != own
        assert found[n]["distance_m"] == pytest.approx(best, rel=1e-9, abs=1e-6)


def test_ties_own_places_and_spellings_of_one_position(spark):
    places = spark.createDataFrame([("b", 10.0, 180.0), ("a", 10.0, -180.0), ("c", 10.0, 180.0), ("pole", 90.0, 5.0)], PLACES)
    points = spark.createDataFrame([(1, None, 10.0, 180.0), (2, "a", 10.0, -180.0), (3, "x", 90.0, 100.0), (4, "pole", 89.0, 0.0)], POINTS)
    found = {r["id"]: (r["place"], round(r["distance_m"])) for r in nearest_places(points, places).collect()}
    assert found == {1: ("a", 0), 2: ("b", 0), 3: ("pole", 0), 4: ("a", round(metres((89, 0), (10, 180))))}
    only = nearest_places(points, places.filter("place = 'a'"))
    assert {r["id"]: r["place"] for r in only.collect()} == {1: "a", 2: None, 3: "a", 4: "a"}
    assert {tuple(r) for r in nearest_places(points, places.limit(0)).collect()} == {(n, None, None) for n in range(1, 5)}
    assert nearest_places(points.limit(0), places).count() == 0


def test_few_places_have_a_depot_each(spark):
    orders = spark.createDataFrame([(48.0, 2.0)] * 3 + [(45.0, 5.0), (None, None), (None, 5.0)], "lat double, lon double")
    found = sorted((r["lat"], r["lon"], r["orders"], r["mean_km"]) for r in delivery_depots(orders, k=5).collect())
    assert found == [(45.0, 5.0, 1, 0.0), (48.0, 2.0, 3, 0.0)]
    assert delivery_depots(orders.limit(0)).count() == 0
    [single] = delivery_depots(orders, k=1).collect()
    assert single["orders"] == 4 and metres((single["lat"], single["lon"]), (47.28, 2.79)) < 10_000


def test_depots_are_close_to_the_best_known_sites(spark, tables_dir):
    orders = [(r["lat"], r["lon"]) for r in order_geocoding(spark, tables_dir).filter("lat IS NOT NULL").collect()]
    places, weights = np.unique(np.radians(orders), axis=0, return_counts=True)
    lat, lon = places.T
    sphere = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)

    def angles(sites):
        return 2 * np.arcsin(np.minimum(1, np.sqrt(((sphere[:, None] - sites[None]) ** 2).sum(-1)) / 2))

    rng, best = np.random.default_rng(1), math.inf
    for _ in range(60):
        sites = sphere[rng.integers(len(sphere), size=1)]
        while len(sites) < 10:
            share = weights * angles(sites).min(1) ** 2
            sites = np.vstack([sites, sphere[rng.choice(len(sphere), p=share / share.sum())]])
        for _ in range(40):
            owner = angles(sites).argmin(1)
            sites = np.stack([np.average(sphere[owner == n], axis=0, weights=weights[owner == n]) if (owner == n).any() else sites[n] for n in range(10)])
            sites /= np.linalg.norm(sites, axis=1, keepdims=True)
        best = min(best, (weights * angles(sites).min(1) ** 2).sum())

    depots = depots_job(spark, tables_dir).collect()
    assert [len(depots), sum(d["orders"] for d in depots)] == [10, len(orders)]
    lat, lon = np.radians([(d["lat"], d["lon"]) for d in depots]).T
    found = angles(np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1))
    assert (weights * found.min(1) ** 2).sum() <= 1.1 * best
    for n, depot in enumerate(depots):
        own = found.argmin(1) == n
        assert depot["orders"] == weights[own].sum()
        assert depot["mean_km"] == pytest.approx(np.average(found[own, n], weights=weights[own]) * 6371, rel=1e-6, abs=1e-6)
