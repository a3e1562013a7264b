"""Address duplicate groups agree with a brute-force union-find over the same links."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from comptoir.jobs.addresses import address_duplicate_groups
from comptoir.plans.addresses import address_duplicate_groups as duplicate_groups_of
from comptoir.sources.schemas import ADDRESSES
from comptoir.operators.graph import component_sizes, connected_components

PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def norm(text: str | None) -> str:
    return re.sub(" {2,}", " ", (text or "").strip(" ").upper())


def plain(text: str | None) -> float | None:
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if PLAIN.match(t) else None


def brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(list)
    for r in rows:
        parent[r.id_bano] = r.id_bano
        number, street = norm(r.numero_voie), norm(r.nom_voie)
        if r.code_postal is not None and number and street:
            by_key[("s", r.code_postal, number, street)].append(r.id_bano)
        lat, lon = plain(r.latitude), plain(r.longitude)
        if lat is not None and lon is not None and not (lat == 0 and lon == 0):
            by_key[("p", r.latitude, r.longitude)].append(r.id_bano)
    for ids in by_key.values():
        for other in ids[1:]:
            union(ids[0], other)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_groups_match_union_find(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{tables}/addresses.parquet").distinct().collect()
    want = brute_force(rows)
    got = {r.id_bano: (r.group_id, r.group_size) for r in address_duplicate_groups(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("falling", [False, True])
def test_components_follow_long_chains_in_few_rounds(spark, tmp_path, falling):
    # A made-up chain of 500 nodes where consecutive nodes share a key.
    n = 500
    name = lambda i: f"a{(n - 1 - i if falling else i):03d}"
    nodes = spark.createDataFrame([(name(i),) for i in range(n)], "node string")
    links = spark.createDataFrame([(name(i + side), f"k{i}") for i in range(n - 1) for side in (0, 1)], "node string, key string")
    result = {r.node: r.component for r in connected_components(nodes, links, work_dir=str(tmp_path / "work")).collect()}
    assert set(result.values()) == {"a000"} and len(result) == n
    assert len(list((tmp_path / "work").glob("round=*"))) <= 20


def test_hot_key_bridges_and_loners(spark):
    # Made-up graph: a key shared by 40 nodes, a chain through a second key, and loners.
    memberships = [(f"n{i:02d}", "hot") for i in range(40)]
    memberships += [("n39", "bridge"), ("m1", "bridge"), ("m1", "tail"), ("m2", "tail")]
    memberships += [("solo", "own")]
    names = sorted({n for n, _ in memberships} | {"alone"})
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    components = connected_components(nodes, spark.createDataFrame(memberships, "node string, key string"))
    got = {r.node: r.component for r in components.collect()}
    assert {got[f"n{i:02d}"] for i in range(40)} == {"m1"} and got["m2"] == "m1"
    assert got["solo"] == "solo" and got["alone"] == "alone"
    sizes = {r.node: r.size for r in component_sizes(components).collect()}
    assert sizes["n00"] == 42 and sizes["solo"] == 1 and len(sizes) == len(names)


def test_placeholder_coordinate_shared_by_many_addresses(spark):
    # Made-up addresses: 30 share a placeholder coordinate, two pairs share a street, one is alone.
    rows = [(f"P{i:02d}", str(i), f"Rue {i}", f"{10000 + i}", "X", "OSM", "46.0", "2.0") for i in range(30)]
    rows += [("S1", "1", "Rue  du Lac", "01000", "X", "OD", None, None), ("S2", " 1", "RUE DU LAC", "01000", "X", "OD", "0", "0")]
    rows += [("S3", "4", "Place", "02000", "Y", "CAD", "45.1", "1.1"), ("S4", "4", "place", "02000", "Y", "CAD", "45.1", "1.1")]
    rows += [("P00", "0", "Rue 0", "10000", "X", "OSM", "46.0", "2.0"), ("Z9", "", "", None, "Z", None, "46,0", "2")]
    df = spark.createDataFrame(rows, ADDRESSES)
    want = brute_force(df.distinct().collect())
    got = {r.id_bano: (r.group_id, r.group_size) for r in duplicate_groups_of(df).collect()}
    assert got == want
    assert got["P17"] == ("P00", 30) and got["S2"] == ("S1", 2) and got["Z9"] == ("Z9", 1)
