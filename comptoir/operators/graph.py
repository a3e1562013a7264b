"""Connected components of records linked through shared keys.

Records are linked when they share a *link key* (for addresses: the same
postcode and street, or the same coordinates). No pairs are emitted: each
record is linked to the smallest record of each of its keys, which connects the
same records with at most one link per record and key. Keys of a single record
link nothing and drop out at once.

The links are then rewired until every record points straight at the smallest
record of its component. A round has two steps:

1. the larger end of each link moves on to the smallest neighbour of the
   smaller end;
2. all smaller neighbours of a record, and the record itself, are linked to the
   smallest of them.

Both keep records connected, and the number of rounds grows with the logarithm
of the longest chain, whatever the order of its ids. Smallest neighbours are
grouped minima with map-side partial aggregation, written as a table before
they are joined back, so that adaptive execution can split a record with very
many links between tasks. Each round's links are written under the session's
checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.session import work_path


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star_links(memberships: DataFrame, base: str) -> DataFrame:
    """(high, low): every record of a shared key with the key's smallest record."""
    memberships = _materialize(memberships, f"{base}/memberships")
    keys = memberships.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("last"))
    shared = _materialize(keys.filter(F.col("low") != F.col("last")).select("key", "low"), f"{base}/keys")
    return memberships.join(shared, "key").filter(F.col("node") != F.col("low")).select(F.col("node").alias("high"), "low").distinct()


def _rewired(links: DataFrame, base: str) -> DataFrame:
    """One round: the same components with links that lead further down."""
    both = links.select(F.col("low").alias("node"), F.col("low").alias("near")).unionByName(
        links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    )
    nearest = _materialize(both.groupBy("node").agg(F.min("near").alias("least")), f"{base}/nearest")
    moved = links.join(nearest, links["low"] == nearest["node"]).select("high", F.col("least").alias("low")).distinct()
    moved = _materialize(moved, f"{base}/moved")
    least = _materialize(moved.groupBy("high").agg(F.min("low").alias("least")), f"{base}/least")
    joined = moved.join(least, "high")
    ends = F.explode(F.array("high", "low")).alias("high")
    return joined.select(ends, F.col("least").alias("low")).filter(F.col("high") != F.col("low")).distinct()


def connected_components(
    nodes: DataFrame,
    memberships: DataFrame,
    node_col: str = "node",
    key_col: str = "key",
    work_dir: str | None = None,
) -> DataFrame:
    """Component of every node: the smallest node id reachable through shared keys.

    ``nodes`` has one row per node id in ``node_col``; ``memberships`` has
    (``node_col``, ``key_col``) rows, one per key a node carries. Returns
    (``node_col``, ``component``) with one row per node.
    """
    base = work_dir or work_path(nodes.sparkSession, "components")
    links = _materialize(_star_links(memberships.select(F.col(node_col).alias("node"), F.col(key_col).alias("key")), base), f"{base}/links")
    state, before, round_no = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first(), None, 0
    while state != before:
        round_no += 1
        before = state
        links = _materialize(_rewired(links, f"{base}/round={round_no}"), f"{base}/round={round_no}/links")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    labels = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    all_nodes = nodes.select(F.col(node_col).alias("node")).distinct()
    return all_nodes.join(labels, "node", "left").select(F.col("node").alias(node_col), F.coalesce("component", "node").alias("component"))


def component_sizes(components: DataFrame, component_col: str = "component", name: str = "size") -> DataFrame:
    """Attach to every node the number of nodes in its component.

    The components are written once; sizes are counted with map-side partial
    aggregation and joined back from a table, so that the rows of a giant
    component can be split between tasks.
    """
    base = work_path(components.sparkSession, "component-sizes")
    components = _materialize(components, f"{base}/components")
    sizes = _materialize(components.groupBy(component_col).agg(F.count(F.lit(1)).alias(name)), f"{base}/sizes")
    return components.join(sizes, component_col)
