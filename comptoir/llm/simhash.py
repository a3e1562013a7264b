"""Near duplicates by 64-bit fingerprints that differ in a few bits.

Each bit of a text's fingerprint is the majority of that bit over the hashes of
all its three-word shingles, so texts that share most shingles get fingerprints
that differ in few bits. Fingerprints are linked when they differ in three bits
or fewer, and links join them into components.

Pigeonhole blocks. Three differing bits touch at most three of the six segments
of a fingerprint, so a close pair agrees on the three others. Each fingerprint is
filed under every choice of three segments; only members of one block are
compared, by Hamming distance. A block is compared in one task and gives links
that keep it connected, at most one per member, never all of its pairs. Blocks
with more than ``CROWDED`` different fingerprints are too large for that: their
members are filed again under every choice of 13 of their 16 hexadecimal digits,
which close pairs share as well. Such a block can't hold more than 4096. Equal
fingerprints are one node throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.support import discard, stored
from comptoir.operators.graph import connected_components
from comptoir.operators.joins import checked_broadcast

SHINGLE_WORDS, SEED = 3, 42
MAX_BITS = 3
SEGMENTS = (11, 11, 11, 11, 10, 10)
DIGITS = (4,) * 16
# Different fingerprints of one block that a single task compares with each other.
CROWDED = 20_000
# Comparisons, and hashes split into bits, at a time.
AT_ONCE = 1_000_000


def fingerprint(text: str | None) -> int:
    """Fingerprint of a text, A-Z in lower case; 0 without words. Fewer than three words are one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False)) if len(words) >= SHINGLE_WORDS else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), AT_ONCE // 16):
        part = hashes[at : at + AT_ONCE // 16]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def text_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) for every row; fingerprints are signed 64-bit integers."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(sign, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def block_masks(widths: tuple[int, ...]) -> list[int]:
    """Masks, as signed 64-bit integers, that each leave out ``MAX_BITS`` of the segments of these widths."""
    ends = np.cumsum(widths).tolist()
    segments = [(1 << end) - (1 << (end - width)) for width, end in zip(widths, ends, strict=True)]
    return [m - 2**64 if m >> 63 else m for m in (sum(kept) for kept in combinations(segments, len(widths) - MAX_BITS))]


def in_blocks(fingerprints: DataFrame, widths: tuple[int, ...]) -> DataFrame:
    """(fingerprint, mask, block): each fingerprint under every mask of ``block_masks``."""
    filed = fingerprints.select("fingerprint", F.explode(F.array(*map(F.lit, block_masks(widths)))).alias("mask"))
    return filed.withColumn("block", F.col("fingerprint").bitwiseAND(F.col("mask")))


def connecting_links(members: np.ndarray) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Per group of fingerprints that close pairs connect: its other members, and one of it."""
    left = members
    while len(left) > 1:
        first, left = left[0], left[1:]
        reached = np.array([first])
        while len(reached) and len(left):
            near = np.zeros(len(left), dtype=bool)
            step = max(1, AT_ONCE // len(left))
            for at in range(0, len(reached), step):
                near |= (np.bitwise_count(reached[at : at + step, None] ^ left) <= MAX_BITS).any(axis=0)
            reached, left = left[near], left[~near]
            if len(reached):
                yield reached, first


def block_links(blocks: DataFrame) -> DataFrame:
    """(node, key): links within the blocks (members array<long>), both ends as fingerprints."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, keys = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)]
            for members in batch.column(0):
                for others, first in connecting_links(np.sort(members.values.to_numpy().view(np.uint64))):
                    nodes.append(others)
                    keys.append(np.full(len(others), first))
            columns = [pa.array(np.concatenate(c).view(np.int64)) for c in (nodes, keys)]
            yield pa.record_batch(columns, names=["node", "key"])

    return blocks.select("members").mapInArrow(link, "node long, key long").distinct()


def close_links(fingerprints: DataFrame) -> DataFrame:
    """(node, key): links that connect all fingerprints of the column which differ in ``MAX_BITS`` or fewer; no row twice."""
    filed = in_blocks(fingerprints, SEGMENTS)
    crowded = stored(filed.groupBy("mask", "block").count().filter(F.col("count") > CROWDED).drop("count"), "crowded-blocks")
    gathered = lambda members: members.groupBy("mask", "block").agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1)
    if crowded.isEmpty():
        return block_links(gathered(filed))
    known = checked_broadcast(crowded)
    again = stored(filed.join(known, ["mask", "block"], "left_semi").select("fingerprint").distinct(), "crowded-fingerprints")
    finer = gathered(in_blocks(again, DIGITS))
    return block_links(gathered(filed.join(known, ["mask", "block"], "left_anti")).unionByName(finer))


def fingerprint_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that close fingerprints reach,
    the row's own included. Texts without words, NULL included, have
    fingerprint 0 and are linked like any other. Repeated rows are kept; a row
    with a NULL id gets its component, which is NULL when no row in it has an
    id; an empty table gives no rows. Other columns are not read.
    """
    signed = stored(text_fingerprints(docs, id_col, text_col), "fingerprints")
    nodes = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = stored(close_links(nodes.select("fingerprint")), "fingerprint-links")
    ends = links.select(F.explode(F.array("node", "key")).alias("node"), "key")
    linked = stored(connected_components(ends.select("node"), ends).withColumnRenamed("node", "fingerprint"), "linked-fingerprints")
    # Written before each join, so that rows of one fingerprint or component can be split between tasks.
    joined = stored(nodes.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-components")
    firsts = stored(joined.groupBy("component").agg(F.min("first").alias("component_id")), "component-ids")
    named = stored(joined.join(firsts, "component").select("fingerprint", "component_id"), "named-fingerprints")
    discard(nodes, links, linked, joined, firsts)
    return signed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
