"""Near-duplicate texts by consistent weighted sampling over word shingles.

A text is the set of its five-word shingles, each weighted by how often it
occurs in the text and how rare it is in the corpus. Two texts are near
duplicates when the weighted Jaccard similarity of these sets is 0.8 or more.

1. Document frequencies. Only frequent shingles weigh less than 1, those in at
   least ``FREQUENT`` of all documents, and there can be no more of them than
   the mean number of shingles per text divided by that share. Two passes find
   them exactly: counts per hash bucket rule out all but a few shingles, which
   are then counted themselves.
2. Sampling. Improved consistent weighted sampling draws shingles so that two
   texts draw the same one with a probability equal to their similarity.
   Samples are grouped into bands; texts that agree on a band are candidates.
3. Verification. In each bucket of a band, all texts are compared with one of
   them: first the one with most exact copies, which edited copies usually stem
   from, then the shortest, to which texts that share a long passage are closest.
   That finds nearly all links with a few comparisons per text. Similarities are
   computed from the whole texts.
4. Rare shingles. Texts whose buckets still hold several classes may be similar
   to each other only. They share 8/9 of the lighter one's weight and 0.8 of the
   heavier one's, so one of the rarest shingles that make up the other 1/9 of the
   first is among those that make up 0.2 of the second. Texts are filed under these
   alone. The first shingle in this order that two texts share leaves them nothing
   in common before it, so the weight from there on limits how similar they can be.
   Only pairs of different classes that this allows to reach 0.8 are compared:
   edited copies that differ too much cost nothing, however many have a passage in
   common.
5. Links join texts into classes. Copies of a text are one node throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.support import MAX_BROADCAST_ROW_IDS, discard, few_rows_at_a_time, numbered_rows, stored, without_rows
from comptoir.operators.graph import connected_components
from comptoir.operators.joins import checked_broadcast, row_count_at_most

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 12, 4
# Share of all documents from which a shingle counts as frequent and weighs less.
FREQUENT = 0.005
# Bits of the hash buckets that count shingles: to find the frequent ones, and to order them by rarity.
COUNT_BITS, ORDER_BITS = 19, 22
# Texts that all others of a rare shingle are compared with in the first round; eight times as many in each that follows.
FIRST_PIVOTS = 8
# Shingles sampled at a time; keeps the arrays of one step in the processor's cache.
SAMPLED_AT_ONCE = 60_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 64-bit hashes of a text's distinct shingles and how often each occurs; a shorter text is one shingle."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").encode().split()), dtype=np.uint64)
    n = max(len(words) - SHINGLE_WORDS + 1, 1)
    hashes = np.zeros(n, dtype=np.uint64)
    for at in range(min(SHINGLE_WORDS, len(words))):
        hashes = (hashes ^ words[at : at + n]) * MIX
        hashes ^= hashes >> np.uint64(29)
    return np.unique(hashes, return_counts=True)


def _bucket(hashes: np.ndarray, bits: int = COUNT_BITS) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def bucket_counts(texts: DataFrame, bits: int) -> DataFrame:
    """(key, n): how many of the texts (text, copies) have shingles in each hash bucket, counted once per shingle."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**bits, dtype=np.int64)
        for batch in batches:
            for text, copies in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                np.add.at(counts, _bucket(shingles(text.as_py())[0], bits), copies)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["key", "n"])

    return texts.select("text", "copies").mapInArrow(few_rows_at_a_time(count_buckets), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and weights of the shingles in at least ``FREQUENT`` of all documents of (text, copies)."""
    spark = texts.sparkSession
    total = texts.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]

    full = bucket_counts(texts, COUNT_BITS)
    possible = np.zeros(2**COUNT_BITS, dtype=bool)
    possible[full.filter(F.col("n") >= FREQUENT * total).toArrow()["key"].to_numpy()] = True
    possible = spark.sparkContext.broadcast(possible)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [h[possible.value[_bucket(h)]] for h in (shingles(t.as_py())[0] for t in batch.column(0))]
            copies = np.repeat(batch.column(1).to_numpy(), [len(h) for h in found])
            keys, at = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *found]), return_inverse=True)
            n = np.bincount(at, weights=copies, minlength=len(keys)).astype(np.int64)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    counted = texts.select("text", "copies").mapInArrow(count_shingles, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    frequent = counted.filter(F.col("n") >= max(2, FREQUENT * total)).toArrow()
    keys, share = frequent["key"].to_numpy().view(np.uint64), frequent["n"].to_numpy() / max(total, 1)
    order = np.argsort(keys)
    # Half of the weight follows the inverse document frequency, from 1 for rare shingles to 0 for those in every document.
    return keys[order], (0.5 + 0.5 * np.log(share[order]) / np.log(FREQUENT)).astype(np.float32)


def weights(hashes: np.ndarray, times: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Weight of each shingle: its occurrences in the text times its rarity in the corpus."""
    keys, rarity = frequent
    result = times.astype(np.float32)
    if len(keys):
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        result *= np.where(keys[at] == hashes, rarity[at], np.float32(1))
    return result


def sample(hashes: np.ndarray, weight: np.ndarray, starts: np.ndarray, samples: int) -> np.ndarray:
    """One row per text and one column per sample: the shingle drawn, with its weight step, as a hash.

    ``starts`` are the first positions of the texts, none of them empty.
    """
    rows = np.repeat(np.arange(len(starts)), np.diff([*starts, len(hashes)]))
    log_weight = np.log(weight)
    drawn = np.empty((len(starts), samples), dtype=np.uint64)
    unit = lambda bits: ((bits & np.uint64(0xFFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-20)
    for j in range(samples):
        first = (hashes ^ np.uint64((j * 0xD6E8FEB86659FD93 + 1) % 2**64)) * MIX
        first ^= first >> np.uint64(32)
        first *= np.uint64(0xD6E8FEB86659FD93)
        second = (first ^ (first >> np.uint64(31))) * MIX
        # r and c follow a gamma distribution of shape 2, b is uniform.
        r = -np.log(unit(first >> np.uint64(4)) * unit(first >> np.uint64(24)))
        c = -np.log(unit(first >> np.uint64(44)) * unit(second >> np.uint64(4)))
        b = unit(second >> np.uint64(24))
        step = np.floor(log_weight / r + b)
        value = np.log(c) - r * (step - b) - r
        least = np.flatnonzero(value == np.minimum.reduceat(value, starts)[rows])
        least = least[np.unique(rows[least], return_index=True)[1]]
        drawn[:, j] = (hashes[least] + step[least].astype(np.int64).view(np.uint64)) * MIX
    return drawn


def text_bands(texts: DataFrame, frequent) -> DataFrame:
    """(node, copies, weight, bands): per text its whole weight and one number per band; equal numbers make two texts candidates."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def signed(nodes: list, copies: list, sets: list) -> pa.RecordBatch:
            hashes, times = (np.concatenate(x) for x in zip(*sets, strict=True))
            starts = np.cumsum([0] + [len(h) for h, _ in sets[:-1]])
            weight = weights(hashes, times, frequent.value)
            drawn = sample(hashes, weight, starts, BANDS * BAND_SAMPLES)
            bands = np.zeros((len(nodes), BANDS), dtype=np.uint64)
            for i in range(BAND_SAMPLES):
                bands = (bands ^ drawn[:, i::BAND_SAMPLES]) * MIX
                bands ^= bands >> np.uint64(32)
            flat = pa.array(bands.view(np.int64).reshape(-1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1, dtype=np.int32) * BANDS), flat)
            total = np.add.reduceat(weight.astype(np.float64), starts)
            return pa.record_batch([pa.array(nodes), pa.array(copies), pa.array(total), lists], names=["node", "copies", "weight", "bands"])

        nodes, copies, sets, size = [], [], [], 0
        for batch in batches:
            for node, n, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                nodes.append(node)
                copies.append(n)
                sets.append(shingles(text.as_py()))
                size += len(sets[-1][0])
                if size >= SAMPLED_AT_ONCE:
                    yield signed(nodes, copies, sets)
                    nodes, copies, sets, size = [], [], [], 0
        if nodes:
            yield signed(nodes, copies, sets)

    return texts.select("node", "copies", "text").mapInArrow(few_rows_at_a_time(sign), "node long, copies long, weight double, bands array<long>")


def some_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``node`` is in ``nodes``, which hold none twice."""
    return texts.join(checked_broadcast(nodes, MAX_BROADCAST_ROW_IDS), "node", "left_semi")


def shared_weight(few: tuple[np.ndarray, np.ndarray], many: tuple[np.ndarray, np.ndarray]) -> float:
    """Weight that two texts have in common, each given as sorted shingles and their weights; quickest with the shorter one first."""
    (hashes, weight), (others, other_weight) = few, many
    at = np.minimum(others.searchsorted(hashes), len(others) - 1)
    return float(np.minimum(weight, other_weight[at])[others[at] == hashes].sum())


def similar_pairs(pairs: DataFrame, texts: DataFrame, frequent) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose texts have a weighted Jaccard similarity of ``SIMILARITY`` or more.

    Texts travel compressed.
    """
    pairs = stored(pairs, "candidate-pairs")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for batch in batches:
            packed = [compressor.compress((t.as_py() or "").encode()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], names=["node", "packed"])

    needed = some_texts(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    whole = stored(needed.select("node", "text").mapInArrow(few_rows_at_a_time(compress), "node long, packed binary"), "candidate-texts")
    sides = [whole.select(F.col("node").alias(k), F.col("packed").alias(f"text_{k}")) for k in "ab"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def weigh(packed: bytes) -> tuple[np.ndarray, np.ndarray, float]:
            hashes, times = shingles(zstandard.decompress(packed).decode())
            weight = weights(hashes, times, frequent.value)
            return hashes, weight, float(weight.sum())

        # A text often meets many others; of long ones, few fit in memory.
        sizes = ((1024, 16_384), (4096, 2048), (math.inf, 64))
        kept = [(below, lru_cache(maxsize=most)(weigh)) for below, most in sizes]
        weighted = lambda packed: next(get for below, get in kept if len(packed) < below)(packed)

        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                one, other = weighted(a.as_py()), weighted(b.as_py())
                shared = shared_weight(*sorted((one[:2], other[:2]), key=lambda text: len(text[0])))
                keep.append(shared >= SIMILARITY * (one[2] + other[2] - shared))
            yield pa.record_batch(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    similar = stored(pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(few_rows_at_a_time(verify), "a long, b long"), "links")
    discard(whole, pairs)
    return similar


def rare_shingles(texts: DataFrame, frequent) -> DataFrame:
    """(node, bucket, first, reach): texts under their rarest shingles, so that any two of similarity ``SIMILARITY`` or more share a bucket.

    In that bucket the lighter text is among the ``first``. All texts take
    shingles in one order, by how often those of the same hash bucket occur in
    ``texts``, until no more than ``SIMILARITY`` of their weight is left; the
    ``first`` are those before no more than 2 s / (1 + s) is left, for a similarity s.
    Two such texts have at least s / (1 + s) of their summed weight in common, all
    of it from their first common shingle on. ``reach`` is the greatest weight
    of another text for which what is left from this shingle on is enough.
    """
    # Any order will do that is the same for all texts, so that the largest counts need no telling apart.
    counts = np.zeros(2**ORDER_BITS, dtype=np.uint16)
    found = bucket_counts(texts, ORDER_BITS).toArrow()
    counts[found["key"].to_numpy()] = np.minimum(found["n"].to_numpy(), 2**16 - 1)
    counts = texts.sparkSession.sparkContext.broadcast(counts)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                hashes, times = shingles(text.as_py())
                weight = weights(hashes, times, frequent.value).astype(np.float64)
                order = np.lexsort([hashes, counts.value[_bucket(hashes, ORDER_BITS)]])
                # A little more than needed, for rounding.
                left_out = [1 - 2 * SIMILARITY / (1 + SIMILARITY) + 1e-6, 1 - SIMILARITY + 1e-6]
                passed, total = np.cumsum(weight[order]), weight.sum()
                first, needed = np.searchsorted(passed, np.array(left_out) * total) + 1
                keys = hashes[order[:needed]].view(np.int64)
                left = (1 + 1e-6) * total - np.concatenate([[0], passed[: len(keys) - 1]])
                reach = (1 + SIMILARITY) / SIMILARITY * left - total
                columns = [np.full(len(keys), node), keys, np.arange(len(keys)) < first, reach]
                yield pa.record_batch([pa.array(c) for c in columns], names=["node", "bucket", "first", "reach"])

    return texts.select("node", "text").mapInArrow(few_rows_at_a_time(file), "node long, bucket long, first boolean, reach double")


def within_reach(filed: DataFrame) -> DataFrame:
    """The rows of ``filed`` (bucket, label, weight, reach, ...) that a text of another label in their bucket may be similar to.

    Such a text reaches their weight, and they reach its. Only the greatest reach
    and the least weight of other labels are looked at, so a few more rows may stay.
    """
    by_label = filed.groupBy("bucket", "label").agg(F.max("reach").alias("reach"), F.min("weight").alias("weight"))
    ends = by_label.groupBy("bucket").agg(F.max(F.struct("reach", "label")).alias("far"), F.min(F.struct("weight", "label")).alias("light"))
    # The label that holds the greatest reach or least weight of a bucket meets the next one.
    next_far = F.max(F.when(F.col("label") != F.col("far.label"), F.col("reach"))).alias("next_far")
    next_light = F.min(F.when(F.col("label") != F.col("light.label"), F.col("weight"))).alias("next_light")
    ends = by_label.join(ends, "bucket").groupBy("bucket", "far", "light").agg(next_far, next_light).filter("next_far IS NOT NULL")
    far = F.when(F.col("label") == F.col("far.label"), F.col("next_far")).otherwise(F.col("far.reach"))
    light = F.when(F.col("label") == F.col("light.label"), F.col("next_light")).otherwise(F.col("light.weight"))
    return filed.join(ends, "bucket").filter((far >= F.col("weight")) & (light <= F.col("reach"))).select(*filed.columns)


class _Classes:
    """Links found so far, and the class of each linked text."""

    def __init__(self, texts: DataFrame, frequent):
        self.texts, self.frequent = texts, frequent
        self.links = self.classes = None

    def compare(self, pairs: DataFrame) -> None:
        """Add the links among candidate pairs (a, b, weight_a, weight_b); texts of too different weight can't be similar."""
        close = F.least("weight_a", "weight_b") >= (SIMILARITY - 1e-6) * F.greatest("weight_a", "weight_b")
        pairs = pairs.filter(close).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        new = similar_pairs(pairs, self.texts, self.frequent)
        if self.classes is None or not new.isEmpty():
            self.links = new if self.links is None else self.links.unionByName(new)
            ends = self.links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("key"))
            self.classes = stored(connected_components(ends.select("node"), ends), "linked-texts")

    def label(self, members: DataFrame) -> DataFrame:
        """``members`` (node, ...) with the class of each, itself if it has no link."""
        if self.classes is None:
            return members.withColumn("label", F.col("node"))
        return members.join(self.classes, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")


def near_duplicate_classes(texts: DataFrame, frequent) -> DataFrame:
    """(node, component): the class of each text of (node, text, copies) that has a near duplicate."""
    found = _Classes(texts, frequent)
    members = stored(text_bands(texts, frequent).select("node", "copies", "weight", F.posexplode("bands").alias("band", "bucket")), "band-members")
    keys = ["band", "bucket"]
    for order in (F.struct("copies", F.xxhash64("node")), F.struct(-F.col("weight"), F.xxhash64("node"))):
        labelled = found.label(members)
        first = F.max(F.struct(order.alias("order"), F.col("node").alias("b"), F.col("weight").alias("weight_b"), F.col("label").alias("b_label"))).alias("first")
        buckets = labelled.groupBy(*keys).agg(first, F.min("label").alias("low"), F.max("label").alias("high"))
        buckets = stored(buckets.filter("low != high").select(*keys, "first.b", "first.weight_b", "first.b_label"), "open-buckets")
        met = stored(labelled.join(buckets, keys).filter("node != b"), "open-members")
        found.compare(met.filter("label != b_label").select(F.col("node").alias("a"), F.col("weight").alias("weight_a"), "b", "weight_b"))
        discard(members, buckets)
        members = met.select("node", "copies", "weight", *keys)
        members.stored_at = met.stored_at

    several = found.label(members).groupBy(*keys).agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    left = stored(members.join(several.select(*keys), keys, "left_semi").select("node", "weight").distinct(), "open-texts")
    if left.isEmpty():
        return found.classes
    filed = stored(rare_shingles(some_texts(texts, left.select("node")), frequent).drop("first").join(left, "node"), "rare-shingles")
    pivots = FIRST_PIVOTS
    while True:
        opened = stored(within_reach(found.label(filed)), "open-members")
        discard(filed)
        if opened.isEmpty():
            return found.classes
        # About ``pivots`` texts of each bucket, or all of a smaller one, meet all others and leave it.
        chosen = F.pmod(F.xxhash64("node", "bucket", F.lit(pivots)), F.lit(2**30)) * F.col("n") < F.lit(pivots * 2**30)
        sizes = opened.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
        dealt = opened.join(sizes, "bucket").withColumn("chosen", (F.col("n") <= pivots) | chosen)
        others = dealt.filter("chosen").select("bucket", F.col("node").alias("b"), F.col("weight").alias("weight_b"), F.col("reach").alias("reach_b"), F.col("label").alias("b_label"))
        met = dealt.join(others, "bucket").filter("label != b_label AND weight <= reach_b AND weight_b <= reach AND (NOT chosen OR node < b)")
        found.compare(met.select(F.col("node").alias("a"), F.col("weight").alias("weight_a"), "b", "weight_b"))
        filed = stored(dealt.filter("NOT chosen").select("node", "weight", "bucket", "reach"), "rare-shingles")
        discard(opened)
        pivots *= 8


def near_duplicate_groups(rows: DataFrame) -> DataFrame:
    """(row_id, doc_id, class_row, class_id, class_size) for rows (row_id, doc_id, text) that have been written.

    ``class_row`` and ``class_id`` are the smallest row_id and doc_id of the class.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("text", F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text")).otherwise(""))
    keyed = stored(rows.select("row_id", "doc_id", F.unhex(F.sha2("text", 256)).alias("key")), "text-keys")
    groups = keyed.groupBy("key").agg(F.min("row_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first"))
    groups = stored(groups, "text-groups")
    of_row = stored(keyed.join(groups.select("key", "node"), "key").select("row_id", "doc_id", "node"), "text-of-row")
    discard(keyed)
    repeated = of_row.filter("row_id != node").select("row_id")
    several = groups.filter("copies > 1").select(F.col("node").alias("row_id"), "copies")
    texts = rows.join(checked_broadcast(repeated, MAX_BROADCAST_ROW_IDS), "row_id", "left_anti")
    texts = texts.join(checked_broadcast(several, MAX_BROADCAST_ROW_IDS), "row_id", "left")
    texts = texts.select(F.col("row_id").alias("node"), "text", F.coalesce("copies", F.lit(1).cast("long")).alias("copies"))
    if not row_count_at_most(repeated, MAX_BROADCAST_ROW_IDS):
        # The joins deal out all texts; once is enough.
        texts = stored(texts, "distinct-texts")
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts))
    classes = near_duplicate_classes(texts, frequent)
    named = stored(groups.join(classes, "node", "left").select("node", "first", "copies", F.coalesce("component", "node").alias("component")), "text-classes")
    sizes = named.groupBy("component").agg(F.min("node").alias("class_row"), F.min("first").alias("class_id"), F.sum("copies").alias("class_size"))
    of_text = stored(named.join(stored(sizes, "class-sizes"), "component").select("node", "class_row", "class_id", "class_size"), "class-of-text")
    return of_row.join(of_text, "node").select("row_id", "doc_id", "class_row", "class_id", "class_size")


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, class_id, class_size) for every document: its class of near duplicates, named by the smallest doc_id.

    Classes are connected: two members may be less similar than 0.8 when
    others lie between them. Equal texts share a class, as do all texts without
    words, NULL included. Repeated rows count each time; rows with a NULL id
    are in their text's class, which is NULL when it has no other id. An empty
    table gives no rows. Other columns are not read.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return near_duplicate_groups(stored(rows, "rows")).select("doc_id", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs``, all columns, with one row of each class of near duplicates: its first.

    Of the texts without words, NULL included, one row stays; an empty table stays empty.
    """
    numbered = numbered_rows(docs)
    found = near_duplicate_groups(numbered.select("row_id", F.col("row_id").alias("doc_id"), F.col("row")[text_col].alias("text")))
    return without_rows(numbered, stored(found.filter("row_id != class_row").select("row_id"), "near-duplicates"))
