"""Exact duplicates by content-defined chunk recipes.

Each text is cut where its own content says so: a rolling hash over the last
32 bytes decides, so equal passages are cut alike wherever they stand. All
chunks go into one table of distinct chunks, where each gets an identifier that
is verified to belong to it alone. A text is then its recipe, the ordered list
of its chunks' identifiers, and texts are equal when their recipes are.

Each task hands on a chunk once, however many copies of a text it reads. After
that only recipes are compared and shuffled, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.support import few_rows_at_a_time, numbered_rows, stored, without_rows

SPACE = b" \t\n\v\f\r"
MIN_CHUNK, MAX_CHUNK = 1024, 65_536
# A cut where the hash's top 11 bits are zero: about every 2 KB.
CUT_SHIFT = np.uint32(32 - 11)
BYTE_HASHES = np.random.RandomState(20).randint(0, 2**32, 256, dtype=np.uint64).astype(np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``; each depends only on the bytes since the previous end."""
    size = len(data)
    if size <= MIN_CHUNK:
        return [size] if size else []
    rolling = BYTE_HASHES[np.frombuffer(data, dtype=np.uint8)]
    for width in (1, 2, 4, 8, 16):
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
    ends, last = [], 0
    for cut in [*(np.flatnonzero(rolling >> CUT_SHIFT == 0) + 1).tolist(), size]:
        while cut - last > MAX_CHUNK:
            last += MAX_CHUNK
            ends.append(last)
        if cut - last >= MIN_CHUNK or (cut == size and cut > last):
            last = cut
            ends.append(cut)
    return ends


def chunk_ids(chunks: list[bytes], seed: int, size: int) -> list[int]:
    """An identifier of ``size`` bytes for each chunk; another seed gives others."""
    salt = seed.to_bytes(8, "little")
    return [int.from_bytes(hashlib.blake2b(c, digest_size=size, salt=salt).digest(), "little", signed=True) for c in chunks]


def text_chunks(text: bytes | None) -> list[bytes]:
    """The chunks of a text without its white space; none for NULL and empty texts."""
    data = (text or b"").translate(None, SPACE)
    ends = chunk_ends(data)
    return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def distinct_chunks(rows: DataFrame, seed: int = 0, id_bytes: int = 8) -> DataFrame:
    """(chunk_id, chunk): every different chunk of all texts, once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = list({chunk for text in batch.column(0).cast(pa.binary()) for chunk in text_chunks(text.as_py())})
            yield pa.record_batch([pa.array(chunk_ids(chunks, seed, id_bytes), pa.int64()), pa.array(chunks, pa.binary())], names=["chunk_id", "chunk"])

    return rows.select("text").mapInArrow(few_rows_at_a_time(cut), "chunk_id long, chunk binary").distinct()


def text_recipes(rows: DataFrame, seed: int = 0, id_bytes: int = 8) -> DataFrame:
    """(row_id, doc_id, n_points, recipe, text_sha256) for rows (row_id, doc_id, text).

    White space does not count: ``recipe`` and ``text_sha256`` describe the
    text without it, ``n_points`` is the length of the original in code points.
    """
    kind = rows.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row_id", "doc_id", "n_points", "recipe", "text_sha256"]
        for batch in batches:
            recipes, digests = [], []
            for text in batch.column(3).cast(pa.binary()):
                chunks = text_chunks(text.as_py())
                recipes.append(chunk_ids(chunks, seed, id_bytes))
                digests.append(hashlib.sha256(b"".join(chunks)).hexdigest())
            yield pa.record_batch([*batch.columns[:3], pa.array(recipes, pa.list_(pa.int64())), pa.array(digests, pa.string())], names=names)

    sized = rows.select("row_id", "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_points"), "text")
    return sized.mapInArrow(few_rows_at_a_time(describe), f"row_id long, doc_id {kind}, n_points long, recipe array<long>, text_sha256 string")


def verified_recipes(rows: DataFrame, id_bytes: int = 8) -> DataFrame:
    """``text_recipes`` with identifiers that no two different chunks share.

    Should two chunks get the same identifier, all are numbered anew with the next seed.
    """
    seed = 0
    while distinct_chunks(rows, seed, id_bytes).groupBy("chunk_id").count().filter("count > 1").count():
        seed += 1
    return stored(text_recipes(rows, seed, id_bytes), "recipes")


def duplicate_groups(rows: DataFrame) -> DataFrame:
    """(row_id, doc_id, keep_row, keep_id, group_size, kept, text_sha256) for rows (row_id, doc_id, text).

    Of equal texts the row with the most code points stays, then the smallest
    doc_id (NULL last), then the smallest row_id; so exactly one row per group
    is kept. NULL and empty texts are equal to each other.
    """
    recipes = verified_recipes(rows)
    best = F.max(F.struct("n_points", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row_id").alias("row"), "doc_id"))
    groups = recipes.groupBy("recipe").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    # Written first, so that the join deals out both sides itself and can split a large group.
    groups = stored(groups, "recipe-groups")
    keep_row = F.bitwise_not("best.row")
    return recipes.join(groups, "recipe").select(
        "row_id", "doc_id", keep_row.alias("keep_row"), F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row_id") == keep_row).alias("kept"), "text_sha256"
    )


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``duplicate_groups`` of a table with an integer id and a text column; one row per row of ``docs``.

    Other columns are not read; an empty table gives no rows.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return duplicate_groups(rows)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns, with one row of each group of equal texts.

    NULL and empty texts form one group; an empty table stays empty.
    """
    numbered = numbered_rows(docs)
    rows = numbered.select("row_id", F.col("row")[id_col].cast("long").alias("doc_id"), F.col("row")[text_col].alias("text"))
    return without_rows(numbered, stored(duplicate_groups(rows).filter("not kept"), "duplicates"))
