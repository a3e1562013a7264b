"""Helpers shared by the corpus operators: written intermediate tables, row numbers, local bindings, word tables."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators.joins import checked_broadcast
from comptoir.session import remove, work_path

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]"
# Rows of 64-bit row numbers that may be sent to every executor (16 MB); more go through a shuffle join.
MAX_BROADCAST_ROW_IDS = 2_000_000
# Rows that a task of the duplicate searches holds as Python objects at a time.
ROWS_AT_ONCE = 1000
_kept: list[DataFrame] | None = None


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage, so that later steps survive lost executors without
    repeating the work, and fixes values that depend on how rows were dealt out.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    if _kept is not None:
        _kept.append(table)
    return table


@contextmanager
def kept_tables() -> Iterator[list[DataFrame]]:
    """The tables that ``stored`` writes meanwhile, for a caller that knows when nothing reads them any more."""
    global _kept
    outer, _kept = _kept, []
    try:
        yield _kept
    finally:
        _kept = outer


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``stored`` wrote and that nothing reads any more."""
    for table in tables:
        remove(table.sparkSession, table.stored_at)


def numbered_rows(df: DataFrame) -> DataFrame:
    """(row_id, row): every row as a struct under a unique number, written once so that the numbers last."""
    return stored(df.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), "rows")


def without_rows(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """The original rows of ``numbered`` but for those whose ``row_id`` is in ``dropped``."""
    dropped = checked_broadcast(dropped.select("row_id"), MAX_BROADCAST_ROW_IDS)
    return numbered.join(dropped, "row_id", "left_anti").select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def few_rows_at_a_time(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``function`` for ``mapInArrow``, given its rows in smaller batches.

    Python workers outlive their tasks and keep the memory that these took at
    their peak, beside whatever the executor does next. Small batches take
    less, and what Arrow still holds at the end goes back to the system.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE))
        pa.default_memory_pool().release_unused()

    return run


class TokenTable(dict):
    """Token ids of each distinct chunk of text, segmented once and then looked up.

    ``encode`` takes a list of chunks and returns the ids of each as
    little-endian 32-bit integers (see ``packed``). The table is emptied when
    its entries take more than about ``max_bytes``, which bounds memory and
    changes no result.
    """

    # Bytes of a dictionary entry, its key and its value, besides their contents.
    ENTRY_BYTES = 180

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], max_bytes: int):
        super().__init__()
        self.encode = encode
        self.max_bytes = max_bytes
        self.bytes = 0

    def learn(self, chunks: list[str]) -> None:
        """Make sure that all ``chunks`` are in the table."""
        new = list(set(filterfalse(self.__contains__, chunks)))
        # A chunk has at most as many ids as bytes; most have far fewer.
        size = sum(map(len, new)) * 2 + self.ENTRY_BYTES * len(new)
        if self.bytes + size > self.max_bytes:
            self.clear()
            self.bytes = 0
            new = list(set(chunks))
        if new:
            self.update(zip(new, self.encode(new), strict=True))
            self.bytes += size

    def ids(self, chunks: list[str]) -> bytes:
        """Ids of the chunks, one after the other."""
        try:
            return b"".join(map(self.__getitem__, chunks))
        except KeyError:
            self.learn(chunks)
            return b"".join(map(self.__getitem__, chunks))


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)
