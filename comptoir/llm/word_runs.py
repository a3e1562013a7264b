"""Stretches of text that repeat themselves: the same words over and over, with any period.

A run is a stretch of words in which words ``q`` apart are equal, at least four
periods and six words long, and not part of a longer one of that period.

Seed and extend. A run of period q overlaps itself, q words further on, in 3q
words or more. So for periods from w to 2w - 1 the index holds all grams of 3w
words, and a run shows as grams whose last occurrence in the same text lies one
period back. From such a pair the match is extended along its diagonal, word by
word in both directions. A table of how far each lag has been covered skips the
other pairs of the same match. Grams are named exactly, by pairing the names of
shorter ones, not by a hash; when none of a length occurs twice, no longer one
does, and the search ends. Only the nearest occurrence is paired with each gram,
so that the work grows as n log n, however often a word repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PERIODS, MIN_WORDS = 4, 6
RUN = "struct<start:long,length:long,period:long>"
# Characters of text returned in one batch.
BATCH_CHARS = 16_000_000


def _named(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal numbers for equal pairs, the positions in order of these numbers, and whether each equals the one before."""
    keys = left * (int(right.max(initial=0)) + 1) + right
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = np.zeros(len(keys), dtype=bool)
    same[1:] = ordered[1:] == ordered[:-1]
    names = np.empty(len(keys), dtype=np.int64)
    names[order] = np.cumsum(~same)
    return names, order, same


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, by start and period; the period is the smallest that fits."""
    numbers: dict = {}
    grams = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    found: dict[tuple[int, int], int] = {}
    width = 1
    while 3 * width < len(words):
        double, _, repeats = _named(grams[: len(grams) - width], grams[width:])
        if not repeats.any():
            break
        _, order, repeats = _named(double[: len(double) - width], grams[2 * width :])
        if not repeats.any():
            break
        at = np.flatnonzero(repeats)
        lags = order[at] - order[at - 1]
        near = (lags >= width) & (lags < 2 * width)
        covered: dict[int, int] = {}
        for seed, lag in sorted(zip(order[at[near]].tolist(), lags[near].tolist(), strict=True)):
            if seed < covered.get(lag, 0):
                continue
            start, end = seed, seed + 3 * width
            while start > lag and words[start - 1] == words[start - 1 - lag]:
                start -= 1
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            covered[lag] = end
            if end - start + lag >= max(MIN_WORDS, MIN_PERIODS * lag):
                # Smaller periods were found first; a multiple of one fits the same stretch.
                found.setdefault((start - lag, end), lag)
        grams, width = double, 2 * width
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def text_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, strongest, collapsed) for every row of ``docs``.

    ``runs`` are (start, length, period) in words, by start and period;
    ``strongest`` is the one with most periods, then the first, then that of
    the smallest period, and NULL without runs. ``collapsed`` is the text with
    its words joined by single spaces and each run cut to its first period.
    Words are separated by ASCII white space. NULL and empty texts have no
    runs and collapse to ''; repeated rows and NULL ids are kept; an empty
    table gives no rows. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = ["start", "length", "period"]
    run = pa.struct([(n, pa.int64()) for n in names])
    record = lambda r: dict(zip(names, r, strict=True))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, runs, strongest, texts = 0, 0, [], [], []

            def taken(end: int) -> pa.RecordBatch:
                columns = [batch.column(0).slice(first, end - first), pa.array(runs, pa.list_(run)), pa.array(strongest, run), pa.array(texts, pa.binary()).cast(pa.string())]
                return pa.record_batch(columns, names=["doc_id", "runs", "strongest", "collapsed"])

            for row, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").encode().split()
                found = find_runs(words)
                best = min(found, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
                runs.append([record(r) for r in found])
                strongest.append(best and record(best))
                texts.append(collapsed(words, found))
                size += len(texts[-1])
                if size >= BATCH_CHARS:
                    yield taken(row + 1)
                    first, size, runs, strongest, texts = row + 1, 0, [], [], []
            yield taken(batch.num_rows)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, runs array<{RUN}>, strongest {RUN}, collapsed string")
