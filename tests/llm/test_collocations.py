"""Collocations against plain counting, and the filters' round trips."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from comptoir.llm import collocations

RNG = np.random.RandomState(13)


def plain_collocations(rows: list[tuple], min_count: int, top: int) -> set[tuple]:
    """The same report with dictionaries and exact integers."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = defaultdict(int)
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        scored = []
        for p, a in often.items():
            if inside[p] < a:
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


def made_up_rows(n: int) -> list[tuple]:
    """Texts of few words with set phrases in them, in three languages, and odd rows."""
    words = "mill Stone river boat é wind rain grey old x\x1fy 🙂".split(" ")
    phrases = ["the grey old mill", "rain or shine", "a a a", "by and by and by and by"]
    mark = lambda: str(RNG.choice([" ", "  ", "\t", ", ", ".", "\n", "\r\n", " ! "], p=[0.6, 0.1, 0.1, 0.04, 0.04, 0.04, 0.04, 0.04]))
    text = lambda: "".join(str(RNG.choice(phrases if RNG.rand() < 0.2 else words)) + mark() for _ in range(RNG.randint(0, 60)))
    return [(str(RNG.choice(["en", "fr"])), text()) for _ in range(n)] + [(None, text()) for _ in range(30)] + [("en", None), ("de", ""), ("de", "., ;")]


@pytest.mark.parametrize(("in_memory", "at_once", "top"), [(1_000_000, 3_000_000, 2000), (3, 3_000_000, 2000), (1_000_000, 40, 7)])
def test_collocations_equal_plain_counting(spark, monkeypatch, in_memory, at_once, top):
    monkeypatch.setattr(collocations, "WORDS_IN_MEMORY", in_memory)
    monkeypatch.setattr(collocations, "PHRASES_AT_ONCE", at_once)
    monkeypatch.setattr(collocations, "NUMBERS_AT_ONCE", at_once)
    rows = made_up_rows(300)
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long")
    got = [tuple(r) for r in collocations.find_collocations(df, min_count=6, top=top).collect()]
    want = plain_collocations(rows, 6, top)
    assert len(want) > 20 and len(got) == len(set(got)) and set(got) == want


def test_written_texts_have_short_rows(spark):
    """Readers hold thousands of rows at a time, so long rows would fill their memory."""
    rows = spark.createDataFrame([("en", "one two three, " * 200)] * 100, "lang string, text string")
    known = spark.createDataFrame([("en", "one", 1), ("en", "two", 2), ("en", "three", 3)], "lang string, word string, number long")
    texts = [r.numbers for r in collocations.number_texts(rows, known).collect()]
    assert max(map(len, texts)) <= 2 * collocations.ROW_NUMBERS and all(t[-1] == 0 for t in texts)
    assert sum(t[i : i + 4] == [1, 2, 3, 0] for t in texts for i in range(len(t))) == 100 * 200


def test_tables_without_phrases(spark):
    df = spark.createDataFrame([("en", "one two three"), (None, None)], "lang string, text string")
    assert collocations.find_collocations(df).count() == 0
    assert collocations.find_collocations(df.limit(0)).count() == 0


@pytest.mark.parametrize(("length", "bits"), [(2, 1), (2, 17), (2, 32), (3, 20), (5, 3), (5, 17), (5, 32), (4, 33)])
def test_packed_phrases_and_filters_lose_nothing(length, bits):
    form = collocations.PhraseBits(length, bits)
    numbers = [RNG.randint(0, 2**bits, 5000, dtype=np.int64) for _ in range(length)]
    columns = form.pack(numbers)
    assert all((a == b.astype(np.int64)).all() for a, b in zip(numbers, form.unpack(columns), strict=True))
    assert all(int(c.max()) < 2**w for c, w in zip(columns, form.widths, strict=True))
    columns, counts = collocations._sorted_counts(columns)
    assert counts.sum() == 5000 and len(counts) == len(set(zip(*(n.tolist() for n in numbers), strict=True)))
    width = form.widths[0] - 1
    upper = form.quotient(columns[0], 1)
    for part in (0, 1):
        half = upper == part
        parts = collocations.filter_to_bytes([c[half] for c in columns], counts[half] * 1000, width)
        back, times = collocations.filter_from_bytes(parts, width, part)
        assert all((a[half] == b).all() for a, b in zip(columns, back, strict=True)) and (times == counts[half] * 1000).all()
