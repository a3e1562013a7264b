"""Runs of repeated words against a search of every start and period."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from comptoir.llm import word_runs

RNG = np.random.RandomState(11)


def every_run(words: list) -> list[tuple[int, int, int]]:
    """All runs, by trying each period over the whole text."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at - period, end), period)
            at = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def test_runs_equal_a_search_of_every_period():
    for trial in range(1500):
        words: list[int] = []
        while len(words) < RNG.randint(0, 160):
            # Few different words, and pieces repeated whole or in part, give runs within and beside runs.
            piece = RNG.randint(0, RNG.choice([2, 3, 30]), RNG.randint(1, 14)).tolist()
            words += (piece * 9)[: RNG.randint(1, 7 * len(piece))]
        assert word_runs.find_runs(words) == every_run(words), words


def test_a_period_whose_words_all_occur_twice():
    # No gram of fewer words than the period occurs once in it.
    period = [0, 1, 2, 0, 2, 1, 1, 0, 0, 2, 2, 1]
    assert word_runs.find_runs([9, *period * 5, 8]) == [(1, 60, 12)]


def test_one_word_a_million_times():
    assert word_runs.find_runs([b"a"] * 1_000_000) == [(0, 1_000_000, 1)]


def test_texts_with_odd_rows(spark):
    # Made-up texts; the extra column has the name of a result.
    texts = [None, "", " \n", "one two", "no no no no no no\tstop", "no no no no no", "x a b a b\na b a b y", "a b c " * 5, "a a " * 6]
    rows = [(None if n == 1 else n, t, "x") for n, t in enumerate(texts)] + [(4, texts[4], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed) for r in word_runs.text_runs(df).collect()]
    no = (4, [(0, 6, 1)], (0, 6, 1), "no stop")
    want = [(0, [], None, ""), (None, [], None, ""), (2, [], None, ""), (3, [], None, "one two"), no, (5, [], None, "no no no no no"), (6, [(1, 8, 2)], (1, 8, 2), "x a b y"), (7, [(0, 15, 3)], (0, 15, 3), "a b c"), (8, [(0, 6, 1)], (0, 6, 1), "a a"), no]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert word_runs.text_runs(df.limit(0)).count() == 0


def test_the_strongest_run_has_most_periods(spark):
    text = "a b c " * 6 + "| " + "x " * 6 + "| " + "d e " * 7
    (r,) = word_runs.text_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert len(r.runs) == 3 and tuple(r.strongest) == max(map(tuple, r.runs), key=lambda x: Fraction(x[1], x[2]))


@pytest.mark.parametrize("chars", [1, 50])
def test_large_results_are_returned_in_parts(spark, monkeypatch, chars):
    monkeypatch.setattr(word_runs, "BATCH_CHARS", chars)
    df = spark.createDataFrame([(n, f"text number {n}") for n in range(40)], "doc_id long, text string").coalesce(1)
    assert [(r.doc_id, r.collapsed) for r in word_runs.text_runs(df).collect()] == [(n, f"text number {n}") for n in range(40)]
