"""Fingerprints bit by bit, and components against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from comptoir.llm import simhash

RNG = np.random.RandomState(12)


def signed(value: int) -> int:
    return value - 2**64 if value >> 63 else value


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return signed(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))


def components(values: list[int]) -> list[int]:
    """Position of the first value that each one reaches, by comparing all pairs."""
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if ((a ^ values[j]) % 2**64).bit_count() <= 3 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_fingerprints_and_components_of_texts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "AT_ONCE", 64)
    words = "mill stone river boat wind rain grey old".split()
    long = " ".join(RNG.choice(words, 900))
    # Made-up texts: empty ones, short ones, copies, and one word changed in a long text.
    texts = [None, "", " \t", "One", "one", "one two", "a b c", "Á b c", long, long.upper(), long + " end", " ".join(RNG.choice(words, 60)), long]
    df = spark.createDataFrame([(n or None, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, component string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.fingerprint_components(df).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    first = components(prints)
    # The first text has no id; its component is named by the next.
    assert got == {n or None: (prints[n], first[n] or 1) for n in range(len(texts))}
    assert simhash.fingerprint_components(df.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [3, 20_000])
def test_links_connect_what_close_pairs_connect(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    values = set()
    for _ in range(12):
        # Chains that move one to four bits at a time, and a cloud around one value.
        value = int(RNG.randint(0, 2**62)) * 4 + int(RNG.randint(0, 4))
        for _ in range(12):
            values.add(value)
            for bit in RNG.choice(64, RNG.randint(1, 5), replace=False):
                value ^= 1 << int(bit)
    values |= {sum(1 << int(b) for b in RNG.choice(64, 3, replace=False)) for _ in range(60)}
    values = sorted(map(signed, values))
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r.node, r.key) for r in simhash.close_links(df).collect()]
    assert all(((a ^ b) % 2**64) for a, b in links)
    at, label = {v: n for n, v in enumerate(values)}, list(range(len(values)))
    for a, b in links:
        low, high = sorted((label[at[a]], label[at[b]]))
        label = [low if x == high else x for x in label]
    assert label == components(values)


def test_every_close_pair_shares_a_block():
    for widths in (simhash.SEGMENTS, simhash.DIGITS):
        masks = [m % 2**64 for m in simhash.block_masks(widths)]
        for _ in range(2000):
            changed = sum(1 << int(b) for b in RNG.choice(64, 3, replace=False))
            assert any(m & changed == 0 for m in masks)
