"""Secrets in texts that hold none, a few or very many of them, compared with plain Python. All are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

from comptoir.llm.secret_scans import BASE_RULES, redact_secrets, with_secret_spans


def plain_spans(text):
    """(start, rank, end, kind) of all base secrets, by Python's own expressions."""
    found = []
    for rank, rule in enumerate(BASE_RULES):
        for m in re.finditer(rule.pattern, text or ""):
            if len(m.group(rule.group)) >= rule.min_length:
                found.append((m.start(), rank, m.end(), rule.kind))
    return sorted(found)


def plain_redaction(text):
    out, at = [], 0
    for start, _, end, kind in plain_spans(text):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return None if text is None else "".join(out) + text[at:]


def made_up_texts():
    draw = random.Random(7)
    digest = lambda n: hashlib.sha256(str(n).encode()).hexdigest()
    pieces = [
        lambda: digest(draw.random()),
        lambda: f"Token = '{digest(draw.random())[:draw.choice([8, 11, 12, 20])]}'",
        lambda: "AKIA" + "Q7" * draw.randint(5, 9),
        lambda: "api_key:" + "AKIA" + "Z" * 16,
        lambda: draw.choice(["é", "😀 ", "\n", "secret", "a=b", " "]),
    ]
    texts = ["".join(draw.choice(pieces)() + draw.choice(["", " "]) for _ in range(n)) for n in (1, 2, 5, 40, 255, 256, 257, 600, 1500)]
    return [None, "", "nothing here", *texts]


def test_spans_and_redaction_match_plain_python(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["row"]["doc_id"]: [tuple(s) for s in r["spans"]] for r in with_secret_spans(docs, rules=BASE_RULES).collect()}
    assert spans == {n: plain_spans(text) for n, text in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in redact_secrets(docs).collect()} == {n: plain_redaction(text) for n, text in enumerate(texts)}


def test_a_list_of_many_digests_takes_seconds(spark):
    text = "\n".join(hashlib.sha256(str(n).encode()).hexdigest() for n in range(32_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    clean = redact_secrets(docs).first()["text"]
    assert clean == "\n".join(["[hex]"] * 32_000)
    assert time.monotonic() - began < 60
