"""The chained stages: what each one drops or changes takes effect in the next."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from comptoir.session import work_path

RNG = np.random.RandomState(21)
VOCABULARY = ["".join(RNG.choice(list("aeilmnorst"), RNG.randint(3, 8))) for _ in range(2000)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(sentences: int) -> str:
    return " ".join(" ".join(RNG.choice(VOCABULARY, 12)) + "." for _ in range(sentences))


def table(spark, texts: list) -> str:
    folder = work_path(spark, "pipeline-tables")
    rows = [(n, t, "en", "web", len(t or "")) for n, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_take_effect_one_after_the_other(spark):
    texts = [prose(12) for _ in range(40)]
    # A copy, a near copy, a made-up credential, junk, and empty texts.
    texts += [texts[0], texts[1] + " end.", texts[2] + " password = abcdefghijkl1", " | ".join(RNG.choice(VOCABULARY, 80)), None, ""]
    folder = table(spark, texts)
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = work_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        seen[name] = docs.collect()
    ids = {name: {r.doc_id for r in rows} for name, rows in seen.items()}
    assert ids["quality rules"] == set(range(43))
    assert ids["exact copies"] == set(range(43)) - {40}
    assert len(ids["near copies"]) == 40 and len(ids["near copies"] & {1, 41}) == len(ids["near copies"] & {2, 42}) == 1
    assert ids["secrets"] == ids["packing"] == ids["near copies"]
    assert all("password = abc" not in r.text and r.n_chars == len(r.text) for r in seen["secrets"])
    assert sum(r.length for r in seen["packing"]) == sum({r.doc_id: r.doc_tokens for r in seen["packing"]}.values())


def test_an_empty_table_gives_no_sequences(spark):
    assert corpus_pipeline.run(spark, table(spark, [])).count() == 0
