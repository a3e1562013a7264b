"""Log probability of texts under a byte model and a word model learned from the corpus.

The byte model predicts by partial matching. It knows every context of up to
``DEPTH`` bytes in the training texts and what followed it. The longest known
context predicts the next byte from its counts. For a byte that never followed
there it charges an escape, as often as the context met new bytes, and asks the
next shorter context, from whose prediction the bytes seen in the longer one are
excluded; at the end all byte values are alike.

The word model is the plain one that scores are compared with: add-one
smoothed word frequencies.

Both models grow with the corpus and are kept as written tables. The most
frequent words and runs of bytes are looked up in memory, and all others are
joined by a shuffle, so memory limits change no score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.llm.support import stored

# Longest context in bytes. A run is a context and the byte after it, as a number whose last byte is the latest.
DEPTH = 5
# Ends every text and stands before it; no UTF-8 text holds this byte.
END = 0xFF
# Most frequent words that every task looks up in memory; the rest is joined.
FREQUENT_WORDS = 200_000
# Most frequent runs that every task looks up in memory, in a table of SLOTS entries (50 MB); the rest is joined.
FREQUENT_RUNS, SLOTS, PROBES = 2_500_000, 2**22, 4
# Distinct words that a counting task holds before it passes them on.
HELD_WORDS = 500_000
# Runs that a counting task holds before it adds them up, and distinct ones before it passes them on.
HELD_RUNS = 3_000_000
# Texts are read in slices of about this many bytes.
SLICE_BYTES = 4_000_000


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts as bytes) in slices of bounded size; NULL is empty."""
    first, part, size = 0, [], 0
    for n, text in enumerate(texts.cast(pa.binary())):
        part.append(text.as_py() or b"")
        size += len(part[-1])
        if size >= SLICE_BYTES:
            yield first, part
            first, part, size = n + 1, [], 0
    if part:
        yield first, part


def byte_runs(texts: list[bytes]) -> np.ndarray:
    """The run that ends with each byte of the texts and with their ends; what lies before a text is all ``END``."""
    data = np.frombuffer(b"\xff" + b"\xff".join(texts) + b"\xff", dtype=np.uint8)
    before, runs = data[:-1], data[1:].astype(np.int64)
    at = before
    for distance in range(1, DEPTH + 1):
        runs |= at.astype(np.int64) << (8 * distance)
        earlier = np.full(len(before), END, dtype=np.uint8)
        earlier[distance:] = before[:-distance]
        at = np.where(at == END, at, earlier)
    return runs


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of all parts and the sums of their counts."""
    runs, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(runs, kind="stable")
    runs = runs[order]
    first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    return runs[first], np.add.reduceat(counts[order], first)


def count_runs(texts: DataFrame) -> DataFrame:
    """(run, n) of all runs in column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for _, part in _slices(batch.column(0)):
                parts.append(np.unique(byte_runs(part), return_counts=True))
                if sum(len(runs) for runs, _ in parts) > HELD_RUNS:
                    parts = [_added_up(parts)]
                    if len(parts[0][0]) > HELD_RUNS // 2:
                        yield pa.record_batch(list(map(pa.array, parts.pop())), names=["run", "n"])
        if parts:
            yield pa.record_batch(list(map(pa.array, _added_up(parts))), names=["run", "n"])

    return texts.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def run_chances(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(run, log_chance): log10 probability of the last byte of each ``wanted`` run after the bytes before it.

    ``counts`` has (run, n) of the training texts. A context that saw n bytes,
    d of them different, escapes with d / (n + d). No context is followed by
    more than 256 bytes, so no key of these joins is frequent.
    """
    listed = counts.select("run", "n", F.lit(False).alias("wanted")).unionByName(wanted.select("run", F.lit(0).cast("long").alias("n"), F.lit(True).alias("wanted")))
    listed = stored(listed.groupBy("run").agg(F.sum("n").alias("n"), F.max("wanted").alias("wanted")), "listed-runs")
    known = None
    for length in range(DEPTH + 1):
        ending = lambda n: F.col("run").bitwiseAND(F.lit(256**n - 1))
        runs = listed if length == DEPTH else listed.groupBy(ending(length + 1).alias("run")).agg(F.sum("n").alias("n"))
        runs = runs.withColumn("shorter", F.lit(1 / 256)) if known is None else runs.withColumn("ending", ending(length)).join(known, "ending")
        context = Window.partitionBy(F.shiftright("run", 8))
        seen = F.col("n") > 0
        runs = runs.select(
            "*",
            F.sum("n").over(context).alias("total"),
            F.sum(seen.cast("long")).over(context).alias("different"),
            F.sum(F.when(seen, F.col("shorter")).otherwise(0.0)).over(context).alias("excluded"),
        )
        both = F.col("total") + F.col("different")
        # A context that reaches beyond the text's start says the same as the next shorter one, which then charges the escape.
        beyond = F.shiftright("run", 8 * (length - 1)) == 256 * END + END if length > 1 else F.lit(False)
        escaped = F.when((F.col("total") == 0) | beyond, F.col("shorter")).otherwise(F.col("different") / both * F.col("shorter") / (1 - F.col("excluded")))
        chance = F.when(seen, F.col("n") / both).otherwise(escaped)
        if length < DEPTH:
            known = runs.select(F.col("run").alias("ending"), chance.alias("shorter"))
    return runs.filter("wanted").select("run", F.log10(chance).alias("log_chance"))


def _slots(runs: np.ndarray) -> np.ndarray:
    return ((runs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % SLOTS


def run_table(runs: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash table of runs, the first ones preferred where slots are short; -1 marks a free slot."""
    keys, kept = np.full(SLOTS, -1, dtype=np.int64), np.zeros(SLOTS, dtype=np.float32)
    for probe in range(PROBES):
        slots = (_slots(runs) + probe) % SLOTS
        free = np.flatnonzero(keys[slots] == -1)
        placed = free[np.unique(slots[free], return_index=True)[1]]
        keys[slots[placed]], kept[slots[placed]] = runs[placed], values[placed]
        left = np.ones(len(runs), dtype=bool)
        left[placed] = False
        runs, values = runs[left], values[left]
    return keys, kept


def looked_up(table: tuple[np.ndarray, np.ndarray], runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each run, 0 for those that the table lacks, and the positions of these."""
    keys, kept = table
    slots = _slots(runs)
    found = keys[slots] == runs
    values, missing = np.where(found, kept[slots], np.float32(0)), np.flatnonzero(~found)
    for probe in range(1, PROBES):
        slots = (_slots(runs[missing]) + probe) % SLOTS
        found = keys[slots] == runs[missing]
        values[missing[found]] = kept[slots[found]]
        missing = missing[~found]
    return values, missing


def frequent_runs(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """``run_table`` with the log10 probabilities of the most frequent runs of (run, n), ``FREQUENT_RUNS`` at most."""
    rank = F.floor(8 * F.log2("n"))
    bar, size = 0, 0
    for r in sorted(counts.groupBy(rank.alias("rank")).count().collect(), reverse=True):
        size += r["count"]
        if size > FREQUENT_RUNS:
            bar = r["rank"] + 1
            break
    context = Window.partitionBy(F.shiftright("run", 8))
    chance = F.col("n") / (F.sum("n").over(context) + F.count(F.lit(1)).over(context))
    found = counts.select("run", "n", F.log10(chance).cast("float").alias("log_chance")).filter(rank >= bar).toArrow()
    order = np.argsort(-found["n"].to_numpy(), kind="stable")
    return run_table(found["run"].to_numpy()[order], found["log_chance"].to_numpy()[order])


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over column ``text``, words lower-cased in A-Z; each text's end counts as the empty word."""

    def rows(words: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter()
        for batch in batches:
            for _, part in _slices(batch.column(0)):
                for text in part:
                    words.update(text.lower().split())
                words[b""] += len(part)
                if len(words) > HELD_WORDS:
                    yield rows(words)
                    words = Counter()
        yield rows(words)

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all ``docs`` under models learned from the texts of ``training``.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score): the
    words of the text and its end, those seen in training, all training
    tokens, and the log10 probability under the word and the byte model. NULL
    and empty texts are an end alone. Without training texts all bytes are
    alike. Repeated rows and NULL ids are kept; other columns are not read.
    """
    spark = docs.sparkSession
    texts = training.select(F.col(text_col).alias("text"))
    words = stored(count_words(texts), "word-counts")
    n_words, train_tokens = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    logs = dict(zip(frequent["word"].to_pylist(), np.log10(frequent["n"].to_numpy() + 1).tolist(), strict=True))
    runs = stored(count_runs(texts), "run-counts")
    model = spark.sparkContext.broadcast((frequent_runs(runs), logs))
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, logs = model.value
        names = ["row_id", "doc_id", "n_tokens", "n_frequent", "sum_frequent", "rare", "score_frequent", "rare_runs"]
        for batch in batches:
            for first, texts in _slices(batch.column(2)):
                tokens, known, sums, rare = [], [], [], []
                for text in texts:
                    found = [*text.lower().split(), b""]
                    values = list(map(logs.get, found))
                    tokens.append(len(found))
                    rare.append([w for w, v in zip(found, values, strict=True) if v is None])
                    known.append(len(found) - len(rare[-1]))
                    sums.append(math.fsum(filter(None, values)))
                ids = [c.slice(first, len(texts)) for c in batch.columns[:2]]
                found = byte_runs(texts)
                values, missing = looked_up(table, found)
                starts = np.cumsum([0] + [len(t) + 1 for t in texts])
                scores = np.add.reduceat(values, starts[:-1], dtype=np.float64)
                rare_runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(missing, starts).astype(np.int32)), pa.array(found[missing]))
                yield pa.record_batch([*ids, pa.array(tokens), pa.array(known), pa.array(sums), pa.array(rare, pa.list_(pa.binary())), pa.array(scores), rare_runs], names=names)

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"row_id long, doc_id {kind}, n_tokens long, n_frequent long, sum_frequent double, rare array<binary>, score_frequent double, rare_runs array<long>"
    scored = stored(rows.mapInArrow(score, schema), "partial-scores")
    rare = scored.select("row_id", F.explode("rare").alias("word")).groupBy("row_id", "word").agg(F.count(F.lit(1)).alias("times"))
    sums = rare.join(words, "word").groupBy("row_id").agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("sum_rare"))
    rare_runs = scored.select("row_id", F.explode("rare_runs").alias("run")).groupBy("row_id", "run").agg(F.count(F.lit(1)).alias("times"))
    rare_runs = stored(rare_runs, "rare-runs")
    run_sums = rare_runs.join(stored(run_chances(runs, rare_runs.select("run").distinct()), "run-chances"), "run")
    run_sums = run_sums.groupBy("row_id").agg(F.sum(F.col("times") * F.col("log_chance")).alias("score_rare"))
    smallest = math.log10(train_tokens + n_words + 1)
    none = F.lit(0)
    return scored.join(sums, "row_id", "left").join(run_sums, "row_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", none)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("sum_frequent") + F.coalesce("sum_rare", none) - F.col("n_tokens") * smallest).alias("base_score"),
        (F.col("score_frequent") + F.coalesce("score_rare", F.lit(0.0))).alias("score"),
    )
