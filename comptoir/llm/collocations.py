"""Collocations: phrases whose words stand together more often than chance would have it.

Phrases are counted in counting quotient filters.

1. Words are counted per language. A phrase can't be more frequent than its
   words, so only words that reach the wanted count get a number, and texts are
   written once as numbers, with 0 where a phrase can't go on.
2. A phrase's word numbers are packed into an integer of just as many bits as
   they need, and the bits are mixed by a permutation, which spreads phrases
   evenly and loses nothing. The upper bits, the quotient, say where in the
   filter a phrase belongs; the rest, the remainder, is stored in full beside
   the count. Sorted by quotient, a filter needs a few bytes per phrase.
3. Each task builds filters of what it reads and sends their parts, split by
   quotient, to be merged. Every phrase arrives once per filter, however often
   it occurs, so no part is hot. Undoing the permutation gives the words back.
4. Longer phrases are counted only where both phrases of one word less are
   frequent. Tasks look that up in a bit per quotient, a table of fixed size: two
   phrases in one place can only add work, since counts are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.llm.support import stored
from comptoir.operators.joins import checked_broadcast, row_count_at_most

MAX_WORDS = 5
# Numbered words held in memory by each task; more are joined to the texts instead.
WORDS_IN_MEMORY = 1_000_000
# Phrases counted at a time in a task, and about as many in each part that is merged.
PHRASES_AT_ONCE = 3_000_000
# Word numbers handled at a time in a task.
NUMBERS_AT_ONCE = 500_000
# Word numbers in one row of the written texts, about. Readers hold thousands of rows at a time, so rows are short.
ROW_NUMBERS = 1000
# Bits of the quotients by which longer phrases look up shorter ones.
LOOKUP_BITS = 23
NUMBER_BLOCKS = 256
_PHRASE_ENDS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(b"\t" + _PHRASE_ENDS, b" " + b"." * len(_PHRASE_ENDS))
STOP = b"."


def phrase_words(text: str | None) -> list[bytes]:
    """Words of a text, A-Z in lower case, with ``STOP`` at each mark or line end that no phrase crosses."""
    return (text or "").encode().lower().translate(_PLAIN).replace(STOP, b" . ").split()


def _rows(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))


def count_words(rows: DataFrame) -> DataFrame:
    """(lang, word, n) for rows (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def taken() -> pa.RecordBatch:
            found = [(lang, word, n) for lang, words in counts.items() for word, n in words.items() if word != STOP]
            counts.clear()
            langs, words, times = zip(*found, strict=True) if found else ([], [], [])
            return pa.record_batch([pa.array(langs, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())], names=["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts[lang].update(phrase_words(text.as_py()))
            if sum(map(len, counts.values())) > 500_000:
                yield taken()
        yield taken()

    return rows.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def numbered_words(words: DataFrame) -> DataFrame:
    """``words`` (lang, word, n) with a ``number`` from 1 that is theirs alone; few numbers are left out."""
    block = F.pmod(F.xxhash64("lang", "word"), F.lit(NUMBER_BLOCKS))
    rank = F.row_number().over(Window.partitionBy("block").orderBy("lang", "word")).cast("long")
    return words.withColumn("block", block).withColumn("number", (rank - 1) * NUMBER_BLOCKS + F.col("block") + 1).drop("block")


def _without_gaps(numbers: np.ndarray) -> np.ndarray:
    """Word numbers without zeros that follow a zero."""
    keep = numbers != 0
    keep[1:] |= keep[:-1].copy()
    return numbers[keep]


def _short_rows(numbers: np.ndarray) -> pa.ListArray:
    """Word numbers, of which the last is 0, in rows of about ``ROW_NUMBERS`` that end with a 0, so that no phrase is cut."""
    breaks = np.flatnonzero(numbers == 0)
    ends = breaks[np.diff(breaks // ROW_NUMBERS, append=-1) != 0] + 1
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(numbers))


def number_texts(rows: DataFrame, known: DataFrame) -> DataFrame:
    """(numbers): the texts of rows (lang, text) as word numbers, 0 for words that ``known`` (lang, word, number) lacks and between phrases.

    Each row ends with a 0.
    """
    if not row_count_at_most(known, WORDS_IN_MEMORY):
        return _number_by_join(rows, known)
    table = known.select("lang", "word", "number").toArrow()
    numbers: dict[str, dict[bytes, int]] = defaultdict(dict)
    for lang, word, number in zip(*(table[c].to_pylist() for c in ("lang", "word", "number")), strict=True):
        numbers[lang][word.encode()] = number
    numbers = rows.sparkSession.sparkContext.broadcast(dict(numbers))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def taken(found: list[int]) -> pa.RecordBatch:
            return pa.record_batch([_short_rows(_without_gaps(np.array(found, dtype=np.int64)))], names=["numbers"])

        for batch in batches:
            found: list[int] = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found.extend(map(numbers.value.get(lang, {}).get, phrase_words(text.as_py()), repeat(0)))
                found.append(0)
                if len(found) >= NUMBERS_AT_ONCE:
                    yield taken(found)
                    found = []
            if found:
                yield taken(found)

    return rows.mapInArrow(code, "numbers array<long>")


def _number_by_join(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``number_texts`` for any number of known words: each word is joined to its number and put back in its place."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                words = phrase_words(text.as_py())
                columns = [pa.array([row] * len(words), pa.int64()), pa.array(range(len(words)), pa.int64()), pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()).cast(pa.string())]
                yield pa.record_batch(columns, names=["row", "at", "lang", "word"])

    words = rows.select(F.monotonically_increasing_id().alias("row"), "lang", "text").mapInArrow(spread, "row long, at long, lang string, word string")
    placed = words.join(known.select("lang", "word", "number"), ["lang", "word"]).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "number"))).alias("found"))
    after = lambda x, i: F.when(F.col("found")[i - 1]["at"] + 1 == x["at"], F.array(x["number"])).otherwise(F.array(F.lit(0).cast("long"), x["number"]))
    numbers = F.flatten(F.transform("found", lambda x, i: F.when(i == 0, F.array(x["number"])).otherwise(after(x, i))))
    return placed.select(F.concat(numbers, F.array(F.lit(0).cast("long"))).alias("numbers"))


class PhraseBits:
    """Phrases of ``length`` words, whose numbers have ``bits`` bits, as permuted integers.

    A phrase is held in one or more columns, each an unsigned 64-bit integer
    with as many whole numbers as fit.
    """

    ODD = 0x9E3779B97F4A7C15

    def __init__(self, length: int, bits: int):
        per = 64 // bits
        self.words = [range(i, min(i + per, length)) for i in range(0, length, per)]
        self.bits = bits
        self.widths = [len(w) * bits for w in self.words]

    def _mix(self, x: np.ndarray, width: int, back: bool = False) -> np.ndarray:
        """A permutation of the integers of ``width`` bits, or its inverse: odd products and shifts by half the width."""
        mask, half = np.uint64(2**width - 1), np.uint64((width + 1) // 2)
        factor = np.uint64(pow(self.ODD, -1, 2**width) if back else self.ODD % 2**width)
        for _ in range(2):
            x = ((x ^ (x >> half)) * factor) & mask if not back else (lambda y: y ^ (y >> half))((x * factor) & mask)
        return x

    def _others(self, columns: list[np.ndarray]) -> np.ndarray:
        folded = np.zeros(len(columns[0]), dtype=np.uint64)
        for c in columns[1:]:
            folded ^= c * np.uint64(self.ODD)
        return folded >> np.uint64(64 - self.widths[0])

    def pack(self, numbers: list[np.ndarray]) -> list[np.ndarray]:
        """Columns of the phrases whose i-th words are ``numbers[i]``."""
        columns = []
        for words, width in zip(self.words, self.widths, strict=True):
            packed = np.zeros(len(numbers[0]), dtype=np.uint64)
            for i in words:
                packed = (packed << np.uint64(self.bits)) | numbers[i].astype(np.uint64)
            columns.append(self._mix(packed, width))
        if len(columns) > 1:
            columns[0] = self._mix(columns[0] ^ self._others(columns), self.widths[0])
        return columns

    def unpack(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        """The word numbers that ``pack`` made the columns of."""
        columns = list(columns)
        if len(columns) > 1:
            columns[0] = self._mix(columns[0], self.widths[0], back=True) ^ self._others(columns)
        numbers = []
        for words, width, packed in zip(self.words, self.widths, columns, strict=True):
            packed = self._mix(packed, width, back=True)
            numbers += [(packed >> np.uint64((len(words) - 1 - i) * self.bits)) & np.uint64(2**self.bits - 1) for i in range(len(words))]
        return numbers

    def quotient(self, first: np.ndarray, bits: int) -> np.ndarray:
        """The upper ``bits`` bits of a phrase, or all bits of its first column if that has fewer."""
        return first >> np.uint64(max(0, self.widths[0] - bits))


def _sorted_counts(columns: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct phrases in order of their columns, with the sums of their counts."""
    order = np.argsort(columns[0], kind="stable") if len(columns) == 1 else np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    starts = np.flatnonzero(new)
    sums = np.diff(np.append(starts, len(order))) if counts is None else np.add.reduceat(counts[order], starts) if len(starts) else counts
    return [c[starts] for c in columns], sums.astype(np.int64)


def _short(values: np.ndarray) -> bytes:
    """Unsigned integers in as few bytes as the largest needs: that number, then the first byte of each, the second, and so on."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _long(data: bytes) -> np.ndarray:
    width = data[0]
    planes = np.frombuffer(data, dtype=np.uint8, offset=1).reshape(width, -1)
    values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    values[:, :width] = planes.T
    return values.reshape(-1).view("<u8")


def filter_to_bytes(columns: list[np.ndarray], counts: np.ndarray, width: int) -> list[bytes]:
    """A sorted filter: phrases per quotient, remainders and further columns in full, counts.

    ``width`` is the number of bits in which the first column's values differ.
    """
    first = columns[0] & np.uint64(2**width - 1)
    bits = min(width, max(1, len(first).bit_length() - 1))
    quotients, remainders = first >> np.uint64(width - bits), first & np.uint64(2 ** (width - bits) - 1)
    return [_short(np.bincount(quotients.astype(np.int64), minlength=2**bits)), *map(_short, [remainders, *columns[1:], counts])]


def filter_from_bytes(parts: list[bytes], width: int, upper: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns and counts that ``filter_to_bytes`` wrote; ``upper`` holds the bits above ``width``."""
    runs, remainders, *rest, counts = map(_long, parts)
    bits = len(runs).bit_length() - 1
    quotients = np.repeat(np.arange(len(runs), dtype=np.uint64), runs.astype(np.int64))
    first = (quotients << np.uint64(width - bits)) | remainders
    return [first | np.uint64(upper << width), *rest], counts.astype(np.int64)


def count_phrases(texts: DataFrame, total: int, length: int, bits: int, min_count: int, frequent=None) -> DataFrame:
    """(numbers, n, slot): phrases of ``length`` words that occur ``min_count`` times or more.

    ``texts`` are word numbers as from ``number_texts``, ``total`` of them.
    ``frequent``, a broadcast array, says for each ``slot`` whether it holds a
    frequent phrase of one word less.
    """
    form, shorter = PhraseBits(length, bits), PhraseBits(length - 1, bits)
    part_bits = min((total // PHRASES_AT_ONCE).bit_length() + 1, form.widths[0] - 1)
    width = form.widths[0] - part_bits

    def filters(columns: list[np.ndarray]) -> pa.RecordBatch:
        columns, counts = _sorted_counts(columns)
        parts = form.quotient(columns[0], part_bits)
        starts = np.flatnonzero(np.diff(parts, prepend=np.uint64(2**63))) if len(parts) else np.zeros(0, dtype=int)
        ends = [*starts[1:], len(parts)]
        rows = [filter_to_bytes([c[a:b] for c in columns], counts[a:b], width) for a, b in zip(starts, ends, strict=False)]
        return pa.record_batch([pa.array(parts[starts].astype(np.int64)), pa.array(rows, pa.list_(pa.binary()))], names=["part", "filter"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            # Rows end with a 0, so no phrase goes on from one to the next.
            texts = batch.column(0).flatten().to_numpy()
            for start in range(0, len(texts), NUMBERS_AT_ONCE):
                numbers = texts[start : start + NUMBERS_AT_ONCE + length - 1]
                if len(numbers) < length:
                    continue
                here = numbers != 0
                if frequent is not None:
                    # Whether the words from here on are a frequent phrase of one word less.
                    known = np.zeros(len(numbers), dtype=bool)
                    for i in range(1, length - 1):
                        here[: len(here) - i] &= numbers[i:] != 0
                    at = np.flatnonzero(here[: len(here) - length + 2])
                    known[at] = frequent.value[shorter.quotient(shorter.pack([numbers[at + i] for i in range(length - 1)])[0], LOOKUP_BITS)]
                    here = known
                at = np.flatnonzero(here[:-1] & here[1:])
                held.append(form.pack([numbers[at + i] for i in range(length)]))
                size += len(at)
                if size >= PHRASES_AT_ONCE:
                    yield filters([np.concatenate(c) for c in zip(*held, strict=True)])
                    held, size = [], 0
        if held:
            yield filters([np.concatenate(c) for c in zip(*held, strict=True)])

    def merge(table: pa.Table) -> pa.Table:
        upper = table["part"][0].as_py()
        read = [filter_from_bytes(f, width, upper) for f in table["filter"].to_pylist()]
        columns, counts = _sorted_counts([np.concatenate(c) for c in zip(*(c for c, _ in read), strict=True)], np.concatenate([n for _, n in read]))
        often = counts >= min_count
        columns, counts = [c[often] for c in columns], counts[often]
        numbers = np.stack(form.unpack(columns), axis=1).astype(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * length), pa.array(numbers.reshape(-1)))
        return pa.table([lists, pa.array(counts), pa.array(form.quotient(columns[0], LOOKUP_BITS).astype(np.int64))], names=["numbers", "n", "slot"])

    return texts.mapInArrow(build, "part long, filter array<binary>").groupBy("part").applyInArrow(merge, "numbers array<long>, n long, slot long")


def frequent_phrases(texts: DataFrame, known: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """(numbers, n): all phrases of 2 to ``max_words`` words that occur ``min_count`` times or more."""
    spark = texts.sparkSession
    highest = known.agg(F.max("number")).first()[0] or 1
    total = texts.agg(F.sum(F.size("numbers"))).first()[0] or 0
    found, frequent = [], None
    for length in range(2, max_words + 1):
        found.append(stored(count_phrases(texts, total, length, int(highest).bit_length(), min_count, frequent), f"phrases-{length}"))
        slots = found[-1].select("slot").distinct().toArrow()["slot"].to_numpy()
        if not len(slots):
            break
        table = np.zeros(2**LOOKUP_BITS, dtype=bool)
        table[slots] = True
        frequent = spark.sparkContext.broadcast(table)
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    return union.select("numbers", "n")


def find_collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 100, max_words: int = MAX_WORDS, top: int = 2000
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` collocations of each language.

    Phrases lie between the marks ``.,;:!?`` and line ends, A-Z in lower case.
    ``a`` is how often the phrase occurs, ``n`` how many words the language
    has. Cut in two, with parts that occur ``l`` and ``r`` times, it scores
    floor(1000 a n / (l r)); the lowest score of all cuts counts, the earliest
    on a tie. Phrases that always stand within one longer phrase are left out.
    Ranks go by score, then ``a``, then phrase in byte order. NULL texts are
    empty and a NULL language is ``und``; repeated rows count each time; an
    empty table gives no rows. Other columns are not read.
    """
    rows = _rows(docs, lang_col, text_col)
    words = stored(count_words(rows), "word-counts")
    known = stored(numbered_words(words.filter(F.col("n") >= min_count)), "frequent-words")
    texts = stored(number_texts(rows, known), "numbered-texts")
    phrases = stored(frequent_phrases(texts, known, min_count, max_words), "frequent-phrases")

    part = lambda start, length: F.slice("numbers", start, length)
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("numbers") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.size("numbers") - k + 1), lambda s: part(s, k))))
    within = phrases.filter(F.size("numbers") > 2).select(F.explode(inner).alias("numbers"), F.col("n").alias("longer"))
    within = within.groupBy("numbers").agg(F.max("longer").alias("longer"))
    alone = stored(phrases.join(within, "numbers", "left").filter("longer IS NULL OR longer < n").drop("longer"), "separate-phrases")

    counts = stored(phrases.unionByName(known.select(F.array("number").alias("numbers"), "n")), "phrase-counts")
    cuts = alone.select("numbers", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("numbers") - 1)).alias("k"))
    cuts = cuts.select("numbers", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("numbers")).alias("right"))
    cuts = cuts.join(counts.select(F.col("numbers").alias("left"), F.col("n").alias("l")), "left").join(counts.select(F.col("numbers").alias("right"), F.col("n").alias("r")), "right")

    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    spelled = alone.select("numbers", F.posexplode("numbers").alias("at", "number")).join(known.select("number", "lang", "word"), "number")
    spelled = spelled.groupBy("numbers").agg(F.first("lang").alias("lang"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    named = stored(spelled.join(checked_broadcast(totals), "lang"), "phrase-words")
    # Decimals hold the products exactly; 1000 a has up to 17 digits, n up to 20.
    score = F.expr("CAST(1000 * a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    scored = cuts.join(named, "numbers").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
