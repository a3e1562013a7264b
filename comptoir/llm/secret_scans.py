"""Secrets in texts: credentials, keys and tokens found by regular expressions, with their positions.

Most expressions can only match a text that holds certain runs of three
characters. For each rule these trigrams are derived from its expression, as
alternatives of which one must be present in full. An inverted index then
lists, per trigram, the texts that hold it; intersecting the lists gives the
candidates of each rule, and only those are matched against the expression.
Rules without such trigrams (plain hexadecimal runs) read every text.
"""

from __future__ import annotations

import re._parser as regex_syntax
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.support import let, stored

# Alternatives of literal text followed per expression; more are treated as unknown text.
MAX_ALTERNATIVES = 64
# Matches of one text that are gathered, or replaced, at a time.
BLOCK = 256


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_length`` characters are secrets of this kind."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("code_host_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)


def _trigrams(run: str) -> frozenset[str]:
    return frozenset(run[i : i + 3] for i in range(len(run) - 2))


def _follow(tokens, states: set[tuple[frozenset[str], str]]) -> set[tuple[frozenset[str], str]]:
    """States after ``tokens``; a state holds the trigrams that must be present and the literal text just before."""
    ended = lambda found: {(need | _trigrams(run), "") for need, run in found}
    for name, value in tokens:
        kind = str(name)
        if kind == "LITERAL":
            states = {(need, run + chr(value).lower()) for need, run in states}
        elif kind == "SUBPATTERN":
            states = _follow(value[3], states)
        elif kind == "BRANCH":
            states = set().union(*(_follow(branch, states) for branch in value[1]))
        elif kind == "MAX_REPEAT" and tuple(value[:2]) == (0, 1):
            states = states | _follow(value[2], states)
        elif kind == "MAX_REPEAT" and value[0] > 0:
            states = ended(_follow(value[2], states))
        else:
            states = ended(states)
        if len(states) > MAX_ALTERNATIVES:
            states = {(frozenset.intersection(*(need for need, _ in ended(states))), "")}
    return states


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match holds in full; empty when nothing is certain."""
    found = {need | _trigrams(run) for need, run in _follow(regex_syntax.parse(pattern), {(frozenset(), "")})}
    smallest = [s for s in found if not any(other < s for other in found)]
    return [] if frozenset() in smallest else sorted(smallest, key=sorted)


def rule_candidates(texts: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(text_key, kinds): the indexed rules that may match, for the texts (text_key, text) with any."""
    spark = texts.sparkSession
    queries = [(r.kind, n, t, len(q)) for r in rules for n, q in enumerate(trigram_query(r.pattern)) for t in sorted(q)]
    wanted = sorted({t for _, _, t, _ in queries})
    if not queries:
        return spark.createDataFrame([], "text_key long, kinds array<string>")
    present = let(F.lower("text"), lambda low: F.array_compact(F.array(*(F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in wanted))))
    postings = texts.select(F.explode(present).alias("trigram"), "text_key")
    needed = spark.createDataFrame(queries, "kind string, alternative int, trigram string, size int")
    # The table of queries has one row per trigram of the rules, a few dozen.
    met = postings.join(F.broadcast(needed), "trigram").groupBy("text_key", "kind", "alternative", "size")
    met = met.agg(F.count_distinct("trigram").alias("n")).filter("n = size")
    return met.groupBy("text_key").agg(F.collect_set("kind").alias("kinds"))


def _in_blocks(items: Column) -> Column:
    """``items`` as an array of arrays of up to ``BLOCK``.

    A result that grows by one item at a time is copied each time. Built per
    block, it costs time in proportion to the items, not to their square.
    """
    block = lambda whole: F.transform(F.sequence(F.lit(1), F.size(whole), F.lit(BLOCK)), lambda first: F.slice(whole, first, BLOCK))
    return let(items, lambda whole: F.when(F.size(whole) > 0, block(whole)).otherwise(F.array_repeat(whole, 0)))


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Array of (start, order, end, kind) of a rule's leftmost matches that don't overlap, in code points."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    rows = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), parts.alias("part"))
    kind = "struct<start:int,rank:int,end:int,kind:string>"
    none = F.array().cast(f"array<{kind}>")

    def step(seen: Column, row: Column) -> Column:
        start = seen["at"] + F.length(row["gap"])
        end = start + F.coalesce(F.length(row["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")).cast(kind)
        secret = F.coalesce(F.length(row["part"]) >= rule.min_length, F.lit(False))
        return F.struct(end.alias("at"), F.when(secret, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    def step_block(seen: Column, block: Column) -> Column:
        found = F.aggregate(block, F.struct(seen["at"].alias("at"), none.alias("spans")), step)
        return let(found, lambda f: F.struct(f["at"].alias("at"), F.array_append(seen["blocks"], f["spans"]).alias("blocks")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("blocks"))
    found = F.aggregate(_in_blocks(rows), start, step_block, lambda seen: F.flatten(seen["blocks"]))
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def with_secret_spans(docs: DataFrame, text_col: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(row, spans): every row as a struct, with all its secrets (start, rank, end, kind) in order of position.

    Positions count code points, ends are exclusive, and ties follow the order
    of ``rules``. A NULL text has no secrets. Repeated rows are each reported;
    columns of ``docs`` may have any names.
    """
    whole = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64(whole).alias("text_key")
    # Texts with equal keys share their candidates, which can only add an expression to try.
    # Written first, so that the join can split a text with very many copies between tasks.
    candidates = stored(rule_candidates(docs.select(key, whole.alias("text")), rules), "secret-candidates")
    # The text travels through the join once, within its row.
    checked = docs.select(F.struct("*").alias("row"), key).join(candidates.hint("shuffle_hash"), "text_key", "left")
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    found = [
        F.when(F.array_contains("kinds", r.kind), _spans(text, r, n)).otherwise(none) if r.kind in indexed else _spans(text, r, n)
        for n, r in enumerate(rules)
    ]
    return checked.select("row", F.sort_array(F.concat(*found)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with every secret in the text replaced by its kind in square brackets; no row is dropped.

    Overlapping spans are replaced as one, by the kind of the first. When
    ``length_col`` is among the columns, it gets the new text's length for
    rows that changed.
    """
    no_parts = F.array().cast("array<string>")

    def redacted(text: Column, spans: Column) -> Column:
        def step_block(seen: Column, block: Column) -> Column:
            # Positions are counted from the start of the block's own passage, not of the whole text.
            first = seen["at"]
            passage = F.substring(text, first + 1, F.array_max(F.transform(block, lambda s: s["end"])) - first)

            def step(inner: Column, s: Column, passage: Column) -> Column:
                kept = F.substring(passage, inner["at"] - first + 1, s["start"] - inner["at"])
                added = F.concat(inner["parts"], F.array(kept, F.concat(F.lit("["), s["kind"], F.lit("]"))))
                parts = F.when(s["start"] >= inner["at"], added).otherwise(inner["parts"])
                return F.struct(F.greatest(inner["at"], s["end"]).alias("at"), parts.alias("parts"))

            begin = F.struct(first.alias("at"), no_parts.alias("parts"))
            done = let(passage, lambda p: F.aggregate(block, begin, lambda inner, s: step(inner, s, p)))
            return let(done, lambda d: F.struct(d["at"].alias("at"), F.array_append(seen["parts"], F.array_join(d["parts"], "")).alias("parts")))

        rest = lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.length(text)))
        return F.aggregate(_in_blocks(spans), F.struct(F.lit(0).alias("at"), no_parts.alias("parts")), step_block, rest)

    found = with_secret_spans(docs, text_col)
    text = F.when(F.size("spans") == 0, F.col("row")[text_col]).otherwise(redacted(F.col("row")[text_col], F.col("spans")))
    clean = found.select("row", "spans", text.alias("clean"))
    columns = []
    for name in docs.columns:
        value = F.col("row")[name]
        if name == text_col:
            value = F.col("clean")
        elif name == length_col:
            value = F.when(F.size("spans") == 0, value).otherwise(F.length("clean").cast(docs.schema[name].dataType))
        columns.append(value.alias(name))
    return clean.select(*columns)
