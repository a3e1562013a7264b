"""Quality of documents by rules that vote, weighted by their estimated accuracy.

Each rule looks at one trait of a text and votes good, bad, or abstains. No
single vote rejects a document: expectation-maximisation estimates, from the
votes of the whole corpus and without labels, how often each rule votes good
on good and on bad documents, and the share of good documents. A document's
posterior probability of being good follows from its votes and these rates.
Documents that a plain test rejects anyway (too short, mostly repeats) get no
verdict from the votes and take no part in the estimation.

Votes repeat, so the estimation works on counts per vote pattern: with r rules
there are at most 3^r of them, whatever the size of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.support import WORD_GAP, let, stored

GOOD, BAD, ABSTAIN = 1, -1, 0
MIN_WORDS = 50
# Rules are made to spare good documents: each starts with this many good votes on good documents and one bad vote,
# which the votes of a corpus soon outweigh.
SPARING = 9


def _words_in_repeated_windows(words: Column) -> Column:
    """Words inside a window of three words that occurs at least twice; windows are compared by 64-bit hash."""
    hashes = F.when(F.size(words) < 4, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    )

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
        starts = lambda s: F.sort_array(
            F.transform(
                F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda j: same(F.get(s, j - 1), s[j]) | same(F.get(s, j + 1), s[j])),
                lambda j: s[j]["at"],
            )
        )
        gaps = lambda p: F.zip_with(F.slice(p, 2, F.size(p) - 1), F.slice(p, 1, F.size(p) - 1), lambda b, a: F.least(F.lit(3), b - a))
        return let(ordered, lambda s: let(starts(s), lambda p: F.aggregate(gaps(p), F.lit(3), lambda n, gap: n + gap)))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def text_traits(text: Column) -> Column:
    """Struct of counts over the whole text that the rules look at; all zero for NULL."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _words_in_repeated_windows(w).cast("long").alias("n_repeat_words"),
    )
    return let(
        F.struct(let(F.array_remove(F.split(text, f"{WORD_GAP}+"), ""), of_words).alias("w"), let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d"))).alias("l")),
        lambda t: F.struct(
            t["w"]["n_words"].alias("n_words"),
            t["w"]["word_chars"].alias("word_chars"),
            count("[#*$%&|<>]").alias("n_symbols"),
            (t["l"]["n"] - t["l"]["d"]).cast("long").alias("n_dup_lines"),
            t["w"]["n_repeat_words"].alias("n_repeat_words"),
            t["l"]["n"].cast("long").alias("n_lines"),
            count(r"\p{Lu}{2,}").alias("n_shouts"),
            count("!+").alias("n_exclaims"),
            count(r"[\x20\x09-\x0D][^\p{L}\p{N}\x20\x09-\x0D]+(?=[\x20\x09-\x0D])").alias("n_lone_marks"),
            count(r"[.?](?=[\x20\x09-\x0D]|$)").alias("n_sentence_ends"),
        ),
    )


def base_failed(traits: Column) -> Column:
    """Too short to judge, or more than half of the words repeat."""
    return (traits["n_words"] < MIN_WORDS) | (100 * traits["n_repeat_words"] > 50 * traits["n_words"])


def votes(traits: Column) -> Column:
    """Array of one vote per rule; a text without words gets abstentions only."""
    words, lines = F.greatest(traits["n_words"], F.lit(1)), F.greatest(traits["n_lines"], F.lit(1))

    def vote(bad: Column, good: Column) -> Column:
        return F.when(traits["n_words"] == 0, ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    def share(name: str, of: Column, good: float, bad: float) -> Column:
        part = traits[name] / of
        return vote(part > bad, part <= good)

    size = traits["word_chars"] / words
    per_sentence = words / F.greatest(traits["n_sentence_ends"], F.lit(1))
    return F.array(
        share("n_symbols", words, 0.02, 0.1),
        share("n_lone_marks", words, 0.02, 0.2),
        share("n_repeat_words", words, 0.1, 0.3),
        share("n_dup_lines", lines, 0.1, 0.3),
        share("n_shouts", words, 0.1, 0.3),
        share("n_exclaims", words, 0.05, 0.2),
        vote((size < 3) | (size > 7.3), (size >= 4.3) & (size <= 6.8)),
        vote((per_sentence > 100) | (per_sentence < 1.5), (per_sentence >= 3) & (per_sentence <= 60)),
    )


def _rates(patterns: list[tuple[list[int], int]], rounds: int) -> tuple[float, list[tuple[float, float]]]:
    """Log odds of a good document, and per rule the log odds that its bad and its good vote add."""
    rules = range(len(patterns[0][0]) if patterns else 0)
    # At first the share of good votes counts, which ties good and bad to the rules' own sense of them.
    belief = [(v.count(GOOD) + 1) / (v.count(GOOD) + v.count(BAD) + 2) for v, _ in patterns]
    prior, weights = 0.0, [(0.0, 0.0)] * len(rules)
    for _ in range(rounds):
        good = sum(b * n for b, (_, n) in zip(belief, patterns, strict=True))
        total = sum(n for _, n in patterns)
        prior = math.log((good + 1) / (total - good + 1))
        weights = []
        for r in rules:
            seen = {(v, y): 1.0 for v in (GOOD, BAD) for y in (0, 1)}
            seen[GOOD, 1] = SPARING
            for b, (vote, n) in zip(belief, patterns, strict=True):
                if vote[r] != ABSTAIN:
                    seen[vote[r], 1] += b * n
                    seen[vote[r], 0] += (1 - b) * n
            on_good = seen[GOOD, 1] / (seen[GOOD, 1] + seen[BAD, 1])
            on_bad = seen[GOOD, 0] / (seen[GOOD, 0] + seen[BAD, 0])
            weights.append((math.log((1 - on_good) / (1 - on_bad)), math.log(on_good / on_bad)))
        odds = [prior + sum(w[x > 0] for w, x in zip(weights, v, strict=True) if x) for v, _ in patterns]
        belief = [1 / (1 + math.exp(-max(-500.0, min(500.0, o)))) for o in odds]
    return prior, weights


def fit_rates(voted: DataFrame, rounds: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """Estimated rates of the rules from column ``votes`` of all rows, by expectation-maximisation."""
    return _rates([(r["votes"], r["n"]) for r in voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()], rounds)


def posterior(vote: Column, rates: tuple[float, list[tuple[float, float]]]) -> Column:
    """Probability that a document with these votes is good."""
    prior, weights = rates
    odds = F.lit(prior)
    for r, (bad, good) in enumerate(weights):
        odds = odds + F.when(vote[r] == GOOD, good).when(vote[r] == BAD, bad).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """(doc_id, the traits, base_failed, p_good, kept) for every document.

    ``kept`` is false when ``base_failed``, else whether the posterior reaches
    ``threshold``. NULL and empty texts have no words and fail. Repeated rows
    vote each time; an empty table gives no rows. Other columns are not read.
    """
    traits = docs.select(F.col(id_col).alias("doc_id"), text_traits(F.col(text_col)).alias("traits"))
    voted = stored(traits, "quality-traits").withColumn("votes", votes(F.col("traits")))
    failed = base_failed(F.col("traits"))
    p_good = posterior(F.col("votes"), fit_rates(voted.filter(~failed)))
    return voted.select("doc_id", "traits.*", failed.alias("base_failed"), p_good.alias("p_good"), (~failed & (p_good >= threshold)).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text ``judge_quality`` would keep."""
    judged = let(text_traits(F.col(text_col)), lambda t: F.struct(votes(t).alias("votes"), base_failed(t).alias("failed")))
    rates = fit_rates(stored(docs.select(judged.alias("judged")), "quality-votes").filter("not judged.failed").select("judged.votes"))
    verdict = let(text_traits(F.col(text_col)), lambda t: ~base_failed(t) & (let(votes(t), lambda v: posterior(v, rates)) >= threshold))
    return docs.filter(verdict)
