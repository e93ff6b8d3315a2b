"""Quality rules for text as a short-circuit cascade, in Spark expressions only.

A sample shows what each rule costs and how much it rejects; rules that reject most for
their cost run first, so that the dear ones see only what is left.  The order changes
the speed, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``rejects`` makes, from a non-null text column, a column that is true for bad text."""

    name: str
    rejects: Callable[[Column], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _shift(way: str, value: Column, bits: Column) -> Column:
    return F.call_function(f"shift{way}", value, bits)


def words(text: Column) -> Column:
    """The words of a text: what ASCII white space separates."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def repeated_words(found: Column) -> Column:
    """How many of an array's words lie in runs of three that occur at least twice."""

    def in_runs(found: Column, bits: Column) -> Column:
        def run_at(i: Column) -> Column:
            return F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2))

        # Each run's hash above its position in one integer: sorting brings equal runs together.
        runs = F.sort_array(F.transform(
            F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))),
            lambda word, i: _shift("left", run_at(i), bits).bitwiseOR(i.cast("long"))))
        same = lambda a, b: _shift("right", a.bitwiseXOR(b), bits) == 0
        place = _shift("left", F.lit(1).cast("long"), bits) - 1
        none = F.lit(0).cast("long")
        # The position takes bits from the hash, so those that seem equal are compared by all of it.
        likely = _let(runs, lambda runs: F.sort_array(F.transform(
            F.filter(runs, lambda run, i: same(run, F.get(runs, i + 1)) | same(run, F.get(runs, i - 1))),
            lambda run: F.struct(run_at(run.bitwiseAND(place).cast("int")).alias("hash"), run.bitwiseAND(place).alias("at")))))
        return _let(likely, lambda runs: F.aggregate(
            F.sort_array(F.transform(
                F.filter(runs, lambda run, i: (run["hash"] == F.get(runs, i + 1)["hash"]) | (run["hash"] == F.get(runs, i - 1)["hash"])),
                lambda run: run["at"])),
            F.struct(none.alias("end"), none.alias("n")),
            lambda seen, at: F.struct((at + 3).alias("end"),
                                      (seen["n"] + at + 3 - F.greatest(seen["end"], at)).alias("n")),
            lambda seen: seen["n"]))

    return _let(found, lambda found: _let(F.length(F.bin(F.size(found))), lambda bits: in_runs(found, bits)))


def symbols(text: Column) -> Column:
    """How many of the characters ``#*$%&|<>`` a text has."""
    return F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines and n_repeat_words.

    They cover each whole text; a null text has no words.  Columns of these names are
    replaced; repeated rows are kept.
    """
    text = F.coalesce("text", F.lit(""))
    by_word = _let(words(text), lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        repeated_words(found).alias("n_repeat_words")))
    df = docs.withColumn("__words", by_word)
    return df.withColumns({
        "n_words": F.col("__words.n_words"), "word_chars": F.col("__words.word_chars"),
        "n_symbols": symbols(text), "n_dup_lines": repeated_lines(text),
        "n_repeat_words": F.col("__words.n_repeat_words")}).drop("__words")


# Too little to learn from, and text that mostly repeats itself.
BASE_RULES = (
    Rule("few words", lambda text: F.size(words(text)) < 50),
    Rule("repeated runs", lambda text: _let(words(text), lambda found: (
        100 * repeated_words(found) > 50 * F.size(found)))),
)
# Markup debris, shouting, repeated lines, and blobs without spaces.
STYLE_RULES = (
    Rule("symbols", lambda text: 10 * symbols(text) > 3 * F.size(words(text))),
    Rule("capitals", lambda text: 10 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text)),
    Rule("repeated lines", lambda text: 2 * repeated_lines(text) > F.size(F.split(text, "\n"))),
    Rule("long words", lambda text: F.length(text) > 40 * F.size(words(text))),
)


def ordered(docs: DataFrame, rules: Sequence[Rule], sample: int = 1000) -> list[Rule]:
    """The rules by share of rejected text per second, as ``sample`` documents show it."""
    text = docs.select(F.coalesce("text", F.lit("")).alias("text")).limit(sample).persist()
    try:
        if not text.count():
            return [*rules]
        shares, seconds = {}, {}
        for rule in rules:
            share = text.agg(F.avg(rule.rejects(F.col("text")).cast("double")))
            share.first()  # compiles the rule
            start = time.perf_counter()
            shares[rule.name] = share.first()[0]
            seconds[rule.name] = time.perf_counter() - start
        return sorted(rules, key=lambda r: -shares[r.name] / seconds[r.name])
    finally:
        text.unpersist()


def passes(rules: Sequence[Rule]) -> Column:
    """True for text that no rule rejects; rules after the first rejection don't run."""
    text = F.coalesce("text", F.lit(""))
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.rejects(text), False)
    return verdict.otherwise(True) if rules else F.lit(True)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged.

    A null or empty text has too few words; repeated rows get the same verdict.
    """
    return docs.where(passes(ordered(docs, rules)))
