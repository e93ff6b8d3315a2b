"""How a corpus's filters interact: what each one removes, whatever the order they run in.

A document's failures decide which subsets of the filters it survives.  With five filters
there are 32 subsets, so one 32-bit word holds them all: bit S is set if the document
passes every filter of S.  Adding up the words bit by bit gives the survivors of every
subset, and from these follow all steps of all orders.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import bounded
from tidemark.session import stored

MOST_FILTERS = 5
_SIGNS = re.compile(r"[#$%&*|]")


def survival_words(n_filters: int) -> np.ndarray:
    """For each set of failed filters, the word of the subsets that a document survives."""
    sets = range(1 << n_filters)
    return np.array([sum(1 << kept for kept in sets if not kept & failed) for failed in sets], np.uint32)


def bit_totals(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words into a word of sums and one of carries, for all
    32 positions at once, until less than three words of each weight are left.
    """
    totals, weight = np.zeros(32, np.int64), 0
    while len(words):
        carries = []
        while (third := len(words) // 3):
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * third:]])
        bits = words[:, None] >> np.arange(32, dtype=np.uint32) & 1
        totals += bits.sum(axis=0, dtype=np.int64) << weight
        words, weight = np.concatenate([words[:0], *carries]), weight + 1
    return totals


def survivors(docs: DataFrame, fails: dict[str, Column], part: Column, labels: dict[str, Column]) -> DataFrame:
    """Per part and subset of the filters, the documents that pass all filters of the subset.

    ``fails`` has a condition for each filter, true where a document fails it (null: it
    passes).  Returns part, subset (bit k stands for the k-th filter), documents, and for each
    entry of ``labels`` the survivors that the condition holds for.
    """
    if len(fails) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters fit in a word")
    words, names = survival_words(len(fails)), ["documents", *labels]
    failed = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(fails.values())), F.lit(0))
    marked = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(labels.values())), F.lit(0))
    part_type = docs.select(part.alias("part")).schema["part"].dataType.simpleString()

    def count(batches):
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            code = parts.indices.fill_null(len(parts.dictionary)).to_numpy(zero_copy_only=False)
            own = words[batch.column("failed").to_numpy()]
            marks = batch.column("marked").to_numpy()
            found = np.unique(code)
            counts = [[bit_totals(own[here])[:len(words)]]
                      + [bit_totals(own[here & (marks >> k & 1 == 1)])[:len(words)] for k in range(len(names) - 1)]
                      for here in (code == c for c in found)]
            if counts:
                table = np.array(counts, np.int64).transpose(1, 0, 2).reshape(len(names), -1)
                of = pa.array(np.repeat(found, len(words)), pa.int32())
                of = pc.if_else(pc.less(of, len(parts.dictionary)), of, None)
                yield pa.RecordBatch.from_arrays(
                    [parts.dictionary.take(of), pa.array(np.tile(np.arange(len(words), dtype=np.int32), len(found))),
                     *map(pa.array, table)], ["part", "subset", *names])

    schema = ", ".join([f"part {part_type}", "subset int", *(f"`{n}` long" for n in names)])
    return (docs.select(part.alias("part"), failed.alias("failed"), marked.alias("marked"))
            .mapInArrow(count, schema).groupBy("part", "subset").agg(*(F.sum(n).alias(n) for n in names)))


def orders(counts: DataFrame, filters: str, labels: dict[str, str]) -> DataFrame:
    """Every step of every order of the filters, from the result of :func:`survivors`.

    ``filters`` has one letter for each filter.  One row per part, filter_order and step
    (from 1; the order's letter at that place is its filter): documents kept after the
    step, removed by it, redundant (failing it, but removed earlier), unique_fails
    (failing no other filter) and shapley (what the filter removes, summed over all
    orders).  ``labels`` maps a column of ``counts`` to the one that says how many such
    documents the step removes.
    """
    n = len(filters)
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, k in enumerate(order, 1):
            steps.append(("".join(filters[j] for j in order), step, k, before, before | 1 << k))
            before |= 1 << k
    part_type = counts.schema["part"].dataType.simpleString()

    def report(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("subset")
        left, every = rows["documents"].to_numpy(), (1 << n) - 1
        name, step, k, before, after = (np.array(x) for x in zip(*steps))
        removed = left[before] - left[after]
        credit = np.bincount(k, removed, minlength=n).astype(np.int64)
        return pd.DataFrame({
            "part": [rows["part"].iloc[0]] * len(k), "filter_order": name, "step": step, "kept": left[after],
            "removed": removed, "redundant": left[0] - left[1 << k] - removed,
            "unique_fails": left[every ^ 1 << k] - left[every],
            **{new: (column := rows[old].to_numpy())[before] - column[after] for old, new in labels.items()},
            "shapley": credit[k]})

    schema = ", ".join([f"part {part_type}", "filter_order string", "step int",
                        *(f"`{c}` long" for c in ["kept", "removed", "redundant", "unique_fails", *labels.values(), "shapley"])])
    return counts.groupBy("part").applyInPandas(report, schema)


def text_failures(docs: DataFrame) -> DataFrame:
    """Which of five filters every document fails: doc_id, lang and the columns below.

    short: under 100 words; repetitive: under 80 different words in 100; shouting: over
    10 capitals A-Z in 100 characters; signs: any of ``#$%&*|``; copy: the same text as a
    document with a smaller doc_id.  Words are split at ASCII white space.  A null text
    counts as empty.  Rows without doc_id are no copies and have none; repeated rows are
    kept and are no copies of each other; other columns are ignored.
    """
    kinds = {c: docs.schema[c].dataType.simpleString() for c in ("doc_id", "lang")}

    def measure(batches):
        for batch in bounded(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                data = (text or "").encode()
                words = data.split()
                letters = np.frombuffer(data, np.uint8)
                capitals = np.count_nonzero((letters >= ord("A")) & (letters <= ord("Z")))
                rows.append((len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                             100 * int(capitals) > 10 * len(text or ""), bool(_SIGNS.search(text or "")),
                             hashlib.sha256(data).digest()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *map(pa.array, zip(*rows))],
                                             ["doc_id", "lang", "short", "repetitive", "shouting", "signs", "digest"])

    measured = stored(docs.select("doc_id", "lang", "text").mapInArrow(
        measure, f"doc_id {kinds['doc_id']}, lang {kinds['lang']}, short boolean, repetitive boolean, "
                 "shouting boolean, signs boolean, digest binary"))
    # The first document of each text, found by its own id: no key has more than its own rows.
    firsts = (measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).dropna()
              .withColumn("first", F.lit(True)))
    return measured.join(firsts, ["doc_id", "digest"], "left").select(
        "doc_id", "lang", "short", "repetitive", "shouting", "signs",
        (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias("copy"))


def audit_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The five text filters in every order, per language, with labelled documents lost.

    ``labels`` has doc_id, quality and toxic; of several labels of a document, a 1 counts.
    The filters are A short, B repetitive, C shouting, D signs and E copy, see
    :func:`text_failures`.  A null language is the empty one.  See :func:`orders` for the
    columns; good_lost and toxic_lost count documents with quality 1 and toxic 1.  An
    empty table gives no rows.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = text_failures(docs).join(known, "doc_id", "left")
    fails = {c: F.col(c) for c in ("short", "repetitive", "shouting", "signs", "copy")}
    counts = survivors(failures, fails, F.coalesce("lang", F.lit("")), {"good": F.col("good"), "toxic": F.col("toxic")})
    return orders(counts, "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"})
