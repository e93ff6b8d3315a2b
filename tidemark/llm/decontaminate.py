"""Benchmark items that leaked into training documents, exactly or edited.

Short n-grams that occur in the corpus, but seldom, act as seeds: a document that shares
one with a test item is aligned with the item around that place (Smith-Waterman, by
words), and the alignment's score decides.  In scripts that put no spaces between words,
every character counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import bounded
from tidemark.session import stored

GRAM = 3       # words of a seed
STRETCH = 4    # of so many neighbouring n-grams the rarest that occurs is a seed
RARE = 1e-6    # n-grams of at most this share of the corpus' words are all seeds
FEW = 20       # and so are those that occur no more often than this
_WORD_BITS = 21
_EDGES = ".,;:!?\"'()[]{}*#$%&"
# Thai and Lao, Burmese, Khmer, then Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u2fff\u3040-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
MATCH, MISMATCH, GAP = 2, -1, -1


class _Words(dict):
    """Numbers of the items' words by how a text writes them; 0 for all other words."""

    def __init__(self, vocabulary: dict[str, int]):
        self._vocabulary = vocabulary

    def __missing__(self, raw: str) -> int:
        number = self[raw] = self._vocabulary.get(plain(raw), 0)
        return number


def split(text: str | None) -> list[str]:
    """The words of a text, as it writes them."""
    if text and not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \g<0> ", text)
    return (text or "").split()


def plain(word: str) -> str:
    """A word without case and the punctuation around it."""
    return word.strip(_EDGES).lower()


def _grams(words: np.ndarray) -> np.ndarray:
    """The n-gram that begins at each word, packed into an integer; 0 if not of items' words."""
    if len(words) < GRAM:
        return np.zeros(0, np.int64)
    parts = [words[k:len(words) - GRAM + 1 + k].astype(np.int64) for k in range(GRAM)]
    packed = reduce(lambda high, low: high << _WORD_BITS | low, parts)
    return np.where(np.minimum.reduce(parts) > 0, packed, 0)


def _find(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value among the sorted ones, -1 where it is missing."""
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[at] == values, at, -1)


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``items`` with the same row of ``passages``.

    Both hold word numbers; an item's row is padded with -1, a passage's with 0, which
    never match.  Returns the scores and where in the passage each alignment ends.
    """
    count, width = passages.shape
    row = np.zeros((count, width + 1), np.int32)
    steps = np.arange(width + 1, dtype=np.int32) * -GAP
    best, end = np.zeros(count, np.int32), np.zeros(count, np.int64)
    for k in range(items.shape[1]):
        same = passages == items[:, k:k + 1]
        new = np.zeros_like(row)
        new[:, 1:] = np.maximum(row[:, :-1] + np.where(same, MATCH, MISMATCH), row[:, 1:] + GAP)
        # A gap in the item carries the best value so far along the row.
        new = np.maximum(np.maximum.accumulate(new + steps, axis=1) - steps, 0)
        top = new.max(axis=1)
        end = np.where(top > best, new.argmax(axis=1), end)
        best, row = np.maximum(best, top), new
    return best, end


class Items:
    """A block of test items, ready to be looked for in texts."""

    def __init__(self, rows: list[tuple]):
        items = [[w for w in map(plain, split(text)) if w] for _, text in rows]
        vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for item in items for w in item), 1)}
        self.keys = [key for key, _ in rows]
        self.vocabulary = vocabulary
        self.words = [np.array([vocabulary[w] for w in item], np.int32) for item in items]
        self.grams = np.unique(np.concatenate([np.zeros(1, np.int64), *map(_grams, self.words)]))
        self.counts = np.zeros(len(self.grams), np.int64)
        self.corpus_words = 0

    def numbered(self, texts: list[str | None], known: _Words) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts with gaps between them, and where each text begins."""
        rows = []
        for text in texts:
            raw = split(text)
            rows.append(np.fromiter(map(known.__getitem__, raw), np.int32, len(raw)))
            rows.append(np.zeros(GRAM, np.int32))
        starts = np.cumsum([0, *(len(r) for r in rows)])[0:-1:2]
        return np.concatenate([*rows, np.zeros(0, np.int32)]), starts

    def seeds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Seed n-grams in ascending order with the item and the place each comes from.

        An edited copy keeps only some of an item's n-grams, so every rare one is a seed.
        In common text, the rarest of each STRETCH neighbours is one, with those up to
        twice as frequent: the n-grams of a passage that was copied often are about
        equally common.  N-grams that occur nowhere can't match and are left out.
        """
        found = set()
        rare = max(FEW, int(RARE * self.corpus_words))
        for item, words in enumerate(self.words):
            grams = _grams(words)
            counts = self.counts[np.searchsorted(self.grams, grams)]
            most = np.full(len(grams), rare)
            for k in range(max(1, len(grams) - STRETCH + 1)):
                near = counts[k:k + STRETCH]
                if near.any():
                    most[k:k + STRETCH] = np.maximum(most[k:k + STRETCH], 2 * near[near > 0].min())
            found.update((int(grams[k]), item, int(k)) for k in np.flatnonzero((counts > 0) & (counts <= most)))
        table = np.array(sorted(found), np.int64).reshape(-1, 3)
        return table[:, 0], table[:, 1], table[:, 2]


def _blocks(benchmark: DataFrame, size: int) -> Iterator[Items]:
    """The items in blocks of about ``size`` characters."""
    rows, total = [], 0
    for key, text in benchmark.select("item_id", "text").distinct().toLocalIterator():
        rows.append((key, text))
        total += len(text or "")
        if total >= size:
            yield Items(rows)
            rows, total = [], 0
    if rows:
        yield Items(rows)


def _memo(known: _Words) -> None:
    if len(known) > 500_000:
        known.clear()


def _count(docs: DataFrame, items: Items) -> None:
    """Set how often each of the items' n-grams occurs in the documents, and their words."""

    def run(batches):
        known, counts = _Words(items.vocabulary), np.zeros(len(items.grams), np.int64)
        for batch in bounded(batches, "text"):
            _memo(known)
            words, starts = items.numbered(batch.column("text").to_pylist(), known)
            grams = _grams(words)
            at = _find(items.grams, grams[grams > 0])
            counts += np.bincount(at[at >= 0], minlength=len(counts))
            counts[0] += len(words) - GRAM * len(starts)  # no n-gram is 0, so its place is free
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["gram", "n"])

    found = docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    for gram, n in found.toLocalIterator():  # no more rows than the block has n-grams
        items.counts[gram] = n
    items.corpus_words, items.counts[0] = int(items.counts[0]), 0


def _search(docs: DataFrame, items: Items, least: float, schema: str) -> DataFrame:
    """Alignments of the documents with one block of items that score ``least`` or more."""
    grams, owners, places = items.seeds()

    def candidates(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Length, item, first word and text of each stretch that a seed points to, once each."""
        found = _grams(words)
        at = np.flatnonzero(found)
        low, high = np.searchsorted(grams, found[at]), np.searchsorted(grams, found[at], "right")
        at, low, many = at[high > low], low[high > low], (high - low)[high > low]
        seed = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        item = owners[seed]
        slack = np.maximum(4, lengths[item] // 4)
        at = np.repeat(at, many)
        first = (at - places[seed]) // slack * slack - slack
        return np.unique(np.c_[lengths[item], item, first, np.searchsorted(starts, at, "right") - 1], axis=0)

    lengths = np.array([len(w) for w in items.words], np.int64)

    def run(batches):
        known = _Words(items.vocabulary)
        for batch in bounded(batches, "text"):
            _memo(known)
            words, starts = items.numbered(batch.column("text").to_pylist(), known)
            best = {}
            todo = candidates(words, starts)
            ends = np.r_[starts[1:], len(words)]
            k = 0
            while k < len(todo):
                # Similar lengths together, about a million cells of the passages at a time.
                some = todo[k:k + max(1, 500_000 // int(2 * todo[min(k + 1000, len(todo) - 1), 0] + 16))]
                k += len(some)
                longest = int(some[-1, 0])
                sides = np.full((len(some), longest), -1, np.int32)
                for row, item in enumerate(some[:, 1]):
                    sides[row, :lengths[item]] = items.words[item]
                slack = np.maximum(4, some[:, 0] // 4)
                span = np.arange(longest + 3 * int(slack[-1]))
                at = some[:, 2:3] + span
                inside = ((at >= starts[some[:, 3:]]) & (at < ends[some[:, 3:]])
                          & (span < (some[:, 0] + 3 * slack)[:, None]))
                score, end = align(sides, np.where(inside, words[np.clip(at, 0, len(words) - 1)], 0))
                share = score / (MATCH * some[:, 0])
                for row in np.flatnonzero(share >= least):
                    doc = int(some[row, 3])
                    hit = (float(share[row]), int(some[row, 2] + end[row] - 1 - starts[doc]))
                    key = (doc, int(some[row, 1]))
                    best[key] = max(best.get(key, hit), hit)
            ids = batch.column("doc_id")
            if best:
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array([d for d, _ in best])),
                    pa.array([items.keys[i] for _, i in best]),
                    pa.array([s for s, _ in best.values()]),
                    pa.array([e for _, e in best.values()], pa.int64())], ["doc_id", "item_id", "score", "last_word"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.6, block: int = 8 << 20) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold.

    Returns doc_id, item_id, score (the alignment's share of a full match, ``least`` or
    more) and last_word (number of the document's word where the best alignment ends).
    Case and punctuation around words don't count.  The benchmark is taken in blocks of
    about ``block`` characters, each of which is looked for in all documents.  Items of
    fewer than three words are too short to identify; null texts have no words; repeated
    documents each give their rows, repeated items one.
    """
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, score double, last_word long")
    found = []
    for items in _blocks(benchmark, block):
        if len(items.grams) > 1:
            _count(docs, items)
            found.append(_search(docs, items, least, schema))
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """The documents without those that hold a benchmark item, columns unchanged.

    Rows are told apart by a key of their own, so null and shared ids do no harm.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")))
    leaked = find_leaks(rows.select(F.col("row").alias("doc_id"), "doc.text"), benchmark, least)
    return rows.join(leaked.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")
