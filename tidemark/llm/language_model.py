"""A hashed maximum-entropy language model: trained on a corpus, scoring its texts.

A word's probability is that of its class given the words before it, times the word's
share of its class.  The class comes from a softmax over hashed features (the word
before, the two words before, and the word before that one); the share comes from the
word's count in the training texts.  Classes go by the ending of a word.

Counts are joined in two ways: words so frequent that there can only be few of them are
broadcast, and all others, none of which can be a hot key, meet in a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import bounded
from tidemark.session import stored

CLASSES = 32
BUCKETS = 1 << 13            # hashed values of each feature
FEATURES = 3
FREQUENT = 200_000           # at most so many words are broadcast
STEPS = (0.8, 0.5)           # a word has several features, so no step goes all the way
DAMPING = 40.0               # tokens by which rarely seen features are held back
MINIBATCH = 1 << 16
BLOCK = 1 << 10              # rows of the weights that travel together
SMOOTHING = 0.1
END = b""                    # follows every text; no word is empty


class _Seen(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


@dataclass
class Tokens:
    """The tokens of some texts: words in ASCII lower case, then one end each."""

    words: np.ndarray    # number of each token's word
    lengths: np.ndarray  # tokens of each text
    hashes: np.ndarray   # of each distinct word, 64 bits
    classes: np.ndarray  # of each distinct word

    @classmethod
    def of(cls, texts: list[str | None]) -> Tokens:
        seen = _Seen()
        rows = []
        for text in texts:
            words = (text or "").encode().lower().split()
            words.append(END)
            rows.append(np.fromiter(map(seen.__getitem__, words), np.int32, len(words)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, seen), np.uint64, len(seen))
        classes = np.fromiter((1 + zlib.crc32(w[-3:]) % (CLASSES - 1) if w else 0 for w in seen),
                              np.int64, len(seen))
        return cls(np.concatenate(rows), np.array([len(r) for r in rows]), hashes, classes)

    def features(self) -> np.ndarray:
        """Rows of the weights that speak for each token's class."""
        end = np.uint64(xxhash.xxh64_intdigest(END))
        own = self.hashes[self.words]
        one = np.r_[end, own[:-1]]
        two = np.r_[end, end, own[:-2]][:len(own)]
        two[np.cumsum(self.lengths) - self.lengths] = end  # nothing crosses from text to text
        both = one * np.uint64(0x9E3779B97F4A7C15) + two
        return np.stack([(v >> np.uint64(20)).astype(np.int64) % BUCKETS + k * BUCKETS
                         for k, v in enumerate((one, both ^ both >> np.uint64(31), two))])


def class_logs(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural log probability of every class, a row for each token."""
    logits = sum(weights[f] for f in features)
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def add_slope(sums: np.ndarray, weights: np.ndarray, features: np.ndarray, classes: np.ndarray) -> None:
    """Add both parts of the gradient to ``sums``: how often each class came with each
    feature, and how often the weights expected it to.  Each part has a row for a class."""
    for rows in features:
        sums[0] += np.bincount(classes * len(weights) + rows, minlength=weights.size).reshape(CLASSES, -1)
    for k in range(0, len(classes), MINIBATCH):
        some = features[:, k:k + MINIBATCH]
        expected = np.exp(class_logs(weights, some)).T.astype(np.float64, order="C")
        for n, rows in enumerate(some):
            part, rows = slice(n * BUCKETS, (n + 1) * BUCKETS), rows - n * BUCKETS
            for total, shares in zip(sums[1], expected):
                total[part] += np.bincount(rows, shares, BUCKETS)


def _climbed(docs: DataFrame, weights: np.ndarray, held: np.ndarray, step: float) -> np.ndarray:
    """The weights after one step along the gradient of all documents.

    Every weight moves by the logarithm of what was counted over what was expected, so
    common and rare features move alike.  As only sums count, the result does not
    depend on how the documents are split.  They are added up block by block on the
    executors; the driver gets one set, whose size is fixed.
    """
    def learn(batches):
        sums = np.zeros((2, CLASSES, len(weights)))
        for batch in bounded(batches, "text"):
            text = Tokens.of(batch.column("text").to_pylist())
            add_slope(sums, weights, text.features(), text.classes[text.words])
        if sums.any():
            yield from _rows({k: sums[:, :, k * BLOCK:(k + 1) * BLOCK] for k in range(len(weights) // BLOCK)})

    def add(batches):
        sums = {}
        for batch in batches:
            for block, data in zip(*(c.to_pylist() for c in batch.columns)):
                sums[block] = sums.get(block, np.float64(0)) + np.frombuffer(data, np.float32)
        yield from _rows(sums)

    schema = "block int, data binary"
    new = weights.copy()
    slopes = docs.select("text").mapInArrow(learn, schema)
    for block, data in slopes.repartition("block").mapInArrow(add, schema).toLocalIterator():
        counted, expected = np.frombuffer(data, np.float32).reshape(2, CLASSES, -1) + held[:, None]
        new[block * BLOCK:(block + 1) * BLOCK] += step * np.log(counted / expected).T
    return new


def _rows(sums: dict) -> Iterator[pa.RecordBatch]:
    for block, data in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([data.astype(np.float32).tobytes()])],
                                         ["block", "data"])


def train(docs: DataFrame, shares: np.ndarray) -> np.ndarray:
    """Weights of the class model, from all documents.

    They begin at the classes' overall ``shares``, whatever the words before.  Each of
    the STEPS takes another part of the documents, chosen by their text.
    """
    shares = shares / shares.sum()
    weights = np.tile(np.log(shares).astype(np.float32) / FEATURES, (FEATURES * BUCKETS, 1))
    part = F.coalesce(F.pmod(F.xxhash64("text"), F.lit(len(STEPS))), F.lit(0))
    for k, step in enumerate(STEPS):
        weights = _climbed(docs.where(part == k), weights, DAMPING * shares, step)
    return weights


def count_words(docs: DataFrame) -> DataFrame:
    """word (its hash), class and count of every distinct token of the documents."""

    def run(batches):
        for batch in bounded(batches, "text"):
            text = Tokens.of(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([
                pa.array(text.hashes.view(np.int64)), pa.array(text.classes.astype(np.int32)),
                pa.array(np.bincount(text.words, minlength=len(text.hashes)))], ["word", "class", "n"])

    found = docs.select("text").mapInArrow(run, "word long, class int, n long")
    return found.groupBy("word", "class").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every document under a model of those where ``training`` holds.

    Returns one row per input row: doc_id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (by smoothed word counts alone) and score (the model's).
    A null or empty text is its end alone.  Without training texts every token is
    unknown.  Repeated rows are kept.
    """
    learned = docs.where(training)
    counts = stored(count_words(learned))
    by_class = {r["class"]: r for r in counts.groupBy("class").agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).collect()}  # a row for each class
    total = sum(r["n"] for r in by_class.values())
    distinct = sum(r["words"] for r in by_class.values())
    room = total + SMOOTHING * (distinct + 1)
    own = np.array([r["n"] + SMOOTHING * (r["words"] + 1) if (r := by_class.get(k)) else SMOOTHING
                    for k in range(CLASSES)])
    class_share = np.log10(own / room)
    weights = train(learned, own)

    # Words with at least this count can't be more than FREQUENT.
    often = total // FREQUENT + 1
    top = counts.where(F.col("n") >= often).select("word", "n").toPandas().sort_values("word")
    words, logs = top["word"].to_numpy(np.int64), np.log10(top["n"].to_numpy(np.float64) + SMOOTHING)

    def run(batches):
        for batch in bounded(batches, "text"):
            text = Tokens.of(batch.column("text").to_pylist())
            heads = np.cumsum(text.lengths) - text.lengths
            classes, gain = text.classes[text.words], np.empty(len(text.words))
            features = text.features()
            for k in range(0, len(gain), MINIBATCH):
                some = classes[k:k + MINIBATCH]
                chosen = class_logs(weights, features[:, k:k + MINIBATCH])[np.arange(len(some)), some]
                gain[k:k + MINIBATCH] = chosen / np.log(10) - class_share[some]
            hashes = text.hashes.view(np.int64)
            at = np.searchsorted(words, hashes)
            known = np.zeros(len(hashes), bool)
            if len(words):
                at = np.minimum(at, len(words) - 1)
                known = words[at] == hashes
            value = np.where(known, logs[at] if len(words) else 0.0, 0.0)
            rest = np.flatnonzero(~known[text.words])
            rows = np.repeat(np.arange(len(heads)), text.lengths)[rest]
            pairs, times = np.unique(rows << 32 | text.words[rest], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs >> 32, np.arange(len(heads) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(text.lengths),
                pa.array(np.add.reduceat(known[text.words].astype(np.int64), heads)),
                pa.array(np.add.reduceat(value[text.words], heads)), pa.array(np.add.reduceat(gain, heads)),
                pa.ListArray.from_arrays(offsets, pa.array(hashes[pairs & 0xFFFFFFFF])),
                pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
            ], ["doc_id", "n_tokens", "known", "logs", "gain", "rare", "times"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.select("doc_id", "text").mapInArrow(run, (
        f"doc_id {id_type}, n_tokens long, known long, logs double, gain double, "
        "rare array<long>, times array<int>")).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("times"))))
    seen = F.coalesce("n", F.lit(0))
    sums = (rare.join(counts.where(F.col("n") < often).select("word", "n"), "word", "left").groupBy("row")
            .agg(F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                 F.sum(F.col("times") * F.log10(seen + SMOOTHING)).alias("rare_logs")))
    base = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(room))
    return scored.drop("rare", "times").join(sums, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))
