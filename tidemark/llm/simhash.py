"""Near-duplicate documents by SimHash, with a binary-trie self-join of the fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import bounded
from tidemark.operators.components import connected
from tidemark.session import stored

BITS = 64
GROUP = 1024  # fingerprints of a group that meet in one unit of work
PLACES = 16    # parts into which the fingerprints of a large group are dealt


def fingerprint(text: str, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are what ASCII white space separates, A to Z lower-cased.  A bit is set if
    more than half of the shingles' hashes (XXH64, seed 42) have it.  A text with fewer
    words is one shingle; without words the fingerprint is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(shingle, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, len(words) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint of every document; a null text counts as empty."""

    def run(batches):
        for batch in bounded(batches, "text"):
            marks = [fingerprint(t or "", shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks, pa.int64())],
                                             ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def trie_pairs(values: np.ndarray, heads: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs within a group that differ in ``distance`` bits at most.

    ``values`` holds unsigned fingerprints, ascending within each group; ``heads`` is
    where the groups begin, and the number of values last.  Each group is a binary trie
    whose nodes are ranges.  Pairs of nodes descend together and add up the bits in
    which they differ; a pair beyond the distance is dropped with all below it.
    """
    a = np.c_[heads[:-1], heads[1:]]
    b, off = a, np.zeros(len(a), np.int64)
    left, right = [], []
    for bit in range(BITS - 1, -2, -1):
        single = (a[:, 1] - a[:, 0] == 1) & (b[:, 1] - b[:, 0] == 1)
        if single.any():  # two leaves: the rest of their bits decides at once
            x, y = a[single, 0], b[single, 0]
            near = (x != y) & (np.bitwise_count(values[x] ^ values[y]) <= distance)
            left.append(x[near])
            right.append(y[near])
            a, b, off = a[~single], b[~single], off[~single]
        if not len(a) or bit < 0:
            break
        ones = np.r_[0, np.cumsum(values >> np.uint64(bit) & np.uint64(1), dtype=np.int64)]
        split = lambda n: n[:, 1] - (ones[n[:, 1]] - ones[n[:, 0]])
        am, bm = split(a), split(b)
        a0, a1, b0, b1 = np.c_[a[:, 0], am], np.c_[am, a[:, 1]], np.c_[b[:, 0], bm], np.c_[bm, b[:, 1]]
        apart = a[:, 0] != b[:, 0]  # a node with itself has one mixed pair, not two
        a, b, off = (np.concatenate([a0, a1, a0, a1[apart]]), np.concatenate([b0, b1, b1, b0[apart]]),
                     np.concatenate([off, off, off + 1, off[apart] + 1]))
        stay = (off <= distance) & (a[:, 1] > a[:, 0]) & (b[:, 1] > b[:, 0])
        a, b, off = a[stay], b[stay], off[stay]
    return np.concatenate([*left, heads[:0]]), np.concatenate([*right, heads[:0]])


def spanning_links(size: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most ``size`` links that connect the same places as the given ones."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        for side in (left, right):
            np.minimum.at(label, side, low)
            np.minimum.at(label, before[side], low)
        label = label[label]
        if (label == before).all():
            moved = np.flatnonzero(label != np.arange(size))
            return moved, label[moved]


def near_links(marks: DataFrame, distance: int = 4) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` bits, in few rows.

    ``marks`` has distinct values in ``fingerprint``.  Of distance + 2 blocks of bits,
    two fingerprints that near share two, so each pair of blocks deals out the
    fingerprints by their value there and every group makes one trie.  Large groups are
    cut into parts, of which each two meet in a task of their own.
    """
    blocks = distance + 2
    bounds = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum(1 << bit for k in pair for bit in range(bounds[k], bounds[k + 1]))
             for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    dealt = marks.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed))).alias("blocks", "shared"))
    keys = ["blocks", "shared"]
    sizes = dealt.groupBy(*keys).count().where(f"count > {GROUP}")
    parts = F.coalesce(F.ceil(F.col("count") / GROUP), F.lit(1)).cast("int")
    cut = dealt.join(sizes, keys, "left").withColumn("parts", parts).withColumn(
        "own", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    met = cut.select(*keys, "fingerprint", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    units = met.select(*keys, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                       # Signed order puts the set top bit first; flipped, order is that of the trie.
                       F.col("fingerprint").bitwiseXOR(F.lit(-(1 << 63)).cast("long")).alias("flipped"))
    keys = [*keys, "low", "high"]

    def links(values: np.ndarray, heads: np.ndarray) -> pa.RecordBatch:
        a, b = spanning_links(len(values), *trie_pairs(values, heads, distance))
        return pa.RecordBatch.from_arrays([pa.array(values[a].view(np.int64)), pa.array(values[b].view(np.int64))],
                                          ["a", "b"])

    def join(batches) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy() for c in (*keys, "flipped")])
            rows = rows if rest is None else np.concatenate([rest, rows])
            heads = np.r_[0, np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(1)) + 1]
            yield from groups(rows[:heads[-1]], heads)
            rest = rows[heads[-1]:]  # the last group may go on in the next batch
        if rest is not None:
            yield from groups(rest, np.array([0, len(rest)]))

    def groups(rows: np.ndarray, heads: np.ndarray) -> Iterator[pa.RecordBatch]:
        values = rows[:, 4].astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
        # So many groups at a time that their pairs fit in memory even if all are near.
        pairs = np.cumsum(np.diff(heads) ** 2) // (4 * GROUP * GROUP)
        cuts = np.r_[0, np.flatnonzero(np.diff(pairs)) + 1, len(heads) - 1]
        for i, j in zip(cuts[:-1], cuts[1:]):
            if j > i:
                yield links(values[heads[i]:heads[j]], heads[i:j + 1] - heads[i])

    return (units.repartition(*keys).sortWithinPartitions(*keys, "flipped")
            .mapInArrow(join, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents whose fingerprints differ in ``distance`` bits at most are linked;
    component_id is the smallest doc_id that links reach, the document's own included.
    Texts without words have fingerprint 0 and are linked like any other.  A null doc_id
    is never a component_id unless its group has no other.  Repeated rows are kept.
    """
    marked = stored(fingerprints(docs, shingle))
    classes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected(near_links(classes, distance)).withColumnRenamed("node", "fingerprint")
    placed = classes.join(roots, "fingerprint", "left")
    linked = placed.where("component IS NOT NULL")
    # A group may hold very many fingerprints, so each meets its name in one of several places.
    place = F.pmod(F.xxhash64("fingerprint"), F.lit(PLACES)).cast("int")
    named = (linked.groupBy("component").agg(F.min("first").alias("component_id"))
             .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1)))))
    groups = (linked.withColumn("place", place).join(named, ["component", "place"])
              .select("fingerprint", "component_id")
              .unionAll(placed.where("component IS NULL").select("fingerprint", "first")))
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, columns unchanged.

    It is the one with the smallest doc_id, or any if none has one.  Rows are told apart
    by a key of their own, so null and shared ids do no harm.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")))
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    found = near_duplicates(rows.select(key.alias("doc_id"), "doc.text"), shingle, distance)
    kept = found.where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
