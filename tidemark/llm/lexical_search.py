"""Ranked lexical search: the best documents for each query by the weight of shared terms.

An index holds, for every block of documents, the postings of all its terms.  A search
never scores every document: over the postings of each query term lies a range-maximum
table, so the sum of the terms' maxima bounds what any document of an interval can score.
The most promising interval is split at the document with the greatest single impact,
which is scored in full, until no interval can hold a better hit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.batches import bounded

_INDEX = ("doc_ids array<{0}>, lengths array<int>, terms array<binary>, ends array<int>, "
          "documents array<int>, counts array<int>")

# ASCII letters and digits and all other characters belong to terms, ASCII signs don't.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, only A-Z lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


class _Numbers(dict):
    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def write_index(docs: DataFrame, folder: str, block: int = 2 << 20) -> None:
    """Index all documents (doc_id, text) as a Parquet table of blocks in ``folder``.

    A block holds about ``block`` bytes of text, or one longer text.  ``documents`` and
    ``counts`` are the postings of the first term, then those of the second, and so on;
    ``ends`` says where each term's postings end.  A null text has no terms; repeated
    rows are indexed each; other columns are ignored.  No rows are shuffled.  Each block is
    a row group of its own, as Spark's reader unpacks a whole group at once.
    """
    schema = _INDEX.format(docs.schema["doc_id"].dataType.simpleString())
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def index(batches):
        for batch in bounded(batches, "text", block):
            words = [terms(text) for text in batch.column("text").to_pylist()]
            lengths, known = np.array([len(w) for w in words], np.int32), _Numbers()
            numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64, int(lengths.sum()))
            places, counts = np.unique(numbers * len(words) + np.repeat(np.arange(len(words)), lengths), return_counts=True)
            number, document = np.divmod(places, len(words))
            ends = np.searchsorted(number, np.arange(len(known)), "right")
            columns = [batch.column("doc_id"), lengths, pa.array([*known], pa.binary()), ends, document, counts]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(c)], pa.array(c).cast(f.type.value_type)) for c, f in zip(columns, arrow)],
                schema=arrow)

    (docs.select("doc_id", "text").mapInArrow(index, schema)
     .write.option("parquet.block.row.count.limit", 1).parquet(folder))


class Postings:
    """Postings of some terms in one run of documents, with range-maximum tables.

    ``term``, ``row`` and ``impact`` are parallel: what a term adds to the score of the
    document in that row.
    """

    def __init__(self, term: np.ndarray, row: np.ndarray, impact: np.ndarray, n_terms: int, n_rows: int):
        places = term * n_rows + row
        order = np.argsort(places)
        self._places, self._rows, self._impacts = places[order], row[order], impact[order]
        self._n_rows = n_rows
        self._starts = np.searchsorted(self._places, np.arange(n_terms + 1) * n_rows)
        # Level k holds the greatest of the 2**k postings from each place on.  Entries that
        # reach into the next term are never asked for.
        self._levels = [np.arange(len(row), dtype=np.int32)]
        longest = int(np.diff(self._starts).max(initial=0))
        while (step := 1 << len(self._levels) - 1) * 2 <= longest:
            near = self._levels[-1]
            far = np.concatenate([near[step:], near[len(near) - step:]])
            self._levels.append(np.where(self._impacts[far] > self._impacts[near], far, near))
        self._levels = np.stack(self._levels)
        self._log = np.frexp(np.arange(longest + 1))[1] - 1

    def _bound(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval the sum of its terms' maxima, and the row of the greatest."""
        length = end - begin
        level = self._log[length]
        empty = length == 0
        level[empty] = 0
        last = len(self._rows) - 1
        one = self._levels[level, np.minimum(begin, last)]
        two = self._levels[level, np.clip(end - (1 << level), 0, last)]
        one_impact, two_impact = self._impacts[one], self._impacts[two]
        best = np.where(empty, 0, np.maximum(one_impact, two_impact))
        greatest = best.argmax(axis=1)
        pick = np.arange(len(best)), greatest
        return best.sum(axis=1), self._rows[np.where(one_impact[pick] >= two_impact[pick], one[pick], two[pick])]

    def top(self, wanted: np.ndarray, k: int, least: int = 1, width: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` best documents for the distinct terms ``wanted``.

        Only scores of ``least`` or more count; of equal scores the lower row is better.
        ``width`` intervals, the most promising ones, are split at a time.
        """
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        wanted = wanted[self._starts[wanted + 1] > self._starts[wanted]]
        if not len(wanted):
            return rows, scores
        begin, end = self._starts[wanted][None], self._starts[wanted + 1][None]
        low = np.zeros(1, np.int64)  # an interval's first row
        bound, split = self._bound(begin, end)
        while True:
            hopeful = bound >= least
            if len(rows) == k:
                hopeful &= (bound > scores[-1]) | ((bound == scores[-1]) & (low < rows[-1]))
            if not hopeful.all():
                bound, split, low, begin, end = (x[hopeful] for x in (bound, split, low, begin, end))
            if not len(bound):
                return rows, scores
            order = np.argsort(-bound, kind="stable") if len(bound) <= width else np.argpartition(-bound, width)
            now, later = order[:width], order[width:]
            row = split[now]
            place = wanted * self._n_rows + row[:, None]
            at = np.searchsorted(self._places, place)
            held = self._places[np.minimum(at, len(self._places) - 1)] == place
            score = np.where(held, self._impacts[np.minimum(at, len(self._places) - 1)], 0).sum(axis=1)
            good = score >= least
            rows, scores = np.concatenate([rows, row[good]]), np.concatenate([scores, score[good]])
            best = np.lexsort([rows, -scores])[:k]
            rows, scores = rows[best], scores[best]
            parts = np.concatenate([begin[now], at + held]), np.concatenate([at, end[now]])
            new_bound, new_split = self._bound(*parts)
            bound, split = np.concatenate([bound[later], new_bound]), np.concatenate([split[later], new_split])
            low = np.concatenate([low[later], low[now], row + 1])
            begin, end = np.concatenate([begin[later], parts[0]]), np.concatenate([end[later], parts[1]])


class _Queries:
    """A block of queries, each a key and the numbers of its distinct terms."""

    def __init__(self, rows: list[tuple]):
        self.keys = [key for key, _ in rows]
        self.vocabulary = _Numbers()
        self.terms = [np.array(sorted({self.vocabulary[t] for t in terms(text)}), np.int64) for _, text in rows]
        self.vocabulary = dict(self.vocabulary)


def _blocks(queries: DataFrame, size: int) -> Iterator[_Queries]:
    rows, total = [], 0
    for key, text in queries.toDF("key", "text").distinct().toLocalIterator():
        rows.append((key, text))
        total += len(text or "")
        if total >= size:
            yield _Queries(rows)
            rows, total = [], 0
    if rows:
        yield _Queries(rows)


def _rows(batches) -> Iterator[dict]:
    """The blocks of an index, one at a time, as NumPy and Arrow arrays."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: column[k].values for name, column in zip(batch.schema.names, batch.columns)}
            yield {name: v if name in ("doc_ids", "terms") else v.to_numpy() for name, v in row.items()}


def _numbers(vocabulary: dict, words: pa.Array) -> np.ndarray:
    return np.fromiter(map(vocabulary.get, words.to_pylist(), repeat(-1)), np.int64, len(words))


def _statistics(index: DataFrame, vocabulary: dict) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each known term."""

    def count(batches):
        held = np.zeros(len(vocabulary) + 2, np.int64)
        for row in _rows(batches):
            number, size = _numbers(vocabulary, row["terms"]), np.diff(row["ends"], prepend=0)
            held[number[number >= 0]] += size[number >= 0]
            held[-2:] += np.count_nonzero(row["lengths"]), row["lengths"].sum(dtype=np.int64)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], ["term", "n"])

    totals = np.zeros(len(vocabulary) + 2, np.int64)
    found = index.select("lengths", "terms", "ends").mapInArrow(count, "term long, n long")
    for term, n in found.groupBy("term").agg(F.sum("n")).toLocalIterator():  # no more rows than known terms
        totals[term] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _hits(index: DataFrame, queries: _Queries, k: int, schema: str, postings: int) -> DataFrame:
    """For every query the best hits of each task."""
    n_docs, n_terms, held = _statistics(index, queries.vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def search(batches):
        best: list[list[tuple]] = [[] for _ in queries.keys]
        ids, found, documents = [], [], 0

        def finish():
            names = pa.chunked_array(ids).combine_chunks()
            order = pc.sort_indices(names, null_placement="at_start").to_numpy()
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            term, row, impact = (np.concatenate(x) for x in zip(*found))
            table = Postings(term, rank[row], impact, len(weights), len(order))
            for wanted, hits in zip(queries.terms, best):
                rows, scores = table.top(wanted, k, hits[-1][0] if len(hits) == k else 1)
                if len(rows):
                    hits += zip(scores.tolist(), names.take(pa.array(order[rows])).to_pylist())
                    hits.sort(key=lambda hit: (-hit[0], hit[1] is not None, hit[1]))
                    del hits[k:]

        for block in _rows(batches):
            number, size = _numbers(queries.vocabulary, block["terms"]), np.diff(block["ends"], prepend=0)
            term = np.repeat(number, size)
            use = term >= 0
            term, row, n = term[use], block["documents"][use], block["counts"][use].astype(np.int64)
            if len(term):
                norm = 50 + 50 * block["lengths"].astype(np.int64) * n_docs // n_terms
                found.append((term, row + documents, weights[term] * (10**9 * n // (1000 * n + 20 * norm[row]))))
                ids.append(block["doc_ids"])
                documents += len(block["doc_ids"])
            if sum(len(x[0]) for x in found) >= postings:
                finish()
                ids, found, documents = [], [], 0
        if found:
            finish()
        for number, hits in enumerate(best):
            yield pa.RecordBatch.from_pylist(
                [{"query": number, "key": queries.keys[number], "doc_id": name, "score": score} for score, name in hits], arrow)

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return index.mapInArrow(search, schema)


def search(spark: SparkSession, folder: str, queries: DataFrame, k: int = 50,
           block: int = 4 << 20, postings: int = 1 << 20) -> DataFrame:
    """The ``k`` best documents of an index for every query, a table of a key and a text.

    A term that df of the N documents with any term hold weighs
    floor(1000 * ln((2N + 2) / (2 df + 1))); what it adds to a document's score grows
    with its occurrences there, less so in long documents.  Each term of a query counts
    once.  Returns the key's column, rank (from 1), doc_id and score (above 0); equal
    scores rank by doc_id, null first.  Queries without terms and an empty index give no
    rows, repeated documents one each; repeated queries count once, while different texts
    with one key are queries of their own.  Every block of about ``block`` characters of
    queries reads the index again; a task searches about ``postings`` postings at a time.
    """
    index = spark.read.parquet(folder)
    name, key_type = queries.columns[0], queries.schema[0].dataType.simpleString()
    schema = f"query int, key {key_type}, doc_id {index.schema['doc_ids'].dataType.elementType.simpleString()}, score long"
    found = [_hits(index, some, k, schema, postings).withColumn("block", F.lit(n))
             for n, some in enumerate(_blocks(queries, block)) if some.vocabulary]
    if not found:
        return spark.createDataFrame([], schema).select(F.col("key").alias(name), F.lit(1).alias("rank"), "doc_id", "score")
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("key").alias(name), "rank", "doc_id", "score"))
