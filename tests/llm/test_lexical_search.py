"""Ranked search against scoring every document."""

import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tidemark.llm import lexical_search
from tidemark.llm.batches import new_folder

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def every_score(docs, text):
    """(score, doc_id) of all documents for one query, as the formula says."""
    words = [(key, Counter(fold(w) for w in TERM.findall(t or ""))) for key, t in docs]
    held = Counter(w for _, count in words for w in count)
    n, total = sum(1 for _, c in words if c), sum(sum(c.values()) for _, c in words)
    out = []
    for key, count in words:
        score = 0
        for w in {fold(w) for w in TERM.findall(text or "")} & count.keys():
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1)))
            norm = 100 - 50 + 50 * sum(count.values()) * n // total
            score += weight * (10**9 * count[w] // (1000 * count[w] + 20 * norm))
        if score > 0:
            out.append((-score, key is not None, key))
    return [(key, -score) for score, _, key in sorted(out)]


def fold(word):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), word)


def test_best_intervals_equal_all_scores():
    draw = np.random.default_rng(2)
    for n_rows, n_terms, n in [(1, 1, 1), (50, 4, 90), (3000, 30, 20_000)]:
        place = np.unique(draw.integers(0, n_terms * n_rows, n))
        term, row = np.divmod(place, n_rows)
        impact = draw.integers(0, 9, len(place))
        table = lexical_search.Postings(term, row, impact, n_terms, n_rows)
        for k in (1, 7, 50):
            wanted = np.unique(draw.integers(0, n_terms, 12))
            total = np.bincount(row[np.isin(term, wanted)], impact[np.isin(term, wanted)], n_rows).astype(int)
            best = sorted((-s, r) for r, s in enumerate(total) if s >= 2)[:k]
            rows, scores = table.top(wanted, k, 2, width=4)
            assert [*zip((-scores).tolist(), rows.tolist())] == best


@pytest.mark.parametrize("postings", [1, 1 << 20])
def test_stored_documents(spark, small, postings):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text")
    folder = new_folder(spark, "index")
    lexical_search.write_index(docs.repartition(3), folder, block=20_000)
    got = {}
    for r in lexical_search.search(spark, folder, items, 20, block=3000, postings=postings).orderBy("item_id", "rank").collect():
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
    rows = [tuple(r) for r in docs.collect()]
    for key, text in items.collect():
        assert got.get(key, []) == every_score(rows, text)[:20]


def test_odd_rows(spark):
    # Made up for the test: ties, copies, repeated rows, nulls, other scripts, a text without terms.
    texts = [(5, "Red fox-hound"), (2, "red FOX hound"), (2, "red FOX hound"), (None, "red fox hound"), (7, None), (8, ""), (9, "!?"),
             (3, "中文 Ärger red" + " red" * 5000), (4, "a b c ÄRGER")]
    docs = spark.createDataFrame([(key, text, "x") for key, text in texts], "doc_id long, text string, terms string")
    queries = spark.createDataFrame([("a", "fox, fox!"), ("a", "fox, fox!"), ("b", None), ("c", "Ärger b"), (None, "red"), ("d", "none")],
                                    "item string, body string")
    folder = new_folder(spark, "index")
    lexical_search.write_index(docs, folder)
    got = lexical_search.search(spark, folder, queries, 3).orderBy("item", "rank").collect()
    expected = [(name, rank, *hit) for name, text in [(None, "red"), ("a", "fox, fox!"), ("c", "Ärger b")]
                for rank, hit in enumerate(every_score(texts, text)[:3], 1)]
    assert [tuple(r) for r in got] == expected
    assert lexical_search.search(spark, folder, queries.limit(0)).count() == 0
    empty = new_folder(spark, "index")
    lexical_search.write_index(docs.limit(0), empty)
    assert lexical_search.search(spark, empty, queries).count() == 0


def test_every_block_of_an_index_is_read_by_itself(spark):
    docs = spark.createDataFrame([(i, f"harbour {i} " * 9) for i in range(40)], "doc_id long, text string").coalesce(1)
    folder = new_folder(spark, "index")
    lexical_search.write_index(docs, folder, block=300)
    (file,) = Path(folder.removeprefix("file:")).glob("*.parquet")
    stored = pq.ParquetFile(file).metadata
    assert stored.num_row_groups == stored.num_rows > 5
