"""The filter audit against SQL and against counting by hand."""

from itertools import permutations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import filter_audit, queries
from tidemark.llm.sql import statement


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_equals_sql(spark, data_root, size):
    got = queries.filter_interactions(spark, f"{data_root}/{size}")
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_root}/{size}/{table}.parquet'")
    expected = con.execute(statement("filter_orders")).fetchall()
    names = [c[0] for c in con.description]
    assert sorted(map(tuple, got.select(*names).collect())) == sorted(expected) and expected


def test_bits_are_counted_for_any_number_of_words():
    draw = np.random.default_rng(1)
    for n in [0, 1, 2, 3, 4, 26, 1000]:
        words = draw.integers(0, 1 << 32, n, dtype=np.uint32)
        assert filter_audit.bit_totals(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]


def test_any_filters_parts_and_labels(spark):
    rows = [(k % 3 if k % 3 else None, k % 2 == 0, None if k % 5 == 0 else k % 7 == 0, k % 11 == 0) for k in range(200)]
    table = spark.createDataFrame(rows, "part int, x boolean, y boolean, good boolean")
    counts = filter_audit.survivors(table, {"x": F.col("x"), "y": F.col("y")}, F.col("part"), {"good": F.col("good")})
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.orders(counts, "XY", {"good": "good_lost"}).collect()}
    assert len(got) == 3 * 2 * 2
    for part in {r[0] for r in rows}:
        for order in permutations([0, 1]):
            left = [r for r in rows if r[0] == part]
            for step, k in enumerate(order, 1):
                gone = [r for r in left if r[1 + k]]
                left = [r for r in left if not r[1 + k]]
                row = got[part, "".join("XY"[j] for j in order), step]
                assert (row.kept, row.removed, row.good_lost) == (len(left), len(gone), sum(r[3] for r in gone))


def test_texts(spark):
    # Made up for the test: copies with and without ids, repeated rows, empty and null texts.
    long = " ".join(f"w{n}" for n in range(150))
    docs = spark.createDataFrame(
        [(1, long, "a", 1), (2, long, None, 2), (2, long, None, 2), (None, long, "a", 3), (3, None, "a", 4), (4, "", "a", 5),
         (5, "same " * 100, "b", 6), (6, long.upper() + " $", "b", 7)], "doc_id long, text string, lang string, digest int")
    got = {(r.doc_id, r.lang): r[2:] for r in filter_audit.text_failures(docs).collect()}
    assert filter_audit.text_failures(docs).count() == 8
    assert got == {(1, "a"): (False,) * 5, (2, None): (False,) * 4 + (True,), (None, "a"): (False,) * 5,
                   (3, "a"): (True, False, False, False, False), (4, "a"): (True, False, False, False, True),
                   (5, "b"): (False, True, False, False, False), (6, "b"): (False, False, True, True, False)}
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_texts(docs, labels).count() == 3 * 600
    assert filter_audit.audit_texts(docs.limit(0), labels).count() == 0
