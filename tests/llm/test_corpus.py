"""Quality, duplicates, decontamination and the language model against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, language_model, quality, queries, simhash

DOCS = "doc_id long, text string, n_words string, fingerprint string"


def prose(seed, n=80):
    """Made-up prose; the same seed gives the same words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "ter", "un", "sha"], k=draw.randint(1, 4))) for _ in range(n))


def docs(spark, texts):
    return spark.createDataFrame([(n, t, None, "x") for n, t in enumerate(texts)], DOCS)


def test_measures(spark):
    texts = ["", None, " \n ", "a b c a b c a", "x x x x x", "one\n\none\n one\n two", "a # b $$ <|>", prose(1, 3000),
             "a b c d\x0ba b c\x1ce", "ä ö\xa0ü ä ö\xa0ü"]
    for row in quality.measure(docs(spark, texts)).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        many = Counter(runs)
        inside = {j for i, run in enumerate(runs) if many[run] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_cascade_keeps_good_text_in_any_order(spark):
    texts = [prose(1), prose(2), "too short", None, "again and again " * 40, prose(3).replace(" ", "### "), prose(4).upper()]
    table = docs(spark, texts)
    rules = quality.BASE_RULES + quality.STYLE_RULES
    for order in (rules, rules[::-1]):
        assert {r.doc_id for r in table.where(quality.passes(order)).collect()} == {0, 1}
    kept = quality.keep_good(table)
    assert kept.columns == table.columns and kept.count() == 2
    assert quality.keep_good(table.limit(0)).count() == 0


def test_quality_verdicts(spark, tmp_path):
    texts = [prose(1), "too short", None, "again and again " * 40, prose(3).replace(" ", "### "), prose(4).upper()]
    docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.base_failed, r.kept) for r in queries.document_quality(spark, str(tmp_path)).collect()}
    assert got == {0: (False, True), 1: (True, False), 2: (True, False), 3: (True, False), 4: (False, False), 5: (False, False)}


def test_fingerprint_equals_plain_counting():
    for text in ("", " \n", "One", "a b c D", "a b c d a b c d a b c d", "é\xa0ü x\x0by z Ä", prose(8, 400)):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == expected


def test_trie_finds_all_near_pairs():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (12, 3, 30)).astype(np.uint64)
    values = np.unique(np.concatenate([base, *(base ^ np.bitwise_xor.reduce(f) for f in flips)]))
    left, right = simhash.trie_pairs(values, np.array([0, len(values)]), 4)
    got = [tuple(sorted(p)) for p in zip(left.tolist(), right.tolist())]
    assert sorted(got) == [(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                           if int(values[i] ^ values[j]).bit_count() <= 4]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 4)  # so that groups are cut into parts
    texts = ["", None, "  ", "One two", "one TWO"]
    for seed in range(12):
        words = prose(seed, 300).split()
        for k in range(6):
            texts.append(" ".join(w if i % 97 != k else "other" for i, w in enumerate(words)))
    marks = [simhash.fingerprint(t or "") % (1 << 64) for t in texts]
    lowest = [*range(len(texts))]
    for _ in texts:
        lowest = [min(lowest[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 4)
                  for i in range(len(texts))]
    table = docs(spark, texts)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(table).collect()}
    assert got == dict(enumerate(lowest))
    kept = simhash.drop_near_duplicates(table.unionAll(table))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(lowest))
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_leaks(spark):
    item, other = prose("item", 40), prose("other", 40)
    words = item.split()
    edited = " ".join("edit" if i % 9 == 4 else w for i, w in enumerate(words))
    texts = [f"{prose(1)} {item} {prose(2)}", f"{prose(3)} {edited.upper()}, {prose(4)}", prose(5),
             " ".join(words[:12]) + " " + prose(6), None, "", item]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "a b"), (1, item)], "item_id long, text string")
    table = docs(spark, texts)
    for block in (1, 1 << 20):
        got = decontaminate.find_leaks(table, benchmark, block=block).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 1), (1, 1), (6, 1)]
        score = {r.doc_id: r.score for r in got}
        assert score[0] == score[6] == 1 and 0.6 < score[1] < 1
    kept = decontaminate.drop_contaminated(table, benchmark)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4, 5}
    assert decontaminate.find_leaks(table, benchmark.limit(0)).count() == 0


def test_leaks_with_many_edits(spark):
    # Made-up copies, alone in the corpus or beside many exact ones, with every 5th or 6th word replaced.
    items = [prose(f"item {n}", 42) for n in range(12)]
    edited = [" ".join("edit" if i % (5 + n % 2) == 4 else w for i, w in enumerate(item.split()))
              for n, item in enumerate(items)]
    table = docs(spark, [f"{prose(n)} {text} {prose(-n - 1)}" for n, text in enumerate(edited + items[:2] * 50)])
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = decontaminate.find_leaks(table, benchmark).where("doc_id < 12").collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(n, n) for n in range(12)]


def test_leaks_in_scripts_without_spaces(spark):
    # Made-up sentences: the letters of each script in an invented order.
    draw = random.Random(7)
    chinese, thai, kana = ("".join(draw.choices([chr(c) for c in range(first, first + 60)], k=50))
                           for first in (0x4E00, 0x0E01, 0x3041))
    edited = "".join("x" if i % 8 == 3 else c for i, c in enumerate(thai))
    texts = [f"{prose(1)}{chinese[:20]}，{chinese[20:]}。", f"{prose(2)} {edited} {prose(3)}", kana[::-1], prose(4)]
    benchmark = spark.createDataFrame([*enumerate([chinese, thai, kana])], "item_id long, text string")
    got = decontaminate.find_leaks(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 0), (1, 1)]


def test_alignment_equals_smith_waterman():
    draw = np.random.default_rng(2)
    items, passages = draw.integers(1, 5, (60, 9)), draw.integers(0, 5, (60, 25))
    items[::2, 6:] = -1  # shorter items
    scores, ends = decontaminate.align(items, passages)
    for item, passage, score, end in zip(items, passages, scores, ends):
        table = np.zeros((len(item) + 1, len(passage) + 1), int)
        for i, a in enumerate(item, 1):
            for j, b in enumerate(passage, 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (2 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert score == table.max() and score == table[:, end].max()


def test_rows_with_shared_or_no_ids(spark):
    one, two, item = prose("one", 200), prose("two", 200), prose("item", 40)
    table = spark.createDataFrame([(1, one), (2, one), (2, two), (None, two), (None, item), (3, item), (3, prose(3))],
                                  "doc_id long, text string")
    kept = simhash.drop_near_duplicates(table).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, one), (2, two), (3, item), (3, prose(3))} and len(kept) == 4
    clean = decontaminate.drop_contaminated(table, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == sorted(
        [(1, one), (2, one), (2, two), (0, two), (3, prose(3))])


def test_language_model(spark):
    # Two made-up languages: the words before tell which one goes on.
    draw = random.Random(5)
    tongues = [[f"{a}{b}{e}" for a in "ptk" for b in "ao" for e in ends] for ends in (("sch", "ung"), ("eau", "ment"))]
    texts = [" ".join(draw.choices(tongues[n % 2], k=60)) for n in range(400)] + ["", None, "Unseen Word unseen"]
    table, held_out = docs(spark, texts), F.col("doc_id") % 10 == 0
    got = {r.doc_id: r for r in language_model.score(table, ~held_out).collect()}
    split = [(t or "").encode().lower().split() + [b""] for t in texts]
    counts = Counter(w for n, words in enumerate(split) if n % 10 for w in words)
    total, room = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for n, words in enumerate(split):
        row = got[n]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.1) / room) for w in words), rel_tol=1e-9)
    better = [got[n].score > got[n].base_score for n in range(0, 400, 10)]
    assert sum(better) > 0.9 * len(better)
    assert language_model.score(table.limit(0), ~held_out).count() == 0
    # However the documents are split, the model is the same.
    for parts in (1, 13):
        again = {r.doc_id: r.score for r in language_model.score(table.repartition(parts), ~held_out).collect()}
        assert all(math.isclose(again[n], got[n].score, rel_tol=1e-4) for n in got)


def test_slope_equals_plain_sums():
    draw = np.random.default_rng(1)
    width = language_model.FEATURES * language_model.BUCKETS
    weights = draw.normal(size=(width, language_model.CLASSES))
    features = draw.integers(0, 5, (3, 40)) + np.arange(3)[:, None] * language_model.BUCKETS
    classes = draw.integers(0, language_model.CLASSES, 40)
    sums, expected = np.zeros((2, *weights.T.shape)), np.zeros((2, *weights.shape))
    language_model.add_slope(sums, weights, features, classes)
    for rows, own in zip(features.T, classes):
        odds = [math.exp(sum(weights[r, c] for r in rows)) for c in range(language_model.CLASSES)]
        for r in rows:
            expected[0, r, own] += 1
            expected[1, r] += np.array(odds) / sum(odds)
    assert np.allclose(sums, expected.transpose(0, 2, 1))
