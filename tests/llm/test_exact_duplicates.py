"""Exact duplicates on made-up texts, compared with a plain grouping."""

import hashlib
import random
import string

from pyspark.sql import functions as F

from clicklens.llm import exact_duplicates as module
from clicklens.llm.exact_duplicates import exact_duplicates

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_groups_equal_a_plain_grouping(spark):
    rng = random.Random(1)
    bases = ["".join(rng.choice("abÄß ") for _ in range(n)) for n in (1, 7, 8, 9, 16, 17, 64, 65, 500, 3000)]
    # Texts that differ only in their first, middle or last block, in length, or in the case of letters.
    texts = bases + [b.upper() for b in bases[:4]] + [b + "x" for b in bases] + ["x" + b for b in bases]
    texts += [b[: len(b) // 2] + "x" + b[len(b) // 2 + 1 :] for b in bases] + bases * 2 + ["", None, " ", "ab" * 8, "ab" * 16, "AB" * 16]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    groups = {}
    for i, t, _ in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    wanted = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).digest()) for t, g in groups.items() for i in g}
    given = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, name string")
    found = exact_duplicates(given, block_bytes=8).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in found} == wanted
    assert len(found) == len(rows)


def test_one_text_may_fill_many_tasks(spark):
    # Made-up table in which most rows are copies of one text.
    rows = [(i, "the same text, again and again" if i % 10 else f"text {i}") for i in range(6000)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), block_bytes=8)
    assert {tuple(r) for r in found.where("kept").select("doc_id", "group_size").collect()} == {(5999, 5400)} | {(i, 1) for i in range(0, 6000, 10)}


def test_texts_of_one_hash_stay_apart(spark, monkeypatch):
    salts = []

    def weak(value, salt):
        salts.append(salt)
        return F.pmod(F.xxhash64(value), F.lit(5 if salt == 0 else 1 << 40))

    monkeypatch.setattr(module, "_code", weak)
    rows = [(i, f"text {i % 700}") for i in range(2100)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {i: (1400 + i % 700, 3) for i in range(2100)}
    assert 1 in salts


def test_odd_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a"), (None, "a"), (1, "A"), (2, "b"), (2, "c"), (None, "d")]
    found = exact_duplicates(spark.createDataFrame(rows, "`doc.id` long, text string"), key="doc.id").collect()
    assert sorted(map(tuple, ((str(r["doc.id"]), r.keep_id, r.group_size, r.kept) for r in found)), key=str) == [
        ("1", 1, 2, True), ("2", 2, 1, True), ("2", 2, 1, True), ("None", 1, 2, False), ("None", None, 1, True)
    ]


def test_long_text_is_not_slow(spark):
    text = "many words " * 200_000
    found = exact_duplicates(spark.createDataFrame([(1, text), (2, text.upper()), (3, text + "!")], "doc_id long, text string"))
    assert {r.doc_id: r.keep_id for r in found.collect()} == {1: 2, 2: 2, 3: 3}
