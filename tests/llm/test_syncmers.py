import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import syncmers

SCHEMA = "doc_id long, text string, sketch string"  # the last name is also one that the operator uses
LETTERS = "abcdefghij klmno 鲸鱼在海里游泳猫坐垫子上看窗外的雨🙂"


def made_up(n, seed):
    """Text without a meaning, some of it unspaced and outside the basic plane."""
    draw = random.Random(seed)
    return "".join(draw.choice(LETTERS) for _ in range(n))


def found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", syncmers.anchors(F.col("text")).alias("a"))
    return [[tuple(x) for x in r["a"]] for r in rows.orderBy("i").collect()]


def test_anchors_are_the_stretches_with_an_edge_of_least_hash(spark, monkeypatch):
    monkeypatch.setattr(syncmers, "PIECE", 64)  # so that stretches cross pieces
    texts = [made_up(n, n) for n in (12, 13, 63, 64, 65, 75, 76, 128, 1000)]
    strings = sorted({t[i : i + 5] for t in texts for i in range(len(t) - 4)})
    hashes = dict(map(tuple, spark.createDataFrame([(s,) for s in strings], "s string").select("s", F.hash("s")).collect()))
    for text, got in zip(texts, found(spark, texts)):
        want = []
        for i in range(len(text) - 11):
            inner = [hashes[text[j : j + 5]] for j in range(i, i + 8)]
            if min(inner) in (inner[0], inner[-1]):
                want.append(i)
        assert [p for p, _ in got] == (want or [0])
        if want:
            assert len({h for _, h in got}) == len({text[p : p + 12] for p in want})


def test_an_insertion_keeps_the_anchors_behind_it(spark):
    text = made_up(3000, 1).replace(" ", "")
    n = len(text) // 2
    plain, longer = found(spark, [text, text[:n] + "x" + text[n:]])
    assert {(p + 1, h) for p, h in plain if p >= n} <= set(longer) and {x for x in plain if x[0] + 12 <= n} <= set(longer)


def test_odd_texts(spark):
    assert found(spark, [None, "", "short", "x" * 200_000])[:2] == [[], []]
    none, short, same = found(spark, ["", "short", "x" * 200_000])
    assert len(short) == 1 and [p for p, _ in same] == list(range(200_000 - 11))


def test_passages_are_located(spark):
    passage, other = made_up(300, 2), made_up(300, 3)
    texts = [(1, "🙂" + passage + other, "a"), (2, passage[40:] + other, "b"), (3, other, "c"), (4, None, None), (None, passage, None), (5, passage + other + passage, "d")]
    places = syncmers.located(spark.createDataFrame([(9, passage, "p"), (8, None, "q")], SCHEMA), spark.createDataFrame(texts, SCHEMA)).collect()
    assert {(r["passage"], r["document"], r["position"]) for r in places} == {(9, 1, 1), (9, 2, -40), (9, None, 0), (9, 5, 0), (9, 5, 600)}
    assert all(r["share"] == 1 for r in places if r["document"] != 2)


@pytest.mark.parametrize("size", [1 << 30, 2000])
def test_edited_copies_of_all_documents(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(syncmers, "RANGE_BYTES", size)
    texts = {3: made_up(4000, 4), 10: "", 11: None, 20: "abc", 21: "鲸鱼在🙂海里", 30: made_up(8000, 5), 44: made_up(4000, 4), 50: made_up(900, 6)}
    spark.createDataFrame([(k, t, "x") for k, t in texts.items()], SCHEMA).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    rows = {r["doc_id"]: r for r in syncmers.edit_likeness(spark, str(tmp_path)).collect()}
    ids = sorted(texts)
    assert sorted(rows) == ids
    for at, key in enumerate(ids):
        text, after = texts[key] or "", texts[ids[(at + 1) % len(ids)]] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert rows[key]["n_chars"] == len(text) and rows[key]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        prints = [set(p.split()) for p in (rows[key]["fingerprint"], rows[key]["edited_fingerprint"], rows[ids[(at + 1) % len(ids)]]["fingerprint"])]
        for other, column in ((prints[1], "near_edited"), (prints[2], "near_next")):
            least = set(sorted(prints[0] | other, key=int)[:128])
            want = len(prints[0] & other & least) / len(least) if least else 1
            assert rows[key][column] == pytest.approx(want)
        if len(text) > 500:
            assert rows[key]["near_edited"] > 0.4 and rows[key]["near_next"] < 0.1
    assert rows[3]["fingerprint"] == rows[44]["fingerprint"] != rows[30]["fingerprint"]


def test_no_documents(spark):
    assert syncmers.with_next(spark.createDataFrame([], SCHEMA)).count() == 0
