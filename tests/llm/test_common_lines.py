"""Repeated passages where one short line stands in very many documents, on made-up texts."""

import random

from pyspark.sql import functions as F

from cartwheel.llm import repeats


def test_a_common_short_line_is_spread_and_its_repeats_are_cut(spark):
    draw = random.Random(6)

    def some(n):
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=n))

    line, passage = some(50), some(60)
    texts = [some(150) + line + (passage if i % 3 == 0 else some(60)) + some(150) for i in range(900)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6).cache()
    size = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in ("run", "windows"))
    parts = repeats.dealt(rows.selectExpr("doc_id AS key", "hash(text) AS tie", "text"), 32).where("part >= 0").groupBy("part").agg(F.sum(size).alias("size"))
    most, total = parts.agg(F.max("size"), F.sum("size")).first()
    assert most < total / 8
    seen, want = set(), {}
    for i, text in enumerate(texts):
        mark = bytearray(len(text))
        for at in range(len(text) - 99):
            if text[at : at + 100] in seen:
                mark[at : at + 100] = b"\1" * 100
            seen.add(text[at : at + 100])
        want[i] = "".join(c for c, m in zip(text, mark) if not m)
    assert {r["doc_id"]: r["kept"].decode() for r in repeats.without_repeats(rows).collect()} == want
    assert sum(map(len, want.values())) < sum(map(len, texts))
