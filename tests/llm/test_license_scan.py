"""Licence notices in made-up texts, against a comparison at every word."""

import random
import re

from cartwheel.llm import license_scan
from cartwheel.llm.license_scan import NOTICES, PHRASES


def words_of(text):
    return re.findall(license_scan.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(text):
    """(word, label) wherever all key phrases of a notice stand at their places."""
    words, found = words_of(text), []
    for notice in PHRASES + NOTICES:
        parts = notice.places()
        for start in range(-len(notice.text.split()), len(words)):
            if all(start + at >= 0 and words[start + at : start + at + len(p)] == p for at, p in parts):
                found.append((start + parts[0][0], notice.label))
    return sorted(found)


def test_places_equal_brute_force(spark):
    draw = random.Random(4)
    vocabulary = [w for n in PHRASES for w in n.text.split()] + ["nc", "ſ", "x2"]
    texts = [None, "", "...", "ALL RIGHTS RESERVED", "cc by", "CC-BY-NC 4.0; cc  by", "all rights", "ccby", "rights reserved. All", "cc by " * 3000]
    texts += [" ".join(draw.choices(vocabulary, k=draw.randint(1, 60))) for _ in range(60)]
    texts += [f"Intro. {n.text.upper()}! More." for n in NOTICES] + [NOTICES[3].text.replace("binary", "other"), "LicenKe. K cc by", "İ CC BY"]
    rows = spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(texts)], "id int, text string, licenses string, words int").repartition(3)
    result = {r["id"]: r for r in license_scan.scan(rows).collect()}
    assert len(result) == len(texts)
    for i, text in enumerate(texts):
        assert result[i]["n_words"] == len(words_of(text))
        assert [(x["word"], x["label"]) for x in result[i]["licenses"]] == places(text)
        assert all(0 <= x["score"] <= 1 for x in result[i]["licenses"])
    whole = next(r for r in result.values() if r["text"] == f"Intro. {NOTICES[3].text.upper()}! More.")
    assert [x["score"] for x in whole["licenses"]] == [1.0]


def test_an_empty_table_stays_empty(spark):
    assert license_scan.scan(spark.createDataFrame([], "id int, text string")).count() == 0


def test_every_document_of_a_folder_is_listed(spark, small_dir):
    rows = license_scan.licenses_of_documents(spark, small_dir).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert {r["doc_id"] for r in rows} == texts.keys() and len(rows) == len(texts)
    short = {p.label for p in PHRASES}
    for row in rows:
        base = [p for p in places(texts[row["doc_id"]]) if p[1] in short]
        assert (row["n_base"], row["base_labels"]) == (len(base), ",".join(sorted({label for _, label in base})))
        assert (row["first_word"], row["last_word"]) == ((base[0][0], base[-1][0]) if base else (None, None))
