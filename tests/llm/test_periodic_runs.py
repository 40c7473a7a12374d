"""Periodic runs against a search of every period, on made-up texts."""

import random

import pytest

from cartwheel.llm.periodic_runs import with_runs


def runs(words, shortest):
    """Every run as (start, length, period): each period in turn, longest stretches of words equal one period apart."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [i for i in range(len(words) - period) if words[i] == words[i + period]]
        for start in (i for i in same if i - 1 not in set(same)):
            end = start
            while end in set(same):
                end += 1
            if end + period - start >= max(shortest, 2 * period):
                found.setdefault((start, end + period), period)
    return sorted(((a, b - a, period) for (a, b), period in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = [None, "", " \n ", "one", "ab " * 700, "é x " * 30, "a b c d e f " * 2, "a b c d e f a b c d e"]
    for _ in range(80):
        words = [draw.choice("abcde"[: draw.choice((1, 2, 5))]) for _ in range(draw.randint(0, 40))]
        words += words[: draw.randint(0, 9)] * draw.randint(0, 7)
        made.append(draw.choice(" \t\n").join([*words, *draw.choices("vwxyz", k=draw.randint(0, 3)), *words[:7]]))
    return [*made, made[9], made[9]]


@pytest.mark.parametrize("shortest", [1, 5, 12])
def test_runs_and_collapsed_text_equal_brute_force(spark, texts, shortest):
    rows = spark.createDataFrame([(i, t, "mine", None) for i, t in enumerate(texts)], "id int, text string, runs string, start int").repartition(3)
    result = {r["id"]: r for r in with_runs(rows, shortest=shortest).collect()}
    assert len(result) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        want = runs(words, shortest)
        assert [tuple(r) for r in result[i]["runs"]] == want
        assert result[i]["collapsed"] == collapsed(words, want)


def test_a_very_long_loop_is_one_run(spark):
    text = " ".join(["intro", *(f"w{i % 1000}" for i in range(200_000)), "end"])
    row = with_runs(spark.createDataFrame([(text,)], "text string")).first()
    assert [tuple(r) for r in row["runs"]] == [(1, 200_000, 1000)]
    assert len(row["collapsed"].split()) == 1002


def test_an_empty_table_stays_empty(spark):
    assert with_runs(spark.createDataFrame([], "id int, text string")).count() == 0
