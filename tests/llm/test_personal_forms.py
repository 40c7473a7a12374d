"""Forms of personal data that the strict patterns miss. All numbers and addresses are made up for the test."""

import random

from cartwheel.llm import personal_data


def test_local_numbers_and_spelt_out_addresses_are_added(spark):
    draw = random.Random(2)

    def number(*sizes):
        return ["".join(draw.choices("23456789", k=n)) for n in sizes]

    forms = {
        "phone": [lambda: "({}) {}-{}".format(*number(3, 3, 4)), lambda: "{}-{}-{}".format(*number(3, 3, 4)), lambda: "{} {} {}".format(*number(3, 3, 4))],
        "email": [lambda: f"joe{draw.randint(1, 99)}[at]host.com", lambda: f"ann.lee{draw.randint(1, 99)} (at) mail.host.org"],
        "": [lambda: "{} {} {}".format(*number(2, 3, 3)), lambda: number(9)[0], lambda: "x{}-{}-{}y".format(*number(3, 3, 4))],
        "sure": [lambda: "+1 ({}) {}-{}".format(*number(3, 3, 4)), lambda: f"kim{draw.randint(1, 99)}@host.com"],
    }
    rows, want = [], {}
    for i in range(1200):
        kind = list(forms)[i % 4]
        value = draw.choice(forms[kind])()
        before = "so " * draw.randint(0, 60) + (draw.choice(["reach us under ", "call ", "and then "]) if kind else "we counted ")
        rows.append((i, f"{before}{value} these days"))
        if kind != "sure":
            want[i] = [(len(before), len(before) + len(value), kind)] if kind else []
    found = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r["doc_id"]: sorted({(s["start"], s["end"], s["kind"]) for s in r["spans"]}) for r in found if r["doc_id"] in want}
    assert {rows[i][1]: spans for i, spans in got.items() if spans != want[i]} == {}
