"""Language shares of documents in many languages, made up from the same letters."""

import random

from cartwheel.llm import language


def test_a_document_may_hold_every_learned_language(spark):
    draw = random.Random(3)
    alphabets = {"aa": "abcd", "bb": "efgh", "cc": "ijkl", "dd": "mnop", "ee": "qrst"}

    def text(letters, n):
        weights = [6 if c in letters else 1 for c in "abcdefghijklmnopqrst"]
        return " ".join("".join(draw.choices("abcdefghijklmnopqrst", weights, k=draw.randint(2, 7))) for _ in range(n))

    rows = [(i, text(letters, 400), name) for i, (name, letters) in enumerate(list(alphabets.items()) * 20)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = [(0, " ".join(text(letters, 200) for letters in alphabets.values())), (1, text("abcd", 500)), (2, text("abcd", 200) + " " + text("mnop", 200))]
    found = language.identify(spark.createDataFrame(mixed, "doc_id long, text string"), model).collect()
    shares = {r["doc_id"]: {s["lang"]: s["share"] for s in r["lang_shares"]} for r in found}
    assert set(shares[0]) == set(alphabets) and all(abs(s - 0.2) < 0.08 for s in shares[0].values())
    assert set(shares[1]) == {"aa"} and set(shares[2]) == {"aa", "dd"}
