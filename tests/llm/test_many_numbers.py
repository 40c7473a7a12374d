import time

from cartwheel.llm import personal_data


def test_texts_of_very_many_numbers(spark):
    """Made-up texts: a hundred thousand short numbers, and thousands of addresses whose places are known."""
    address, card = "10.0.0.255", "4111 1111 1111 1111"
    texts = [(1, "12," * 100_000 + card), (2, f"{address}, " * 5000), (3, "x"), (4, "1234567890123, 12345-6789 0123 45")]
    start = time.monotonic()
    found = {r["doc_id"]: [tuple(s) for s in r["base"]] for r in personal_data.personal_spans(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert time.monotonic() - start < 60
    assert found == {1: [(300_000, 3, 300_019, "card")], 2: [(12 * i, 2, 12 * i + 10, "ip") for i in range(5000)], 3: [], 4: []}
