import random
from decimal import Decimal

from cartwheel.operators.history import DAY_MICROS, scd2_versions

SCHEMA = "sku string, ts long, price decimal(18,6), name string"


def _versions(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = scd2_versions(df, "sku", "ts", "price", carry=("name",)).collect()
    return sorted(
        ((r["sku"], r["valid_from_us"], r["valid_to_us"], r["price"], r["is_current"], r["price_changed"], r["name"]) for r in out),
        key=lambda t: (str(t[0]), t[1]),
    )


def _brute(rows):
    by_key = {}
    for sku, ts, price, name in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        by_key.setdefault(sku, []).append((ts, price, name))
    out = []
    for sku, pts in by_key.items():
        starts = [p for i, p in enumerate(pts) if i == 0 or pts[i - 1][1] != p[1]]
        for i, (ts, price, name) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            out.append((sku, ts, None if nxt is None else nxt - 1, price, nxt is None, i > 0, name))
    return sorted(out, key=lambda t: (str(t[0]), t[1]))


def test_price_back_and_forth_makes_three_versions(spark):
    d = Decimal
    rows = [("s", 100, d(10), "n"), ("s", 200, d(10), "n"), ("s", 300, d(12), "n"), ("s", 500, d(10), "n")]
    assert _versions(spark, rows) == [
        ("s", 100, 299, d("10.000000"), False, False, "n"),
        ("s", 300, 499, d("12.000000"), False, True, "n"),
        ("s", 500, None, d("10.000000"), True, True, "n"),
    ]


def test_matches_brute_force_across_day_boundaries(spark):
    rng = random.Random(7)
    rows, seen = [], set()
    for _ in range(400):
        sku = rng.choice(["a", "b", "c", None])
        ts = rng.randrange(0, 6 * DAY_MICROS, DAY_MICROS // 7)
        if (sku, ts) in seen:
            continue
        seen.add((sku, ts))
        rows.append((sku, ts, Decimal(rng.choice([10, 11, 12])), f"n{ts % 3}"))
    got = _versions(spark, rows)
    want = [(s, f, t, Decimal(p).quantize(Decimal("0.000001")), c, ch, n) for s, f, t, p, c, ch, n in _brute(rows)]
    assert got == want
