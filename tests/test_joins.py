import random

import pytest

from cartwheel.operators import joins
from cartwheel.operators.joins import WEEK_MICROS, link_next_purchase

PROBES = "user_pseudo_id string, item_id string, event_timestamp long, tag long"
CANDS = "user_pseudo_id string, item_id string, event_timestamp long, sale_id long"


def _links(spark, probes, cands):
    out = link_next_purchase(spark.createDataFrame(probes, PROBES), spark.createDataFrame(cands, CANDS))
    return {r["tag"]: (r["purchase_timestamp"], r["link_sale_id"]) for r in out.collect()}


def test_window_edges(spark):
    t = 10 * WEEK_MICROS
    for offset, linked in [(-1, False), (0, True), (WEEK_MICROS, True), (WEEK_MICROS + 1, False)]:
        got = _links(spark, [("u", "s", t, 1)], [("u", "s", t + offset, 9)])
        assert (got[1][1] == 9) == linked, offset


@pytest.mark.parametrize("pair_limit", [joins.MAX_BROADCAST_PAIRS, 0])
def test_matches_brute_force(spark, monkeypatch, pair_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_PAIRS", pair_limit)
    rng = random.Random(3)
    day = WEEK_MICROS // 7
    cands = {}
    for _ in range(300):
        key = (rng.choice(["u1", "u2"]), rng.choice(["a", "b"]), rng.randrange(0, 40) * day // 3)
        cands.setdefault(key, []).append(rng.randrange(1, 10_000))
    cand_rows = [(u, s, t, min(ids)) for (u, s, t), ids in cands.items()]
    probes = [(rng.choice(["u1", "u2", None]), rng.choice(["a", "b", None]), rng.randrange(0, 40) * day // 3 + rng.choice([0, 1, -1]), i) for i in range(400)]
    got = _links(spark, probes, cand_rows)
    for u, s, t, tag in probes:
        hits = sorted((ct, sid) for cu, cs, ct, sid in cand_rows if cu == u and cs == s and t <= ct <= t + WEEK_MICROS)
        want = hits[0] if hits else (None, None)
        assert got[tag] == want, (u, s, t)


def test_events_meet_the_version_of_their_time(spark):
    """Made-up versions that meet at a microsecond, far apart in time, and one that starts after all events."""
    start = 1_604_000_000_000_000
    cuts = [0, 5, 200 * joins.DAY_MICROS, 200 * joins.DAY_MICROS + 1, 900 * joins.DAY_MICROS]
    versions = [(i, "a", start + t, start + cuts[i + 1] - 1 if i + 1 < len(cuts) else None) for i, t in enumerate(cuts)]
    versions += [(9, None, start, None), (8, "b", start + 50, None)]
    products = spark.createDataFrame(versions, "product_id long, sku string, f long, t long").selectExpr(
        "product_id", "sku", "timestamp_micros(f) AS valid_from", "timestamp_micros(t) AS valid_to"
    )
    times = [t + d for t in cuts[:4] for d in (-1, 0, 1)] + [100 * joins.DAY_MICROS, 899 * joins.DAY_MICROS]
    rows = spark.createDataFrame([(sku, start + t) for t in times for sku in ("a", "b", None)], "item_id string, event_timestamp long")
    got = sorted(((r[0] or "", r[1], r[2]) for r in joins.join_version_at(rows, products).collect()), key=str)
    want = []
    for t in times:
        a = max((i for i, c in enumerate(cuts) if c <= t), default=None)
        want += [("a", start + t, a), ("b", start + t, 8 if t >= 50 else None), ("", start + t, None)]
    assert got == sorted(want, key=str)
