from pyspark.sql import functions as F

from cartwheel.functions.keys import key_hash
from cartwheel.operators import dimensions as D
from cartwheel.operators.joins import IdResolver
from cartwheel.plans.warehouse import warehouse_for


def _weak_hash(*parts, salt=0):
    # deliberately tiny id space for the first attempt, so that clashes happen
    space = 3 if salt == 0 else 10**6
    return F.pmod(F.xxhash64(*parts, F.lit(salt)), F.lit(space)).cast("long") + F.lit(salt * 10**7)


def test_null_marked_parts_differ(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None), ("a", "")], "x string, y string")
    ids = [r[0] for r in df.select(key_hash(F.col("x"), F.col("y"))).collect()]
    assert len(set(ids)) == 3 and all(i > 0 for i in ids)


def test_clashing_ids_are_rekeyed(spark):
    dim = spark.createDataFrame([(f"k{i}",) for i in range(12)], "user_key string")
    keyed, remap = D.hash_ids(dim, ["user_key"], "user_id", hasher=_weak_hash)
    rows = keyed.collect()
    assert len({r["user_id"] for r in rows}) == 12
    assert remap is not None
    by_key = {r["user_key"]: r["user_id"] for r in rows}
    for r in remap.collect():
        assert by_key[r["user_key"]] == r["user_id"]


def test_derived_ids_equal_joined_ids(spark, small_dir):
    wh = warehouse_for(spark, small_dir)
    items = wh.stg_items
    derived = wh.ids()
    joined = IdResolver(wh.dims())
    cols = ["event_timestamp", "pos", "user_id", "device_id", "page_id"]

    def resolve(r):
        return sorted(map(tuple, r.page(r.user(r.device(items))).select(*cols).collect()), key=str)

    assert resolve(derived) == resolve(joined)
