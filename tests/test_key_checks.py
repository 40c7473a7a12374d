import datetime

from cartwheel.operators import quality


def test_orphans_of_all_references_in_one_pass(spark):
    tables = {
        "sale": spark.createDataFrame([(1, 7), (1, None), (9, 8), (9, 7), (None, None)], "user int, page long"),
        "visit": spark.createDataFrame([(9,), (2,)], "user long"),
        "users": spark.createDataFrame([(1,), (7,), (None,)], "id long"),
        "pages": spark.createDataFrame([(7,), (9,)], "id long"),
    }
    keys = [("sale", "user", "users", "id"), ("sale", "page", "pages", "id"), ("visit", "user", "users", "id")]
    found = quality.orphan_keys(tables, keys).orderBy("reference", "value").collect()
    assert [tuple(r) for r in found] == [("sale.page", 8, 1), ("sale.user", 9, 2), ("visit.user", 2, 1), ("visit.user", 9, 1)]


def test_repeated_versions_and_current_rows(spark):
    day = datetime.datetime(2021, 1, 1)
    rows = [("a", day, True), ("a", day, False), ("b", None, True), ("b", None, True), (None, day, True), (None, day, True), ("c", day, None)]
    found = quality.duplicate_versions(spark.createDataFrame(rows, "sku string, valid_from timestamp, is_current boolean")).collect()
    assert sorted(map(tuple, found)) == [("dim_product.current_sku", "b", 2), ("dim_product.sku_valid_from", "a|2021-01-01 00:00:00", 2)]
