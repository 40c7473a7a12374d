from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.functions.calendar import report_week, report_year
from cartwheel.functions.numeric import pct, round_ratio
from cartwheel.functions.text import canonical_url, float_text, normalize_order_id, sanitize_name


def _one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_order_ids(spark):
    got = _one_col(spark, [" ", "881281.0", "8.81281e5", "007", "12.5", "(not set)", "e", "1.2.3", None], "string", normalize_order_id)
    assert got == [None, "881281", "881281", "7", "13", "(not set)", "e", "1.2.3", None]


def test_canonical_urls(spark):
    got = _one_col(
        spark,
        ["https://www.A.com/x//?q=1", "http://a.com/x.", "HTTP://a.com/#t", "https://a.com/x\\y//", "https://WWW.a.com/"],
        "string",
        canonical_url,
    )
    assert got == ["a.com/x", "a.com/x.", "http://a.com/#t", "a.com/x", "www.a.com"]


def test_float_text_matches_python_repr(spark):
    values = [125.87, 600001.0, 1e16, 1.5e-5, 12345678.9, 0.0, -3.25, 1e-4, 0.1 + 0.2, 2.5e-7, 123456.789]
    got = _one_col(spark, values, "double", float_text)
    assert got == [repr(v) for v in values]


def test_pct_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (-1, 8)], "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), Decimal("0.00"), None, Decimal("-12.50")]


def test_round_ratio_on_decimals(spark):
    df = spark.createDataFrame([(Decimal("10.005000"), 1), (Decimal("30.000000"), 4)], "s decimal(18,6), n long")
    got = [r[0] for r in df.select(round_ratio(F.col("s"), F.col("n"), digits=2, scale=6)).collect()]
    assert got == [Decimal("10.01"), Decimal("7.50")]


def test_report_week(spark):
    df = spark.createDataFrame([("2021-01-01",), ("2024-12-30",), ("2020-11-01",)], "d string").select(F.to_date("d").alias("d"))
    got = [(r[0], r[1]) for r in df.select(report_year(F.col("d")), report_week(F.col("d"))).collect()]
    assert got == [(2020, 53), (2024, 1), (2020, 44)]


def test_sanitize_name():
    assert sanitize_name("a b.c-d/e:f(g)") == "a_b_c_d_e_f_g_"
