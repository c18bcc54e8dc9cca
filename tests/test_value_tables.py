"""Column expressions on fixed value tables, including odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paygrid.functions.a1 import column_number, letters
from paygrid.functions.classify import crown_tier, language_market, resolve_crown_level
from paygrid.functions.dates import is_real_iso_date, normalize_date_text, period
from paygrid.functions.numbers import text_to_double
from paygrid.operators.grid import resolve_layouts
from paygrid.sources.tables import SCHEMAS

DATES = [
    ("2024-03-04", "2024-03-04"), ("2024/3/4", "2024-03-04"), ("03/04/2024", "2024-03-04"),
    ("2024年3月4日", "2024-03-04"), ("13/04/2024", "2024-04-13"), ("2024-3-4", "2024-03-04"),
    ("2024/3-4", "2024-03-04"), ("2024/2/30", "2024-02-30"), ("31/02/2024", "2024-31-02"),
    ("2024-02-30", "2024-02-30"), ("2024-02-29", "2024-02-29"), ("Total", "Total"),
    ("3/4/24", "3/4/24"), ("", ""), (" 2024-03-04", " 2024-03-04"),
    ("2024-03-04\n", "2024-03-04\n"), ("２０２４-03-04", "２０２４-03-04"),
]


def test_normalize_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = dict(df.select("t", normalize_date_text("t").alias("n")).collect())
    assert got == dict(DATES)


def test_real_dates(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("2024-02-30",), ("x",),
                                (None,)], "t string")
    got = dict(df.select("t", is_real_iso_date("t").alias("ok")).collect())
    assert got == {"2024-02-29": True, "2023-02-29": False, "2024-02-30": False, "x": False,
                   None: False}


NUMBERS = [
    ("7", 7.0), ("7e0", 7.0), ("12.5", 12.5), ("1.250e+02", 125.0), ("-3", -3.0), (".5", 0.5),
    ("1.", 1.0), (" 1 ", 0.0), ("1,000", 0.0), ("n/a", 0.0), ("1e400", 0.0), ("true", 0.0),
    ("1d", 0.0), ("", 0.0), (None, 0.0), ("inf", float("inf")), ("-Infinity", float("-inf")),
]


def test_text_to_double(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", text_to_double("t").alias("v")).collect()}
    assert got == dict(NUMBERS)
    nan = spark.createDataFrame([("NaN",), ("-nan",)], "t string")
    assert all(v != v for (v,) in nan.select(text_to_double("t")).collect())


def test_letters_round_trip(spark):
    cases = {0: "", -3: "", 1: "A", 26: "Z", 27: "AA", 52: "AZ", 702: "ZZ", 703: "AAA",
             18278: "ZZZ", 18279: "AAAA"}
    df = spark.createDataFrame([(n,) for n in cases], "n int")
    got = {r["n"]: (r["l"], r["back"]) for r in
           df.select("n", letters("n").alias("l"),
                     column_number(letters("n")).alias("back")).collect()}
    for n, expect in cases.items():
        assert got[n][0] == expect
        assert got[n][1] == (n if n >= 1 else None)


def test_letters_brute_force(spark):
    def slow(n):
        out = ""
        while n > 0:
            n, r = divmod(n - 1, 26)
            out = chr(65 + r) + out
        return out
    df = spark.range(1, 20000).select(F.col("id").cast("int").alias("n"))
    bad = df.filter(letters("n") != F.udf(slow, "string")("n")).count()
    assert bad == 0


def test_resolve_layouts(spark):
    rows = [("a", 11, "K2", "H:J"), ("b", 11, "AA10", "H3:J40"), ("c", 11, "ZZ1", "bad"),
            ("d", 11, "k2", "H:J"), ("e", 11, "K", "H:J"), ("f", 11, "2K", "H:J"),
            ("g", 11, "$K$2", "H:J"), ("h", 11, "K2 ", "H:J")]
    df = spark.createDataFrame(rows, SCHEMAS["grid_layouts"])
    got = {r["sheet_id"]: tuple(r)[1:] for r in resolve_layouts(df).collect()}
    assert got["a"] == (True, 11, 2, 11, 8, 10, None, None)
    assert got["b"] == (True, 27, 10, 11, 8, 10, 3, 40)
    assert got["c"] == (True, 702, 1, 11, None, None, None, None)
    for sheet in "defgh":
        assert got[sheet][:3] == (False, None, None)


def test_market_and_tiers(spark):
    df = spark.createDataFrame(
        [("en", "US"), ("ar", "SA"), ("ar", "MA"), ("fr", "FR"), ("ar", "EG"), ("fr", "EG"),
         ("EN", "US"), (None, None), ("ar", "sa")], "language string, country string")
    got = [r[0] for r in df.select(language_market()).collect()]
    assert got == ["en", "mena-gulf", "mena-na", "mena-na", "mena-other", "other", "other",
                   "other", "mena-other"]
    lv = spark.createDataFrame([(None, 12), (None, -1), (3, 20), (None, None), (None, 0)],
                               "d int, r int")
    levels = [r[0] for r in lv.select(resolve_crown_level("d", "r")).collect()]
    assert levels == [12, 0, 3, None, 0]
    tiers = spark.createDataFrame([(v,) for v in (24, 11, 10, 6, 5, 1, 0, -2, None)], "l int")
    assert [r[0] for r in tiers.select(crown_tier("l")).collect()] == [
        "golden", "golden", "pla", "pla", "red", "red", "no_crown", None, None]


@pytest.mark.parametrize("as_of,start", [("2024-06-15", "2024-03-01"), ("2024-01-01", "2023-10-01"),
                                         ("2024-03-31", "2023-12-01")])
def test_period(as_of, start):
    assert str(period(as_of)[0]) == start


def test_typed_read_fails_on_missing_column_or_table(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from paygrid.sources.tables import conform, read_table
    partial = spark.createDataFrame([(1, "en")], "userid bigint, locale string")
    with pytest.raises(ValueError, match="users_data lacks columns"):
        conform(partial, "users_data")
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path), "users_data")
