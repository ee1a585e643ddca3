"""Column functions on small rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from trendlens.functions import normalize_text, parse_post_date, tokenize


def one_col(spark, values, fn, ddl="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_tokenize(spark):
    got = one_col(spark, ["a\n\nb", "a\n", "\n", "", None, "a b c"], tokenize)
    assert got == [["a", "", "b"], ["a"], [], [""], None, ["a b", "c"]]


def test_normalize(spark):
    got = one_col(spark, ["  Vote   NOW ", "", "   ", None, "a\tB"], normalize_text)
    assert got == ["vote now", None, "", None, "a\tb"]


def test_parse_dates(spark):
    got = one_col(spark, [
        "2019-02-10 10:00:00+00:00", "2019-2-3 1:05:09", "2019-02-10 11:10:00+05:30",
        "1549792800000", "2019-02-10T10:00:00.000Z", "NaT", "nan", "", None, "2019-13-01 00:00:00",
    ], parse_post_date)
    assert got[0] == dt.datetime(2019, 2, 10, 10, 0, 0)
    assert got[1] == dt.datetime(2019, 2, 3, 1, 5, 9)
    assert got[2] == dt.datetime(2019, 2, 10, 11, 10, 0)
    assert got[3] == dt.datetime(2019, 2, 10, 10, 0, 0)
    assert got[4:] == [None] * 6


def test_parse_dates_is_strict_about_time_fields(spark):
    got = one_col(spark, ["2019-02-03 24:00:00", "2019-02-03 01:60:00", "2019-02-03 01:05:60",
                          "2019-02-29 01:00:00", "2020-02-29 01:00:00"], parse_post_date)
    assert got == [None, None, None, None, dt.datetime(2020, 2, 29, 1, 0, 0)]
