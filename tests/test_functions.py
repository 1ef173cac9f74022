"""Column helpers: Java-style split, strict numbers, ISO times."""

from pyspark.sql import functions as F

from tidewater.functions.numbers import java_float, strict_int, strict_long
from tidewater.functions.text import java_split
from tidewater.functions.time import iso_local_to_ts


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_java_split_on_space(spark):
    cases = {"a b ": ["a", "b"], " a": ["", "a"], "": [""], " ": [], "a  b": ["a", "", "b"]}
    for text, expected in cases.items():
        assert _one(spark, java_split(F.col("s"), " "), text) == expected, text


def test_java_split_on_non_word_runs(spark):
    assert _one(spark, java_split(F.col("s"), r"\W+"), "Straße, café!") == ["Stra", "e", "caf"]
    assert _one(spark, java_split(F.col("s"), r"\W+"), "...hi") == ["", "hi"]
    assert _one(spark, java_split(F.col("s"), r"\W+"), "?!") == []


def test_strict_integers(spark):
    assert _one(spark, strict_long(F.col("s")), "+12") == 12
    assert _one(spark, strict_long(F.col("s")), "-7") == -7
    for bad in [" 12", "12 ", "1.5", "", "n/a", "99999999999999999999", "1e3"]:
        assert _one(spark, strict_long(F.col("s")), bad) is None, bad
    assert _one(spark, strict_int(F.col("s")), "2147483648") is None
    assert _one(spark, strict_int(F.col("s")), "2147483647") == 2147483647


def test_java_float(spark):
    import math
    assert _one(spark, java_float(F.col("s")), " 7.3 ") == 7.300000190734863
    assert math.isnan(_one(spark, java_float(F.col("s")), "NaN"))
    assert _one(spark, java_float(F.col("s")), "-Infinity") == float("-inf")
    assert _one(spark, java_float(F.col("s")), "1e2") == 100.0
    for bad in ["", "13.5°C", "nan", "inf", "abc"]:
        assert _one(spark, java_float(F.col("s")), bad) is None, bad


def test_iso_local_time(spark):
    import datetime
    ts = _one(spark, iso_local_to_ts(F.col("s")), "2024-01-15T10:00:05")
    assert ts.astimezone(datetime.timezone.utc).replace(tzinfo=None) == datetime.datetime(2024, 1, 15, 10, 0, 5)
    assert _one(spark, iso_local_to_ts(F.col("s")), "2024-01-15T10:00:05.250") is not None
    for bad in ["2024-01-15", "2024-01-15T10:00:05Z", "unknown", "2024-02-30T00:00:00"]:
        assert _one(spark, iso_local_to_ts(F.col("s")), bad) is None, bad


def test_java_split_is_linear_in_long_separator_runs(spark):
    from tidewater.functions.text import NON_WORD_RUN, java_split
    df = spark.createDataFrame([("a" + "-" * 100_000 + "b" + "." * 100_000,)], "line string")
    assert df.select(java_split("line", NON_WORD_RUN).alias("t")).first().t == ["a", "b"]
