"""Text to typed values: the numeric rule, flags, upload booleans and timestamps."""

import datetime

from pyspark.sql import functions as F

from fleetspark.functions.parsing import (null_token, to_bool_word, to_decimal_double, to_double,
                                          to_flag, to_long_trunc, to_timestamp_text)
from fleetspark.functions.telemetry import format_epoch_ms, time_parts


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_numeric_rule(spark):
    vals = ["1", "-2.5", "1.", ".5", "1e3", "2E-2", "inf", "1,5", "1d", "0x1F", "err", " 1",
            "", None, "--", "#VALUE!"]
    assert _one(spark, vals, to_double) == [1.0, -2.5, 1.0, 0.5, 1000.0, 0.02] + [None] * 10


def test_long_truncation_and_range(spark):
    vals = ["1741665615172", "1741665615172.9", "-3.7", "99999999999999999999", "1e3"]
    assert _one(spark, vals, to_long_trunc) == [1741665615172, 1741665615172, -3, None, 1000]
    assert _one(spark, ["9.007199254740993e15", "-1.5e0", "1e400"], to_long_trunc) == [9007199254740993, -1, None]


def test_flags(spark):
    vals = ["1", "0", "1.0", "0.0", "2", "nan", None, "x", "1e10", "-1.9"]
    assert _one(spark, vals, to_flag) == [1, 0, 1, 0, 2, 0, 0, 0, 0, -1]


def test_null_tokens_are_exact(spark):
    vals = ["NA", "na", "N/A", " NA", "null", "NULL", "None", "", "x"]
    assert _one(spark, vals, null_token) == [None, "na", None, " NA", None, None, None, None, "x"]


def test_upload_values(spark):
    assert _one(spark, [" 1.5 ", "NaN", "abc", "1.2.3", "1e3", "-2"], to_decimal_double) == \
        [1.5, None, None, None, None, -2.0]
    assert _one(spark, ["True", " false ", "Y", "off", "1", "maybe", "nan", ""], to_bool_word) == \
        [True, False, True, False, True, None, None, None]
    got = _one(spark, ["2025-03-08T10:24:01", "2025-03-08 10:24:01.5", "2025-03-08",
                       "2025-02-30T10:00:00", "2025-03-08T24:00:00", "2025-03-08T10:60:00",
                       "n/a", "2025-03-08T10:24"], to_timestamp_text)
    assert got == [datetime.datetime(2025, 3, 8, 10, 24, 1),
                   datetime.datetime(2025, 3, 8, 10, 24, 1, 500000),
                   datetime.datetime(2025, 3, 8), None, None, None, None, None]


def test_rendering_and_calendar(spark):
    vals = [0, -1, 1741665615172, None, 253402300800000]
    assert _one(spark, vals, format_epoch_ms, "long") == [
        "1970-01-01 00:00:00", "1969-12-31 23:59:59", "2025-03-11 04:00:15",
        "Invalid timestamp", "Invalid timestamp"]
    df = spark.createDataFrame([(0,), (None,)], "ms long")
    parts = time_parts(F.col("ms"))
    rows = df.select(*[parts[k].alias(k) for k in ("hour", "minute", "second", "weekday")]).collect()
    assert tuple(rows[0]) == (0, 0, 0, 3)
    assert tuple(rows[1]) == (None, None, None, None)
