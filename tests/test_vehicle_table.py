"""The stored table's versions, merges and layout by day, on rows made up for the test."""

import datetime

from fleetspark.operators import ingest as ops
from fleetspark.schema import VEHICLE_TABLE_SCHEMA


def _rows(spark, *ids, day=1):
    at = datetime.datetime(2025, 3, day, 23, 59)
    return spark.createDataFrame([(i, "lift", 1.0, True, False, at, 1.0, 2.0, float(i)) for i in ids], VEHICLE_TABLE_SCHEMA)


def test_day_ranges_leave_out_the_longest_gaps(monkeypatch):
    days = [datetime.date(2025, 1, d) for d in (1, 2, 3, 10, 12, 30)]
    assert ops.day_ranges(days) == [(days[0], days[2]), (days[3], days[3]), (days[4], days[4]), (days[5], days[5])]
    monkeypatch.setattr(ops, "MAX_RANGES", 2)
    assert ops.day_ranges(days) == [(days[0], days[4]), (days[5], days[5])]
    assert ops.day_ranges([]) == []
