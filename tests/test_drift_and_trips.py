"""Drift of distributions and load trips against plain versions, on values made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from fleetspark.operators.drift import distribution_drift
from fleetspark.operators.trips import load_trips


def _share(values, x):
    return sum(v <= x for v in values) / len(values)


@pytest.mark.parametrize("periods", [1, 2, 7])
def test_drift(spark, small_buckets, periods):
    rnd = random.Random(periods)
    rows = [(p * 3, f, rnd.choice([None, float("nan"), *[float(v + p // 3) for v in range(6)]]))
            for p in range(periods) for f in "ab" for _ in range(rnd.randrange(1, 30))]
    rows += [(0, "c", 1.0), (3, "c", None), (6, "c", 2.0), (6, "c", 2.0)][:periods]
    want = {}
    for p, f in {r[:2] for r in rows if r[0]}:
        now = [v for q, g, v in rows if (q, g) == (p, f) and v is not None and v == v]
        past = [v for q, g, v in rows if q < p and g == f and v is not None and v == v]
        drift = max(abs(_share(now, x) - _share(past, x)) for x in now + past) if now and past else None
        want[p, f] = len(now), len(past), drift if drift is None else round(drift, 9)
    found = distribution_drift(spark.createDataFrame(rows, "period int, feature string, value double")).collect()
    # The earliest period is the first of all features.
    assert {(r["period"], r["feature"]): (r["n_current"], r["n_baseline"], None if r["drift"] is None else round(r["drift"], 9))
            for r in found} == want


def test_trips_pass_over_invalid_fixes(spark, small_buckets):
    fix = [(0.0, 0.0), (None, 0.0), (95.0, 0.0), (0.0, 0.001), (0.0, 0.001), (0.0, 0.003)]
    rows = [(i, "a", 1, i + 1, *f, float(i)) for i, f in enumerate(fix)]
    rows += [(10, "a", 0, 20, 0.0, 50.0, 1.0), (11, "a", 1, 30, None, None, None), (12, "a", 1, 31, 0.0, 9.0, None),
             (13, "b", 1, 0, 0.0, 0.0, 1.0), (14, "b", 1, 5, None, 1.0, 2.0)]
    frame = spark.createDataFrame(rows, "reading_id long, vehicle_id string, loaded int, ts_ms long, latitude double, longitude double, height double")
    found = [tuple(r) for r in load_trips(frame).withColumn("distance_m", F.round("distance_m", 3)).orderBy("vehicle_id", "trip").collect()]
    assert found == [("a", 1, 1, 6, 6, 0.0, 0.0, 0.0, 0.003, 333.585, 5.0), ("a", 2, 30, 31, 2, 0.0, 9.0, 0.0, 9.0, 0.0, None),
                     ("b", 1, 5, 5, 1, None, None, None, None, 0.0, 2.0)]
