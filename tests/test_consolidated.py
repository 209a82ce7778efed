"""Consolidated files come back exactly; numerals are read strictly and without loss."""

from pyspark.sql import functions as F

from fleetspark.functions.parsing import to_double, to_long_trunc
from fleetspark.schema import TELEMETRY_COLUMNS
from fleetspark.session import work_dir
from fleetspark.sources.consolidated import read_consolidated, write_consolidated


def test_round_trip_keeps_empty_and_missing_apart(spark):
    ids = ["a", "", None, 'semi;"colon"', " b "]
    rows = spark.createDataFrame(
        [("TowTrucks", i, v, 1.5, 1, 0, 5, None, 2.0, 0.1) for i, v in enumerate(ids, start=1)],
        "category string, pos long, vehicle_id string, height double, loaded int, onduty int, ts_ms long, "
        "latitude double, longitude double, speed double")
    paths = write_consolidated(rows, work_dir(spark, "test_consolidated"))
    assert list(paths) == ["TowTrucks"]
    back = read_consolidated(spark, paths["TowTrucks"]).orderBy("seq").select(*TELEMETRY_COLUMNS).collect()
    assert back == rows.orderBy("pos").select(*TELEMETRY_COLUMNS).collect()


def test_numerals(spark):
    cases = {"12.5\r": (None, None), "12.5\n": (None, None), "9007199254740993.0": (9007199254740992.0, 9007199254740993),
             "-0.9": (-0.9, 0), ".5": (0.5, 0), "1e3": (1000.0, 1000), "99999999999999999999": (1e20, None), ".": (None, None), "+": (None, None)}
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = df.select("t", to_double(F.col("t")), to_long_trunc(F.col("t"))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == cases
