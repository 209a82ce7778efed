"""Hand-derived cases for the duty cuts, label cleaning and motion features."""

from pyspark.sql import functions as F

from fleetspark.operators import duty, features, labels
from fleetspark.operators.sequence import sequence


def _file(spark, onduty):
    rows = [("f.csv", i + 1, v, 1000 + i) for i, v in enumerate(onduty)]
    return spark.createDataFrame(rows, "source_file string, seq long, onduty int, ts_ms long")


def _kept(df):
    return sorted(r["seq"] - 1 for r in df.filter("keep").collect())


def test_duty_periods_and_context(spark):
    a = _file(spark, [0, 0, 0, 1, 1, 0, 0, 0, 0, 1, 0])
    assert _kept(duty.mark_on_duty_periods(duty.file_sequence(a, 4))) == [2, 3, 4, 5, 6, 8, 9, 10]
    assert _kept(duty.mark_on_duty_context(duty.file_sequence(a, 4))) == [2, 3, 4, 5, 8, 9, 10]
    b = _file(spark, [1, 0, 2, 2, 1, 2, 0])
    assert _kept(duty.mark_on_duty_periods(duty.file_sequence(b, 4))) == [0, 1, 2, 4]
    assert _kept(duty.mark_on_duty_context(duty.file_sequence(b, 4))) == [0, 1, 4]


def test_time_order_not_line_order(spark):
    # Lines appended late: line order differs from time order; nulls sort last.
    rows = [("f.csv", 1, 1, 30), ("f.csv", 2, 0, 10), ("f.csv", 3, 0, None), ("f.csv", 4, 0, 20)]
    df = spark.createDataFrame(rows, "source_file string, seq long, onduty int, ts_ms long")
    t = duty.duty_transitions(duty.file_sequence(df, 4)).collect()
    assert sorted((r["seq"], r["kind"]) for r in t) == [(1, "start"), (3, "end")]


def test_spans(spark):
    a = _file(spark, [1, 1, 0, 1, 0, 1, 1, 1])
    s = duty.duty_period_spans(duty.file_sequence(a, 4)).orderBy("period").collect()
    assert [(r["period"], r["start_seq"], r["end_seq"], r["n_rows"]) for r in s] == \
        [(1, 1, 2, 2), (2, 4, 4, 1), (3, 6, 8, 3)]


def _readings(spark, rows):
    return spark.createDataFrame(
        rows, "reading_id long, vehicle_id string, ts_ms long, loaded int, height double, "
              "speed double, latitude double, longitude double")


def _vehicle(spark, loaded):
    return _readings(spark, [(i, "A", i, v, 1.0, 1.0, 0.0, 0.0) for i, v in enumerate(loaded)])


def test_fill_gaps_and_spikes(spark):
    seq = labels.vehicle_sequence(_vehicle(spark, [1, 0, 1, 0, 1, 0, 0, 1]), 4)
    got = [r["loaded"] for r in labels.fill_label_gaps(seq).orderBy("reading_id").collect()]
    assert got == [1, 1, 1, 1, 1, 0, 0, 1]
    seq = labels.vehicle_sequence(_vehicle(spark, [0, 1, 0, 1, None, 1, 0, 1, 0]), 4)
    got = [r["loaded"] for r in labels.drop_label_spikes(seq).orderBy("reading_id").collect()]
    assert got == [0, 0, 0, 1, None, 1, 0, 0, 0]


def test_gap_fill_stays_within_vehicle(spark):
    df = _readings(spark, [(1, "A", 1, 1, 1.0, 1.0, 0.0, 0.0), (2, "B", 2, 0, 1.0, 1.0, 0.0, 0.0),
                           (3, "A", 3, 1, 1.0, 1.0, 0.0, 0.0)])
    per_vehicle = labels.fill_label_gaps(labels.vehicle_sequence(df, 4))
    assert {r["reading_id"]: r["loaded"] for r in per_vehicle.collect()} == {1: 1, 2: 0, 3: 1}
    glob = labels.fill_label_gaps(sequence(df, [], [F.col("reading_id").asc()], 4),
                                  within_group=False)
    assert {r["reading_id"]: r["loaded"] for r in glob.collect()} == {1: 1, 2: 1, 3: 1}


def test_short_runs_and_run_ids(spark):
    seq = labels.vehicle_sequence(_vehicle(spark, [1, 1, 1, 0, 0, 1, 1, 0, 0, 0]), 4)
    kept = sorted(r["reading_id"] for r in labels.filter_short_runs(seq).collect())
    assert kept == [0, 1, 2, 7, 8, 9]
    seq = labels.vehicle_sequence(_vehicle(spark, [1, 1, None, None, 0, 0, 0, 1]), 3)
    runs = labels.label_runs(seq).orderBy("reading_id").collect()
    assert [r["run_id"] for r in runs] == [1, 1, 2, 3, 4, 4, 4, 5]
    assert [r["run_len"] for r in runs] == [2, 2, 1, 1, 3, 3, 3, 1]


def test_direction_angle_height_delta(spark):
    pts = [(0, 0), (1, 1), (1, 0), (0, 0), (None, 1), (5, 1)]
    heights = [1.0, 8.0, None, 2.0, 1.0, 1.0]
    rows = [(i, "A", i, 1, heights[i], 1.0, None if la is None else float(la), float(lo))
            for i, (la, lo) in enumerate(pts)]
    seq = labels.vehicle_sequence(_readings(spark, rows), 4)
    m = features.motion_features(seq).orderBy("reading_id").collect()
    assert [r["direction"] for r in m] == ["", "EN", "W", "S", "E", ""]
    assert [round(r["angle"], 6) for r in m] == [0, 45, 180, -90, 0, 0]
    assert [r["height_diff"] for r in m[:4]] == [None, 7.0, 0.0, 0.0]


def test_rolling_means_per_vehicle_and_across(spark):
    rows = [(1, "A", 1, 1, 1.0, 3.0, 0.0, 0.0), (2, "A", 2, 1, 1.0, 6.0, 0.0, 0.0),
            (3, "A", 3, 1, 1.0, 9.0, 0.0, 0.0), (4, "B", 1, 1, 1.0, 30.0, 0.0, 0.0),
            (5, "B", 2, 1, 1.0, None, 0.0, 0.0), (6, "B", 3, 1, 1.0, 60.0, 0.0, 0.0)]
    seq = labels.vehicle_sequence(_readings(spark, rows), 4)
    per = features.motion_features(seq).orderBy("reading_id").collect()
    assert [r["speed_rolling"] for r in per] == [3, 4.5, 6, 30, 30, 45]
    across = features.motion_features(seq, rolling_across_groups=True).orderBy(
        "reading_id").collect()
    assert [r["speed_rolling"] for r in across] == [3, 4.5, 6, 15, 19.5, 45]


def test_clip_keeps_nulls(spark):
    df = spark.createDataFrame([(1.0, 25.0), (8.0, None), (None, -3.0), (2.0, 20.0)],
                               "height double, speed double")
    got = [tuple(r) for r in features.clip_outliers(df).collect()]
    assert got == [(1.0, 20.0), (6.7, None), (None, -3.0), (2.0, 20.0)]
