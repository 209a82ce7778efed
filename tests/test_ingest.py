"""Upload verdicts, row checks and the stored table's constraints on uploads made up for the tests."""

import datetime
import time

from pyspark.sql import functions as F

from fleetspark.operators import ingest as ops
from fleetspark.schema import UPLOAD_HEADER, VEHICLE_TABLE_SCHEMA


def _row(i, **changed):
    """A row that passes every check, apart from the fields given."""
    fields = {"ffid": f"truck{i}", "height": f"{i}.5", "loaded": "yes", "onduty": "0", "time": f"2025-07-0{i + 1} 00:00:0{i}",
              "latitude": str(-10 - i), "longitude": f"+{100 + i}", "speed": "0"}
    return ",".join((fields | changed).values())


GOOD = [_row(i) for i in range(4)]
# One row for each way to fail.
FAULTS = {_row(5, height="high"): "bad_value", _row(5, loaded="perhaps"): "bad_value", _row(5, time="2025-06-31"): "bad_value",
          _row(5, onduty=""): "missing_value", _row(5).rpartition(",")[0]: "missing_value", _row(5) + ",": "bad_field_count"}
# Name, lines, verdict, data lines.
UPLOADS = [
    ("all_good.csv", [UPLOAD_HEADER, *GOOD], "ok", 4), ("copies.csv", [UPLOAD_HEADER, _row(6), _row(7), _row(6)], "ok", 3),
    ("faults.csv", [UPLOAD_HEADER, *FAULTS], "ok", 6), ("header_only.csv", [UPLOAD_HEADER], "empty", 0),
    ("no_lines.csv", [], "empty", 0), ("upper_header.csv", [UPLOAD_HEADER.upper(), *GOOD], "bad_header", 4),
    ("semicolons.csv", [UPLOAD_HEADER.replace(",", ";"), GOOD[0]], "bad_header", 1),
    ("ending.txt", [UPLOAD_HEADER, *GOOD], "not_csv", 4), ("ending.CSV", [UPLOAD_HEADER, *GOOD], "not_csv", 4),
]


def _uploads(spark, uploads):
    start = datetime.datetime(2025, 8, 1)
    files = [(i, u[0], start + datetime.timedelta(hours=i), len("\n".join(u[1]))) for i, u in enumerate(uploads)]
    lines = [(i, at, line) for i, u in enumerate(uploads) for at, line in enumerate(u[1], start=1)]
    return (spark.createDataFrame(files, "upload_id long, file_name string, arrived_at timestamp_ntz, n_bytes long"),
            spark.createDataFrame(lines, "upload_id long, line_no int, line string"))


def test_verdicts(spark):
    got = ops.upload_verdicts(*_uploads(spark, UPLOADS)).collect()
    assert {r["file_name"]: (r["status"], r["n_rows"]) for r in got} == {u[0]: u[2:] for u in UPLOADS}


def test_row_reasons(spark):
    rows = ops.cast_rows(ops.accepted_lines(*_uploads(spark, UPLOADS))).filter("upload_id = 2").orderBy("line_no")
    assert [r["reason"] for r in rows.collect()] == [*FAULTS.values()]


def test_typing_is_built_once_for_all_batches(spark, monkeypatch):
    _, lines = _uploads(spark, UPLOADS)
    first = ops.cast_rows(ops.split_fields(lines))

    def built_again(column):
        raise AssertionError("built again")

    monkeypatch.setattr(ops, "to_timestamp_text", built_again)
    again = ops.cast_rows(ops.split_fields(lines.filter("upload_id = 2")))
    assert again.schema == first.schema
    assert [r["reason"] for r in again.filter("line_no > 1").orderBy("line_no").collect()] == [*FAULTS.values()]


def test_quoted_fields(spark):
    long = "x," * 50_000
    cases = {'a,b': ["a", "b"], f'"{long}",b': [long, "b"], '"say ""hi"", now",,""': ['say "hi", now', "", ""],
             ',"a\nb",': ["", "a\nb", ""], '"': ['"'], 'a"b,c"d,e': ['a"b,c"d', "e"]}
    df = spark.createDataFrame([(c,) for c in cases], "line string")
    assert {r[0]: r[1] for r in df.select("line", ops.csv_fields(F.col("line"))).collect()} == cases


def test_stored_rows_are_found_in_any_time_zone(spark, monkeypatch):
    accepted = ops.cast_rows(ops.accepted_lines(*_uploads(spark, UPLOADS[:1]))).filter("accepted")
    stored = accepted.select(*ops.VALUE_COLUMNS)
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert ops.mark_stored(accepted, stored).filter("stored").count() == 4
    finally:
        monkeypatch.undo()
        time.tzset()


def test_hot_copies_are_matched_like_the_rest(spark):
    uploads = _uploads(spark, [("hot.csv", [UPLOAD_HEADER, *[_row(8)] * 6, *GOOD[:2]])])
    accepted = ops.cast_rows(ops.accepted_lines(*uploads)).filter("accepted")
    facts = ops.tuple_flags(accepted, spark.createDataFrame([], VEHICLE_TABLE_SCHEMA))
    split = ops.attach_tuple_facts(accepted, facts, ["stored"], hot_copies=2)
    assert sorted((r["line_no"], r["stored"]) for r in split.collect()) == [(n, False) for n in range(2, 10)]
