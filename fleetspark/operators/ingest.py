"""Upload validation and the stored table's constraints as DataFrame operators.

An upload is a comma-separated file with a header, landed as one row per text line
``(upload_id, line_no, line)`` beside its listing ``(upload_id, file_name, arrived_at, n_bytes)``.
Checks run per file, first failure wins: the name must end in '.csv', the file must have lines,
line 1 must be exactly the expected header, and there must be data lines. Data lines of accepted
files are then typed row by row; a row that fails is refused with a reason, the others go on.
"""

from __future__ import annotations

import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.parsing import (null_token, to_bool_word, to_decimal_double,
                                          to_timestamp_text)
from fleetspark.schema import UPLOAD_FIELDS, UPLOAD_HEADER, VALUE_COLUMNS
from fleetspark.session import checkpoint, join_small

# A comma and the field after it; commas inside double quotes belong to the field. Possessive
# repeats keep long fields linear and off the stack.
_CSV_FIELD = ',((?:[^",]++|"[^"]*+"?)*+)'
ORDER_COLUMNS = ["arrived_at", "upload_id", "line_no"]


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line; quoted fields lose their quotes and '""' becomes '"'."""
    plain = F.split(line, ",", -1)
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), F.lit(1)),
        lambda f: F.when(f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
                         F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
        .otherwise(f))
    return F.when(line.contains('"'), quoted).otherwise(plain)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after line 1 that are not empty."""
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != F.lit("")))


def line_stats(lines: DataFrame) -> DataFrame:
    """Per upload: line count, header line and data-line count (map-side combined)."""
    return (lines.groupBy("upload_id")
            .agg(F.count("*").alias("n_lines"),
                 F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
                 F.count_if((F.col("line_no") > 1) & (F.col("line") != F.lit(""))).alias("n_rows")))


def check_extension(files: DataFrame) -> DataFrame:
    return files.select("upload_id", "file_name",
                        F.col("file_name").endswith(".csv").alias("passes"))


def check_header(lines: DataFrame, expected: str = UPLOAD_HEADER) -> DataFrame:
    return (line_stats(lines).filter(F.col("n_lines") > 0)
            .select("upload_id", "header",
                    F.coalesce(F.col("header") == F.lit(expected), F.lit(False)).alias("header_ok")))


def check_not_empty(files: DataFrame, lines: DataFrame) -> DataFrame:
    j = files.select("upload_id").join(line_stats(lines), "upload_id", "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return j.select("upload_id", n.alias("n_rows"), (n > 0).alias("has_rows"))


def upload_verdicts(files: DataFrame, lines: DataFrame, expected: str = UPLOAD_HEADER) -> DataFrame:
    """One verdict per upload: not_csv, empty, bad_header or ok, with its data-line count."""
    j = files.select("upload_id", "file_name", "arrived_at").join(line_stats(lines), "upload_id",
                                                                  "left")
    return j.select("upload_id", "file_name", "arrived_at", *_verdict(expected))


# Columns name their inputs but aren't tied to them. Building one takes many calls to the JVM, which a
# stream would repeat for each micro-batch, so the longer ones are built once.
@cache
def _verdict(expected: str) -> list[Column]:
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0))
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    status = (F.when(~F.col("file_name").endswith(".csv"), F.lit("not_csv"))
              .when(n_lines == 0, F.lit("empty"))
              .when(~F.coalesce(F.col("header") == F.lit(expected), F.lit(False)),
                    F.lit("bad_header"))
              .when(n_rows == 0, F.lit("empty"))
              .otherwise(F.lit("ok")))
    return [status.alias("status"), n_rows.alias("n_rows")]


# An upload line with what is known of its upload.
_LISTED = ["upload_id", "file_name", "arrived_at", "line_no", "line"]
_DATA = "upload_id is not null and line_no > 1 and line <> ''"
_LINE_STATS = [
    f"coalesce({_DATA}, false) as _data",
    "count(if(upload_id is null, null, line_no)) over (partition by upload_id) as n_lines",
    "max(if(line_no = 1, line, null)) over (partition by upload_id) as header",
    f"count_if({_DATA}) over (partition by upload_id) as n_rows",
]


def cast_few_lines(batch: DataFrame, expected: str = UPLOAD_HEADER) -> DataFrame:
    """``upload_verdicts`` and ``cast_rows`` in one step, for few lines that come with the listing of their
    upload. All lines stay; only data lines of 'ok' uploads are ``accepted`` or have a ``reason``.

    One task has all lines. Splitting comes before the windows, so that typing works on plain columns."""
    judged, refused, typed = _few_lines(expected)
    return (batch.coalesce(1).select(*_LISTED, *_fields()).selectExpr("*", *_LINE_STATS).select(*judged)
            .select("*", refused).selectExpr("*", "_data and status = 'ok' and reason is null as accepted").select(*typed))


@cache
def _few_lines(expected: str) -> tuple[list[Column | str], Column, list[Column | str]]:
    reason, typed, _ = _typing()
    status, n_rows = _verdict(expected)
    return ([*_LISTED, "n_fields", *UPLOAD_FIELDS, "_data", status, n_rows],
            F.when(F.expr("_data and status = 'ok'"), reason).alias("reason"),
            [*_LISTED, "status", "n_rows", "reason", "accepted", *[t.alias(c) for t, c in zip(typed, VALUE_COLUMNS)]])


def scan_uploads(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines of uploads named '*.csv', split by position into the eight expected names."""
    csv = files.filter(F.col("file_name").endswith(".csv")).select("upload_id")
    return split_fields(data_lines(lines).join(csv, "upload_id", "left_semi"))


def split_fields(lines: DataFrame) -> DataFrame:
    return lines.select("*", *_fields())


@cache
def _fields() -> list[Column]:
    arr = csv_fields(F.col("line"))
    return [F.size(arr).cast("int").alias("n_fields"), *[F.get(arr, i).alias(name) for i, name in enumerate(UPLOAD_FIELDS)]]


def accepted_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Split data lines of uploads whose verdict is 'ok', with their arrival time.

    The split fields are materialised, so that typing them works on plain columns rather than
    on the splitting expressions, which would be repeated for every use of a field."""
    ok = upload_verdicts(files, lines).filter(F.col("status") == "ok").select("upload_id",
                                                                             "arrived_at")
    return checkpoint(split_fields(data_lines(lines).join(ok, "upload_id")))


def _missing_any() -> Column:
    cond = F.col("n_fields") < 8
    for name in UPLOAD_FIELDS:
        cond = cond | null_token(F.col(name)).isNull()
    return cond


def cast_rows(split: DataFrame) -> DataFrame:
    """Typed rows with ``accepted`` and ``reason`` (missing_value, bad_field_count, bad_value)."""
    reason, typed, named = _typing()
    return (split.withColumn("reason", reason).selectExpr("*", "reason is null as accepted").select("*", *typed)
            .drop(*UPLOAD_FIELDS).select("*", *named).drop(*[f"_t_{c}" for c in VALUE_COLUMNS]))


@cache
def _typing() -> tuple[Column, list[Column], list[Column]]:
    """Why a row is refused, its typed values under passing names, and these under their own names."""
    typed = {
        "ffid": F.col("ffid"),
        "height": to_decimal_double(F.col("height")),
        "loaded": to_bool_word(F.col("loaded")),
        "onduty": to_bool_word(F.col("onduty")),
        "timestamp": to_timestamp_text(F.col("timeStamp")),
        "latitude": to_decimal_double(F.col("latitude")),
        "longitude": to_decimal_double(F.col("longitude")),
        "speed": to_decimal_double(F.col("speed")),
    }
    bad_value = F.lit(False)
    for c in VALUE_COLUMNS:
        bad_value = bad_value | typed[c].isNull()
    reason = (F.when(_missing_any(), F.lit("missing_value"))
              .when(F.col("n_fields") > 8, F.lit("bad_field_count"))
              .when(bad_value, F.lit("bad_value")))
    return (reason, [F.when(F.col("accepted"), typed[c]).alias(f"_t_{c}") for c in VALUE_COLUMNS],
            [F.col(f"_t_{c}").alias(c) for c in VALUE_COLUMNS])


def text_rows(split: DataFrame) -> DataFrame:
    """The eight fields as spelled, ``accepted`` unless the field count is not 8 or a field is
    empty or a missing-value marker."""
    reason = (F.when(_missing_any(), F.lit("missing_value"))
              .when(F.col("n_fields") > 8, F.lit("bad_field_count")))
    return split.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def dedupe_rows(accepted: DataFrame) -> DataFrame:
    """One row per distinct eight-value tuple: its first occurrence by (arrived_at, upload_id,
    line_no) and the number of copies. Map-side combined, so a tuple with very many copies
    never gathers in one task."""
    first = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    return (accepted.groupBy(*VALUE_COLUMNS)
            .agg(F.min(first).alias("_first"), F.count("*").alias("n_copies"))
            .select(*[F.col(f"_first.{c}").alias(c) for c in ORDER_COLUMNS],
                    F.col("n_copies").cast("long"), *VALUE_COLUMNS))


# The days of a batch are looked up as at most so many ranges.
MAX_RANGES = 100


def day_ranges(days: list[datetime.date]) -> list[tuple[datetime.date, datetime.date]]:
    """Ranges that hold all of the sorted ``days`` and leave out the longest gaps between them."""
    gaps = [(days[i] - days[i - 1], i) for i in range(1, len(days)) if (days[i] - days[i - 1]).days > 1]
    starts = sorted([0, *(i for _, i in sorted(gaps, reverse=True)[:MAX_RANGES - 1])])
    return [(days[a], days[b - 1]) for a, b in zip(starts, [*starts[1:], len(days)])] if days else []


def stored_keys_on_days(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows that can equal a batch row: the timestamp is part of the key, so only the
    batch's days are read. The filter reaches the Parquet scan and, where the stored rows have a
    ``day``, the choice of folders."""
    days = batch.selectExpr("to_date(timestamp) as day").distinct().collect()
    wanted = ["false"]
    for first, last in day_ranges(sorted(r["day"] for r in days if r["day"])):
        near = (f"timestamp >= cast(date'{first}' as timestamp_ntz)"
                f" and timestamp < cast(date'{last}' as timestamp_ntz) + interval 1 day")
        if "day" in stored.columns:
            near += f" and day between date'{first}' and date'{last}'"
        wanted.append(f"({near})")
    return stored.filter(" or ".join(wanted)).select(*VALUE_COLUMNS)


# A tuple with more copies than this is "hot": its copies are matched by a broadcast join.
HOT_COPIES = 1_000_000


def tuple_flags(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct eight-value tuples of the accepted rows (first occurrence, copies) with
    ``stored``: the stored table holds an equal row. Both sides of the join have unique keys."""
    keys = stored_keys_on_days(stored, accepted).distinct().withColumn("_in", F.lit(True))
    return (dedupe_rows(accepted).join(keys, VALUE_COLUMNS, "left")
            .withColumn("stored", F.coalesce(F.col("_in"), F.lit(False))).drop("_in"))


def attach_tuple_facts(rows: DataFrame, facts: DataFrame, cols: list[str],
                       hot_copies: int = HOT_COPIES) -> DataFrame:
    """Join rows to per-tuple ``facts`` (one row per eight-value tuple, with ``n_copies``).

    One tuple may be copied into a large share of all rows, which a shuffle join would send to
    a single task. Tuples with more than ``hot_copies`` copies are at most rows / hot_copies, so
    they are broadcast (behind a size check) and matched map-side; only the others shuffle."""
    facts = facts.select(*VALUE_COLUMNS, *cols, "n_copies")
    hot = facts.filter(F.col("n_copies") > hot_copies).drop("n_copies")
    cold = facts.filter(F.col("n_copies") <= hot_copies).drop("n_copies")
    hot_part = join_small(rows, hot, VALUE_COLUMNS, "inner")
    cold_rows = rows.join(F.broadcast(hot.select(*VALUE_COLUMNS)), VALUE_COLUMNS, "left_anti")
    return hot_part.unionByName(cold_rows.join(cold, VALUE_COLUMNS, "inner"))


def mark_stored(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Adds ``stored`` to every accepted row: it equals a stored row on all eight values."""
    return attach_tuple_facts(accepted, tuple_flags(accepted, stored), ["stored"])
