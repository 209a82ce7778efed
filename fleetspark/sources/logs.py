"""Raw vehicle log lines and the fleet manifest.

A vehicle log is headerless ';'-separated text, one file per vehicle, landed as one row per text
line: ``(source_file, line_no, line)``. Lines are split by position into eight text fields; the
usual missing-value markers become null before anything else looks at them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.parsing import null_token, to_double, to_flag, to_int_trunc, to_long_trunc
from fleetspark.schema import LOG_FIELDS, NULL_TOKENS
from fleetspark.session import checkpoint

MIN_PRESENT = 5
MAX_FIELDS = 8


def scan_raw_logs(lines: DataFrame) -> DataFrame:
    """One row per non-empty line: ``source_file, seq, n_fields`` and the eight text fields."""
    arr = F.split(F.col("line"), ";", -1)
    fields = [null_token(F.get(arr, i)).alias(name) for i, name in enumerate(LOG_FIELDS)]
    return (lines.filter(F.col("line") != F.lit(""))
            .select("source_file", F.col("line_no").cast("long").alias("seq"),
                    F.size(arr).cast("int").alias("n_fields"), *fields))


def with_present_count(raw: DataFrame) -> DataFrame:
    """Adds ``n_present``: non-null fields among the eight positions (junk text counts)."""
    n = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in LOG_FIELDS)
    return raw.withColumn("n_present", n.cast("int"))


def present_in_line(line) -> "F.Column":
    """Fields present among the first eight of a raw line, from a single split (a filter on this
    count stays cheap when the optimizer pushes it below the field projection)."""
    head = F.slice(F.split(line, ";", -1), 1, len(LOG_FIELDS))
    return F.aggregate(head, F.lit(0),
                       lambda acc, x: acc + F.when(x.isin(NULL_TOKENS), 0).otherwise(1))


def filter_min_fields(raw: DataFrame, min_present: int = MIN_PRESENT) -> DataFrame:
    """Rows with at least ``min_present`` of the eight fields present, before any typing."""
    return with_present_count(raw).filter(F.col("n_present") >= min_present)


def usable_lines(lines: DataFrame, min_present: int = MIN_PRESENT) -> DataFrame:
    """Raw lines with at least ``min_present`` fields present, judged on the text, then parsed."""
    kept = lines.filter((F.col("line") != F.lit("")) & (present_in_line(F.col("line"))
                                                        >= min_present))
    return with_present_count(scan_raw_logs(kept))


def coerce_numeric(raw: DataFrame) -> DataFrame:
    """Numbers from text: doubles for height, coordinates and speed; ts_ms as bigint."""
    return raw.select(
        "source_file", "seq",
        to_double(F.col("height")).alias("height"),
        to_long_trunc(F.col("ts_ms")).alias("ts_ms"),
        to_double(F.col("latitude")).alias("latitude"),
        to_double(F.col("longitude")).alias("longitude"),
        to_double(F.col("speed")).alias("speed"),
    )


def coerce_flags(raw: DataFrame) -> DataFrame:
    """Load and duty flags as ints: truncated numbers, missing or junk as 0, never clamped."""
    return raw.select("source_file", "seq", to_flag(F.col("loaded")).alias("loaded"),
                      to_flag(F.col("onduty")).alias("onduty"))


def type_log_rows(raw: DataFrame, strict_loaded: bool = False) -> DataFrame:
    """Typed telemetry rows. ``loaded`` is the truncated number (null if not numeric), or with
    ``strict_loaded`` a flag like ``onduty`` (junk as 0)."""
    loaded = to_flag(F.col("loaded")) if strict_loaded else to_int_trunc(F.col("loaded"))
    return raw.select(
        "source_file", "seq", "vehicle_id",
        to_double(F.col("height")).alias("height"),
        loaded.alias("loaded"),
        to_flag(F.col("onduty")).alias("onduty"),
        to_long_trunc(F.col("ts_ms")).alias("ts_ms"),
        to_double(F.col("latitude")).alias("latitude"),
        to_double(F.col("longitude")).alias("longitude"),
        to_double(F.col("speed")).alias("speed"),
    )


def file_line_stats(raw: DataFrame) -> DataFrame:
    """Per file: line count, widest line, and lines with enough fields (map-side combined)."""
    return (with_present_count(raw).groupBy("source_file")
            .agg(F.count("*").alias("n_lines"),
                 F.max("n_fields").alias("max_fields"),
                 F.count_if(F.col("n_present") >= MIN_PRESENT).alias("n_usable")))


def file_facts(lines: DataFrame) -> DataFrame:
    """``file_line_stats`` of all lines, empty ones included, saved: one small row per file, from
    which every choice of files is made without reading the lines again."""
    return checkpoint(file_line_stats(scan_all_lines(lines)))


def too_wide_files(facts: DataFrame, max_fields: int = MAX_FIELDS) -> DataFrame:
    """Files with at least one line of more than ``max_fields`` fields."""
    return facts.filter(F.col("max_fields") > max_fields).select("source_file")


def select_fleet_files(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest entries as 'present' or 'missing' against the folder listing, plus 'unlisted'
    files of the folder that no entry names."""
    entries = manifest.select("category", "source_file").distinct()
    files = listing.select("source_file").distinct()
    present = entries.join(files.withColumn("_in", F.lit(True)), "source_file", "left")
    listed = present.select(
        "source_file", "category",
        F.when(F.col("_in"), F.lit("present")).otherwise(F.lit("missing")).alias("status"))
    unlisted = (files.join(entries.select("source_file"), "source_file", "left_anti")
                .select("source_file", F.lit(None).cast("string").alias("category"),
                        F.lit("unlisted").alias("status")))
    return listed.unionByName(unlisted)


def fleet_files(manifest: DataFrame, listing: DataFrame, facts: DataFrame) -> DataFrame:
    """(category, source_file) pairs to process: listed, present, with no over-wide line."""
    entries = manifest.select("category", "source_file").distinct()
    present = entries.join(listing.select("source_file").distinct(), "source_file", "left_semi")
    return present.join(too_wide_files(facts), "source_file", "left_anti")


def quarantine_bad_files(manifest: DataFrame, listing: DataFrame, facts: DataFrame) -> DataFrame:
    """Listed, present files that contribute no rows, with the reason; see ``file_facts``."""
    cand = (manifest.select("source_file").distinct()
            .join(listing.select("source_file").distinct(), "source_file", "left_semi"))
    j = cand.join(facts, "source_file", "left")
    reason = (F.when(F.col("max_fields") > MAX_FIELDS, F.lit("too_many_fields"))
              .when(F.coalesce(F.col("n_lines"), F.lit(0)) == 0, F.lit("empty"))
              .when(F.col("n_usable") == 0, F.lit("no_rows")))
    return (j.select("source_file", reason.alias("reason"),
                     F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"))
            .filter(F.col("reason").isNotNull()))


def scan_all_lines(lines: DataFrame) -> DataFrame:
    """Like ``scan_raw_logs`` but keeps empty lines (for per-file line counts)."""
    arr = F.split(F.col("line"), ";", -1)
    fields = [null_token(F.get(arr, i)).alias(name) for i, name in enumerate(LOG_FIELDS)]
    return lines.select("source_file", F.col("line_no").cast("long").alias("seq"),
                        F.size(arr).cast("int").alias("n_fields"), *fields)
