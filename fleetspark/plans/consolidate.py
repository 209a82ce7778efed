"""Fleet consolidation: cut each listed vehicle log to its duty periods and merge per category.

Inputs are the raw log lines ``(source_file, line_no, line)``, the folder listing
``(source_file, ...)`` and the fleet manifest ``(category, source_file)``. Files that are listed
but missing are reported; files with a line of more than eight fields are skipped whole; unlisted
files are ignored. The duty cut runs once per file, then rows are tagged with each category that
lists the file and numbered per category in time order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.telemetry import format_epoch_ms
from fleetspark.operators import duty
from fleetspark.operators.sequence import GPOS, sequence
from fleetspark.sources import logs
from fleetspark.sources.consolidated import write_consolidated
from fleetspark.schema import TELEMETRY_COLUMNS
from fleetspark.session import checkpoint, join_small

ROW_COLUMNS = ["category", "source_file", "seq", *TELEMETRY_COLUMNS]


@dataclass
class Consolidation:
    rows: DataFrame          # union_vehicle_logs: kept rows tagged with category
    ordered: DataFrame       # every usable row of the processed files, stored in file order
    files: DataFrame         # (category, source_file) processed


def usable_rows(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Parsed lines with at least five fields, of the given files (all files when None)."""
    raw = logs.usable_lines(lines)
    if files is not None:
        raw = join_small(raw, files.select("source_file").distinct(), "source_file", "left_semi")
    return raw


def processable_files_rows(lines: DataFrame) -> DataFrame:
    """Usable rows of every file without an over-wide line, listed or not."""
    wide = logs.too_wide_files(logs.file_facts(lines))
    return join_small(logs.usable_lines(lines), wide, "source_file", "left_anti")


def cut_duty_periods(lines: DataFrame, listing: DataFrame, manifest: DataFrame,
                     bucket_rows: int | None = None, facts: DataFrame | None = None,
                     columns: list[str] = TELEMETRY_COLUMNS) -> Consolidation:
    """The duty cut of every processed file. Only ``columns`` and what the cut itself needs are
    sorted and stored."""
    columns = [c for c in TELEMETRY_COLUMNS if c in {*columns, "onduty", "ts_ms"}]
    files = checkpoint(logs.fleet_files(manifest, listing, facts or logs.file_facts(lines)))
    typed = logs.type_log_rows(usable_rows(lines, files))
    ordered = duty.file_sequence(typed.select("source_file", "seq", *columns), bucket_rows)
    kept = duty.mark_on_duty_periods(ordered).filter("keep").select("source_file", "seq", *columns)
    rows = join_small(kept, files, "source_file").select("category", "source_file", "seq", *columns)
    return Consolidation(rows=rows, ordered=ordered.df, files=files)


def fleet_demand(lines: DataFrame, listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Vehicles on duty at once, from the timed rows of every processed file; each file is one vehicle."""
    files = checkpoint(logs.fleet_files(manifest, listing, logs.file_facts(lines)))
    typed = logs.type_log_rows(usable_rows(lines, files)).select("source_file", "seq", "onduty", "ts_ms")
    periods = duty.duty_period_spans(duty.file_sequence(typed.where(F.col("ts_ms") > 0)))
    return duty.fleet_demand(join_small(periods, files, "source_file"))


def number_by_time(rows: DataFrame, bucket_rows: int | None = None) -> DataFrame:
    """Adds ``pos``: 1-based per category by ``ts_ms`` (nulls last), ``source_file``, ``seq``."""
    seq = sequence(rows, ["category"], [F.col("ts_ms").asc_nulls_last(),
                                        F.col("source_file").asc(), F.col("seq").asc()],
                   bucket_rows)
    return seq.df.withColumn("pos", (F.col(GPOS) + 1).cast("long"))


def category_summary(rows: DataFrame) -> DataFrame:
    """Per category: files contributing, rows, percent on duty, first and last time."""
    agg = (rows.groupBy("category")
           .agg(F.countDistinct("source_file").alias("n_files"), F.count("*").alias("n_rows"),
                F.count_if(F.col("onduty") == 1).alias("_on"),
                F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms")))
    return agg.select(
        "category", F.col("n_files").cast("long"), F.col("n_rows").cast("long"),
        (F.lit(100.0) * F.col("_on") / F.col("n_rows")).alias("onduty_pct"),
        "first_ts_ms", "last_ts_ms",
        format_epoch_ms(F.col("first_ts_ms")).alias("first_time"),
        format_epoch_ms(F.col("last_ts_ms")).alias("last_time"))


@dataclass
class ConsolidationReport:
    rows: DataFrame          # consolidated rows with pos
    retention: DataFrame
    summary: DataFrame
    missing: DataFrame       # listed files absent from the folder
    quarantined: DataFrame   # present listed files that contribute nothing, with reason
    paths: dict[str, str]    # file of each category


def consolidate_fleet(lines: DataFrame, listing: DataFrame, manifest: DataFrame,
                      out_dir: str | None = None, bucket_rows: int | None = None
                      ) -> ConsolidationReport:
    """The whole consolidation job; writes one file per category when ``out_dir`` is given."""
    facts = logs.file_facts(lines)
    cut = cut_duty_periods(lines, listing, manifest, bucket_rows, facts)
    numbered = number_by_time(cut.rows, bucket_rows)
    out_cols = ["category", "pos", "source_file", "seq", *TELEMETRY_COLUMNS]
    rows = numbered.select(*out_cols)
    if out_dir is not None:
        rows = rows.persist()
    paths = write_consolidated(rows, out_dir) if out_dir is not None else {}
    status = logs.select_fleet_files(manifest, listing)
    report = ConsolidationReport(
        rows=rows,
        # The rows are held already, so the cut isn't made again for the report.
        retention=duty.retention_by_file(cut.files, cut.ordered, rows),
        summary=category_summary(rows),
        missing=status.filter(F.col("status") == "missing"),
        quarantined=logs.quarantine_bad_files(manifest, listing, facts),
        paths=paths,
    )
    if out_dir is not None:
        base = f"{out_dir.rstrip('/')}/_reports"
        report.retention.write.parquet(f"{base}/retention_by_file")
        report.summary.write.parquet(f"{base}/category_summary")
        report.missing.write.parquet(f"{base}/missing_files")
        report.quarantined.write.parquet(f"{base}/skipped_files")
    return report


def clean_strict(lines: DataFrame, listing: DataFrame, manifest: DataFrame,
                 bucket_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Strict cleaner: every column typed (junk flags as 0), rows with an invalid position or
    time dropped, then on-duty rows with one neighbour each side. Returns the kept rows and the
    per-file rows before and after."""
    files = checkpoint(logs.fleet_files(manifest, listing, logs.file_facts(lines)))
    typed = logs.type_log_rows(usable_rows(lines, files), strict_loaded=True)
    valid = typed.filter(valid_fix())
    marked = duty.mark_on_duty_context(duty.file_sequence(valid, bucket_rows))
    tagged = join_small(marked.select("source_file", "seq", *TELEMETRY_COLUMNS, "keep"), files,
                        "source_file")
    kept = tagged.filter(F.col("keep")).select(*ROW_COLUMNS)
    before = typed.groupBy("source_file").agg(F.count("*").alias("rows_before"))
    after = kept.groupBy("category", "source_file").agg(F.count("*").alias("rows_after"))
    report = (files.join(before, "source_file", "left").join(after, ["category", "source_file"],
                                                             "left")
              .select("category", "source_file",
                      F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
                      F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after")))
    return kept, report


def valid_fix():
    """Latitude within [-90, 90], longitude within [-180, 180] and a positive time; nulls fail."""
    return F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
                      & (F.col("ts_ms") > 0), F.lit(False))
