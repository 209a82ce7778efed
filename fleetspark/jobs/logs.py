"""Jobs over raw vehicle logs: scanning, typing, duty cuts and consolidation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import duty, faults
from fleetspark.plans import consolidate as plan
from fleetspark.session import use_utc, work_dir
from fleetspark.sources import logs
from fleetspark.sources.consolidated import read_consolidated
from fleetspark.tables import read_table

TELEMETRY = ["vehicle_id", "height", "loaded", "onduty", "ts_ms", "latitude", "longitude", "speed"]


def _inputs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return (read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "log_files"),
            read_table(spark, data_dir, "fleet_manifest"))


def scan_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.scan_raw_logs(read_table(spark, data_dir, "log_lines"))


def select_fleet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    _, listing, manifest = _inputs(spark, data_dir)
    return logs.select_fleet_files(manifest, listing)


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, listing, manifest = _inputs(spark, data_dir)
    return logs.quarantine_bad_files(manifest, listing, logs.file_facts(lines))


def filter_min_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.usable_lines(read_table(spark, data_dir, "log_lines")).select(
        "source_file", "seq", "n_present")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.coerce_numeric(logs.scan_raw_logs(read_table(spark, data_dir, "log_lines")))


def coerce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.coerce_flags(logs.scan_raw_logs(read_table(spark, data_dir, "log_lines")))


def filter_valid_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = logs.coerce_numeric(logs.usable_lines(read_table(spark, data_dir, "log_lines")))
    return typed.filter(plan.valid_fix()).select("source_file", "seq", "latitude", "longitude",
                                                  "ts_ms")


def _duty_sequence(spark: SparkSession, data_dir: str):
    use_utc(spark)
    rows = plan.processable_files_rows(read_table(spark, data_dir, "log_lines"))
    typed = rows.select("source_file", "seq",
                        logs.to_flag(F.col("onduty")).alias("onduty"),
                        logs.to_long_trunc(F.col("ts_ms")).alias("ts_ms"))
    return duty.file_sequence(typed)


def duty_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return duty.duty_transitions(_duty_sequence(spark, data_dir))


def on_duty_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    marked = duty.mark_on_duty_periods(_duty_sequence(spark, data_dir))
    return marked.filter("keep").select("source_file", "seq", "onduty", "ts_ms")


def on_duty_context(spark: SparkSession, data_dir: str) -> DataFrame:
    marked = duty.mark_on_duty_context(_duty_sequence(spark, data_dir))
    return marked.filter("keep").select("source_file", "seq", "onduty", "ts_ms")


def duty_period_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return duty.duty_period_spans(_duty_sequence(spark, data_dir))


def union_vehicle_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.cut_duty_periods(*_inputs(spark, data_dir)).rows


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = plan.cut_duty_periods(*_inputs(spark, data_dir), columns=["ts_ms"]).rows
    return plan.number_by_time(rows).select("category", "pos", "source_file", "seq", "ts_ms")


def retention_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    cut = plan.cut_duty_periods(*_inputs(spark, data_dir), columns=[])
    return duty.retention_by_file(cut.files, cut.ordered, cut.rows)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = plan.cut_duty_periods(*_inputs(spark, data_dir), columns=["onduty", "ts_ms"]).rows
    return plan.category_summary(rows)


def consolidate_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole job, writing the category files into a fresh working folder."""
    report = plan.consolidate_fleet(*_inputs(spark, data_dir),
                                    out_dir=work_dir(spark, "consolidated"))
    return report.rows


def write_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the category files, then returns them as read back from disk."""
    report = plan.consolidate_fleet(*_inputs(spark, data_dir),
                                    out_dir=work_dir(spark, "consolidated"))
    back = []
    for cat, path in report.paths.items():
        back.append(read_consolidated(spark, path).select(
            F.lit(cat).alias("category"), F.col("seq").alias("line"), *TELEMETRY))
    if not back:
        return report.rows.limit(0).select("category", F.col("pos").alias("line"), *TELEMETRY)
    out = back[0]
    for b in back[1:]:
        out = out.unionByName(b)
    return out


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict cleaner's rows; its per-file report (rows before and after) is written to a
    fresh working folder."""
    kept, report = plan.clean_strict(*_inputs(spark, data_dir))
    report.write.parquet(f"{work_dir(spark, 'clean_strict')}/rows_per_file")
    return kept


def duty_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor dropouts: gaps of more than half a minute between readings of a vehicle log."""
    rows = plan.processable_files_rows(read_table(spark, data_dir, "log_lines"))
    return duty.reading_gaps(rows.select("source_file", "seq",
                                         logs.to_long_trunc(F.col("ts_ms")).alias("ts_ms")))


def sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unreadable and impossible values of each vehicle's sensors, to find those in need of repair."""
    return faults.sensor_faults(logs.scan_raw_logs(read_table(spark, data_dir, "log_lines")))


def fleet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vehicles were on duty at once for how long, to decide how many the site needs."""
    return plan.fleet_demand(*_inputs(spark, data_dir))
