"""Jobs over uploads and the stored vehicle table.

Jobs that change the stored table work on a new table in a fresh working folder whose initial
rows are the given ``stored_vehicle_data`` dataset; the input itself is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import ingest as ops
from fleetspark.plans import ingest as plan
from fleetspark.plans.cleaned_table import CleanedTable
from fleetspark.schema import UPLOAD_FIELDS, VALUE_COLUMNS
from fleetspark.session import checkpoint, work_dir
from fleetspark.sources.vehicle_table import VehicleTable
from fleetspark.tables import read_table


def _uploads(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "upload_files"), read_table(spark, data_dir, "upload_lines")


def _table(spark: SparkSession, data_dir: str) -> VehicleTable:
    return VehicleTable(spark, work_dir(spark, "vehicle_data"),
                        seed=f"{data_dir.rstrip('/')}/stored_vehicle_data.parquet")


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_vehicle_data")


def check_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.check_extension(_uploads(spark, data_dir)[0])


def check_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.check_header(_uploads(spark, data_dir)[1])


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.check_not_empty(*_uploads(spark, data_dir))


def upload_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.upload_verdicts(*_uploads(spark, data_dir)).select("upload_id", "file_name",
                                                                  "status", "n_rows")


def scan_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scan_uploads(*_uploads(spark, data_dir)).select(
        "upload_id", "line_no", "n_fields", *UPLOAD_FIELDS)


def cast_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cast_rows(ops.accepted_lines(*_uploads(spark, data_dir))).select(
        "upload_id", "line_no", "accepted", "reason", *VALUE_COLUMNS)


def land_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.text_rows(ops.accepted_lines(*_uploads(spark, data_dir))).select(
        "upload_id", "line_no", "accepted", *UPLOAD_FIELDS)


def _accepted(spark, data_dir):
    # Typed rows are materialised once: later joins on the eight values then plan over a plain
    # scan instead of the whole parsing expression tree.
    cast = checkpoint(ops.cast_rows(ops.accepted_lines(*_uploads(spark, data_dir))))
    return cast.filter(F.col("accepted"))


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedupe_rows(_accepted(spark, data_dir)).select(
        "upload_id", "line_no", "n_copies", *VALUE_COLUMNS)


def reject_stored_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    marked = ops.mark_stored(_accepted(spark, data_dir), _stored(spark, data_dir))
    return marked.filter(~F.col("stored")).select("upload_id", "line_no", *VALUE_COLUMNS)


def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    files, lines = _uploads(spark, data_dir)
    return plan.plan_ingest(files, lines, _stored(spark, data_dir)).rejects


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    files, lines = _uploads(spark, data_dir)
    return plan.plan_ingest(files, lines, _stored(spark, data_dir)).inserted.select(
        "id", "upload_id", "line_no")


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates and appends all uploads to a new table seeded with the stored rows."""
    files, lines = _uploads(spark, data_dir)
    table = _table(spark, data_dir)
    done = plan.ingest_batch(files, lines, table, report_dir=f"{table.root}-reports")
    return done.verdicts


def append_vehicle_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after the batch ingest has appended the new rows."""
    files, lines = _uploads(spark, data_dir)
    table = _table(spark, data_dir)
    plan.ingest_batch(files, lines, table)
    return table.read()


def clean_stored_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows of all duty periods: cut once before the new uploads, then brought up to date."""
    table = _table(spark, data_dir)
    cleaned = CleanedTable(spark, f"{table.root}-cleaned")
    cleaned.update(table)
    plan.ingest_batch(*_uploads(spark, data_dir), table)
    cleaned.update(table)
    return cleaned.read()


def purge_vehicle_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after a purge: no rows, same schema."""
    table = _table(spark, data_dir)
    table.purge()
    return table.read()


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return VehicleTable(spark, work_dir(spark, "vehicle_data"),
                        seed=f"{data_dir.rstrip('/')}/stored_vehicle_data.parquet").preview(5)


def ingest_batch_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the valid uploads into a new text table (written to a working folder)."""
    files, lines = _uploads(spark, data_dir)
    landing = plan.land_text(files, lines)
    out = work_dir(spark, "vehicle_text")
    landing.landed.write.parquet(f"{out}/rows")
    landing.rejects.write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/rows")
