"""The cleaned vehicle table: the stored rows of all duty periods, kept up to date.

Per vehicle, in order of timestamp and id, a row stays if it is on duty, if the next row is, or if one
of the two rows before it is. A late upload can change this for earlier rows, but only close to its
own. So the cleaned table is laid out by day and an update works on few days:

1. For every vehicle and day with new rows, it notes the duty flags at the day's edges.
2. A day needs work if it has new rows, or if the flags just before or after one of its vehicles' rows
   are no longer the same.
3. These days are cut anew. At a day's edges the noted flags stand for the rows of other days.

The version log says which folder has each day's rows and edges. Folders of earlier versions stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.operators.sequence import GPOS, neighbours, sequence
from fleetspark.schema import VEHICLE_TABLE_SCHEMA
from fleetspark.session import checkpoint
from fleetspark.sources.vehicle_table import VehicleTable
from fleetspark.sources.version_log import VersionLog

_DAY = T.StructField("day", T.DateType())
_ROWS = T.StructType([*VEHICLE_TABLE_SCHEMA.fields, _DAY])
_EDGES = T.StructType([T.StructField("ffid", T.StringType()), *[
    T.StructField(c, T.BooleanType()) for c in ("first", "last", "last_but_one")], _DAY])


class CleanedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = VersionLog(spark, f"{self.root}/log")

    def _version(self) -> dict:
        return self.log.latest() or {"top_id": 0, "rows": {}, "edges": {}}

    def _load(self, kind: str, folders: dict[str, str]) -> DataFrame:
        """The days in ``folders``, which says where each day lies."""
        schema = _ROWS if kind == "rows" else _EDGES
        if not folders:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{kind}/run={run}/day={day}" for day, run in sorted(folders.items())]
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{kind}").parquet(*paths).select(*schema.names)

    def _write(self, kind: str, rows: DataFrame) -> dict[str, str]:
        run = f"r{uuid.uuid4().hex}"
        rows.hint("rebalance", "day").write.partitionBy("day").parquet(f"{self.root}/{kind}/run={run}")
        written = self.spark.read.parquet(f"{self.root}/{kind}/run={run}") if not rows.isEmpty() else None
        return {str(r["day"]): run for r in written.select("day").distinct().collect()} if written else {}

    def read(self) -> DataFrame:
        return self._load("rows", self._version()["rows"]).select(*VEHICLE_TABLE_SCHEMA.names)

    def update(self, table: VehicleTable) -> list[str]:
        """Takes in what ``table`` has beyond the last update. Returns the days that were cut anew, none
        if there are no new rows. A purged table needs a new cleaned table."""
        version = self._version()
        stored = table.by_day()
        new = _days(stored.where(F.col("id") > version["top_id"]))
        if not new:
            return []
        old_edges = self._load("edges", version["edges"])
        edges = version["edges"] | self._write("edges", _day_edges(_on(stored, new)))
        around = checkpoint(_flags_around(self._load("edges", edges)))
        moved = around.exceptAll(_flags_around(old_edges)) if version["edges"] else around
        days = sorted({*new, *_days(moved)})
        kept = self._write("rows", _duty_rows(_on(stored, days), _on(around, days)))
        rows = {day: run for day, run in version["rows"].items() if day not in days} | kept
        self.log.commit({"top_id": table.max_id(), "rows": rows, "edges": edges})
        return days


def _days(rows: DataFrame) -> list[str]:
    return [str(r["day"]) for r in rows.select("day").distinct().collect()]


def _on(rows: DataFrame, days: list[str]) -> DataFrame:
    return rows.where(F.col("day").isin(*[F.lit(day).cast("date") for day in days]))


def _ordered(rows: DataFrame):
    return sequence(rows, ["ffid", "day"], [F.col("timestamp").asc(), F.col("id").asc()])


def _day_edges(rows: DataFrame) -> DataFrame:
    """Per vehicle and day, whether its first, last and last but one row are on duty."""
    place = F.struct("timestamp", "id")
    last = F.max_by(F.struct("onduty", "prev1_onduty"), place)
    return (neighbours(_ordered(rows), ["onduty"], before=1, after=0).groupBy("ffid", "day")
            .agg(F.min_by("onduty", place).alias("first"), last.alias("end"))
            .select("ffid", "first", F.col("end.onduty").alias("last"), F.col("end.prev1_onduty").alias("last_but_one"), "day"))


def _flags_around(edges: DataFrame) -> DataFrame:
    """Per vehicle and day, the duty flags of the two rows before the day and of the one after it."""
    days = Window.partitionBy("ffid").orderBy("day")
    # A day with a single row leaves the second place to the day before.
    second = F.coalesce(F.lag("last_but_one").over(days), F.lag("last", 2).over(days))
    return edges.select("ffid", "day", F.lag("last").over(days).alias("before1"), second.alias("before2"),
                        F.lead("first").over(days).alias("after1"))


def _duty_rows(rows: DataFrame, around: DataFrame) -> DataFrame:
    """The rows of whole days that belong to duty periods."""
    near = neighbours(_ordered(rows), ["onduty"], before=2, after=1)
    near = near.join(around, ["ffid", "day"])
    before1 = F.when(F.col(GPOS) == 0, F.col("before1")).otherwise(F.col("prev1_onduty"))
    before2 = (F.when(F.col(GPOS) == 0, F.col("before2")).when(F.col(GPOS) == 1, F.col("before1"))
               .otherwise(F.col("prev2_onduty")))
    after1 = F.when(F.col("_has_next1"), F.col("next1_onduty")).otherwise(F.col("after1"))
    on = [F.coalesce(flag, F.lit(False)) for flag in (F.col("onduty"), before1, before2, after1)]
    return near.where(on[0] | on[1] | on[2] | on[3]).select(*_ROWS.names)
