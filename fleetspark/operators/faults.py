"""Faulty sensor values in raw vehicle logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.parsing import is_numeric, to_double, to_long_trunc
from fleetspark.schema import HEIGHT_CAP, LOG_FIELDS, SPEED_CAP

SENSOR_FIELDS = [f for f in LOG_FIELDS if f != "vehicle_id"]


def _possible(field: Column, text: Column) -> Column:
    """Whether numeric ``text`` is a value that the sensor can give. Null for text that isn't numeric."""
    value = to_double(text)
    return (F.when(field == "height", value <= HEIGHT_CAP).when(field == "speed", value <= SPEED_CAP)
            .when(field.isin("loaded", "onduty"), value.isin(0.0, 1.0))
            .when(field == "latitude", value.between(-90, 90)).when(field == "longitude", value.between(-180, 180))
            # Times beyond a bigint have no whole number.
            .when(field == "ts_ms", F.coalesce(to_long_trunc(text) >= 1, F.lit(False))))


def sensor_faults(raw: DataFrame) -> DataFrame:
    """Per file and sensor, how many of the file's lines have no value, text that isn't a number, or a
    number that can't be true. A line counts once at most. ``raw`` has the text fields of the lines."""
    named = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in SENSOR_FIELDS])
    values = raw.select("source_file", F.explode(named).alias("v")).select("source_file", "v.field", "v.text")
    field, text = F.col("field"), F.col("text")
    return values.groupBy("source_file", "field").agg(
        F.count("*").alias("n_lines"), F.count_if(text.isNull()).alias("n_missing"),
        F.count_if(~is_numeric(text)).alias("n_unreadable"),
        F.count_if(is_numeric(text) & ~_possible(field, text)).alias("n_impossible"))
