"""Consolidated telemetry files: one ';'-separated CSV with header per fleet category.

A category's file is written as a folder of ordered part files (``<category>_combined.csv/``):
the rows are range-partitioned by their position, so part ``k`` holds the k-th slice of the time
order and the parts are written in parallel. Every part starts with the header line, which is the
layout Spark's CSV reader expects; reading the folder back in part-name order gives the rows in
order again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.operators.sequence import dense_positions
from fleetspark.schema import CONSOLIDATED_HEADER, TELEMETRY_COLUMNS

CONSOLIDATED_SCHEMA = T.StructType([
    T.StructField("Identifier", T.StringType()),
    T.StructField("Height", T.DoubleType()),
    T.StructField("Loaded", T.IntegerType()),
    T.StructField("Onduty", T.IntegerType()),
    T.StructField("TimeStamp", T.LongType()),
    T.StructField("Latitude", T.DoubleType()),
    T.StructField("Longtitude", T.DoubleType()),
    T.StructField("Speed", T.DoubleType()),
])

_CSV_OPTIONS = {"sep": ";", "header": "true", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "nullValue": ""}


# What a quoted empty field is read as, to tell it from a missing one.
_EMPTY = "\x01"


def category_file_name(category: str) -> str:
    return f"{category.lower()}_combined.csv"


def write_category(rows: DataFrame, path: str, order_col: str = "pos",
                   parts: int | None = None) -> None:
    """Write telemetry ``rows`` as one ordered ';' CSV (a folder of part files) at ``path``."""
    spark = rows.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    out = (rows.repartitionByRange(parts, F.col(order_col))
           .sortWithinPartitions(order_col)
           .select(*[F.col(src).alias(dst) for src, dst in zip(TELEMETRY_COLUMNS,
                                                               CONSOLIDATED_HEADER)]))
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def write_consolidated(rows: DataFrame, out_dir: str) -> dict[str, str]:
    """One file per category with rows, named ``<category>_combined.csv``; returns each category's path.

    ``rows`` carries ``category`` and ``pos`` (1-based order within the category).
    """
    cats = [r[0] for r in rows.groupBy("category").count().filter("count > 0")
            .select("category").collect()]
    paths = {}
    for cat in sorted(cats):
        path = f"{out_dir.rstrip('/')}/{category_file_name(cat)}"
        write_category(rows.filter(F.col("category") == F.lit(cat)), path)
        paths[cat] = path
    return paths


def read_consolidated(spark: SparkSession, path: str) -> DataFrame:
    """Typed telemetry rows of one consolidated file with ``seq``, its 1-based data line."""
    raw = (spark.read.schema(CONSOLIDATED_SCHEMA).options(**_CSV_OPTIONS, emptyValue=_EMPTY).csv(path)
           .withColumn("Identifier", F.when(F.col("Identifier") == _EMPTY, "").otherwise(F.col("Identifier")))
           .select(*[F.col(src).alias(dst) for src, dst in zip(CONSOLIDATED_HEADER,
                                                               TELEMETRY_COLUMNS)],
                   F.col("_metadata.file_name").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row")))
    pos = dense_positions(raw, [], [F.col("_file").asc(), F.col("_block").asc(),
                                    F.col("_row").asc()])
    return pos.select((F.col("_pos") + 1).alias("seq"), *TELEMETRY_COLUMNS)
