"""Column names, record layouts and fixed values shared by the jobs."""

from pyspark.sql import types as T

# Positional fields of a raw vehicle log line (';'-separated, no header), by our names.
LOG_FIELDS = ["vehicle_id", "height", "loaded", "onduty", "ts_ms", "latitude", "longitude", "speed"]

# Header of a consolidated file: the log columns as the fleet tools spell them (Longtitude sic).
CONSOLIDATED_HEADER = ["Identifier", "Height", "Loaded", "Onduty", "TimeStamp", "Latitude",
                       "Longtitude", "Speed"]

# Text values read as missing: the usual CSV reader's default missing-value markers.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "-NaN", "nan", "-nan", "NULL", "null", "None",
               "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

# Columns of an uploaded file, in order, exactly as its header must spell them.
UPLOAD_FIELDS = ["ffid", "height", "loaded", "onduty", "timeStamp", "latitude", "longitude",
                 "speed"]
UPLOAD_HEADER = ",".join(UPLOAD_FIELDS)

# Boolean spellings accepted for upload flags (compared lower-cased and trimmed).
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]

# The eight value columns of the stored vehicle table; together they are unique.
VALUE_COLUMNS = ["ffid", "height", "loaded", "onduty", "timestamp", "latitude", "longitude",
                 "speed"]

VEHICLE_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ffid", T.StringType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("loaded", T.BooleanType()),
    T.StructField("onduty", T.BooleanType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
])

TELEMETRY_COLUMNS = ["vehicle_id", "height", "loaded", "onduty", "ts_ms", "latitude", "longitude",
                     "speed"]

# Feature roles of the load classifier, in vector order.
CATEGORICAL_FEATURES = ["vehicle_id", "direction"]
INTERVAL_FEATURES = ["latitude", "longitude", "hour", "minute"]
NUMERIC_FEATURES = ["speed", "height", "weekday", "angle", "height_diff", "speed_rolling",
                    "height_rolling"]

# Outlier caps: fork height in metres, speed in metres per second.
HEIGHT_CAP = 6.7
SPEED_CAP = 20.0
