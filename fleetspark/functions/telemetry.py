"""Scalar telemetry features and renderings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.functions.parsing import MAX_MS, MIN_MS, epoch_ms_to_ntz
from fleetspark.schema import HEIGHT_CAP, SPEED_CAP

INVALID_TIMESTAMP = "Invalid timestamp"


def cap_above(c: Column, cap: float) -> Column:
    """``cap`` where ``c`` exceeds it, else ``c``; a null stays null (unlike ``least``)."""
    return F.when(c > F.lit(cap), F.lit(cap)).otherwise(c)


def clip_height(c: Column, cap: float = HEIGHT_CAP) -> Column:
    return cap_above(c, cap)


def clip_speed(c: Column, cap: float = SPEED_CAP) -> Column:
    return cap_above(c, cap)


def format_epoch_ms(ms: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC, the fraction dropped (earlier whole second); 'Invalid
    timestamp' for a null or a time outside years 1 to 9999."""
    ts = epoch_ms_to_ntz(ms)
    return F.when(ms.isNotNull() & ms.between(MIN_MS, MAX_MS),
                  F.date_format(ts, "yyyy-MM-dd HH:mm:ss")).otherwise(F.lit(INVALID_TIMESTAMP))


def time_parts(ms: Column) -> dict[str, Column]:
    """UTC timestamp (ms kept), hour, minute, whole second and weekday (Monday 0)."""
    ts = epoch_ms_to_ntz(ms)
    return {
        "ts": ts,
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "second": F.second(ts).cast("int"),
        "weekday": F.weekday(ts),
    }


def compass_direction(dlat: Column, dlon: Column) -> Column:
    """E/W from the longitude change, then N/S from the latitude change; '' when stationary."""
    ew = F.when(dlon > 0, F.lit("E")).when(dlon < 0, F.lit("W")).otherwise(F.lit(""))
    ns = F.when(dlat > 0, F.lit("N")).when(dlat < 0, F.lit("S")).otherwise(F.lit(""))
    return F.concat(ew, ns)


def movement_angle(dlat: Column, dlon: Column) -> Column:
    """Planar angle of the movement in degrees: east 0, north 90, west 180; 0 when still."""
    return F.degrees(F.atan2(dlat, dlon))
