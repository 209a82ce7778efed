"""Text to typed values, with junk as null (never an error under ANSI mode)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.schema import FALSE_WORDS, NULL_TOKENS, TRUE_WORDS

# Optional sign, digits with at most one decimal point (at least one digit), optional exponent.
NUMERIC_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A numeral without exponent: its integer part is exact as text.
PLAIN_PATTERN = r"^([+-]?[0-9]*)(\.[0-9]*)?\z"
# A decimal numeral without exponent; blanks around it are allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"
# yyyy-MM-dd, optionally followed by 'T' or one space and HH:mm:ss[.fraction].
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?\z"



def null_token(c: Column) -> Column:
    """Null where the text is exactly one of the missing-value markers (case-sensitive)."""
    return F.when(~c.isin(NULL_TOKENS), c)


def is_numeric(c: Column) -> Column:
    return c.rlike(NUMERIC_PATTERN)


def to_double(c: Column) -> Column:
    """The numeric value of strictly numeric text, else null."""
    return F.when(is_numeric(c), c.try_cast("double"))


def to_long_trunc(c: Column) -> Column:
    """Numeric text truncated toward zero to a bigint; null if not numeric or out of range."""
    whole = F.regexp_extract(c, PLAIN_PATTERN, 1)
    exact = F.when(whole.isin("", "+", "-"), F.lit(0).cast("long")).otherwise(whole.try_cast("long"))
    # Numerals with an exponent go through a decimal, as a double has only 53 bits.
    with_exponent = F.when(is_numeric(c), c.try_cast("decimal(38,18)").try_cast("long"))
    return F.when(is_numeric(c) & c.rlike(PLAIN_PATTERN), exact).otherwise(with_exponent)


def to_int_trunc(c: Column) -> Column:
    """Numeric text truncated toward zero to an int; null if not numeric or out of range."""
    return to_double(c).try_cast("int")


def to_flag(c: Column) -> Column:
    """A 0/1 flag: numeric text truncated to int, with missing or junk text as 0."""
    return F.coalesce(to_int_trunc(c), F.lit(0))


def to_decimal_double(c: Column) -> Column:
    """Upload numbers: a decimal numeral with optional surrounding blanks, else null."""
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def to_bool_word(c: Column) -> Column:
    """Upload flags: true/t/yes/y/on/1 or false/f/no/n/off/0, ignoring case and blanks."""
    w = F.lower(F.trim(c))
    return F.when(w.isin(TRUE_WORDS), F.lit(True)).when(w.isin(FALSE_WORDS), F.lit(False))


def to_timestamp_text(c: Column) -> Column:
    """Upload times: a real date 'yyyy-MM-dd' with an optional 'T'/space and 'HH:mm:ss[.f]',
    as a timestamp without zone; anything else is null."""
    def part(i):
        return F.regexp_extract(c, TIMESTAMP_PATTERN, i)

    ok = c.rlike(TIMESTAMP_PATTERN)
    has_time = part(4) != F.lit("")
    hh = F.when(has_time, part(5).cast("int")).otherwise(F.lit(0))
    mi = F.when(has_time, part(6).cast("int")).otherwise(F.lit(0))
    ss_whole = F.when(has_time, part(7).cast("int")).otherwise(F.lit(0))
    frac = F.when(part(8) != F.lit(""), F.substring(F.concat(part(8), F.lit("000000")), 1, 7))
    secs = (F.when(frac.isNotNull(), F.concat(ss_whole.cast("string"), frac))
            .otherwise(ss_whole.cast("string"))).cast("decimal(16,6)")
    valid_clock = (hh < 24) & (mi < 60) & (ss_whole < 60)
    ts = F.try_make_timestamp_ntz(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                                  hh, mi, secs)
    return F.when(ok & valid_clock, ts)


def epoch_ms_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds to the UTC wall-clock time, as a timestamp without zone."""
    return F.when(ms.isNotNull() & ms.between(MIN_MS, MAX_MS),
                  _add_ms(ms))


def _add_ms(ms: Column) -> Column:
    """1970-01-01 00:00:00 plus ``ms`` milliseconds, independent of the session time zone."""
    days = F.floor(ms / F.lit(86400000))
    rest = (ms - days * F.lit(86400000)).cast("decimal(12,0)") / F.lit(1000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0),
                                      rest.cast("decimal(18,6)"))


# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC.
MIN_MS = -62135596800000
MAX_MS = 253402300799999
