"""Positions of pattern matches in texts, from column functions only.

Spark's regular-expression functions return matches without their places. Here the text is also
split at the same matches, and running sums over the lengths of both give every place. Lengths
and places count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements summed at once; an array is copied for each element of a block, not of the whole.
_BLOCK = 256
_MATCH = "array<struct<start:int,end:int,value:string,before:string>>"


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed one time, however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def _sums(values: Column, first: Column) -> Column:
    """``first``, and the sums after each value."""
    return F.aggregate(values, F.array(first), lambda out, x: F.array_append(out, F.element_at(out, -1) + x))


def running_sums(values: Column) -> Column:
    """Running sums of an array of integers that has at least one element."""
    def in_blocks(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(whole), F.lit(_BLOCK))
        return once(F.transform(starts, lambda at: F.slice(whole, at, _BLOCK)), joined)

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, x: a + x))
        before = F.slice(_sums(totals, F.lit(0)), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, lambda b, base: F.slice(_sums(b, base), F.lit(2), F.size(b))))

    return once(values, in_blocks)


def find_all(text: Column, pattern: str, context: int = 40) -> Column:
    """All leftmost, non-overlapping matches of a Java pattern, which mustn't match the empty string.

    Each has ``start``, ``end`` (exclusive), ``value`` and ``before``: up to ``context``
    characters between it and the match before.
    """
    def placed(found: Column) -> Column:
        return F.when(F.size(found) > 0, once(F.split(text, pattern, -1), lambda gaps: located(found, gaps)))

    def located(found: Column, gaps: Column) -> Column:
        gaps = F.slice(gaps, F.lit(1), F.size(found))
        ends = running_sums(F.zip_with(gaps, found, lambda g, m: F.length(g) + F.length(m)))
        return F.transform(F.arrays_zip(ends.alias("end"), found.alias("value"), gaps.alias("gap")), lambda m: F.struct(
            (m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"), m["value"].alias("value"),
            F.substring(m["gap"], -context, context).alias("before")))

    found = once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.coalesce(found.cast(_MATCH), F.array().cast(_MATCH))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined. Spans are structs that begin with ``start``
    and ``rank``, and are listed in that order."""
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
