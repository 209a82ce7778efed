"""Exact duplicates of a new delivery against everything stored before.

The stored texts are known by their SHA-256 digests. ``build_index`` turns the distinct digests
into minimal perfect hash tables, one for each digest range: a table gives each of its ``n``
digests its own slot below ``n`` and costs about four bits per digest. The slot holds the full
digest, the document that stays and the number of copies. A lookup computes the slot and compares
all 32 bytes, so a text that was never stored is always recognised as new.

``deduplicate`` counts the delivery's copies per digest first, looks up each distinct digest once,
and leaves texts without a match to an ordinary grouping among themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.session import checkpoint

# Average number of digests per table; an upper bound for what one task holds.
TABLE_DIGESTS = 500_000
# Bits per remaining digest at each level of a table.
SPREAD = 2


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each whole text; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _table_of(tables: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(tables)).cast("int")


def build_index(stored: DataFrame) -> DataFrame:
    """One row per hash table over the distinct digests of ``stored`` (see ``digests``).

    ``bits`` and ``ranks`` place a digest; ``digests``, ``keep_ids`` and ``copies`` are the slots.
    The keeper is the largest id of a text's copies. An empty input gives an empty index.
    """
    distinct = checkpoint(_counted(stored))
    tables = distinct.count() // TABLE_DIGESTS + 1
    return (distinct.withColumn("part", _table_of(tables)).groupBy("part")
            .applyInArrow(_build, "part int, tables int, levels array<int>, bits binary, digests binary, "
                                  "keep_ids array<long>, copies array<long>")
            .withColumn("tables", F.lit(tables)))


def deduplicate(delivery: DataFrame, index: DataFrame) -> DataFrame:
    """``digest``, ``keep_id`` and ``copies`` of each distinct text of ``delivery``, together with
    its stored copies. Texts that the index doesn't hold are grouped among themselves."""
    fresh = _counted(delivery)
    first = index.select("tables").first()
    if first is None:
        return fresh
    return (fresh.withColumn("part", _table_of(first["tables"])).groupBy("part")
            .cogroup(index.groupBy("part"))
            .applyInArrow(_look_up, "digest binary, keep_id long, copies long"))


def exact_copies(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """One row per document of both inputs: ``doc_id``, ``digest``, ``keep_id``, ``group_size``
    and ``kept``.

    Of equal texts the largest id stays, stored before or new. Rows without an id never stay if
    the text has a copy with one; ``keep_id`` is null where no copy has an id, and such rows are
    all kept. Columns other than ``doc_id`` and ``text`` are not read.
    """
    old, new = digests(stored), digests(delivery)
    rows = checkpoint(old.withColumn("new", F.lit(False)).union(new.withColumn("new", F.lit(True))))
    old, new = rows.where("not new"), rows.where("new")
    found = deduplicate(new.drop("new"), build_index(old.drop("new")))
    # Stored texts of which the delivery has no copy keep their own group.
    groups = (_counted(old).union(found).groupBy("digest")
              .agg(F.max("keep_id").alias("keep_id"), F.max("copies").alias("group_size")))
    return rows.join(groups, "digest").select(
        "doc_id", "digest", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"))


def _words(digests: np.ndarray) -> np.ndarray:
    return digests.view(np.uint64).reshape(-1, 4)


def _place(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """A digest is random, so two of its words mixed by level serve as a hash function."""
    return ((words[:, 0] + np.uint64(level) * (words[:, 1] | np.uint64(1))) >> np.uint64(11)) % np.uint64(size)


def _build(table: pa.Table) -> pa.Table:
    """Level by level, digests alone at their place set its bit; the others go to the next level."""
    raw = np.frombuffer(b"".join(table["digest"].to_pylist()), dtype=np.uint8).reshape(-1, 32)
    left, levels, bits, order = np.arange(len(raw)), [], [], []
    while len(left):
        size = SPREAD * len(left) + 7 & ~7
        at = _place(_words(raw[left]), len(levels), size).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        settled = alone[at]
        order.append(left[settled][np.argsort(at[settled])])
        levels.append(size)
        bits.append(alone)
        left = left[~settled]
    order = np.concatenate(order)
    return pa.table({
        "part": table["part"].slice(0, 1), "tables": pa.array([0], pa.int32()),
        "levels": pa.array([levels], pa.list_(pa.int32())),
        "bits": pa.array([np.packbits(np.concatenate(bits)).tobytes()], pa.binary()),
        "digests": pa.array([raw[order].tobytes()], pa.binary()),
        "keep_ids": pa.array([table["keep_id"].take(pa.array(order)).to_pylist()], pa.list_(pa.int64())),
        "copies": pa.array([table["copies"].take(pa.array(order)).to_pylist()], pa.list_(pa.int64())),
    })


def _slots(words: np.ndarray, levels: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1 where no level has a bit for it."""
    slots = np.full(len(words), -1, dtype=np.int64)
    ranks = np.cumsum(bits) - 1
    base = 0
    for level, size in enumerate(levels):
        at = _place(words, level, size).astype(np.int64) + base
        hit = (slots < 0) & (bits[at] == 1)
        slots[hit] = ranks[at[hit]]
        base += size
    return slots


def _look_up(new: pa.Table, index: pa.Table) -> pa.Table:
    new = new.select(["digest", "keep_id", "copies"])
    if not new.num_rows or not index.num_rows:
        return new
    table = index.to_pylist()[0]
    raw = np.frombuffer(b"".join(new["digest"].to_pylist()), dtype=np.uint8).reshape(-1, 32)
    stored = np.frombuffer(table["digests"], dtype=np.uint8).reshape(-1, 32)
    slots = _slots(_words(raw), table["levels"], np.unpackbits(np.frombuffer(table["bits"], dtype=np.uint8)))
    same = (slots >= 0) & (stored[slots] == raw).all(axis=1)
    keep, copies = new["keep_id"].to_pylist(), new["copies"].to_pylist()
    for i in np.flatnonzero(same):
        old = table["keep_ids"][slots[i]]
        keep[i] = max((x for x in (old, keep[i]) if x is not None), default=None)
        copies[i] += table["copies"][slots[i]]
    return pa.table({"digest": new["digest"], "keep_id": pa.array(keep, pa.int64()),
                     "copies": pa.array(copies, pa.int64())})
