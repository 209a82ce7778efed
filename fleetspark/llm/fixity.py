"""Fixity audit of web archive files: which records differ between two replicas.

Each replica gets a Merkle tree. Its leaves are the digests of the records. Above them stand
ordered offset ranges of growing size, up to the whole file; the digest of a range covers the
digests of all that lies in it. An audit compares the files' roots first and goes down only where
digests differ, so a sound file costs one comparison, and one damaged record a few per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import checkpoint

# Bytes in one range of each level above the records; the last level is the whole file.
RANGES = (1 << 20, 1 << 25, 1 << 30, 1 << 62)


def build_tree(records: DataFrame) -> list[DataFrame]:
    """The tree's levels, records first: ``file``, ``at`` (offset or number of the range), ``digest``.

    ``records`` has ``file``, ``offset`` and the whole ``record`` (text or bytes). A null record is
    empty. Records without a file or offset are taken as lying in the file ``''`` or at -1.
    Records at the same place count together. Other columns are not read. Levels are written
    under the checkpoint folder, so that an audit reads them and not the archive.
    """
    place = [F.coalesce(F.col("file").cast("string"), F.lit("")).alias("file"),
             F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("at")]
    record = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    levels = [checkpoint(records.select(*place, F.unhex(F.sha2(record, 256)).alias("digest")))]
    below = 1
    for size in RANGES:
        # A range holds as many children as fit in its bytes, never a whole file's records.
        children = F.array_sort(F.collect_list(F.struct("at", "digest")))
        joined = F.concat_ws(",", F.transform(children, lambda c: F.concat_ws(
            ":", c["at"].cast("string"), F.hex(c["digest"]))))
        above = F.floor(F.col("at") / F.lit(size // below)).cast("long")
        levels.append(checkpoint(levels[-1].groupBy("file", above.alias("at"))
                                 .agg(F.unhex(F.sha2(joined, 256)).alias("digest"))))
        below = size
    return levels


def audit(one: list[DataFrame], other: list[DataFrame]) -> DataFrame:
    """Places at which two replicas differ: ``file``, ``offset`` and ``damage``, which is
    ``changed``, ``missing`` (only in the first replica) or ``added`` (only in the second)."""
    sizes = (1, *RANGES)
    differing = _differing(one[-1], other[-1])
    for level in reversed(range(len(RANGES))):
        parent = F.floor(F.col("at") / F.lit(sizes[level + 1] // sizes[level])).cast("long")
        branches = checkpoint(differing.select("file", F.col("at").alias("parent")))
        below = [nodes.withColumn("parent", parent).join(branches, ["file", "parent"], "left_semi")
                 for nodes in (one[level], other[level])]
        differing = _differing(*below)
    damage = (F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added")
              .otherwise("changed"))
    return differing.select("file", F.col("at").alias("offset"), damage.alias("damage"))


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    def by_place(nodes: DataFrame, name: str) -> DataFrame:
        return nodes.groupBy("file", "at").agg(F.array_sort(F.collect_list("digest")).alias(name))
    both = by_place(ours, "ours").join(by_place(theirs, "theirs"), ["file", "at"], "full")
    return both.where(~F.col("ours").eqNullSafe(F.col("theirs")))
