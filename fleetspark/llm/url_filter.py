"""URL filtering by rules and by exact membership in a list of keys, such as blocked hosts.

A list can hold millions of hosts. Joining every URL with it would shuffle them all by host, and a
few hosts have most of the pages. A cascade of Bloom filters needs no join and is exact for every
key of a known universe, here all hosts of the corpus:

* The first filter holds the listed keys. Some unlisted keys of the universe pass it by mistake.
* The second filter holds these mistakes; the third holds listed keys that pass the second; and so
  on, until no mistake is left.
* A key is listed if the first filter that it misses is an even one (counted from 1).

The filters take about 12 bits per listed key and are sent to the executors as one value. Beyond
``MAX_KEYS`` listed keys the cascade is cut into shards, and URLs are joined with their shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.session import checkpoint

# Listed keys in one shard; 12 MB of filters.
MAX_KEYS = 8_000_000
_BITS_PER_KEY, _HASHES = 10, 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules ``host/path`` that fits: the host or a subdomain of it, and a path
    that begins like the rule's. Null if none does."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        inside = (host == domain) | host.endswith(f".{domain}")
        fitting.append(F.when(inside & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


@dataclass
class Cascade:
    """``filters`` has a row per shard: ``shard`` and ``levels``, an array of filters in 64-bit words."""

    filters: DataFrame
    shards: int
    words: list[int]


def _shard(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(-1)), F.lit(shards)).cast("int")


def _places(key: Column, level: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(64 * words)) for i in range(_HASHES)]


def _passes(key: Column, level: int, words: int, bits: Column) -> Column:
    passed = F.lit(True)
    for place in _places(key, level, words):
        word = F.get(bits, F.shiftright(place, 6).cast("int"))
        passed = passed & (F.getbit(word, (place % 64).cast("int")) == 1)
    return passed


def _bloom(keys: DataFrame, level: int, words: int, shards: int) -> DataFrame:
    """``shard`` and ``bits`` of a Bloom filter per shard."""
    places = keys.select("shard", F.explode(F.array(*_places(F.col("key"), level, words))).alias("at"))
    ones = places.select("shard", F.shiftright("at", 6).alias("word"),
                         F.expr("shiftleft(1L, cast(at % 64 as int))").alias("bits"))
    every = keys.sparkSession.range(shards * words).select(
        F.floor(F.col("id") / words).cast("int").alias("shard"), (F.col("id") % words).alias("word"),
        F.lit(0).cast("long").alias("bits"))
    return (ones.union(every).groupBy("shard", "word").agg(F.bit_or("bits").alias("bits"))
            .groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("found"))
            .select("shard", F.col("found.bits").alias("bits")))


def build_cascade(listed: DataFrame, universe: DataFrame, max_keys: int = MAX_KEYS) -> Cascade:
    """Filters that tell listed from other keys without error, for all keys of ``universe``.

    Both inputs have a column ``key``; repeats don't matter, nulls are never listed. Listed keys
    needn't be in the universe. An empty list gives a cascade that nothing passes.
    """
    def keys(df: DataFrame) -> DataFrame:
        return df.select(F.col("key").cast("string").alias("key")).where("key is not null").distinct()

    inside = checkpoint(keys(listed))
    shards = inside.count() // max_keys + 1
    inside = inside.withColumn("shard", _shard(F.col("key"), shards))
    outside = checkpoint(keys(universe).join(inside, "key", "left_anti").withColumn("shard", _shard(F.col("key"), shards)))
    filters, words = None, []
    while filters is None or not inside.isEmpty():
        most = inside.groupBy("shard").count().agg(F.max("count")).first()[0] or 1
        level, size = len(words), most * _BITS_PER_KEY // 64 + 1
        bloom = checkpoint(_bloom(inside, level, size, shards))
        # Filters grow with the list, not with the corpus, and a shard's size is bounded.
        passing = outside.join(bloom, "shard").where(_passes(F.col("key"), level, size, F.col("bits")))
        inside, outside = checkpoint(passing.select("key", "shard")), inside
        row = bloom.select("shard", F.array("bits").alias("levels"))
        filters = row if filters is None else filters.join(row.withColumnRenamed("levels", "more"), "shard").select(
            "shard", F.concat("levels", "more").alias("levels"))
        words.append(size)
    return Cascade(checkpoint(filters), shards, words)


def mark_listed(rows: DataFrame, key: str, cascade: Cascade, name: str = "listed") -> DataFrame:
    """``rows`` with the boolean ``name``: whether the column ``key`` is listed. Null keys aren't.
    Keys outside the cascade's universe may be taken for listed ones, about once in a hundred."""
    if cascade.shards == 1:
        return rows.withColumn(name, _listed(F.col(key), cascade.words, cascade.filters.select("levels").scalar()))
    shard = _shard(F.col(key).cast("string"), cascade.shards)
    joined = rows.withColumn("_shard", shard).join(
        cascade.filters.select(F.col("shard").alias("_shard"), F.col("levels").alias("_levels")), "_shard", "left")
    return joined.withColumn(name, _listed(F.col(key), cascade.words, F.col("_levels"))).drop("_shard", "_levels")


def _listed(key: Column, words: list[int], levels: Column) -> Column:
    key = key.cast("string")
    found = F.lit(len(words) % 2 == 1)
    for level in reversed(range(len(words))):
        found = F.when(~_passes(key, level, words[level], levels[level]), F.lit(level % 2 == 1)).otherwise(found)
    return F.coalesce(key.isNotNull() & found, F.lit(False))
