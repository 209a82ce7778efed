"""Removal of passages that also occur in an earlier document.

A window of ``WINDOW`` words is removed where the same words also start somewhere in a document
with a smaller id. Comparing every window of the corpus with every other would shuffle one row
per word. Instead:

1. Each document hashes 20-word anchors, but only at positions whose remainder modulo 31 lies in
   a difference cover. Any two positions share an offset of at most 30 at which both land on
   the cover, so two equal 50-word windows always contain one equal anchor at the same place.
   That is one anchor per five words, and no match is missed.
2. Only documents with an anchor that another document shares go on. Around these anchors the
   match is extended to full windows, whose hashes are compared across the corpus.
3. Every word under a window that an earlier document holds is dropped.

Both comparisons combine rows before the shuffle, so a passage in a third of all documents sends
one row per slice of input, not one per document. Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.words import as_long, find_words, text_slices, whitespace_words

WINDOW = 50
PERIOD = 31
# A perfect difference set: every remainder modulo 31 is a difference of two of its members.
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR = WINDOW - PERIOD + 1

_KEYS = "key long, doc_id long, known boolean"


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without the passages that a document with a smaller id also has.

    Returns ``doc_id``, ``text`` (the words left, joined by one space), ``n_words`` and
    ``n_removed``. Words are runs of anything but blanks, tabs and line breaks. A null text has no
    words. Texts of fewer than 50 words stay whole, and so do rows without an id. Rows that share
    an id count as one document. Other columns are not read.
    """
    texts = _typed(docs)
    # Both joins below reuse this one exchange of the texts.
    known = texts.where("doc_id is not null")

    # All rows of a key; rows settled before the shuffle stand alone, so no task gets every copy.
    same = Window.partitionBy("key", F.when(F.col("known"), F.col("doc_id")))
    low, high = F.min("doc_id").over(same), F.max("doc_id").over(same)
    anchors = _keep(known.mapInArrow(_anchors, _KEYS), low < high)
    near = known.join(anchors, "doc_id")
    windows = _keep(near.mapInArrow(_windows, _KEYS), low < F.col("doc_id"))
    marked = known.join(windows, "doc_id", "left")
    anonymous = texts.where("doc_id is null").withColumn("keys", F.lit(None).cast("array<long>"))
    return marked.unionByName(anonymous).mapInArrow(
        _cut, "doc_id long, text string, n_words long, n_removed long")


def _typed(docs: DataFrame) -> DataFrame:
    """Ids and texts, cast only where they have another type: a cast stays in one of the plan's two
    branches as a projection of its own, and Spark then shuffles the texts once for each."""
    wanted = {"doc_id": "bigint", "text": "string"}
    given = dict(docs.select(*wanted).dtypes)
    return docs.select(*[F.col(c) if given[c] == t else F.col(c).cast(t).alias(c) for c, t in wanted.items()])


def _keep(keys: DataFrame, test: Column) -> DataFrame:
    """Per document, the keys that are known to repeat or pass ``test``."""
    hits = keys.withColumn("hit", F.col("known") | test).where("hit")
    return hits.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def _combine(keys: np.ndarray, ids: np.ndarray, first_too: bool) -> pa.RecordBatch:
    """One open row per key, for its smallest document here, and a settled row for every other
    document that has it; with ``first_too`` also for the smallest if there are others."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new_key = np.ones(len(keys), dtype=bool)
    new_key[1:] = keys[1:] != keys[:-1]
    new_pair = new_key.copy()
    new_pair[1:] |= ids[1:] != ids[:-1]
    keys, ids, new_key = keys[new_pair], ids[new_pair], new_key[new_pair]
    settled = ~new_key
    if first_too and len(keys):
        shared = np.zeros(len(keys), dtype=bool)
        shared[:-1] = new_key[:-1] & ~new_key[1:]
        settled |= shared
    return pa.record_batch({
        "key": as_long(np.concatenate([keys[new_key], keys[settled]])),
        "doc_id": np.concatenate([ids[new_key], ids[settled]]),
        "known": np.repeat([False, True], [new_key.sum(), settled.sum()]),
    })


def _anchors(batches):
    table = whitespace_words(lower=False)
    cover = np.isin(np.arange(PERIOD), COVER)
    for batch in text_slices(batches):
        words = find_words(batch["text"], table)
        lengths = np.diff(words.first)
        hashes, ok = words.windows(ANCHOR)
        place = np.arange(len(hashes)) - np.repeat(words.first[:-1], lengths)
        ok &= cover[place % PERIOD] & np.repeat(lengths >= WINDOW, lengths)
        ids = np.repeat(batch["doc_id"].to_numpy(), lengths)
        yield _combine(hashes[ok], ids[ok], first_too=True)


def _flags(hashes: np.ndarray, first: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Which hashes of each text are among the keys listed for it."""
    offsets, values = keys.offsets.to_numpy(), keys.values.to_numpy().view(np.uint64)
    out = np.zeros(len(hashes), dtype=bool)
    for i in range(len(first) - 1):
        a, b = first[i], first[i + 1]
        if offsets[i + 1] > offsets[i]:
            out[a:b] = np.isin(hashes[a:b], values[offsets[i]:offsets[i + 1]])
    return out


def _reach(starts: np.ndarray, before: int, after: int) -> np.ndarray:
    """Positions from ``before`` places before a marked one up to ``after`` places behind it."""
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    at = np.flatnonzero(starts)
    np.add.at(change, np.maximum(at - before, 0), 1)
    np.add.at(change, np.minimum(at + after + 1, len(starts)), -1)
    return np.cumsum(change[:-1]) > 0


def _windows(batches):
    table = whitespace_words(lower=False)
    for batch in text_slices(batches):
        words = find_words(batch["text"], table)
        lengths = np.diff(words.first)
        anchors, ok = words.windows(ANCHOR)
        shared = _flags(anchors, words.first, batch["keys"]) & ok
        hashes, ok = words.windows(WINDOW)
        ok &= _reach(shared, PERIOD - 1, 0)
        ids = np.repeat(batch["doc_id"].to_numpy(), lengths)
        yield _combine(hashes[ok], ids[ok], first_too=False)


def _cut(batches):
    table = whitespace_words(lower=False)
    for batch in text_slices(batches):
        texts = [(t or b"").split() for t in batch["text"].cast(pa.binary()).to_pylist()]
        n_words = [len(t) for t in texts]
        marked = np.flatnonzero(pc.is_valid(batch["keys"]).to_numpy(zero_copy_only=False))
        if len(marked):
            some = batch.take(pa.array(marked))
            words = find_words(some["text"], table)
            hashes, ok = words.windows(WINDOW)
            gone = _reach(_flags(hashes, words.first, some["keys"]) & ok, 0, WINDOW - 1)
            for i, at in enumerate(marked):
                stay = ~gone[words.first[i]:words.first[i + 1]]
                texts[at] = list(compress(texts[at], stay.tolist()))
        left = [len(t) for t in texts]
        yield pa.record_batch({
            "doc_id": batch["doc_id"],
            "text": pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string()),
            "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(np.subtract(n_words, left), pa.int64()),
        })
