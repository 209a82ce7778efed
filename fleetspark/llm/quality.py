"""A quality score for documents, learned from labelled ones.

Boosted trees see statistics of the whole text only: what its characters and words are like and
how much repeats. Ids, languages, sources and other labels are no inputs. The statistics of at
most ``MAX_LABELLED`` labelled documents are collected to fit the trees; all documents are scored
where they lie, in one pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.llm.boosting import Trees, fit_trees
from fleetspark.llm.words import find_words, text_bytes, text_slices, whitespace_words

MAX_LABELLED = 40_000

# Kinds of bytes: lower case, upper case, digits, blanks, line breaks, sentence marks, bars and
# other table characters, other ASCII marks, parts of non-ASCII characters.
_KINDS = np.full(256, 7, dtype=np.int64)
for _kind, _bytes in enumerate((range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), b" \t", b"\r\n",
                                b".,;:'\"-?", b"|<>{}[]=/\\_")):
    _KINDS[list(_bytes)] = _kind
_KINDS[0x80:] = 8


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers per text; all zero for a null or empty one."""
    raw, offsets = text_bytes(column)
    n, sizes = len(column), np.diff(offsets)
    text = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(text * 9 + _KINDS[raw], minlength=n * 9).reshape(n, 9)
    words = find_words(column, whitespace_words(lower=True))
    counts = np.diff(words.first)
    of = np.repeat(np.arange(n), counts)

    def share(marked: np.ndarray) -> np.ndarray:
        return np.bincount(of, marked, minlength=n) / np.maximum(counts, 1)

    def repeats(hashes: np.ndarray) -> np.ndarray:
        """Marks all but the first of equal hashes in a text, in sorted order."""
        order = np.lexsort((hashes, of))
        again = np.zeros(len(order), dtype=bool)
        again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (of[order][1:] == of[order][:-1])
        return again

    twice = np.zeros(len(of), dtype=bool)
    twice[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    return np.column_stack([
        np.log1p(sizes), np.log1p(counts), sizes / np.maximum(counts, 1),
        kinds / np.maximum(sizes, 1)[:, None],
        kinds[:, 1] / np.maximum(kinds[:, 0] + kinds[:, 1], 1),
        kinds[:, 7] / np.maximum(counts, 1), kinds[:, 5] / np.maximum(counts, 1),
        share(twice), share(repeats(words.hashes)), share(repeats(words.windows(3)[0])),
    ]).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Trees:
    """Trees fitted to the 0/1 column ``quality`` of ``labels``, joined on ``doc_id``.

    Beyond ``max_labelled`` labels, those with the smallest hashed ids are taken. Labels without an
    id or a quality are left out. Without any label every document scores 0.5.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
             .where("doc_id is not null and quality in (0, 1)")
             .orderBy(F.xxhash64("doc_id"), "quality").limit(max_labelled))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # At most max_labelled pairs of numbers go to each executor.
    rows = texts.join(F.broadcast(known), "doc_id").mapInArrow(_labelled, "quality int, found array<float>").toArrow()
    if not rows.num_rows:
        return fit_trees(np.zeros((0, 1)), np.zeros(0))
    found = rows["found"].combine_chunks().values.to_numpy().reshape(rows.num_rows, -1)
    return fit_trees(found, rows["quality"].to_numpy())


def _labelled(batches):
    for batch in text_slices(batches):
        found = text_statistics(batch["text"])
        offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        yield pa.record_batch({"quality": batch["quality"],
                               "found": pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))})


def score_quality(docs: DataFrame, model: Trees, column: str = "score") -> DataFrame:
    """``docs`` with all its columns and the probability of label 1 in ``column``, which replaces
    a column of that name. Null and empty texts get a score too."""
    kept = docs.drop(column)
    schema = T.StructType([*kept.schema.fields, T.StructField(column, T.DoubleType())])

    def score(batches):
        for batch in text_slices(batches):
            scores = model.predict(text_statistics(batch["text"]))
            yield pa.record_batch([*batch.columns, pa.array(scores)], names=[*batch.schema.names, column])

    return kept.mapInArrow(score, schema)
