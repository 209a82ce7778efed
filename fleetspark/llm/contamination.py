"""Documents that contain passages of a benchmark.

Every ten consecutive words of a benchmark item are a test string; an item of fewer words is one
test string of its own length. They are searched for with the Wu-Manber method on words:

* A table of two-word blocks tells how far the search may jump ahead from a place: a block that
  ends no test string, and occurs in none, skips nearly a whole window.
* Where the jump is zero, the block is the end of some test strings. A table of these endings
  selects them.
* All their words are compared with the document before an occurrence counts.

Many stretches of text are searched in step, so each step is one numpy operation. Words are
compared by 64-bit hashes, ten at a time. Tasks cut the benchmark into test strings. Tables of about
``MAX_WINDOWS`` of them are built and sent out at once; a larger benchmark is searched for in several
passes, each written before the next, so only one pass's tables are in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.words import CHUNK_BYTES, Words, alphanumeric_words, find_words, text_slices
from fleetspark.session import checkpoint

WINDOW = 10
MAX_WINDOWS = 500_000
_TABLE_BITS = 18
# Words per stretch that is searched in step with others.
_STRETCH = 256


class Matcher:
    """Wu-Manber tables for test strings of one length."""

    def __init__(self, strings: np.ndarray, items: list[list[str]]):
        self.strings, self.items = strings, items
        self.size = strings.shape[1]
        self.block = min(2, self.size)
        blocks, _ = Words(strings.ravel(), np.arange(len(strings) + 1) * self.size).windows(self.block)
        blocks = blocks.reshape(-1, self.size)[:, :self.size - self.block + 1]
        self.jumps = np.full(1 << _TABLE_BITS, blocks.shape[1], dtype=np.int32)
        for place in range(blocks.shape[1]):
            np.minimum.at(self.jumps, self._row(blocks[:, place]), blocks.shape[1] - 1 - place)
        order = np.argsort(blocks[:, -1], kind="stable")
        self.endings, self.by_ending = blocks[order, -1], order

    @staticmethod
    def _row(blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def search(self, words: Words, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences, and the test string that each is of."""
        last = words.first[1:] - self.size + 1
        counts = np.maximum(0, -(-(last - words.first[:-1]) // _STRETCH))
        text = np.repeat(np.arange(len(last)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = words.first[:-1][text] + nth * _STRETCH
        end = np.minimum(at + _STRETCH, last[text])
        tail = self.size - self.block
        found = []
        while len(at):
            jump = self.jumps[self._row(blocks[at + tail])]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < end
            at, end = at[going], end[going]
        return self._compare(words.hashes, blocks, np.concatenate(found) if found else at)

    def _compare(self, hashes, blocks, at):
        ending = blocks[at + self.size - self.block]
        low = np.searchsorted(self.endings, ending, side="left")
        n = np.searchsorted(self.endings, ending, side="right") - low
        starts = np.repeat(at, n)
        nth = np.arange(len(starts)) - np.repeat(np.cumsum(n) - n, n)
        string = self.by_ending[np.repeat(low, n) + nth]
        same = np.ones(len(starts), dtype=bool)
        for i in range(self.size):
            same[same] = hashes[starts[same] + i] == self.strings[string[same], i]
        return starts[same], string[same]


def _cut(batches):
    """Each test string, as the bytes of its word hashes, with the id of its item."""
    for batch in text_slices(batches, limit=CHUNK_BYTES):
        words = find_words(batch["text"], alphanumeric_words())
        lengths = np.diff(words.first)
        sizes = np.minimum(WINDOW, lengths)
        counts = np.where(lengths > 0, lengths - sizes + 1, 0)
        text = np.repeat(np.arange(len(lengths)), counts)
        at = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        strings = [words.hashes[i:i + n].tobytes() for i, n in zip(at, sizes[text])]
        yield pa.record_batch({"string": pa.array(strings, pa.binary()), "item_id": batch["item_id"].take(pa.array(text))})


def _matchers(strings: pa.Table) -> list[Matcher]:
    """One matcher for each length of test strings."""
    found = strings.group_by("string").aggregate([("item_id", "list")])
    sizes = pc.binary_length(found["string"])
    matchers = []
    for size in pc.unique(sizes).to_pylist():
        own = found.filter(pc.equal(sizes, size))
        hashes = np.frombuffer(b"".join(own["string"].to_pylist()), dtype=np.uint64).reshape(own.num_rows, -1)
        matchers.append(Matcher(hashes, [[i for i in x if i is not None] for x in own["item_id_list"].to_pylist()]))
    return matchers


def find_contamination(docs: DataFrame, benchmark: DataFrame, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``doc_id``, ``text``, ``n_words``, ``hits`` (numbers of the words inside occurrences, from 0)
    and ``items`` (ids of the items found, as sorted strings) per document.

    Words are lower-cased runs of digits, letters and non-ASCII characters. Null and empty texts
    have no words. Benchmark rows without an id are found like others, but add nothing to
    ``items``; rows that share an id are one item. Extra columns are not read.
    """
    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                      F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"),
                      F.array().cast("array<string>").alias("items"))
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    strings = checkpoint(rows.mapInArrow(_cut, "string binary, item_id string").distinct())
    passes = strings.count() // max_windows + 1
    part = F.pmod(F.xxhash64("string", "item_id"), F.lit(passes))
    for i in range(passes):
        shared = docs.sparkSession.sparkContext.broadcast(_matchers(strings.where(part == i).toArrow()))
        out = out.mapInArrow(_searcher(shared), out.schema)
        if i < passes - 1:
            out = checkpoint(out)
            shared.destroy()
    return out


def _searcher(shared):
    def search(batches):
        table = alphanumeric_words()
        for batch in text_slices(batches):
            words = find_words(batch["text"], table)
            lengths = np.diff(words.first)
            hit = np.zeros(len(words.hashes), dtype=bool)
            items = [set(x) for x in batch["items"].to_pylist()]
            pairs = words.windows(2)[0]
            for i, earlier in enumerate(batch["hits"].to_pylist()):
                if earlier:
                    hit[words.first[i] + np.array(earlier)] = True
            for matcher in shared.value:
                starts, strings = matcher.search(words, pairs if matcher.block == 2 else words.windows(1)[0])
                for i in range(matcher.size):
                    hit[starts + i] = True
                texts = np.searchsorted(words.first, starts, side="right") - 1
                for text, string in np.unique(np.stack([texts, strings], axis=1), axis=0):
                    items[text].update(matcher.items[string])
            at = np.flatnonzero(hit)
            text = np.repeat(np.arange(len(lengths)), lengths)[at]
            offsets = np.searchsorted(text, np.arange(len(lengths) + 1)).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "text": batch["text"], "n_words": pa.array(lengths.astype(np.int64)),
                "hits": pa.ListArray.from_arrays(pa.array(offsets), pa.array((at - words.first[text]).astype(np.int32))),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            })
    return search
