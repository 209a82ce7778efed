"""Token ids of a corpus as directly addressable codes: compact, and readable at any place.

An id is split into bytes, its lowest first. The first level has the lowest byte of every id. A bitmap
beside it says which ids go on, and only these have a byte in the next level, and so on. Where an id
goes on follows from the number of set bits before its own, which a directory gives for every
``RANK_BITS`` bits. So any token, or any run of tokens, is read from a few bytes in each level, without
decoding what comes before it.

The files are Parquet with one block of codes in a row, so Spark commits them as a whole, a lost
executor leaves no half-written file, and they lie on any storage that Spark can use. Blocks hold whole
documents in ascending order of their ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.words import text_slices
from fleetspark.session import join_small

# A block is closed once it has this many tokens.
BLOCK_TOKENS = 1 << 18
# Bits of a bitmap that share one entry of its directory.
RANK_BITS = 512
# A worker forgets the ids of words once it knows so many.
MAX_KNOWN_WORDS = 1 << 20

_BLOCKS = "part int, first long, doc_ids array<long>, n_tokens array<long>, codes binary"
_TOKENS = "doc_id long, start long, n_tokens long, tokens binary"


def pack(ids: np.ndarray) -> bytes:
    """Codes of unsigned 32-bit ids: the number of ids in each of four levels, then the levels."""
    counts, levels = [], []
    for _ in range(4):
        counts.append(len(ids))
        more = ids > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))
        ones = np.bitwise_count(bits).reshape(-1, RANK_BITS // 8).sum(axis=1, dtype=np.uint32)
        ranks = np.cumsum(ones, dtype=np.uint32) - ones
        levels += [ranks.tobytes(), bits.tobytes(), ids.astype(np.uint8).tobytes()]
        ids = ids[more] >> 8
    return np.array(counts, "<u8").tobytes() + b"".join(levels)


class TokenCodes:
    """Reads single tokens or runs of them from what ``pack`` returned."""

    def __init__(self, codes: bytes):
        self.levels = []
        at = 32
        for count in np.frombuffer(codes, "<u8", 4).tolist():
            entries = -(-count // RANK_BITS)
            ranks = np.frombuffer(codes, "<u4", entries, at)
            bits = np.frombuffer(codes, np.uint8, entries * RANK_BITS // 8, at + 4 * entries)
            at += 4 * entries + len(bits)
            self.levels.append((ranks, bits.reshape(entries, RANK_BITS // 8), np.frombuffer(codes, np.uint8, count, at)))
            at += count

    def __len__(self) -> int:
        return len(self.levels[0][2])

    def at(self, places: np.ndarray) -> np.ndarray:
        """The tokens at any places, in any order."""
        ids = np.zeros(len(places), dtype=np.uint32)
        open_ = np.arange(len(places))
        for level, (ranks, bits, chunks) in enumerate(self.levels):
            if not len(open_):
                break
            ids[open_] |= chunks[places].astype(np.uint32) << np.uint32(8 * level)
            entry, bit = np.divmod(places, RANK_BITS)
            more = (bits[entry, bit // 8] >> (bit % 8)) & 1 == 1
            places, open_ = _ranks(ranks, bits, places[more]), open_[more]
        return ids

    def run(self, start: int, end: int) -> np.ndarray:
        """The tokens from ``start`` up to ``end``."""
        ids = np.zeros(end - start, dtype=np.uint32)
        open_ = slice(None)
        for level, (ranks, bits, chunks) in enumerate(self.levels):
            if start == end:
                break
            # Slices of a level that belong to a run are a run in the next level as well.
            ids[open_] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            more = np.unpackbits(bits.reshape(-1)[start // 8:-(-end // 8)], bitorder="little")
            more = np.flatnonzero(more[start % 8:start % 8 + end - start])
            open_ = more if level == 0 else open_[more]
            start = int(_ranks(ranks, bits, np.array([start]))[0]) if len(more) else 0
            end = start + len(more)
        return ids


def _ranks(ranks: np.ndarray, bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many bits are set before each place."""
    entry, bit = np.divmod(places, RANK_BITS)
    whole_bytes = np.arange(bits.shape[1]) < (bit // 8)[:, None]
    last = bits[entry, bit // 8] & ((1 << (bit % 8)) - 1).astype(np.uint8)
    inside = np.bitwise_count(bits[entry] * whole_bytes).sum(axis=1, dtype=np.int64)
    return ranks[entry] + inside + np.bitwise_count(last)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Callable[[list[bytes]], list[bytes]]:
    """Texts to their token ids, as little-endian 32-bit integers.

    Most tokenizers that drop white space treat every word on its own. Their ids are looked up word by
    word, which is faster than tokenizing each text, and a worker keeps them for its next task. All
    other tokenizers get whole texts.
    """
    from tokenizers import Tokenizer

    # One task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[bytes]) -> list[bytes]:
        found = tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    if encode([b" \n"]) != [b""]:
        return encode
    known: dict[bytes, bytes] = {}

    def by_word(texts: list[bytes]) -> list[bytes]:
        if len(known) > MAX_KNOWN_WORDS:
            known.clear()
        words = [text.split() for text in texts]
        new = list({w for own in words for w in own if w not in known})
        known.update(zip(new, encode(new)))
        return [b"".join(map(known.__getitem__, own)) for own in words]

    return by_word


def write_token_codes(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Tokenize whole texts, close each with ``end_id``, and write them to a new folder ``path``.

    ``tokenizer_file`` is read here and sent to the tasks. Special tokens are not added. A null text is
    empty and has the end id alone. Documents without an id come first; rows that share an id all stay,
    ordered by a hash of their texts. Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer_json = source.read()
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_json)
        part, first = TaskContext.get().partitionId(), 0
        ids, tokens, size = [], [], 0
        for batch in chain(text_slices(batches), [None]):
            texts = [] if batch is None else [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            for doc_id, own in zip(batch["doc_id"].to_pylist() if texts else [], encode(texts)):
                ids.append(doc_id)
                tokens.append(own + end)
                size += len(tokens[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield _block(part, first, ids, tokens)
                    ids, tokens, first, size = [], [], first + size, 0
        if ids:
            yield _block(part, first, ids, tokens)

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    texts.orderBy("doc_id", F.xxhash64("text")).mapInArrow(blocks, _BLOCKS).write.parquet(path)


def _block(part: int, first: int, ids: list, tokens: list[bytes]) -> pa.RecordBatch:
    lengths = [len(t) // 4 for t in tokens]
    return pa.record_batch({
        "part": pa.array([part], pa.int32()), "first": pa.array([first], pa.int64()),
        "doc_ids": pa.array([ids], pa.list_(pa.int64())), "n_tokens": pa.array([lengths], pa.list_(pa.int64())),
        "codes": pa.array([pack(np.frombuffer(b"".join(tokens), "<u4"))], pa.binary())})


def read_token_codes(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` with the end id, and ``tokens``, its ids as little-endian 32-bit integers."""
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    # One row for each written part; parts follow the order of the ids.
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = join_small(blocks, starts, "part").withColumn("first", F.col("first") + F.col("before"))
    return placed.select("first", "doc_ids", "n_tokens", "codes").mapInArrow(_documents, _TOKENS)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1)
            codes = TokenCodes(row["codes"][0].as_buffer())
            ids, lengths = row["doc_ids"].flatten(), row["n_tokens"].flatten()
            ends = np.cumsum(lengths.to_numpy())
            starts = ends - lengths.to_numpy()
            yield pa.record_batch({
                "doc_id": ids, "start": pa.array(starts + row["first"][0].as_py()), "n_tokens": lengths,
                "tokens": pa.array([codes.run(a, b).tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())})
