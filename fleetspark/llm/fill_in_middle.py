"""Fill-in-the-middle texts: a model learns to write the middle of a text from what stands around it.

Two cuts part a text into prefix, middle and suffix. Marks go in at the cuts, and one rotation brings
the parts into the order that the model reads them in. A rotation exchanges two neighbouring blocks of
a bytearray by reversing each block and then both together, so a text needs no second copy, however
long it is. The same rotation with the blocks' lengths exchanged restores the text exactly.

Cuts and forms follow from a hash of seed and document id. They don't depend on partitions or on other
documents, and another seed gives the same corpus other cuts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetspark.llm.words import text_slices

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
MARK = len(PREFIX)

PLAIN = "plain"
# The order of the parts in a text.
PREFIX_FIRST, SUFFIX_FIRST = "psm", "spm"

# Bytes exchanged at once while reversing.
_STEP = 1 << 16

_OUTPUT = "doc_id long, n_chars long, form string, prefix_chars long, middle_chars long, output string"


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Every document's text with its middle moved to the end, or as it is in the form ``plain``.

    Returns ``doc_id``, ``n_chars`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. Of 100 documents ``plain_percent`` stay plain, and of the others
    ``suffix_first_percent`` in 100 begin with the suffix. Empty and null texts are plain, and so are
    texts that contain a mark, since they could not be restored; plain texts have null lengths. A part
    may be empty. Repeated rows get equal results, rows without an id share one pair of random cuts.
    Other columns are not read.
    """
    def arrange_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text = text or ""
                form, start, end = _choose(text, f"{seed}:{'' if doc_id is None else doc_id}", plain_percent,
                                           suffix_first_percent)
                if form == PLAIN:
                    rows.append((doc_id, len(text), form, None, None, text))
                else:
                    rows.append((doc_id, len(text), form, start, end - start, arrange(text, start, end, form)))
            yield _record_batch(rows)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(arrange_batches, _OUTPUT)


def restore_texts(arranged: DataFrame) -> DataFrame:
    """``arranged``, which needs ``form`` and ``output``, with the original texts as ``text``."""
    schema = arranged.drop("text").schema.add("text", "string")
    return arranged.drop("text").mapInArrow(_restore_batches, schema)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "n_chars": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(),
             "middle_chars": pa.int64(), "output": pa.string()}
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def _choose(text: str, key: str, plain_percent: int, suffix_first_percent: int) -> tuple[str, int, int]:
    """A text's form, and where its prefix and its middle end."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, plain, order = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
    start, end = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or plain % 100 >= 100 - plain_percent or any(mark.decode() in text for mark in (PREFIX, MIDDLE, SUFFIX)):
        return PLAIN, start, end
    return (SUFFIX_FIRST if order % 100 < suffix_first_percent else PREFIX_FIRST), start, end


def arrange(text: str, start: int, end: int, form: str) -> bytes:
    """``text`` with its middle, from code point ``start`` up to ``end``, behind prefix and suffix."""
    before, within = len(text[:start].encode()), len(text[start:end].encode())
    buffer = bytearray(text, "utf-8")
    # From the end to the beginning, so that the places still to come don't move.
    for at, mark in ((before + within, SUFFIX), (before, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    first = 0 if form == SUFFIX_FIRST else MARK + before
    rotate(buffer, first, before + within + 2 * MARK, len(buffer))
    return bytes(buffer)


def restore(output: str, form: str) -> bytes:
    """The text that ``arrange`` was given."""
    buffer = bytearray(output, "utf-8")
    if form == PLAIN:
        return bytes(buffer)
    # No mark occurs in the text, and none can arise across a cut: each begins with its only "<".
    if form == SUFFIX_FIRST:
        rotate(buffer, 0, buffer.index(PREFIX), len(buffer))
    else:
        rotate(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        at = buffer.index(mark)
        del buffer[at:at + MARK]
    return bytes(buffer)


def rotate(buffer: bytearray, first: int, second: int, end: int) -> None:
    """Exchange the blocks ``first`` to ``second`` and ``second`` to ``end`` in place."""
    _reverse(buffer, first, second)
    _reverse(buffer, second, end)
    _reverse(buffer, first, end)


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    while end - start > 1:
        step = min(_STEP, (end - start) // 2)
        head = buffer[start:start + step]
        buffer[start:start + step] = buffer[end - step:end][::-1]
        buffer[end - step:end] = head[::-1]
        start, end = start + step, end - step


def _restore_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "output"):
        texts = [restore(o or "", f) for o, f in zip(batch["output"].to_pylist(), batch["form"].to_pylist())]
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                              names=[*batch.schema.names, "text"])
