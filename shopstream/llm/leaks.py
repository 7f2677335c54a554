"""Benchmark leaks: documents that hold a test item, up to a few edits.

An item of n characters may differ in n // ``CHARS_PER_EDIT`` places. Cut into one
piece more than that, at least one piece must occur unchanged in any such copy
(pigeonhole), so one Aho-Corasick pass over a text finds every place worth a look.
There Myers' bit-parallel algorithm gives the edit distance. Items too short for
any edit must stand between word boundaries, since they also occur inside words.

Test items are a stated query set. They are searched in blocks of bounded size,
each in one pass over all documents, so a benchmark of any size works.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shopstream.llm import bloom
from shopstream.llm.repeats import UNSPACED
from shopstream.session import checkpointed

CHARS_PER_EDIT = 16
# Characters of test items that one pass over the documents searches for.
BLOCK_CHARS = 4_000_000


def plain(text: str | None) -> str:
    """The text in lower case with single-character white space, at unchanged offsets."""
    text = text or ""
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals become two characters
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for blank in "\n\t\r\x0b\x0c\xa0":
        lower = lower.replace(blank, " ")
    return lower


def closest(pattern: str, text: str) -> tuple[int, int]:
    """(edits, end) of the best match of the whole pattern anywhere in the text, the earliest of equals."""
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, edits = every, 0, len(pattern)
    best, end = edits, 0
    for at, c in enumerate(text, 1):
        same = places.get(c, 0)
        cross = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (every & ~(cross | up)), up & cross
        edits += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | (every & ~((same | down) | rise)), rise & (same | down)
        if edits < best:
            best, end = edits, at
    return best, end


def parts_word(text: str, at: int) -> bool:
    """Whether a word goes on across the offset; scripts without blanks may be parted anywhere."""
    around = text[max(at - 1, 0):at + 1]
    return 0 < at < len(text) and around.isalnum() and not UNSPACED.search(around)


class Items:
    """A block of test items and the automaton of their pieces."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            parts = len(item) // CHARS_PER_EDIT + 1
            for i in range(parts):
                start, end = len(item) * i // parts, len(item) * (i + 1) // parts
                pieces.setdefault(item[start:end], []).append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, start, end, edits) for each copy of an item, from left to right for each item."""
        near: dict[int, list[int]] = {}
        for at, places in self.automaton.iter(text):
            for number, end in places:
                near.setdefault(number, []).append(at + 1 - end)
        for number, starts in near.items():
            item_id, item = self.items[number]
            budget, done = len(item) // CHARS_PER_EDIT, 0
            for start in sorted(set(starts)):
                low, high = max(done, start - budget), start + len(item) + budget
                if high <= low + budget or start + budget < done:
                    continue
                edits, end = closest(item, text[low:high])
                if edits <= budget:
                    length = closest(item[::-1], text[max(low, low + end - len(item) - budget):low + end][::-1])[1]
                    if not budget and (parts_word(text, low + end - length) or parts_word(text, low + end)):
                        continue
                    yield item_id, low + end - length, low + end, edits
                    done = low + end


def blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Distinct usable items in blocks of about ``BLOCK_CHARS`` characters."""
    rows = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id"))
    block: list[tuple[int, str]] = []
    size = 0
    row: Row
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        item = plain(row.text).strip()
        if not item:
            continue
        block.append((row.item_id, item))
        size += len(item)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits) for each copy of a test item in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Offsets count the
    characters of the document's own text. Null and empty texts hold nothing; of
    items with one text the smallest item_id is given. A repeated document is reported each time.
    """
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, start int, end int, edits int"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches, shared=shared):
            items = Items(shared.value)
            for batch in batches:
                rows = [(doc_id, *leak) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                        for leak in items.search(plain(text.as_py()))]
                columns = zip(*rows) if rows else [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                                 names=["doc_id", "item_id", "start", "end", "edits"])

        found = found.unionByName(texts.mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    return bloom.without(docs, checkpointed(find_leaks(docs, benchmark).select("doc_id").distinct()), "doc_id")
