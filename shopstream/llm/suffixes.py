"""Byte strings that repeat across documents, found by sorting suffixes in buckets.

Of every document, each byte goes that lies in a string of ``least`` bytes which also
starts in a document with a smaller id. Texts count as UTF-8 bytes, so places are
byte offsets and what is kept need not be valid text.

1. A text that a smaller doc_id has as well goes as a whole and takes no further part.
2. Every string of ``least`` bytes, a window, has an anchor: the run of ``ANCHOR`` bytes
   in it with the smallest hash. Equal windows have equal anchors, so windows whose
   anchor stands in one document only are done with. Neighbouring windows mostly
   share their anchor and travel as one piece of text.
3. Pieces are dealt out by anchor. A task sorts one set of suffix buckets at a time, as
   in blockwise suffix-array construction: the suffixes at the positions of a
   difference cover are ranked first, by doubling the length that the ranks compare.
   All others are then sorted by their first and last bytes only. Any two that tie have
   a cover position at the same distance within reach, whose ranks settle the tie. So
   memory follows the bucket, however long the ties are.

Anchors that many documents have are known from a bounded sample. Where they stand in many
different pieces, their windows are dealt out one by one, by their own hash. Pieces that
occur several times among some thousand documents leave their task once. So no frequent passage or
phrase gathers in a task.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm import samples

ANCHOR = 16
# Windows whose anchors are found at a time, and windows in one piece at most.
SLICE, PIECE = 1 << 20, 64
# Documents sampled for frequent anchors, how many of them must have one, and how many anchors count at most.
SAMPLE, FREQUENT, FREQUENT_KEPT = 4096, 64, 100_000
# Bytes of text whose suffixes are sorted at a time, if no single bucket has more.
BUCKET_BYTES = 1 << 20
# Perfect difference covers by period: any two positions reach the cover after the same number of steps.
COVERS = {7: (0, 1, 3), 3: (0, 1)}

PIECES = "key long, piece binary, doc_id long, tag long, start long, stop long"
SPANS = "doc_id long, tag long, start long, stop long"


def _words(data: bytes, at: int, n: int, order: str = "<") -> np.ndarray:
    """The eight bytes from each of ``n`` neighbouring places as numbers."""
    return np.ndarray((n,), f"{order}u8", data, at, (1,)).astype(np.uint64)


def anchors(data: bytes, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, first, after): runs of neighbouring windows that have the same anchor, by their start."""
    found = []
    for at in range(0, len(data) - least + 1, SLICE):
        windows = min(SLICE, len(data) - least + 1 - at)
        n, reach = windows + least - ANCHOR, least - ANCHOR + 1
        h = _words(data, at, n) * np.uint64(0x9E3779B97F4A7C15) ^ _words(data, at + ANCHOR - 8, n) * np.uint64(0xC2B2AE3D27D4EB4F)
        h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        size = 1
        while 2 * size <= reach:
            h, size = np.minimum(h[:-size], h[size:]), 2 * size
        h = np.minimum(h[:windows], h[reach - size:][:windows])
        first = np.append(0, np.flatnonzero(h[1:] != h[:-1]) + 1)
        found.append(((h[first] >> np.uint64(16)).astype(np.int64), first + at, np.append(first[1:], windows) + at))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 3


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def document_anchors(docs: DataFrame, least: int, known: np.ndarray) -> DataFrame:
    """(key, doc_id): the distinct anchors of each document, but for those that are ``known``."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                keys = [np.unique(anchors(_encoded(text.as_py()) if doc_id.is_valid else b"", least)[0])
                        for doc_id, text in zip(part.column("doc_id"), part.column("text"))]
                ids = np.repeat(part.column("doc_id").fill_null(0).to_numpy(), [len(k) for k in keys])
                keys = np.concatenate(keys) if keys else np.empty(0, np.int64)
                new = ~np.isin(keys, known)
                yield pa.RecordBatch.from_arrays([pa.array(keys[new], pa.int64()), pa.array(ids[new], pa.int64())],
                                                 names=["key", "doc_id"])

    return docs.mapInArrow(run, "key long, doc_id long")


def frequent_anchors(docs: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors that many documents of a bounded sample have, and those of them that stand in many different pieces.

    They speed the search up and change no result.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                data = _encoded(text)
                rows += [(key, doc_id, crc32(data[first:after + least - 1]))
                         for key, first, after in zip(*(x.tolist() for x in anchors(data, least)))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3,
                                             names=["key", "doc_id", "piece"])

    sample = samples.bounded(docs, "doc_id", SAMPLE).mapInArrow(run, "key long, doc_id long, piece long")
    counts = (sample.groupBy("key").agg(F.count_distinct("doc_id").alias("n"), F.count_distinct("piece").alias("pieces"))
              .where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "key").limit(FREQUENT_KEPT).collect())
    return np.array([r.key for r in counts], np.int64), np.array([r.key for r in counts if r.pieces >= FREQUENT], np.int64)


def _merged(owner: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each owner joined where they touch; those of an owner begin and end in the same order."""
    order = np.lexsort((start, owner))
    owner, start, stop = owner[order], start[order], stop[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (start[1:] > stop[:-1]))[:len(owner)]
    last = np.append(new[1:], True)[:len(owner)]
    return owner[new], start[new], stop[last]


def pieces(docs: DataFrame, least: int, frequent: np.ndarray, crowded: np.ndarray) -> DataFrame:
    """The windows that other documents may have, as pieces of text under the key to deal them out by.

    ``docs`` has the anchors of each document that others have in ``keys``. Where documents of
    a batch have the same piece, only that of the smallest id is given as text. For the others
    it is clear that the piece goes: they are spans without ``piece``. Only these have a ``stop``.
    """
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                yield _pieces(batch.slice(at, 5000), least, frequent, crowded)

    return docs.select("doc_id", "text", "keys").mapInArrow(run, PIECES)


def _pieces(docs: pa.RecordBatch, least: int, frequent: np.ndarray, crowded: np.ndarray) -> pa.RecordBatch:
    data = [_encoded(text.as_py()) if doc_id.is_valid else b"" for doc_id, text in zip(docs.column("doc_id"), docs.column("text"))]
    runs = [anchors(x, least) for x in data]
    key, first, after = (np.concatenate([np.empty(0, np.int64), *x]) for x in ([r[i] for r in runs] for i in range(3)))
    row = np.repeat(np.arange(len(data)), [len(r[0]) for r in runs])
    # what other documents have is in the list of every document that has it
    shared = np.isin(key, frequent) | np.isin(key, docs.column("keys").flatten().to_numpy())
    texts, keys, numbers, found = [], [], {}, []
    for row, k, begin, end, one_by_one in zip(*(x[shared].tolist() for x in (row, key, first, after, np.isin(key, crowded)))):
        step = 1 if one_by_one else PIECE
        for start in range(begin, end, step):
            stop = min(start + step, end) + least - 1
            piece = data[row][start:stop]
            number = numbers.setdefault(piece, len(texts))
            if number == len(texts):
                texts.append(piece)
                keys.append(xxhash.xxh3_64_intdigest(piece) - (1 << 63) if one_by_one else k)
            found.append((row, start, stop, number))
    row, start, stop, number = np.array(found, np.int64).reshape(-1, 4).T
    ids = docs.column("doc_id").fill_null(0).to_numpy()
    smallest = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(smallest, number, ids[row])
    gone = ids[row] > smallest[number]
    spans, sent = _merged(row[gone], start[gone], stop[gone]), number[~gone]
    rows, starts, stops = (np.append(x, y) for x, y in zip((row[~gone], start[~gone], np.zeros(len(sent), np.int64)), spans))
    ids, tags = ids[rows], np.array([*map(crc32, data)], np.int64)[rows]
    alone = len(spans[0])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.append(np.array(keys, np.int64)[sent], ids[len(sent):])),
         pa.array([texts[i] for i in sent.tolist()] + [None] * alone, pa.binary()),
         *map(pa.array, (ids, tags, starts, stops))], names=["key", "piece", "doc_id", "tag", "start", "stop"])


def _names(*keys: np.ndarray) -> np.ndarray:
    """Ranks of the combined keys, from 0 and equal for equal ones."""
    first = np.unique(keys[0], return_inverse=True)[1]
    for key in keys[1:]:
        first = np.unique(first.astype(np.uint64) << np.uint64(32) | _names(key).astype(np.uint64), return_inverse=True)[1]
    return first


def tied(text: np.ndarray, windows: np.ndarray, least: int) -> np.ndarray:
    """The windows that may have an equal, by a hash of their first and last eight bytes."""
    bits = np.uint64(len(windows).bit_length())
    h = text[windows] * np.uint64(0x9E3779B97F4A7C15) ^ text[windows + least - 8] * np.uint64(0xC2B2AE3D27D4EB4F)
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    order = np.sort(h >> bits << bits | np.arange(len(windows), dtype=np.uint64))
    same = np.append(False, order[1:] >> bits == order[:-1] >> bits)
    return windows[np.sort((order[same | np.append(same[1:], False)] & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64))]


def smallest_owners(text: bytes, owners: np.ndarray, windows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(windows, smallest): the smallest owner of the string at each window that is not the only one of its kind.

    ``windows`` are places in ``text`` where strings start, ``owners`` belong to the places of ``text``.
    """
    period = next(p for p in COVERS if any(n % p == 0 for n in range(least - 8, least - p + 2)))
    depth = next(n for n in range(least - 8, least - period + 2) if n % period == 0)
    text += bytes(2 * least)
    size = len(text) - least
    words = _words(text, 0, size)
    windows = tied(words, windows, least)
    smallest = owners[windows]
    if not len(windows):
        return windows, smallest
    in_cover = np.isin(np.arange(period), COVERS[period])
    # ranks of the cover's suffixes by their first `period` bytes, then by twice as many until `depth` is reached
    used = np.zeros(size + 1, np.int64)
    np.add.at(used, windows, 1)
    np.add.at(used, windows + least, -1)
    cover = np.flatnonzero(np.tile(in_cover, size // period + 1)[:size] & (np.cumsum(used)[:size] > 0))
    ranks, length = np.zeros(size + depth, np.int64), period
    ranks[cover] = _names(words[cover].byteswap() >> np.uint64(8 * (8 - period)))
    while length < depth:
        step = min(length, depth - length)
        ranks[cover] = _names(ranks[cover], ranks[cover + step])
        length += step
    ends = _names(words[windows], words[windows + least - 8])
    for step in range(period):
        some = np.flatnonzero(in_cover[(windows + step) % period])
        key = ends[some].astype(np.uint64) << np.uint64(32) | ranks[windows[some] + step].astype(np.uint64)
        order = np.argsort(key)
        some, key = some[order], key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        if len(first):
            lowest = np.minimum.reduceat(owners[windows[some]], first)
            smallest[some] = np.minimum(smallest[some], np.repeat(lowest, np.diff(np.append(first, len(key)))))
    return windows, smallest


def _judged(bucket: pa.Table, least: int) -> pa.RecordBatch:
    """The spans of whole buckets whose strings documents of a smaller id have."""
    ids, tags, start, stop = (bucket.column(c).to_numpy() for c in ("doc_id", "tag", "start", "stop"))
    stop = np.where(stop == 0, start + pc.fill_null(pc.binary_length(bucket.column("piece")), 0).to_numpy(), stop)
    numbers: dict[bytes | None, int] = {None: -1}
    number = np.array([numbers.setdefault(x, len(numbers) - 1) for x in bucket.column("piece").to_pylist()], np.int64)
    del numbers[None]
    # of equal pieces, only that of the smallest id has anything to find out
    owner = np.full(len(numbers) + 1, np.iinfo(np.int64).max)
    np.minimum.at(owner, number, ids)
    asked = np.flatnonzero((number >= 0) & (ids == owner[number]))
    clear = np.setdiff1d(np.arange(len(ids)), asked)
    size = np.array([*map(len, numbers)], np.int64)
    begin = np.cumsum(size) - size
    place = np.repeat(np.arange(len(size)), size)  # of each byte, its piece
    within = np.arange(len(place)) - begin[place]
    windows, smallest = smallest_owners(b"".join(numbers), owner[place], np.flatnonzero(within <= size[place] - least), least)
    gone = windows[smallest < owner[place[windows]]]
    piece, first, last = _merged(place[gone], within[gone], within[gone] + least)
    # each run goes to all rows that have its piece
    low, high = np.searchsorted(piece, number[asked]), np.searchsorted(piece, number[asked], "right")
    runs = np.repeat(low, high - low) + np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    rows = np.repeat(asked, high - low)
    first, last = np.append(start[clear], start[rows] + first[runs]), np.append(stop[clear], start[rows] + last[runs])
    rows = np.append(clear, rows)
    return pa.RecordBatch.from_arrays([*map(pa.array, (ids[rows], tags[rows], first, last))],
                                      names=["doc_id", "tag", "start", "stop"])


def earlier_spans(found: DataFrame, least: int) -> DataFrame:
    """(doc_id, tag, start, stop): spans of ``pieces`` that documents of a smaller id have, in parts."""
    def run(batches):
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size < BUCKET_BYTES:
                continue
            table = pa.Table.from_batches(waiting)
            keys = table.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
            if cut:
                yield _judged(table.slice(0, cut), least)
            waiting = table.slice(cut).combine_chunks().to_batches()
            size = sum(x.nbytes for x in waiting) if cut else 0
        if waiting:
            yield _judged(pa.Table.from_batches(waiting), least)

    return found.repartition("key").sortWithinPartitions("key").mapInArrow(run, SPANS)


def marked_copies(texts: DataFrame, least: int) -> DataFrame:
    """``texts`` with ``copy``: whether a smaller doc_id has the very same text, so that all of it goes."""
    prints = texts.where((F.octet_length("text") >= least) & F.col("doc_id").isNotNull()).select("doc_id", F.unhex(F.md5("text")).alias("print"))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first")
    later = prints.join(first, "print").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("print").alias("prints"))
    copy = F.coalesce(F.array_contains("prints", F.unhex(F.md5("text"))), F.lit(False))
    return texts.join(later, "doc_id", "left").select("doc_id", "text", copy.alias("copy"))


def without_earlier_strings(docs: DataFrame, least: int = 50) -> DataFrame:
    """(doc_id, text, spans, kept) of every document, with what smaller ids have cut out.

    ``spans`` are the removed runs as byte offsets in order, none touching another, and ``kept``
    is the rest as bytes. Strings are judged on the texts as they are given. Null and
    empty texts keep no bytes. Rows of the same doc_id take nothing from each other; rows
    without a doc_id neither take nor lose anything. ``least`` is at least 24.
    """
    if least < ANCHOR + 8:
        raise ValueError("least must be at least 24")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequent, crowded = frequent_anchors(texts.where("doc_id is not null and text is not null"), least)
    # all joins with the texts take the same rows, so Spark deals the texts out once
    marked = marked_copies(texts, least)
    same = Window.partitionBy("key")
    shared = (document_anchors(marked.where("not copy").select("doc_id", "text"), least, frequent)
              .select("key", "doc_id", F.min("doc_id").over(same).alias("low"), F.max("doc_id").over(same).alias("high"))
              .where("low < high").groupBy("doc_id").agg(F.collect_list("key").alias("keys")))
    found = earlier_spans(pieces(marked.join(shared, "doc_id", "left").where("not copy"), least, frequent, crowded), least)
    cuts = found.groupBy("doc_id").agg(F.collect_list(F.struct("tag", "start", "stop")).alias("cuts"))
    schema = "doc_id long, text string, spans array<struct<start:long,stop:long>>, kept binary"

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                spans, kept = [], []
                for text, copy, own in zip(*map(batch.column, ("text", "copy", "cuts"))):
                    data = _encoded(text.as_py())
                    spans.append([{"start": 0, "stop": len(data)}] if copy.as_py() else _own_spans(own, crc32(data)) if own.is_valid else [])
                    edges = [0, *(x for span in spans[-1] for x in span.values()), len(data)]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                     pa.array(kept, pa.binary())], names=["doc_id", "text", "spans", "kept"])

    return marked.join(cuts, "doc_id", "left").select("doc_id", "text", "copy", "cuts").mapInArrow(run, schema)


def _own_spans(cuts: pa.ListScalar, tag: int) -> list[dict[str, int]]:
    """The spans meant for a text, joined where they touch; texts may share a doc_id."""
    tags, start, stop = (cuts.values.field(i).to_numpy() for i in range(3))
    own = tags == tag
    start, stop = np.sort(start[own]), np.sort(stop[own])
    new = np.append(True, start[1:] > stop[:-1])[:len(start)]
    return [{"start": a, "stop": b} for a, b in zip(start[new].tolist(), stop[np.append(new[1:], True)[:len(start)]].tolist())]


def removal_digests(docs: DataFrame, least: int = 50) -> DataFrame:
    """Per document: its bytes, how many go in how many runs, and a digest of those that stay."""
    cut = without_earlier_strings(docs, least)
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
