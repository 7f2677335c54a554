"""How the tokens of two tokenizers match, over a whole corpus.

Each text is encoded by tokenizer A, a byte-level BPE, and by B, a piece model with
byte fallback. Places where a token of A and one of B both end cut the two sequences
into groups, and the last tokens of a group are a link. A link is worth its count: how
many links of the corpus hold the same two ids. For each id of B, the ids of A with
the highest count are its best translations.

Links are far too many for a table of rows, so they are counted as an external sort
does it. A task gathers the (pair, document) records of its texts until ``RUN_LINKS``
links are there, then writes them out as runs: sorted, dealt out by the digits of B's
id, and compressed. Runs are merged by a heap, at most ``FAN_IN`` at a time, which adds
up the count of each pair. The order has B's id first, so an id's highest count is known as soon
as its pairs are through. Last, the counts meet the runs again and give each document
the sum over its links.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from hashlib import sha256
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.bpe import byte_alphabet
from shopstream.session import checkpointed

# Links in one run, runs merged at a time, and parts that B's ids are dealt out to.
RUN_LINKS, FAN_IN, PARTS = 4_000_000, 256, 16
# How byte-level vocabularies split a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PASS = ("run long, at int, doc_id long, n_a long, n_b long, n_groups long, groups string, groups_sha256 string, "
        "part int, pairs binary, records binary")


class Aligner:
    """Encodes texts by both tokenizers and matches the places where tokens end."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        model, alphabet = json.loads(byte_level_json)["model"], byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in model["vocab"].items()}
        merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if merged != [*range(256, len(ranks))]:
            raise ValueError("the ids of a byte-level vocabulary must follow its merges")
        # special tokens written out in a text are plain text to it
        self.a = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.pieces = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()
                       for i, piece in enumerate(pieces)]
        self.a_sizes = np.array([len(token) for token, _ in sorted(ranks.items(), key=itemgetter(1))])
        self.b_sizes = np.array([*map(len, self.pieces)])
        # how a token is written within and at the end of its part of a group
        self.written = np.array([f"{i}{mark}" for n, marks in ((len(ranks), ",|"), (len(pieces), ",;"))
                                 for i in range(n) for mark in marks], "S")

    def align(self, texts: list[str | None]) -> list[tuple[int, int, bytes, np.ndarray]]:
        """(tokens of A, tokens of B, groups, links) of each text; all empty where a text has no tokens or bytes get lost."""
        found_a, found_b = [], []
        for text, b in zip(texts, self.b.encode([text or "" for text in texts], num_threads=1)):  # B adds the blank itself
            kept = bool(text) and b"".join(map(self.pieces.__getitem__, b)) == f" {text}".encode()
            found_a.append(array("I", self.a.encode_ordinary(f" {text}")).tobytes() if kept else b"")
            found_b.append(array("I", b).tobytes() if kept else b"")
        a, b = (np.frombuffer(b"".join(x), np.uint32).astype(np.int64) for x in (found_a, found_b))
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        at = np.searchsorted(ends_b, ends_a)  # texts end together, so there is always such a place
        last_a, last_b = ends_b[at] == ends_a, np.zeros(len(b), bool)
        last_b[at[last_a]] = True
        links = (b[last_b] << 32 | a[last_a]).astype(np.uint64)
        # groups in order, each with its tokens of A before those of B
        before_b, before_a = np.append(0, np.flatnonzero(last_b) + 1), np.append(0, np.flatnonzero(last_a) + 1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        order[np.arange(len(b)) + before_a[np.cumsum(last_b) - last_b + 1]] = 2 * (len(self.a_sizes) + b) + last_b
        text = self.written[order].view(np.uint8).reshape(len(order), self.written.itemsize)
        ends = np.append(0, np.cumsum(np.count_nonzero(text, axis=1)))
        groups = text[text != 0].tobytes()
        n_a, n_b = (np.array([len(x) // 4 for x in found]) for found in (found_a, found_b))
        until_a, until_b = np.cumsum(n_a), np.cumsum(n_b)
        linked = np.append(0, np.cumsum(last_a))[until_a].tolist()
        written = ends[until_a + until_b].tolist()
        return [(x, y, groups[s:max(s, e - 1)], links[i:j]) for x, y, s, e, i, j in
                zip(n_a.tolist(), n_b.tolist(), [0, *written], written, [0, *linked], linked)]


@lru_cache(maxsize=1)
def _aligner(byte_level_json: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_level_json, piece_model)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length, compressed; bytes of the same weight lie together."""
    table = np.stack([c.astype(np.uint64) for c in columns])
    return zstandard.compress(table.view(np.uint8).reshape(-1, 8).T.tobytes(), 3)


def unpack(packed: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).reshape(columns, -1)


def runs_of(run: int, links: list[np.ndarray]) -> list[dict]:
    """The links of neighbouring documents as one sorted run for each part of B's ids.

    ``pairs`` has each pair, its links and its documents, ``records`` the documents of each pair and
    the links they have of it.
    """
    counted = [np.unique(x, return_counts=True) for x in links]
    pair = np.concatenate([np.empty(0, np.uint64), *(x for x, _ in counted)])
    count = np.concatenate([np.empty(0, np.int64), *(n for _, n in counted)])
    doc = np.repeat(np.arange(len(links)), [len(x) for x, _ in counted])
    order = np.argsort(pair, kind="stable")
    pair, count, doc = pair[order], count[order], doc[order]
    part, rows = (pair >> np.uint64(32)) % np.uint64(PARTS), []
    for p in range(PARTS):
        own = part == p
        if own.any():
            x, n = pair[own], count[own]
            first = np.flatnonzero(np.append(True, x[1:] != x[:-1]))
            pairs = pack(np.diff(x[first], prepend=np.uint64(0)), np.add.reduceat(n, first), np.diff(np.append(first, len(x))))
            rows.append({"run": run, "part": p, "pairs": pairs, "records": pack(doc[own], n)})
    return rows


def first_pass(docs: DataFrame, byte_level_json: str, piece_model: bytes, with_groups: bool) -> DataFrame:
    """A row for each document, with its run and its number in it, and the rows of ``runs_of``."""
    models = docs.sparkSession.sparkContext.broadcast((byte_level_json, piece_model))
    schema = pa.schema([("run", pa.int64()), ("at", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                        ("n_groups", pa.int64()), ("groups", pa.string()), ("groups_sha256", pa.string()), ("part", pa.int32()),
                        ("pairs", pa.binary()), ("records", pa.binary())])

    def run(batches):
        aligner, number, links = _aligner(*models.value), TaskContext.get().partitionId() << 32, []
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch, rows = whole.slice(start, 500), []
                for doc_id, (n_a, n_b, groups, own) in zip(batch.column("doc_id").to_pylist(),
                                                           aligner.align(batch.column("text").to_pylist())):
                    rows.append({"run": number, "at": len(links), "doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": len(own),
                                 "groups": groups.decode() if with_groups else None,
                                 "groups_sha256": sha256(groups).hexdigest() if groups else ""})
                    links.append(own)
                yield pa.RecordBatch.from_pylist(rows, schema)
                if sum(map(len, links)) >= RUN_LINKS:
                    yield pa.RecordBatch.from_pylist(runs_of(number, links), schema)
                    number, links = number + 1, []
        yield pa.RecordBatch.from_pylist(runs_of(number, links), schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PASS)


def _counted_pairs(packed: bytes):
    """(pair, links) of a run in order, a few thousand unpacked to Python numbers at a time."""
    gaps, links, _ = unpack(packed, 3)
    pairs = np.cumsum(gaps, dtype=np.uint64)
    for at in range(0, len(pairs), 4096):
        yield from zip(pairs[at:at + 4096].tolist(), links[at:at + 4096].tolist())


def merged(runs: pa.Table) -> pa.Table:
    """One run with the counts of all ``runs``; the third column tells whether a pair has its B id's highest count."""
    streams = map(_counted_pairs, runs.column("pairs").to_pylist())
    counts = [(pair, sum(n for _, n in same)) for pair, same in groupby(merge(*streams), itemgetter(0))]
    pair, count = np.array(counts, np.uint64).T
    b = pair >> np.uint64(32)
    first = np.flatnonzero(np.append(True, b[1:] != b[:-1]))
    highest = np.repeat(np.maximum.reduceat(count, first), np.diff(np.append(first, len(b)))) == count
    return pa.table({"part": runs.column("part")[:1], "run": runs.column("run")[:1],
                     "pairs": pa.array([pack(np.diff(pair, prepend=np.uint64(0)), count, highest)], pa.binary())})


def pair_counts(runs: DataFrame, n_runs: int) -> DataFrame:
    """(part, run, pairs): one run for each part with the counts over the whole corpus."""
    counts, left = runs.select("part", "run", "pairs"), max(2, n_runs)
    while left > 1:
        left = -(-left // FAN_IN)
        counts = (counts.groupBy("part", F.pmod(F.xxhash64("run"), F.lit(left)).alias("batch"))
                  .applyInArrow(merged, "part int, run long, pairs binary"))
    return counts


def worth(runs: DataFrame, counts: DataFrame, n_runs: int) -> DataFrame:
    """(run, at, count_sum, n_best): what the links of a document are worth, in up to ``PARTS`` rows.

    The runs of a part are spread over several groups, each of which gets the part's
    counts before its runs, so a frequent token burdens no single task.
    """
    spread = -(-n_runs // 64)
    dealt = runs.select("part", F.pmod(F.xxhash64("run"), F.lit(spread)).cast("int").alias("share"), "run", "pairs", "records")
    shares = F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("share")
    first = counts.select("part", shares, F.lit(None).cast("long").alias("run"), "pairs", F.lit(None).cast("binary").alias("records"))
    rows = first.unionByName(dealt).repartition("part", "share").sortWithinPartitions("part", "share", F.col("run").asc_nulls_first())

    def run(batches):
        pairs = count = highest = None
        for batch in batches:
            for row in range(batch.num_rows):
                number, packed, records = (batch.column(c)[row].as_py() for c in ("run", "pairs", "records"))
                if number is None:
                    gaps, count, highest = unpack(packed, 3)
                    pairs = np.cumsum(gaps, dtype=np.uint64)
                    continue
                gaps, _, documents = unpack(packed, 3)
                at = np.repeat(np.searchsorted(pairs, np.cumsum(gaps, dtype=np.uint64)), documents.astype(np.int64))
                doc, links = unpack(records, 2).astype(np.int64)
                sums = np.zeros((2, doc.max() + 1), np.int64)
                np.add.at(sums[0], doc, links * count[at].astype(np.int64))
                np.add.at(sums[1], doc, links * highest[at].astype(np.int64))
                met = np.flatnonzero(sums[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(met), number)), pa.array(met, pa.int32()), pa.array(sums[0][met]), pa.array(sums[1][met])],
                    names=["run", "at", "count_sum", "n_best"])

    return rows.select("run", "pairs", "records").mapInArrow(run, "run long, at int, count_sum long, n_best long")


def align(docs: DataFrame, byte_level_json: str, piece_model: bytes, with_groups: bool = True) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups, groups_sha256) of every row of ``docs``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3`` with ids of A and B in order; it is null without
    ``with_groups``. ``n_best`` counts the links whose A id is a best translation of their
    B id, ``count_sum`` adds up the counts of all links. Texts get a blank in front. Those that are null
    or empty, or whose bytes a tokenizer does not give back, have no tokens and count
    nothing. Repeated rows and null ids stay as they are, each row on its own.
    """
    found = checkpointed(first_pass(docs, byte_level_json, piece_model, with_groups))
    runs = found.where("part is not null")
    n_runs = runs.select("run").distinct().count()
    rows = found.where("part is null").drop("part", "pairs", "records")
    sums = (worth(runs, pair_counts(runs, n_runs), max(1, n_runs)).groupBy("run", "at")
            .agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    zero = F.lit(0).cast("long")
    return rows.join(sums, ["run", "at"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups", "groups_sha256")
