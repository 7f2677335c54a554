"""Passages that repeat across a corpus: every occurrence but the first is removed.

Texts are cut into sentences, which also end with their line. A unit is a sentence,
or the shortest run of neighbouring ones that has ``LEAST_WORDS`` words; such a run
begins at every sentence and another ends there. So whatever stands around a passage
of whole sentences, its copies have the same units, and these cover all of it. A
passage under ``LEAST_WORDS`` words is left alone: short sentences repeat by chance.

A unit's digest covers its words in lower case, so spacing and case do not tell
copies apart. Digests are grouped globally; the occurrence with the smallest rank
(document id, then place) stays, the others are reported with their offsets in
the original text.

A sentence that many pages share is often just a phrase of its subject. ``least_words``
leaves repeats alone that stand by themselves: only runs of neighbouring ones with so
many words in all count.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import checkpointed

LEAST_WORDS = 8
# A sentence: up to a mark that ends it and is followed by white space, up to a full-width mark, or up to the line's end.
SENTENCE = re.compile(r"[^\s.!?\u3002\uff01\uff1f][^\n.!?\u3002\uff01\uff1f]*"
                      r"(?:[.!?]+(?!\s)[^\n.!?\u3002\uff01\uff1f]*)*[.!?\u3002\uff01\uff1f]*")
# Scripts without blanks between words: Han and kana with about two characters a word; Thai, Lao, Burmese and Khmer with four.
DENSE, LOOSE = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff", "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
UNSPACED = re.compile(f"[{DENSE}{LOOSE}]")
WORD = re.compile(f"[{DENSE}]{{1,2}}|[{LOOSE}]{{1,4}}|[^\\s{DENSE}{LOOSE}]+")


def units(text: str | None) -> list[tuple[int, int, int, int, int]]:
    """(start, end, first_word, after_word, digest) of each unit; the digest is a signed 64-bit number.

    ``first_word`` and ``after_word`` count the words of the text before the unit and up to its end.
    Units overlap where sentences are short. In order of their starts and ends, no
    end comes before an earlier one.
    """
    text = text or ""
    sentences = [s.span() for s in SENTENCE.finditer(text)]
    split = WORD.findall if not text.isascii() and UNSPACED.search(text) else str.split
    words = [0, *accumulate(len(split(text[start:end])) for start, end in sentences)]
    runs = {(i, bisect_left(words, n + LEAST_WORDS)) for i, n in enumerate(words)}
    runs |= {(bisect_right(words, n - LEAST_WORDS) - 1, i) for i, n in enumerate(words)}
    found = []
    for first, after in sorted(runs):
        if first >= 0 and after < len(words):
            start, end = sentences[first][0], sentences[after - 1][1]
            plain = " ".join(text[start:end].split()).lower().encode("utf-8", "surrogatepass")
            found.append((start, end, words[first], words[after], int.from_bytes(blake2b(plain, digest_size=8).digest(), "little", signed=True)))
    return found


def occurrences(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, first_word, after_word, digest) of every unit of every document."""
    schema = "doc_id long, start int, end int, first_word int, after_word int, digest long"

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [(doc_id, *unit) for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text"))
                        for unit in units(text.as_py())]
                types = [pa.int64(), *[pa.int32()] * 4, pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(types), types)],
                    names=["doc_id", "start", "end", "first_word", "after_word", "digest"])

    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, schema)


def _in_long_runs(found: DataFrame, least_words: int) -> DataFrame:
    """The repeats whose run of neighbouring or overlapping repeats has ``least_words`` words."""
    in_order = Window.partitionBy("doc_id").orderBy("first_word", "after_word", "start")
    before = F.max("after_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = found.withColumn("begins", F.when(before.isNull() | (F.col("first_word") > before), F.col("first_word")))
    runs = begins.withColumn("run", F.max("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    ends = F.max("after_word").over(Window.partitionBy("doc_id", "run"))
    return runs.withColumn("words", ends - F.col("run")).where(F.col("words") >= least_words)


def repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, start, end, first_doc_id, first_start): units that occur earlier in the corpus.

    ``start`` and ``end`` count characters of the document's text as it is; the
    spans of short sentences overlap. A unit that overlaps its own first occurrence
    is no repeat. Null and empty texts have no units. Rows that repeat a doc_id count
    as one document where their units stand at the same place. Repeats in runs of fewer
    than ``least_words`` words are left out.

    The first occurrence is an aggregate that Spark combines before the shuffle, so
    a line in a third of all documents costs each task one row. Only digests that
    occur more than once meet their occurrences again, in a join that adaptive
    execution splits where a digest is frequent.
    """
    found = checkpointed(occurrences(docs))
    first = (found.groupBy("digest").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", F.col("first.doc_id").alias("first_doc_id"),
                                    F.col("first.start").alias("first_start"), F.col("first.end").alias("first_end")))
    again = found.join(first, "digest").where("doc_id != first_doc_id or start >= first_end")
    return ((again if least_words <= LEAST_WORDS else _in_long_runs(again, least_words))
            .select("doc_id", "start", "end", "first_doc_id", "first_start"))


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents with their repeated units cut out of ``text``; all other columns stay as they are."""
    spans = repeats(docs, least_words).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    joined = docs.alias("d").join(spans.alias("s"), F.col("d.doc_id") == F.col("s.doc_id"), "left")
    after = F.concat(F.array(F.lit(0)), F.col("s.spans.end"))
    before = F.concat(F.col("s.spans.start"), F.array(F.char_length("d.text")))
    kept = F.zip_with(after, before, lambda a, b: F.substring(F.col("d.text"), a + 1, b - a))
    text = F.when(F.col("s.spans").isNull(), F.col("d.text")).otherwise(F.array_join(kept, ""))
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))
