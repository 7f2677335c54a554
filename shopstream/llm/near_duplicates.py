"""Near-duplicate documents: MinHash bands, Bayesian verification, exact links.

Documents are sets of word shingles. Two are linked when their Jaccard similarity
reaches a threshold, and the connected groups of links are the near-duplicates.

1. Documents with equal sets form one class; only the classes go on, so a page
   copied a million times costs one row.
2. A class falls into one bucket per band of its MinHash signature. With 24 bands
   of 4 values, two classes at similarity 0.8 share no bucket three times in a
   million.
3. Pairs from the buckets are compared signature batch by signature batch. A pair
   goes as soon as the posterior chance that it reaches the threshold falls below
   ``MISS`` (uniform prior on the similarity).
4. Survivors are confirmed on their full shingle sets.

A bucket never gives all its pairs. First, its members are compared with the one
of the smallest id, which links most copies of a text. Only buckets that still hold
several groups need more: there the members outside the largest group meet all
others, in blocks of bounded size. The comparison stays within the task and gives
one link for each two groups that belong together. Pairs within a group could add
nothing, so no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import bloom
from shopstream.operators.graph import connected_components
from shopstream.session import checkpointed

BANDS, ROWS = 24, 4
# Chance at which a pair that reaches the threshold may be dropped by its signature.
MISS = 1e-5
# Members of a bucket that meet in one comparison, on either side.
BLOCK = 512


def shingles(text: str | None, words_each: int) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer words than a shingle takes is one shingle; one without words
    has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    each = min(words_each, len(words))
    mixed = np.full(len(words) - each + 1, len(words) if each < words_each else words_each, np.uint64)
    for i in range(each):
        mixed = (mixed ^ hashes[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    drawn = np.random.default_rng(20240301).integers(0, 1 << 32, (2, BANDS * ROWS), dtype=np.uint32)
    return drawn[0] | np.uint32(1), drawn[1]


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the permutations."""
    a, b = _permutations()
    short = (hashes >> np.uint64(32)).astype(np.uint32)[:, None]
    smallest = np.full(len(a), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 128):
        smallest = np.minimum(smallest, (short[at:at + 128] * a + b).min(axis=0))
    return smallest


def fingerprints(docs: DataFrame, words_each: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature): the shingle sets without their members.

    ``set_key`` is null for documents without words and equal for equal sets.
    """
    def run(batches):
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py(), words_each)
                sizes.append(len(found))
                keys.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                signatures.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary())], names=["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, signature binary")


@lru_cache(maxsize=8)
def least_matches(percent: int) -> tuple[tuple[int, int], ...]:
    """(values compared, matches needed to go on) for each batch of the signature.

    With a uniform prior, the similarity after m matches in n values follows
    Beta(m + 1, n - m + 1); the pair stays while its chance to reach the threshold
    is at least ``MISS``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for n in range(16, BANDS * ROWS + 1, 16):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= percent / 100].sum() >= MISS * density.sum():
                needed.append((n, m))
                break
    return tuple(needed)


# The values of a signature in the order in which they are compared: the bands that
# brought a pair together are spread over the batches.
ORDER = np.arange(BANDS * ROWS).reshape(BANDS, ROWS).T.ravel()


def within_reach(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """The rows whose signatures leave the threshold within reach; either side may be a single row."""
    same = (left == right)[:, ORDER]
    alive = np.arange(len(same))
    for n, m in least_matches(percent):
        alive = alive[same[alive, :n].sum(axis=1) >= m]
    return alive


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, BANDS * ROWS)


def plausible(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose signatures leave the threshold within reach."""
    def run(batches):
        for batch in batches:
            alive = within_reach(_signatures(batch.column("sig_a")), _signatures(batch.column("sig_b")), percent)
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(alive)) for c in ("a", "b")],
                                             names=["a", "b"])

    return pairs.select("a", "b", "sig_a", "sig_b").mapInArrow(run, "a long, b long")


def shingle_sets(docs: DataFrame, ids: DataFrame, words_each: int) -> DataFrame:
    """(id, members) of the documents in ``ids``: the sorted shingle hashes as bytes.

    A Bloom filter of the ids keeps the other documents' texts from being shingled
    and shuffled; the join that follows removes the few it lets through.
    """
    def run(batches):
        for batch in batches:
            members = [shingles(text.as_py(), words_each).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(members, pa.binary())],
                                             names=["id", "members"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    near = bloom.may_hold(texts, "id", bloom.build(ids, "id"))
    return near.mapInArrow(run, "id long, members binary").join(ids, "id", "left_semi")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with 100 * |intersection| >= percent * |union| on the full sets."""
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("members_a"), batch.column("members_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                small, large = (a, b) if len(a) <= len(b) else (b, a)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                shared = int((large[at] == small).sum())
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("a", "b")], names=["a", "b"]).filter(
                pa.array(keep, pa.bool_()))

    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("members_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("members").alias("members_b")), "b"))
    return both.select("a", "b", "members_a", "members_b").mapInArrow(run, "a long, b long")


def _groups(found: DataFrame) -> DataFrame:
    return connected_components(found).select(F.col("node").alias("id"), F.col("component").alias("grp"))


def across_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different groups of a bucket, one for each two groups and block.

    ``members`` has bucket, band, id, grp and signature, ``sets`` the shingle hashes
    of each id. Pairs are confirmed on these before they join two groups. Members outside a bucket's largest group meet all members, in
    blocks of about ``BLOCK`` on either side, so no task holds a whole bucket.
    """
    sizes = members.groupBy("bucket", "grp").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("bucket").agg(F.max_by("grp", F.struct("n", "grp")).alias("largest"),
                                        F.sum("n").alias("n"), F.max("n").alias("most"))
    rows = (members.join(sizes, "bucket").withColumn("few", F.col("grp") != F.col("largest"))
            .withColumn("all_blocks", (F.col("n") / BLOCK).cast("long") + 1)
            .withColumn("few_blocks", ((F.col("n") - F.col("most")) / BLOCK).cast("long") + 1))
    own, zero = F.xxhash64("id"), F.lit(0).cast("long")
    everyone = rows.select(*members.columns, F.lit(False).alias("few"), F.pmod(own, "all_blocks").alias("i"),
                           F.explode(F.sequence(zero, F.col("few_blocks") - 1)).alias("j"))
    outside = rows.where("few").select(*members.columns, "few",
                                       F.explode(F.sequence(zero, F.col("all_blocks") - 1)).alias("i"),
                                       F.pmod(own, "few_blocks").alias("j"))
    blocks = (everyone.unionByName(outside).join(sets, "id")
              .select(F.xxhash64("bucket", "i", "j").alias("block"), "band", "few", "id", "grp", "signature", "members")
              .repartition("block").sortWithinPartitions("block"))

    def run(batches):
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]) if waiting is not None else table
            keys = table.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
            for start, end in zip(cuts, cuts[1:]):
                yield from _block_links(table.slice(start, end - start), percent)
            waiting = table.slice(cuts[-1])
        if waiting is not None and waiting.num_rows:
            yield from _block_links(waiting, percent)

    return blocks.mapInArrow(run, "a long, b long").distinct()


def _block_links(block: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """The links of one block that join different groups.

    A pair that shares several bands is compared in the first of them only.
    """
    few, ids, groups = (block.column(c).to_numpy() for c in ("few", "id", "grp"))
    signatures, groups, band = _signatures(block.column("signature")), groups.copy(), block.column("band")[0].as_py()
    sets = [np.frombuffer(x, np.uint64) for x in block.column("members").to_pylist()]
    sizes, others, found = np.array([len(x) for x in sets]), np.flatnonzero(~few), []
    for x in np.flatnonzero(few):
        near = others[groups[others] != groups[x]]
        near = near[within_reach(signatures[near], signatures[x], percent)]
        shared_bands = (signatures[near] == signatures[x]).reshape(-1, BANDS, ROWS).all(axis=2)
        near = near[shared_bands.argmax(axis=1) == band]
        if not len(near):
            continue
        members = np.concatenate([sets[y] for y in near])
        hit = sets[x][np.minimum(np.searchsorted(sets[x], members), sizes[x] - 1)] == members
        shared = np.add.reduceat(hit, np.cumsum(np.append(0, sizes[near][:-1])), dtype=np.int64)
        for y in near[100 * shared >= percent * (sizes[x] + sizes[near] - shared)]:
            if groups[y] != groups[x]:
                found.append((min(ids[x], ids[y]), max(ids[x], ids[y])))
                groups[groups == groups[x]] = groups[y]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def links(classes: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join the same groups as all links would.

    ``classes`` holds (id, signature) of one document for each distinct set.
    """
    signatures = classes.select("id", "signature")
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda i: F.xxhash64(i, F.substring("signature", i * 4 * ROWS + 1, F.lit(4 * ROWS))))
    buckets = signatures.select("id", F.posexplode(bands).alias("band", "bucket"))
    shared = (buckets.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("last > first").select("bucket", "first"))
    members = checkpointed(buckets.join(shared, "bucket"))
    pairs = members.where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    compared = (pairs.join(signatures.select(F.col("id").alias("a"), F.col("signature").alias("sig_a")), "a")
                .join(signatures.select(F.col("id").alias("b"), F.col("signature").alias("sig_b")), "b"))
    survivors = checkpointed(plausible(compared, percent))
    ids = survivors.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    found = checkpointed(confirmed(survivors, shingle_sets(docs, ids, words_each), percent))
    groups = connected_components(found).select(F.col("node").alias("id"), F.col("component").alias("grp"))
    grouped = members.join(groups, "id", "left").withColumn("grp", F.coalesce("grp", "id"))
    # all were compared with the first member, so a bucket is done if the others are in one group
    undecided = (grouped.where("id > first").groupBy("bucket").agg(F.min("grp").alias("low"), F.max("grp").alias("high"))
                 .where("low < high").select("bucket"))
    waiting = checkpointed(grouped.join(undecided, "bucket", "left_semi").drop("first").join(signatures, "id"))
    sets = shingle_sets(docs, waiting.select("id").distinct(), words_each)
    return found.unionByName(checkpointed(across_groups(waiting, sets, percent)))


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    ``component_id`` is the smallest doc_id that can be reached over links, the
    document's own included; ``kept`` is true for the one document of each group
    that bears it. Documents with null or empty text have no shingles, link with
    nothing and are kept. A repeated doc_id counts as copies under one id; rows
    with a null doc_id keep a null component.
    """
    prints = checkpointed(fingerprints(docs, words_each))
    known = prints.where("set_key is not null and doc_id is not null")
    classes = checkpointed(known.groupBy("set_key").agg(F.min("doc_id").alias("id"),
                                                        F.first("signature").alias("signature")))
    found = links(classes, docs, words_each, percent)
    groups = connected_components(found).select(F.col("node").alias("id"), "component")
    named = (classes.select("set_key", "id").join(groups, "id", "left")
             .select("set_key", F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (prints.drop("signature").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (component == F.col("doc_id")).alias("kept")))


def without_copies(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all columns."""
    gone = checkpointed(near_duplicates(docs, words_each, percent).where("not kept").select("doc_id"))
    return bloom.without(docs, gone, "doc_id")
