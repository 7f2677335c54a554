"""Near-duplicate groups against all pairs compared by brute force, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from shopstream.llm.near_duplicates import across_groups, near_duplicates, shingle_sets, shingles, signature

SCHEMA = "doc_id long, text string, id string"


def sets(text, words_each):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    if len(words) < words_each:
        return {tuple(words)}
    return {tuple(words[i:i + words_each]) for i in range(len(words) - words_each + 1)}


def brute(rows, words_each):
    shingled = {i: sets(t, words_each) for i, t, *_ in rows}
    root = {i: i for i in shingled}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(shingled)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = shingled[a], shingled[b]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                a_root, b_root = sorted((find(a), find(b)))
                root[b_root] = a_root
    return {i: (len(shingled[i]), find(i), find(i) == i) for i in ids}


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 12, 60, 200]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 4, 30])):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 9))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy))
    texts += [None, "", " \n", "One", "one", "one two", "A B C", "a b c d", texts[0].upper(), "é É", "É é"] * 2
    rng.shuffle(texts)
    return [(i, t, "extra") for i, t in enumerate(texts)]


@pytest.mark.parametrize(("seed", "words_each"), [(1, 2), (2, 5)])
def test_groups_equal_brute_force(spark, seed, words_each):
    rows = corpus(seed)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), words_each).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute(rows, words_each)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_hash_collision_hides_no_link_between_groups(spark):
    seen, common = {}, "red blue green black white grey pink"
    for i in range(1_000_000):
        half = int(shingles(f"w{i}", 1)[0]) >> 32
        if half in seen:
            break
        seen[half] = f"w{i}"
    texts = {1: f"{common} {seen[half]}", 2: f"{common} w{i}", 3: common}  # 1 and 2 only seem equal by half their hashes
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    signatures = {i: signature(shingles(t, 1)) for i, t in texts.items()}
    band = int((signatures[1] == signatures[3]).reshape(-1, 4).all(axis=1).argmax())
    assert band == 0
    members = spark.createDataFrame([(7, band, i, min(i, 2), bytearray(s.tobytes())) for i, s in signatures.items()],
                                    "bucket long, band int, id long, grp long, signature binary")
    sets = shingle_sets(docs, members.select("id"), 1)
    assert [tuple(r) for r in across_groups(members, sets, 80).collect()] == [(1, 3)]
