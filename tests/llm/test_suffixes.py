"""Strings that earlier documents have, against a plain search. All texts are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from shopstream.llm import suffixes


def plainly(rows, least):
    """(doc_id, removed runs, digest of the rest) of each row."""
    first, found = {}, []
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, data in sorted((r for r in texts if r[0] is not None), key=lambda r: r[0]):
        for at in range(len(data) - least + 1):
            first.setdefault(data[at:at + least], doc_id)
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for at in range(len(data) - least + 1 if doc_id is not None else 0):
            if first[data[at:at + least]] < doc_id:
                gone[at:at + least] = b"\1" * least
        edges = [i for i in range(len(data) + 1) if (i > 0 and gone[i - 1]) != (i < len(data) and bool(gone[i]))]
        found.append((doc_id, [*zip(edges[::2], edges[1::2])], sha256(bytes(c for c, x in zip(data, gone) if not x)).hexdigest()))
    return sorted(found, key=str)


def rows():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé天", k=rng.randrange(2, 9))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randrange(5, 60))) for _ in range(12)]
    made = []
    for doc_id in range(90):
        parts = [" ".join(rng.choices(words, k=rng.randrange(30))) + rng.choice(passages)[rng.randrange(20):] for _ in range(3)]
        made.append((doc_id, " ".join(parts)))
    made += [(200 + i, made[i][1]) for i in range(5)]  # exact copies
    made += [(300, None), (301, ""), (302, "short"), (303, "ab" * 2000), (304, "x" + "ab" * 1500), (305, passages[0]), (305, passages[1]),
             (305, passages[1]), (None, passages[2]), (None, None)]
    return made


@pytest.mark.parametrize("least", [50, 31])
def test_runs_and_rest_equal_a_plain_search(spark, monkeypatch, least):
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(suffixes, "SLICE", 1024)
    docs = spark.createDataFrame([(*r, "x") for r in rows()], "doc_id long, text string, key string")
    found = [(r.doc_id, [tuple(s) for s in r.spans], sha256(r.kept).hexdigest())
             for r in suffixes.without_earlier_strings(docs, least).collect()]
    assert sorted(found, key=str) == plainly(rows(), least)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffixes.removal_digests(docs).collect() == []


def test_cover_ranks_settle_long_ties():
    rng = random.Random(5)
    for least in (24, 50, 51, 53, 77):
        text = b"".join(rng.choice([b"a" * 40, b"ab" * 30, bytes(rng.choices(b"ab", k=90))]) for _ in range(12))
        windows = np.arange(len(text) - least + 1)
        owners = np.array([rng.randrange(50) for _ in text])
        strings = [text[at:at + least] for at in windows]
        smallest = {}
        for string, owner in zip(strings, owners):
            smallest[string] = min(owner, smallest.get(string, 99))
        some, got = suffixes.smallest_owners(text, owners, windows, least)
        assert got.tolist() == [smallest[strings[at]] for at in some]
        assert {*some.tolist()} >= {i for i, string in enumerate(strings) if strings.count(string) > 1}
