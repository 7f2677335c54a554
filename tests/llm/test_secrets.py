"""Secret scans against Python's regular expressions. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import uuid

import pytest

from shopstream.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
TEXTS = [
    None, "", "no secret here", "a password=abcdef", "PassWord : 'abc' token=abcdefg", "secret=token = abcdefgh",
    'é ü token = "0123456789abcdef0123456789abcdef01234567" tail', "AKIA" + "Z9" * 8 + " AKIASHORT",
    "f" * 24 + " " + "f" * 23 + "\n" + "0a" * 20, "api_key=abcdef, apikey:'xyz123' api__key=abcdef", "token=" * 3,
    "\U0001f600 passwd=s3cr3t.s3cr3t", ("word " * 3000 + "token=abcdef12 ") * 3,
    "key zK8qT2vX9wLm4RbN7cYd1GhJ6fPs end", "a really_long_identifier_with_ordinary_words here", "=" * 60,
]


def expected(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(5)
    words = ["ordinary", "words", "really", "long", "identifier", "with", "shipping", "address", "_with_", "_of_a_"] * 20
    drawn = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=30)) for _ in range(50)]
    rows = [(w, False) for w in words] + [(d, True) for d in drawn]
    return secrets.train(spark.createDataFrame(rows, "token string, is_random boolean"))


def test_formats_equal_plain_patterns(spark, models):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    for row in secrets.secret_digests(docs, models).collect():
        want = expected(TEXTS[row.doc_id])
        text = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in want)
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest(), TEXTS[row.doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(w[1] == k for w in want) for k in range(3)]
        spans = [s for s in row.spans.split(",") if s]
        assert [s for s in spans if not s.startswith("random")] == [s for s in text.split(",") if s]


def test_models_tell_random_strings_from_identifiers(spark, models):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    found = {r.doc_id for r in secrets.secret_digests(docs, models).where("spans like '%random%'").collect()}
    assert found == {13}


def test_redaction_keeps_all_other_text(spark, models):
    rows = [(1, "x token=" + "0a" * 20 + " y AKIA" + "B" * 16, "s"), (2, None, None), (3, "plain", "s")]
    got = secrets.redact(spark.createDataFrame(rows, "doc_id long, text string, secrets string"), models).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, "x [secret] y [secret]"), (2, None), (3, "plain")]


def test_models_from_documents_without_secrets(spark):
    docs = spark.createDataFrame([(1, "ordinary words only"), (2, None)], "doc_id long, text string")
    assert len(secrets.train(secrets.samples(docs)).ratios) == len(secrets.ALPHABET) ** 2
    empty = docs.limit(0)
    assert secrets.secret_digests(empty, secrets.train(secrets.samples(empty))).count() == 0


def named(i, rng):
    words = "org acme billing invoice ledger shipping tracker warehouse scanner worker legacy adapter mobile frontend".split()
    some = rng.choices(words, k=5)
    return ["src/main/java/" + "/".join(some), "".join(w.title() for w in some), str(uuid.UUID(int=rng.getrandbits(128))),
            "_".join(some), "https-" + "-".join(some)][i % 5]


def test_keys_are_found_and_names_left_alone(spark):
    """Names and keys are made up here, of other words than those that the models learn from."""
    rng = random.Random(8)
    chars = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    rows = [(i, f"see {named(i, rng)} there") for i in range(1000)]
    rows += [(1000 + i, "see " + "".join(rng.choices(chars, k=rng.randint(24, 44))) + " there") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    models = secrets.train(secrets.samples(docs.limit(0)))
    found = {r.doc_id for r in secrets.secret_digests(docs, models).where("spans != ''").collect()}
    alarms = [rows[i][1] for i in found if i < 1000]
    assert len(alarms) < 10, alarms[:20]
    assert len(found) - len(alarms) >= 450


def test_many_secrets_in_one_text(spark, models):
    """Time grows with the matches: this takes seconds, and would take minutes if each match copied those before it."""
    text = "é token=abcdef12 and " * 100_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = secrets.secret_digests(docs, models).first()
    want = ",".join(f"assign:{at}:{at + 14}" for at in range(2, len(text), 21))
    assert row.n_assign == 100_000 and row.spans == want
    assert secrets.redact(docs, models).first().text == "é [secret] and " * 100_000
