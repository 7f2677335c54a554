"""Corpus operators against plain versions of what they compute. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from shopstream.llm import bpe, language, leaks, neighbours, quality, repeats

DOCS = "doc_id long, text string, score string"


def sentence(rng, words=10):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(words)).capitalize() + "."


def test_repeats_keep_the_first_occurrence(spark):
    rng = random.Random(1)
    one, two, three = (sentence(rng) for _ in range(3))
    rows = [(3, f"{one} {two}"), (1, f"Intro. {two.upper()}\n{three}"), (2, f"{three}  {three}"), (4, None), (5, ""),
            (6, "Too short."), (7, "Too short."), (8, f"mid line {one}")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS)
    got = {(r.doc_id, r.start, r.end, r.first_doc_id, r.first_start) for r in repeats.repeats(docs).collect()}
    third = 7 + len(two) + 1
    assert got == {(3, len(one) + 1, len(one) + 1 + len(two), 1, 7), (2, 0, len(three), 1, third),
                   (2, len(three) + 2, 2 * len(three) + 2, 1, third)}
    clean = {r.doc_id: r.text for r in repeats.without_repeats(docs).collect()}
    assert clean == dict(rows) | {3: f"{one} ", 2: "  "}
    assert repeats.repeats(docs.limit(0)).count() == 0


def test_repeated_passages_of_short_sentences_are_found_whole(spark):
    rng = random.Random(8)
    passages = [[sentence(rng, rng.choice([1, 2, 3, 5, 9])) for _ in range(12)] for _ in range(20)]
    passages += [["天地玄黄宇宙洪荒日月盈昃辰宿列张。", "寒来暑往！"], ["กขคงจฉชซ" * 5]]
    rows = [(i, "\n".join(p)) for i, p in enumerate(passages)]
    rows += [(100 + i, f"{sentence(rng, 3)} {' '.join(p)}\n{sentence(rng, 2)}") for i, p in enumerate(passages)]
    rows += [(200, "Ha ha. " * 7), (201, "Ho ho. " * 9)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS)
    clean = {r.doc_id: r.text for r in repeats.without_repeats(docs).collect()}
    for i, text in rows:
        if 100 <= i < 200:
            first, last = text.index(passages[i - 100][0]), text.rindex("\n")
            assert clean[i].split() == (text[:first] + text[last:]).split()
        elif i < 201:
            assert clean[i] == text
    assert clean[201].split() == ["Ho", "ho."] * 4


def test_short_repeats_are_left_alone_on_request(spark):
    """Runs of repeated sentences, found by a plain walk over each text's sentences."""
    rng = random.Random(5)
    stock = [sentence(rng, rng.choice([8, 9, 12, 15])) for _ in range(12)]
    texts = [[rng.choice(stock) if rng.random() < 0.6 else sentence(rng) for _ in range(15)] for _ in range(40)]
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)] + [(90, None, "x"), (91, "", "x")], DOCS)
    seen, want = set(), set()
    for i, text in enumerate(texts):
        run, at = [], 0
        for s in [*text, None]:
            if s in seen:
                run.append((i, at, at + len(s), len(s.split())))
            else:
                want |= {r[:3] for r in run if sum(r[3] for r in run) >= 20}
                run = []
            if s:
                seen.add(s)
                at += len(s) + 1
    got = {(r.doc_id, r.start, r.end) for r in repeats.repeats(docs, least_words=20).collect()}
    assert got == want and want
    assert len(got) < repeats.repeats(docs).count()


def edits(pattern, text):
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for c in text:
        last, row[0] = row[:], 0
        for i, p in enumerate(pattern, 1):
            row[i] = min(last[i] + 1, row[i - 1] + 1, last[i - 1] + (p != c))
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(2)
    for _ in range(500):
        pattern, text = "".join(rng.choices("ab c", k=rng.randrange(1, 90))), "".join(rng.choices("ab c", k=rng.randrange(60)))
        assert leaks.closest(pattern, text)[0] == edits(pattern, text)


def test_leaks_within_the_edit_budget_are_found(spark):
    rng = random.Random(3)
    items = [(i, " ".join(sentence(rng, 9) for _ in range(2))) for i in range(6)] + [(90, None), (91, "short"), (92, "")]
    rows, expected = [], {}
    for doc_id in range(60):
        item_id, item = items[doc_id % 6]
        copy = list(item)
        for _ in range(rng.randrange(0, 2 + 2 * (len(item) // leaks.CHARS_PER_EDIT))):
            copy[rng.randrange(len(copy))] = rng.choice(["", "x", "yz"])
        text = f"{sentence(rng)} É{''.join(copy)} {sentence(rng)}"
        rows.append((doc_id, text, "x"))
        found = edits(leaks.plain(item), leaks.plain(text))
        if found <= len(item) // leaks.CHARS_PER_EDIT:
            expected[doc_id] = (item_id, found)
    docs = spark.createDataFrame([*rows, (100, None, "x"), (101, "", "x"), (None, "no leak", "x")], DOCS)
    benchmark = spark.createDataFrame(items + items, "item_id long, text string")
    assert 10 < len(expected) < 60
    assert {r.doc_id: (r.item_id, r.edits) for r in leaks.find_leaks(docs, benchmark).collect()} == expected
    assert leaks.without_leaks(docs, benchmark).count() == 63 - len(expected)
    assert leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_test_items_are_found_at_word_boundaries(spark):
    benchmark = spark.createDataFrame([(1, "Who is Ada?"), (2, "art"), (3, "What is the capital of Peru?"), (4, "何年")],
                                      "item_id long, text string")
    rows = [(1, "Q: who is Ada? A"), (2, "start party"), (3, "Art, and more"), (4, "what is the capitol of Peru?"), (5, "今は何年ですか")]
    found = leaks.find_leaks(spark.createDataFrame([(*r, "x") for r in rows], DOCS), benchmark).collect()
    assert {tuple(r) for r in found} == {(1, 1, 3, 14, 0), (3, 2, 0, 3, 0), (4, 3, 0, 28, 1), (5, 4, 2, 4, 0)}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_fragments_encode_as_the_whole_text(spark, name):
    from tokenizers import Tokenizer
    written = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    whole, rng = Tokenizer.from_str(written), random.Random(4)
    pieces = [" ", "  ", "\n", "\r\n", "\t", "the", "Don't", "ΑΣ", "İ", "é", "é", "́", ".", ",", "...", "<|endoftext|>",
              "1234", "\U0001f600", "\x1c", "\xa0", "straße", "STRASSE", "_", "''s", "漢字", "ª", "x" * 300]
    texts = [None, "", *("".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(600))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    tokens = bpe.encode(docs, written, decoded="decoded")
    for row in bpe.decode(tokens, written, decoded="again").collect():
        ids = whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids, texts[row.doc_id]
        assert row.decoded == row.again == whole.decode(ids, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), written).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_ascii_pair_encodes_as_in_the_whole_text(name):
    from tokenizers import Tokenizer
    written = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    whole, encoder = Tokenizer.from_str(written), bpe.FragmentEncoder(written)
    pairs = [chr(a) + chr(b) for a in range(128) for b in range(128)]
    texts = ['[{"a": 1}, {"b": $, 2}]', *pairs, *(f"x{p} y" for p in pairs), *(f"1 {p}{p}z" for p in pairs)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<i4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(5)
    words = {lang: ["".join(rng.choices(letters, k=5)) for _ in range(300)]
             for lang, letters in {"aa": "abcdefgh", "bb": "efghijkl", "cc": "äöüabcde"}.items()}
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang) for i, lang in enumerate(list(words) * 100)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", "aa"), (902, "", None)], "doc_id long, text string, lang string")
    profiles = language.train(table.where("doc_id % 2 = 0"))
    got = {r.doc_id: r for r in language.predict(table, profiles).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i % 2]) > 0.97
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (900, 901, 902))
    assert {r.lang_pred for r in language.predict(table, language.train(table.limit(0))).collect()} == {"und"}


def test_texts_stay_where_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, "12 34", None), (3, None, None), (4, "été", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_held_out_texts_get_their_quality(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        text = sentence(rng, 40)
        rows.append((i, text if i % 4 else rng.choice([text.upper() + "!!", " ".join([text[:6]] * 40), text.replace(" ", " ### ")]), "x"))
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "", "x")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(1, None), (900, 1), (950, 0)], "doc_id long, label int")
    got = {r.doc_id: r for r in quality.predict(docs, quality.train(docs, labels)).collect()}
    assert np.mean([got[i].predicted == (i % 4 > 0) for i in range(200, 400)]) > 0.95
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got.values())
    assert quality.predict(docs, quality.train(docs, labels.limit(0))).where("score != 0.5").count() == 0


def test_nearest_vectors_have_high_recall(spark):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((3000, 24)).round(3)
    vectors[500:520] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [1.0, 2.0]), (9004, [None] * 24), (9005, [])]
    table = neighbours.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = neighbours.nearest(table, table.where("id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 3000, 100):
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        away = np.sqrt(np.square(vectors - vectors[q]).sum(axis=1))
        true = [i for i in np.lexsort((np.arange(3000), away)) if i != q][:10]
        assert [r for r, *_ in mine] == list(range(1, 11))
        assert all(score == away[i] for _, i, score in mine)
        hits += len({i for _, i, _ in mine} & set(true))
    assert hits >= 0.9 * 300
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 0] == list(range(500, 510))
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_long_fragments_are_not_remembered_for_long(monkeypatch):
    # Chinese text has no blanks to cut at, so each of these made-up texts is one fragment
    monkeypatch.setattr(bpe, "CHARACTERS_KEPT", 20_000)
    rng = random.Random(9)
    encoder = bpe.FragmentEncoder(bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    for _ in range(30):
        texts = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(500)) for _ in range(20)]
        whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(x, "<i4").tolist() for x in encoder.encode(texts)] == [w.ids for w in whole]
        assert sum(map(len, [*encoder.young, *encoder.old])) <= 2 * (20_000 + 20 * 500)
