"""Matched tokens and their counts, against a plain version. All texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from shopstream.llm import alignment, bpe
from shopstream.llm.queries import MATCHED


def plainly(texts, byte_level_json, piece_model):
    """(n_a, n_b, links, best links, sum of counts, groups) of each text."""
    a_model, b_model = Tokenizer.from_str(byte_level_json), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    a_model.encode_special_tokens = True
    alphabet, found = bpe.byte_alphabet(), []
    for text in texts:
        a, b = (a_model.encode(f" {text}", add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        sides = [[bytes(alphabet[c] for c in a_model.id_to_token(i)) for i in a],
                 [bytes([int(b_model.id_to_piece(i)[3:-1], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
                  for i in b]]
        if any(b"".join(side) != f" {text}".encode() for side in sides):
            a, b, sides = [], [], [[], []]
        ends = [{sum(map(len, side[:i + 1])): i for i in range(len(side))} for side in sides]
        cuts = [(-1, -1), *((ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys()))]
        groups = [",".join(map(str, a[i + 1:k + 1])) + "|" + ",".join(map(str, b[j + 1:m + 1])) for (i, j), (k, m) in zip(cuts, cuts[1:])]
        found.append((len(a), len(b), [(a[i], b[j]) for i, j in cuts[1:]], ";".join(groups)))
    counts, highest = Counter(link for f in found for link in f[2]), {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [(n_a, n_b, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for n_a, n_b, links, groups in found]


def test_alignment_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(alignment, "RUN_LINKS", 700)  # many runs, merged in two passes
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = bpe.read_tokenizer(os.path.join(folder, MATCHED[0]))
    with open(os.path.join(folder, MATCHED[1]), "rb") as f:
        pieces = f.read()
    rng = random.Random(6)
    words = ["the", "of", "Größe", "naïve", "don't", "x86", "天地玄黄", "\t", "\n\n", " ", "<|endoftext|>", "</s>", "<0x41>", "12345", "…", "zq"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 25))) for _ in range(150)]
    texts += [None, "", " ", "  ", "▁ lost", "a\x00b\x1c \x85c\xa0 d", texts[0], texts[0], "ha " * 3000]
    rows = [(None if i % 40 == 7 else i // 2, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, run string").repartition(3)
    got = [(r.doc_id, (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups)) for r in alignment.align(docs, byte_level, pieces).collect()]
    assert sorted(got, key=str) == sorted(zip((r[0] for r in rows), plainly(texts, byte_level, pieces)), key=str)
    assert alignment.align(docs.limit(0), byte_level, pieces).count() == 0
