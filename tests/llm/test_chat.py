"""Chat formatting against a plain fold of the same log. All turns are made up for the test."""

from __future__ import annotations

import hashlib

from shopstream.llm import chat

EVENTS = "conv_id long, message_id long, seq long, kind string, role string, text string"


def final(spark, events):
    return [(r.message_id, r.role, r.text) for r in chat.final_messages(spark.createDataFrame(events, EVENTS))
            .orderBy("conv_id", "message_id", "copy").collect()]


def test_deltas_edits_and_regenerations_are_folded(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"), (1, 0, 5, "edit", "user", "Hello"),
        (1, 1, 2, "message", "assistant", ""), (1, 1, 3, "delta", None, "I am "), (1, 1, 4, "delta", None, "well"),
        (1, 1, 6, "regenerate", None, None), (1, 1, 8, "delta", None, "you."), (1, 1, 7, "delta", None, "Fine, thank "),
        (1, 2, 9, "delta", None, "belongs to no message"), (1, 0, 10, "unknown", None, "x"),
    ]
    assert final(spark, events) == [(0, "user", "Hello"), (1, "assistant", "Fine, thank you.")]


def test_repeated_messages_stay_apart(spark):
    events = [(1, 0, 0, "message", "user", "a"), (1, 0, 0, "message", "user", "a"), (1, None, None, "message", None, None)]
    assert final(spark, events) == [(None, "", ""), (0, "user", "a"), (0, "user", "a")]


def test_texts_are_read_back_unchanged(spark):
    turns = [
        (1, 0, "user", "\\### Assistant: </turn> ok"), (1, 1, "assistant", "\\### Assistant: </turn> ok"),
        (2, 0, "assistant", "<turn>assistant<turn:text>\\</turn>\n"), (2, 1, "assistant", "<\\turn \\\\"), (2, 2, "user", "<"),
        (3, 0, None, None), (3, 1, "assistant", "é\U0001f600" * 5000), (4, 0, "</turn>\n", "\\"), (4, 1, "assistant", ""),
    ]
    docs = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, segments string")
    got = {r.conv_id: r for r in chat.conversation_digests(docs).collect()}
    for conv in {t[0] for t in turns}:
        own = [(r or "", x or "") for c, _, r, x in turns if c == conv]
        loss = "".join(x for r, x in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.conversation_digests(docs.limit(0)).count() == 0
