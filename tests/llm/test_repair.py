"""Repair of conversations, against a search of all edits. All turns are made up for the test."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

from shopstream.llm import repair

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """The cost and edits of the cheapest repair, the first by letter; ``turns`` are (initial, fault)."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        given = [x for x in "ua" if (last, x) in NEXT]
        found = [(2, "I", at, x) for x in given]
        if at < len(turns):
            initial, fault = turns[at]
            found.append((3, "D", at + 1, last))
            if fault < 2:
                found += [(2 + fault, "R", at + 1, x) for x in given]
                found += [(fault, "K", at + 1, initial)] if (last, initial) in NEXT else []
        for more, letter, after, state in found:
            heapq.heappush(heap, (cost + more, edits + letter, after, state))


def test_tables_give_the_first_of_the_cheapest_edits():
    rng = random.Random(7)
    for _ in range(3000):
        turns = [(rng.choice("suao"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(14))]
        codes = bytes(4 * fault + "suao".index(initial) for initial, fault in turns)
        assert repair.cheapest_edits(codes) == cheapest(turns)


def test_report_on_odd_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, 3, "user", "Well"), (2, 1, "assistant", "First."), (2, 7, "user", "Well"), (2, None, None, None),
            (3, None, "tool", "x."), (None, 1, "assistant", "\n\t "), (None, 2, "user", "Who?"), (None, 2, "user", "Who?")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns, turns.unionByName(
        spark.createDataFrame([(9, 0, "user", "Lost.", "x")], turns.schema))).collect()}

    def digest(*lines):
        return sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi.", "assistant:Hello!")),
        # a turn of nobody goes, a user turn is put before the first answer, and the two last turns go
        2: (4, 1, 1, 1, 2, 11, "DIKDD", digest("user:", "assistant:First.")),
        3: (0, 0, 0, 0, 0, 3, "D", digest()),
        None: (0, 1, 1, 0, 1, 8, "DKDI", digest("user:Who?", "assistant:")),
        9: (0, 0, 0, 0, 0, 0, "", digest())}
