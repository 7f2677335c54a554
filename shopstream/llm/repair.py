"""Repairs the structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept (free), given the role user or assistant (2) or deleted (3);
empty user and assistant turns can be inserted (2). Blank and repeated turns must go,
and a turn that ends without ``.``, ``!`` or ``?`` costs 1 more if it stays.

From any place in a conversation, the costs to finish it form a vector over the four
states of the grammar. Less their smallest, few different vectors exist. So the
step over each block of ``BLOCK`` turns is looked up in a table, made once for every block and
vector (the method of the Four Russians). Costs run from the last block to the
first. Then blocks are expanded again one by one, which gives the edits in order: of
those that stay on a cheapest way, always the first by letter.

Turns are ordered by one sort of the whole table, and only a letter for each turn meets
the others of its conversation. The audit that comes out is as long.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.session import checkpointed

BLOCK = 4
# Turns of a conversation that are gathered at a time before its parts are joined.
PART_BITS = 12
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "sua"  # any other role is the fourth kind
KEPT = {(NOTHING, 0): SYSTEM, (NOTHING, 1): USER, (SYSTEM, 1): USER, (USER, 2): ASSISTANT, (ASSISTANT, 1): USER}
# The state after a turn whose role is free to choose, and what is left to pay at the end.
CHOSEN, END = (USER, USER, ASSISTANT, USER), (0, 4, 2, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# A turn's code is four times its fault plus its kind of role; from GONE on it must be deleted.
FAULTS, GONE = ("none", "truncated", "blank", "duplicate"), 8
CODES = "abcdefghijklmnop"

SPACE = r"\x20\x09-\x0D"


def options(code: int, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of what can be done with a turn, by letter."""
    found = [("D", 3, state)]
    if code < GONE:
        if (state, code % 4) in KEPT:
            found.append(("K", code // 4, KEPT[state, code % 4]))
        found.append(("R", 2 + code // 4, CHOSEN[state]))
    return found


def before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs from each state before a turn, given those after it; turns may be inserted first."""
    costs = [min(cost + after[to] for _, cost, to in options(code, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, 2 + costs[CHOSEN[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class Tables:
    """All normalised cost vectors, and the steps over a turn and over a block between them."""

    def __init__(self):
        self.vectors, steps, at = [END], [], 0
        while at < len(self.vectors):
            for code in range(GONE + 1):
                costs = before(code, self.vectors[at])
                vector = tuple(c - min(costs) for c in costs)
                if vector not in self.vectors:
                    self.vectors.append(vector)
                steps.append((self.vectors.index(vector), min(costs)))
            at += 1
        self.to, self.paid = np.array(steps).reshape(-1, GONE + 1, 2).transpose(2, 1, 0)
        self.block_to, self.block_paid, length = self.to, self.paid, 1
        while length < BLOCK:  # a block is a shorter one before another
            paid = self.block_paid[None] + self.block_paid[:, self.block_to]
            self.block_to = self.block_to[:, self.block_to].reshape(-1, len(self.vectors))
            self.block_paid, length = paid.reshape(-1, len(self.vectors)), 2 * length


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


@lru_cache(maxsize=100_000)
def expanded(block: bytes, vector: int, state: int) -> tuple[str, int]:
    """The edits of a block that is entered in ``state`` and left with the costs ``vector``, and the state after it."""
    t, costs = tables(), []
    now, paid = vector, 0
    costs.append(t.vectors[now])
    for code in reversed(block):
        now, paid = t.to[min(code, GONE), now], paid + t.paid[min(code, GONE), now]
        costs.append([paid + c for c in t.vectors[now]])
    edits = ""
    for code, here, after in zip(block, reversed(costs[1:]), reversed(costs[:-1])):
        while True:
            ways = [(letter, to) for letter, cost, to in options(code, state) if cost + after[to] == here[state]]
            if 2 + here[CHOSEN[state]] == here[state]:
                ways.append(("I", CHOSEN[state]))
            letter, state = min(ways)
            edits += letter
            if letter != "I":
                break
    return edits, state


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost to repair a conversation, and its edits' letters: the first by ASCII of all such."""
    t, head = tables(), len(codes) % BLOCK
    classes = np.minimum(np.frombuffer(codes, np.uint8), GONE).astype(np.int64)
    blocks = classes[head:].reshape(-1, BLOCK) @ (GONE + 1) ** np.arange(BLOCK)[::-1]
    vector, cost, left_with = 0, 0, []
    for block in blocks[::-1].tolist():
        left_with.append(vector)
        vector, cost = t.block_to[block, vector], cost + t.block_paid[block, vector]
    edits, state = expanded(codes[:head], int(vector), NOTHING)
    for code in reversed(codes[:head]):
        vector, cost = t.to[min(code, GONE), vector], cost + t.paid[min(code, GONE), vector]
    found = [edits]
    for at, vector_after in zip(range(head, len(codes), BLOCK), reversed(left_with)):
        edits, state = expanded(codes[at:at + BLOCK], int(vector_after), state)
        found.append(edits)
    found.append("I" * (END[state] // 2))
    return int(cost + t.vectors[vector][NOTHING]), "".join(found)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place) with places that grow with conversation and turn.

    Null turns come first. Turns of the same number follow by role and text.
    """
    blank = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"),
                        F.coalesce("text", blank).alias("text"))
    return checkpointed(rows.orderBy("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()))


def turn_codes(ordered: DataFrame) -> DataFrame:
    """(conv_id, place, code): each turn's first fault and kind of role as a letter of ``CODES``."""
    repeated = (ordered.groupBy("conv_id", "role", "text").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                .where("n > 1").alias("r"))
    o = ordered.alias("o")
    same = F.col("o.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("o.role") == F.col("r.role")) & (F.col("o.text") == F.col("r.text"))
    fault = (F.when(~F.col("o.text").rlike(f"[^{SPACE}]"), FAULTS.index("blank"))
             .when(F.col("place") > F.col("first"), FAULTS.index("duplicate"))
             .when(~F.col("o.text").rlike(rf"[.!?][{SPACE}]*\z"), FAULTS.index("truncated")).otherwise(0))
    place = F.instr(F.lit(INITIALS), F.substring("o.role", 1, 1))
    kind = F.when((place > 0) & (F.length("o.role") > 0), place - 1).otherwise(len(INITIALS))
    return o.join(repeated, same, "left").select("o.conv_id", "place", F.substring(F.lit(CODES), 4 * fault + kind + 1, F.lit(1)).alias("code"))


def audits(codes: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost to repair it and the edits.

    ``parts`` has the codes of neighbouring turns with the place of the first.
    """
    def joined(column: str) -> F.Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", column))), lambda x: x[column]), "")

    parts = codes.groupBy("conv_id", F.shiftright("place", PART_BITS)).agg(F.min("place").alias("first"), joined("code").alias("codes"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "codes"))).alias("parts"))
    added = [*((c, T.LongType()) for c in (*FAULTS[1:], "illegal", "cost")), ("audit", T.StringType())]
    schema = T.StructType([*whole.schema.fields, *(T.StructField(*column) for column in added)])

    def run(batches):
        for batch in batches:
            rows = []
            for parts in batch.column("parts").to_pylist():
                codes = np.frombuffer("".join(p["codes"] for p in parts).encode(), np.uint8) - ord(CODES[0])
                faults, kinds = np.bincount(codes // 4, minlength=len(FAULTS)), codes % 4
                pairs = 4 * kinds[:-1] + kinds[1:]
                legal = [4 * INITIALS.index(x) + INITIALS.index(y) for x, y in ("su", "ua", "au")]
                rows.append((*faults[1:].tolist(), int((~np.isin(pairs, legal)).sum()), *cheapest_edits(codes.tobytes())))
            columns = [*zip(*rows)] or [()] * 6
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.string())],
                                             names=schema.names)

    return whole.mapInArrow(run, schema)


def repaired(ordered: DataFrame, found: DataFrame) -> DataFrame:
    """(conv_id, step, role, text): the turns of the repaired conversations in order, from the result of ``audits``."""
    conv_id = ordered.schema["conv_id"].dataType.simpleString()

    def steps(conv_id, parts, audit):
        turns = ((part["first"] + i, ord(code) - ord(CODES[0])) for part in parts for i, code in enumerate(part["codes"]))
        state = NOTHING
        for step, edit in enumerate(audit):
            place, code = (None, None) if edit == "I" else next(turns)
            if edit != "D":
                state = KEPT[state, code % 4] if edit == "K" else CHOSEN[state]
                yield {"conv_id": conv_id, "step": step, "place": place, "given": None if edit == "K" else ROLES[state]}

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                rows = [*steps(*(batch.column(c)[row].as_py() for c in ("conv_id", "parts", "audit")))]
                types = pa.schema([batch.schema.field("conv_id"), ("step", pa.int64()), ("place", pa.int64()), ("given", pa.string())])
                yield pa.RecordBatch.from_pylist(rows, types)

    left = found.select("conv_id", "parts", "audit").mapInArrow(run, f"conv_id {conv_id}, step long, place long, given string")
    return left.join(ordered.select("place", "role", "text"), "place", "left").select(
        "conv_id", "step", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def text_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the digest of ``role:text`` of all turns, joined by line breaks.

    Turns pass by in order, so a conversation is never held as a whole.
    """
    conv_id = turns.schema["conv_id"].dataType.simpleString()

    def run(batches):
        current = digest = None
        for batch in batches:
            done = []
            for row, role, text in zip(batch.column("conv_id").to_pylist(), batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                if digest is None or row != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = row, sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], batch.schema.field("conv_id").type),
                                              pa.array([x for _, x in done], pa.string())], names=["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field("conv_id").type), pa.array([digest.hexdigest()])],
                                             names=["conv_id", "repaired_sha256"])

    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return in_order.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {conv_id}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its repair does, for every conv_id of ``conversations``.

    (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256). ``gaps`` are the
    numbers missing between the first and last turn; ``illegal`` counts neighbours whose
    roles may not follow each other. Each turn counts for its first fault: blank,
    duplicate (role and text came before) or truncated. Null roles and texts are blanks.
    A conversation without turns has zeros, no edits and the digest of an empty text; rows
    with a null conv_id are one conversation.
    """
    ordered = ordered_turns(turns)
    numbers = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    found = checkpointed(audits(turn_codes(ordered)))
    report = conversations.select("conv_id").distinct().alias("c")
    for part in (numbers, found.drop("parts"), text_digests(repaired(ordered, found))):
        part = part.withColumnRenamed("conv_id", "_id")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
