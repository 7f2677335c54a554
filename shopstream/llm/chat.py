r"""Chat formatting from event logs.

A conversation is kept as a log of events: a ``message`` opens a message, a
``delta`` adds streamed text to it, an ``edit`` replaces its text, and a
``regenerate`` drops the text so far and starts with its own. The log is
partitioned by message and sorted by sequence number; folding it leaves each
message's final text. The messages of a conversation are then rendered in order:

    <turn>user<turn:text>Hello</turn>

Texts can hold anything. Inside them ``\`` is written ``\\``, and the strings
``<turn`` and ``</turn`` get a backslash after their ``<``, so a marker in the
output is always a real one and the original text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, TEXT, CLOSE = "<turn>", "<turn:text>", "</turn>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """The text with backslashes doubled and control strings broken up."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("<turn"), F.lit("<\\turn"))
    return F.replace(text, F.lit("</turn"), F.lit("<\\/turn"))


def unescape(text: Column) -> Column:
    """The original of an escaped text: every backslash stands for the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message_id, copy, role, text): the messages that an event log leaves.

    ``events`` has conv_id, message_id, seq, kind, role and text. Every ``message``
    event opens a message, also where its id was used before; ``copy`` numbers
    these. Null texts and roles count as empty, null sequence numbers come first,
    ties go by kind (messages first), role and text. Events before any ``message``
    event, and kinds other than the four, are left out.
    """
    kind = F.array_position(F.array(*map(F.lit, ("message", "regenerate", "edit", "delta"))), F.col("kind"))
    known = (events.select("conv_id", "message_id", "seq", kind.alias("kind"), F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text")).where("kind > 0"))
    log = Window.partitionBy("conv_id", "message_id").orderBy("seq", "kind", "role", "text")
    numbered = known.select("*", F.row_number().over(log).alias("place"),
                            F.count_if(F.col("kind") == 1).over(log.rowsBetween(Window.unboundedPreceding, 0)).alias("copy"),
                            F.count_if(F.col("kind") < 4).over(log.rowsBetween(Window.unboundedPreceding, 0)).alias("version"))
    message = ["conv_id", "message_id", "copy"]
    texts = (numbered.where("copy > 0").groupBy(*message, "version")
             .agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("parts"), F.min_by("role", "place").alias("role")))
    last = F.max_by(F.struct("parts"), "version")["parts"]["text"]
    return (texts.groupBy(*message).agg(F.array_join(last, "").alias("text"), F.min_by("role", "version").alias("role"))
            .select(*message, "role", "text"))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, segments) for each conversation: the formatted text with its loss mask.

    ``segments`` is an array of (text, loss). Joined, the texts are the formatted
    conversation; ``loss`` marks what a model is trained to write: the escaped texts
    of the assistant and nothing else. Turns are escaped before they are brought
    together, and a conversation ends in one row, as long as it may be.
    """
    segments = F.array(
        F.struct(F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == TRAINED_ROLE).alias("loss")),
        F.struct(F.lit(f"{CLOSE}\n").alias("text"), F.lit(False).alias("loss")))
    turns = messages.select("conv_id", F.struct("message_id", "copy", segments.alias("segments")).alias("turn"))
    return turns.groupBy("conv_id").agg(F.flatten(F.array_sort(F.collect_list("turn"))["segments"]).alias("segments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv_id, formatted, turns, trained): conversations parsed from their formatted text.

    ``turns`` is an array of (role, text), ``trained`` the array of texts under the
    loss mask; both hold the original texts again.
    """
    text = F.array_join("segments.text", "")
    written = F.split(F.col("formatted"), f"{CLOSE}\n", -1)
    turns = F.transform(F.slice(written, 1, F.size(written) - 1), lambda turn: F.struct(
        unescape(F.substring_index(F.substr(turn, F.lit(len(OPEN) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substring_index(turn, TEXT, -1)).alias("text")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (formatted.select("conv_id", text.alias("formatted"), trained.alias("trained"))
            .select("conv_id", "formatted", turns.alias("turns"), "trained"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations held as one row for each turn, and digest what is read back.

    ``turns`` has conv_id, turn, role and text; each row is logged as one message.
    """
    events = turns.select("conv_id", F.col("turn").alias("message_id"), F.col("turn").alias("seq"),
                          F.lit("message").alias("kind"), "role", "text")
    back = read_back(render(final_messages(events)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("trained", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
