"""Secrets in texts: known formats, and strings that look drawn at random.

Formats are found by patterns. For the rest, two character Markov models are
compared: one of random strings, one of ordinary words and identifiers. A long
run of token characters is reported when the first explains it clearly better,
by the mean log-likelihood ratio of its character pairs. Both models are counted
from labelled samples; the ratio from which runs are reported comes from samples
that were held out. All steps are column expressions; texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.samples import bounded

# By kind: the pattern, the group whose length counts, and the least length.
FORMATS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = [*FORMATS, RANDOM]
# Characters of tokens, in the order in which the pair table counts them.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# Runs to judge.
LEAST_RUN = 20
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % LEAST_RUN
# The share of random held-out strings that may be missed, and how many strings it takes to tell.
MISSED, LEAST_HELD_OUT = 0.02, 500
# The ratio from which runs are reported without so many.
USUAL_RATIO = 0.5
# Runs with fewer different characters, such as ruled lines, are not random strings.
LEAST_DISTINCT = 8
# Documents whose words and secrets train the models; more are left out by a hash of their id.
SAMPLE = 5_000

# Keys and names that are composed as samples, beside those of the documents.
COMPOSED = 24_000
# Words that names in source code, paths and addresses are made of.
NAME_WORDS = """
    account action active add address admin alert api app archive array asset async auth backup base batch block
    book browser buffer build button cache call cart catalog channel check child class client cloud code column
    command common component config connection content context controller core count create current customer
    dashboard data database date default delete device directory document download driver edit element email engine
    entity entry error event example exception export factory field file filter find folder form format frame
    function group handler header helper history home http image import index info input instance interface item
    java job key label language layer layout library link list listener load local location log login main manager
    map master memory menu message method model module name network node number object option order output package
    page parser password path payment platform player plugin point policy price process product profile project
    property provider query queue read record region release remote report request resource response result role
    root route rule run schema search security select server service session setting source src state
""".split()

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
# Items that a fold over a text's matches takes together.
BLOCK = 256


class Models(NamedTuple):
    """The log-likelihood ratio of each character pair, row by row of ``ALPHABET``, and the mean to report from."""

    ratios: list[float]
    least: float


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _blocks(items: Column) -> Column:
    """The array as an array of arrays of up to ``BLOCK`` items."""
    last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                       lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))


def _walk(items: Column, row_type: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The rows that ``step(at, item)`` gives for each item, beside the ``at`` for the next one.

    An array is copied whenever a row joins it. Rows are therefore gathered block
    by block, so the time grows with the number of items and not with its square.
    """
    def add_block(done, block):
        def add(state, item):
            at, row = step(state["at"], item)
            return F.struct(at.alias("at"), F.concat(state["rows"], F.array(row)).alias("rows"))

        start = F.struct(done["at"].alias("at"), F.expr(f"cast(array() as array<{row_type}>)").alias("rows"))
        return F.aggregate(block, start, add, lambda state: F.struct(
            state["at"].alias("at"), F.concat(done["rows"], F.array(state["rows"])).alias("rows")))

    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<array<{row_type}>>)").alias("rows"))
    return _let(items, lambda known: F.flatten(F.aggregate(_blocks(known), start, add_block, lambda done: done["rows"])))


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, match) of each match, leftmost first and without overlap.

    ``split`` gives what lies between the matches, so their places follow from
    the lengths of both.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found,
                       lambda gap, match: F.struct(F.char_length(gap).alias("gap"), match.alias("match")))

    def step(at, part):
        begin = at + part["gap"]
        end = begin + F.char_length(part["match"])
        return end, F.struct(begin.alias("start"), end.alias("end"), part["match"].alias("match"))

    return _walk(parts, "struct<start:int,end:int,match:string>", step)


def _replaced(text: Column, spans: Column, mark: Callable[[Column, Column], Column]) -> Column:
    """The text with ``mark(at, span)`` in place of each span; ``at`` is where the spans before it end.

    ``substring`` counts characters from the start of its text, so each block of
    spans gets its own part of the text first.
    """
    def step(at, span):
        return F.greatest(at, span["end"]), F.struct(
            at.alias("start"), F.greatest(span["start"] - at, F.lit(0)).alias("kept"), mark(at, span).alias("mark"))

    def written(block):
        first, last = F.element_at(block, 1), F.element_at(block, -1)
        part = F.substring(text, first["start"] + 1, last["start"] + last["kept"] - first["start"])
        return _let(part, lambda here: F.array_join(F.transform(block, lambda p: F.concat(
            F.substring(here, p["start"] - first["start"] + 1, p["kept"]), p["mark"])), ""))

    pieces = _walk(spans, "struct<start:int,kept:int,mark:string>", step)
    tail = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.char_length(text))
    clean = F.concat(_let(pieces, lambda known: F.array_join(F.transform(_blocks(known), written), "")), tail)
    return F.when(F.size(spans) > 0, clean).otherwise(text)


def _spans(text: Column, kind: str, pattern: str, passes) -> Column:
    """The matches that pass, as spans of one kind; most texts hold none and are only looked through."""
    spans = F.transform(F.filter(_matches(text, pattern), lambda m: passes(m["match"])), lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.when(text.rlike(pattern), spans).otherwise(F.expr("array()").cast(SPANS))


def _format_spans(text: Column) -> Column:
    return F.concat(*(
        _spans(text, kind, pattern, lambda m, p=pattern, g=group, n=least: F.char_length(F.regexp_extract(m, p, g)) >= n)
        for kind, (pattern, group, least) in FORMATS.items()))


def _composed(spark: SparkSession, at_most: int) -> DataFrame:
    """(token, is_random): keys, and names as code, paths and records have them.

    The parts are drawn by hashes of the row's number, so every run gets the same.
    """
    number, words = F.col("id"), F.array(*map(F.lit, NAME_WORDS))

    def drawn(seed, below):
        return F.pmod(F.xxhash64(number, F.lit(seed)), F.lit(below)).cast("int")

    parts = F.transform(F.sequence(F.lit(1), 4 + drawn("length", 4)), lambda i: F.element_at(
        words, F.pmod(F.xxhash64(number, i), F.lit(len(NAME_WORDS))).cast("int") + 1))
    camel = F.array_join(F.transform(parts, F.initcap), "")
    digest = F.md5(number.cast("string"))
    uuid = F.concat_ws("-", *(F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    names = F.array(
        F.array_join(parts, "/"), F.concat(F.array_join(parts, "/"), F.lit("/"), camel), F.array_join(parts, "_"),
        F.array_join(parts, "-"), F.upper(F.array_join(parts, "_")), camel, uuid, uuid,
        F.concat(F.element_at(parts, 1), F.lit("-"), F.lpad(drawn("count", 1 << 30).cast("string"), 16, "0")))
    key = F.substring(F.base64(F.unhex(F.sha2(number.cast("string"), 256))), F.lit(1), LEAST_RUN + drawn("size", 24))
    keys = F.array(key, F.translate(key, "+/", "xQ"), F.lower(F.translate(key, "+/", "47")))
    rows = spark.range(at_most)
    return (rows.select(F.element_at(names, drawn("style", 9) + 1).alias("token"), F.lit(False).alias("is_random"))
            .unionByName(rows.select(F.element_at(keys, drawn("style", 3) + 1).alias("token"), F.lit(True).alias("is_random"))))


def samples(docs: DataFrame, at_most: int = SAMPLE, composed: int = COMPOSED) -> DataFrame:
    """(token, is_random): labelled samples, each once, from about ``at_most`` documents and ``composed`` made ones.

    Values that a format matches stand for random strings, but for plain hex, which
    its own format finds; the words of the rest of the text are ordinary.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    some = bounded(docs.select("doc_id", "text"), "doc_id", at_most)
    values = F.concat(*(F.regexp_extract_all(text, F.lit(p), F.lit(g)) for p, g, _ in FORMATS.values()))
    rest = text
    for pattern, *_ in FORMATS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    words = F.regexp_extract_all(rest, F.lit("[A-Za-z0-9+/_=-]{4,}"), F.lit(0))
    found = (some.select(F.explode(values).alias("token")).where("token not rlike '^[0-9a-f]+$'").withColumn("is_random", F.lit(True))
             .unionByName(some.select(F.explode(words).alias("token")).withColumn("is_random", F.lit(False))))
    return found.unionByName(_composed(docs.sparkSession, composed)).distinct()


def train(labelled: DataFrame) -> Models:
    """The models of ``labelled``, which has token and is_random.

    A fifth of the tokens is held out. The ratio from which runs are reported is the
    highest that still finds all but ``MISSED`` of its random strings. Without any samples of random strings their model is the uniform one.
    The counts that reach the driver are at most one row for each pair.
    """
    held_out = F.pmod(F.xxhash64("token"), F.lit(5)) == 0
    chars = F.split("token", "")
    pairs = F.zip_with(F.slice(chars, 1, F.size(chars) - 1), F.slice(chars, 2, F.size(chars)),
                       lambda a, b: F.concat(a, b))
    counts = (labelled.where(~held_out & (F.length("token") > 1)).select("is_random", F.explode(pairs).alias("pair"))
              .groupBy("pair").agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("plain")))
    table = {r.pair: (r.random, r.plain) for r in counts.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).collect()}
    size = len(ALPHABET)
    ends = [sum(table.get(a + b, (0, 0))[1] for a in ALPHABET) + 1 for b in ALPHABET]
    ratios = []
    for a in ALPHABET:
        row = [table.get(a + b, (0, 0)) for b in ALPHABET]
        random, plain = sum(r for r, _ in row), sum(p for _, p in row)
        # random strings: a uniform prior of five samples a pair; words: one of as many in all, by how common the second is
        ratios += [log((r + 5) / (random + 5 * size)) - log((p + 5 * size * end / sum(ends)) / (plain + 5 * size))
                   for (r, p), end in zip(row, ends)]
    drawn = labelled.where(held_out & F.col("is_random") & F.col("token").rlike(f"^{RUN}$"))
    judged = (drawn.select(_ratio(F.col("token"), ratios).alias("ratio"))
              .agg(F.count("*").alias("n"), F.percentile("ratio", F.lit(MISSED)).alias("low")).first())
    return Models(ratios, judged.low if judged.n >= LEAST_HELD_OUT else USUAL_RATIO)


def _ratio(token: Column, ratios: list[float]) -> Column:
    """The mean log-likelihood ratio of a token's character pairs."""
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in ratios)), " ").cast("array<double>")

    def step(state, char):
        here = F.call_function("instr", F.lit(ALPHABET), char)
        pair = F.element_at(table, (state["last"] - 1) * len(ALPHABET) + here)
        return F.struct(here.alias("last"), (state["sum"] + F.when(state["last"] > 0, pair).otherwise(0.0)).alias("sum"))

    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
    total = F.aggregate(F.split(token, ""), start, step, lambda state: state["sum"])
    return total / F.greatest(F.char_length(token) - 1, F.lit(1))


def find_secrets(docs: DataFrame, models: Models) -> DataFrame:
    """``docs`` with the column ``secrets``: array of (start, rank, end, kind), in order.

    Offsets count characters, ``end`` is exclusive. Kinds are those of ``FORMATS``,
    then ``random`` for runs that only the models find, in what the formats leave of
    the text. Null and empty texts have no secrets. All rows and columns stay; a
    column named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # a generator's output is computed once, however often it is used
    known = docs.drop("secrets").select("*", F.explode(F.array(_format_spans(text))).alias("secrets"))
    rest = _replaced(text, F.col("secrets"), lambda at, s: F.repeat(
        F.lit(" "), F.greatest(s["end"] - F.greatest(at, s["start"]), F.lit(0))))
    drawn = _let(rest, lambda left: _spans(left, RANDOM, RUN, lambda run: (
        F.size(F.array_distinct(F.split(run, ""))) >= LEAST_DISTINCT) & (_ratio(run, models.ratios) >= models.least)))
    return known.withColumn("secrets", F.explode(F.array(F.array_sort(F.concat("secrets", drawn)))))


def redact(docs: DataFrame, models: Models, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; overlapping secrets become one."""
    clean = _replaced(F.col("text"), F.col("secrets"), lambda at, s: F.when(s["start"] >= at, F.lit(mark)).otherwise(""))
    found = find_secrets(docs.withColumnRenamed("secrets", "_secrets"), models).withColumn("text", clean).drop("secrets")
    return found.withColumnRenamed("_secrets", "secrets").select(*docs.columns)


def secret_digests(docs: DataFrame, models: Models) -> DataFrame:
    """Per document: how many secrets of each format it holds, and where all of them are.

    ``spans`` lists kind:start:end; ``base_sha256`` digests those of the formats
    alone, so a change of the models leaves it as it is.
    """
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(docs.select("doc_id", "text"), models)
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMATS]
    base = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
