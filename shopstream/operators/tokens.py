"""Search tokens for product names and keywords, with a word dictionary.

Rules: lower-case the text; scanning left to right, where dictionary words
start take the longest one; otherwise a Han character is one token and a
maximal run of other letters and digits is one token; anything else only
separates. Dictionary entries are trimmed and kept only when they are made of
Han characters alone.

Segmentation is a distributed plan, not a regular expression built on the
driver: every Han run proposes its substrings up to the longest dictionary
word, an equi-join with the dictionary finds which of them are words, and a
left-to-right fold over each run picks the longest word at each free
position. The dictionary never leaves the cluster, whatever its size; the
join broadcasts it only when adaptive execution measures it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import columns as C

# A Han run, or a run of letters and digits that are not Han.
RUN_PATTERN = r"\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+"
HAN_ONLY = r"^\p{IsHan}+$"


def dictionary_words(dict_words: DataFrame) -> DataFrame:
    """Trimmed, Han-only, distinct dictionary words."""
    w = C.strip_space(F.col("word"))
    return (dict_words.select(w.alias("word"))
            .where(F.col("word").rlike(HAN_ONLY))
            .distinct())


def tokenize(texts: DataFrame, text_col: str, dictionary: DataFrame) -> DataFrame:
    """Tokens for each distinct non-null value of ``text_col``.

    Returns (``text_col``, tokens ARRAY<STRING>); tokens keep order and repeats.
    """
    t = (texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
         .distinct())
    runs = t.select("text", F.posexplode_outer(
        F.regexp_extract_all(F.lower("text"), F.lit(RUN_PATTERN), 0)).alias("run_no", "run"))
    is_han = F.coalesce(F.col("run").rlike(r"^\p{IsHan}"), F.lit(False))

    # Every start position of a Han run proposes substrings of 2..longest characters;
    # other runs, and positions without room for two characters, propose nothing.
    longest = F.coalesce(dictionary.agg(F.max(F.length("word"))).scalar(), F.lit(1)).cast("int")
    room = F.when(is_han, F.length("run") - F.col("pos") + 1).otherwise(F.lit(0))
    starts = runs.select("text", "run_no", "run", is_han.alias("han"), F.explode_outer(
        F.when(is_han & (F.length("run") >= 2), F.sequence(F.lit(1), F.length("run") - 1)))
        .alias("pos"))
    lengths = F.when(F.least(longest, room) >= 2, F.sequence(F.lit(2), F.least(longest, room)))
    candidates = starts.select("text", "run_no", "run", "han", "pos",
                               F.explode_outer(lengths).alias("len"))
    words = dictionary.select(F.col("word").alias("_word"), F.lit(True).alias("_is_word"))
    probed = candidates.join(
        words, F.substring(F.col("run"), F.col("pos"), F.col("len")) == F.col("_word"), "left")
    per_run = probed.groupBy("text", "run_no", "run", "han").agg(
        F.collect_list(F.when(F.col("_is_word"), F.struct("pos", "len"))).alias("found"))

    empty = F.array().cast("array<string>")

    def step(acc, i):
        here = F.filter(F.col("found"), lambda m: m["pos"] == i)
        n = F.aggregate(here, F.lit(1), lambda a, m: F.greatest(a, m["len"]))
        return F.when(i < acc["next"], acc).otherwise(
            F.struct((i + n).alias("next"),
                     F.array_append(acc["toks"], F.substring(F.col("run"), i, n)).alias("toks")))

    fold = F.aggregate(F.sequence(F.lit(1), F.length("run")),
                       F.struct(F.lit(1).alias("next"), empty.alias("toks")), step)
    run_tokens = (F.when(F.col("run").isNull(), empty)
                  .when(F.col("han"), fold["toks"])
                  .otherwise(F.array(F.col("run"))))
    tokens = per_run.groupBy("text").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("run_no", run_tokens.alias("t")))),
                              lambda x: x["t"])).alias("tokens"))
    return tokens.select(F.col("text").alias(text_col), "tokens")


def sku_tokens(lines: DataFrame, dict_words: DataFrame) -> DataFrame:
    """Tokens of every distinct product name."""
    return tokenize(lines, "sku_name", dictionary_words(dict_words))
