"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, base_dir) and returns a DataFrame. It is written as
Parquet and read again before the next one, so a lost executor costs no more than
part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import bpe, language, leaks, near_duplicates, secrets
from shopstream.llm.queries import tokenizer_json
from shopstream.session import fresh_output_dir

# Below this cosine with every language profile a text is no language at all.
LEAST_LANGUAGE_SCORE = 0.05


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without text in any language; if none has a label to learn from, those without a letter."""
    profiles = language.train(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(docs, profiles)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark's test items."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    clean = secrets.redact(docs, secrets.train(secrets.samples(docs)))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Turn texts into token ids."""
    tokens = bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_json())
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_output_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
