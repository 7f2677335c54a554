"""The corpus operators applied to a folder of tables: each query takes (spark, base_dir).

``documents`` has doc_id, text and lang, ``labels`` doc_id and quality, ``benchmark``
item_id and text, ``embeddings`` vec_id and embedding. Models are fitted on one part
of the documents; ``held_out`` marks the rest, on which they can be judged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import alignment, bpe, language, leaks, near_duplicates, neighbours, quality, repeats, secrets, suffixes

TOKENIZER = "word_bpe_49k.json"
# Repeats of fewer words in a row are phrases, not copied passages.
PASSAGE_WORDS = 20
# The tokenizers whose tokens are matched: a byte-level BPE and a piece model.
MATCHED = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _part(parts: int) -> Column:
    """The part, from 0, that a document belongs to by a hash of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_json(name: str = TOKENIZER) -> str:
    """A tokenizer from the folder that the environment variable TOKENIZER_DIR names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that an earlier document, or place, already has: what to cut from the corpus."""
    return repeats.repeats(_table(spark, base_dir, "documents"), least_words=PASSAGE_WORDS)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark's test items, which would spoil its results."""
    return leaks.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document, with digests of the ids and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, base_dir, "documents"), tokenizer_json())


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document; profiles come from three quarters of them."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    found = language.predict(docs, language.train(docs.where(_part(4) != 2)), ["doc_id"])
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document and where they are."""
    docs = _table(spark, base_dir, "documents")
    return secrets.secret_digests(docs, secrets.train(secrets.samples(docs)))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = neighbours.usable(_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("id % 100 = 0"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is a good one; the model learns from two thirds of the labels."""
    docs = _table(spark, base_dir, "documents")
    labels = _table(spark, base_dir, "labels").where(_part(3) != 1).select("doc_id", F.col("quality").alias("label"))
    found = quality.predict(docs, quality.train(docs, labels))
    return found.select("doc_id", (_part(3) == 1).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, and the one of each to keep."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"), words_each=2, percent=80)


def earlier_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document when every string of 50 bytes that an earlier one has is cut out."""
    return suffixes.removal_digests(_table(spark, base_dir, "documents"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common its links are."""
    byte_level, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in MATCHED)
    with open(pieces, "rb") as f:
        found = alignment.align(_table(spark, base_dir, "documents"), bpe.read_tokenizer(byte_level), f.read(), with_groups=False)
    return found.drop("groups")
