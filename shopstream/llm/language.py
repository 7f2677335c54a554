"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the
product of its letters' vectors, each shifted by its place (binding); a text is
the sum of its runs' vectors (bundling); a language is the sum of its texts'
vectors at unit length. A text gets the language whose profile has the largest
cosine with its vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.samples import bounded

WIDTH = 1024
# Letters share so many vectors; ASCII letters have one each. Number 0 is the gap between words.
LETTERS = 256
UNKNOWN = "und"
TEXTS_AT_A_TIME = 64
# Labelled texts to build the profiles from; more are left out by a hash of their id.
SAMPLE = 20_000


@lru_cache(maxsize=1)
def _letter_numbers() -> np.ndarray:
    """The vector number of each character; 0 for anything but letters."""
    numbers = np.zeros(0x110000, np.uint8)
    letters = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    numbers[letters] = 1 + letters % (LETTERS - 1)
    return numbers


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    """By place in the run and letter number: random signs, shifted by the place."""
    signs = np.random.default_rng(1).integers(0, 2, (LETTERS, WIDTH), dtype=np.int8) * 2 - 1
    return np.stack([np.roll(signs, 2 - place, axis=1) for place in range(3)])


def _runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct three-letter runs of a text, gaps counted as a letter, and their counts."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letter_numbers()[codes]
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.concatenate([[0], letters, [0]]).astype(np.int64)
    letters = letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]
    return np.unique((letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:], return_counts=True)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """A vector of unit length for each text; zero for those without letters."""
    found = [_runs(t) for t in texts]
    runs, at = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
    counts = np.zeros((len(texts), len(runs)), np.float32)
    rows = np.repeat(np.arange(len(texts)), [len(r) for r, _ in found])
    counts[rows, at] = np.concatenate([c for _, c in found])
    vectors, letter = np.zeros((len(texts), WIDTH), np.float32), _letter_vectors()
    for i in range(0, len(runs), 4096):
        r = runs[i:i + 4096]
        bound = letter[0][r // LETTERS**2] * letter[1][r // LETTERS % LETTERS] * letter[2][r % LETTERS]
        vectors += counts[:, i:i + 4096] @ bound.astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_A_TIME):
            yield batch.slice(at, TEXTS_AT_A_TIME)


def train(labelled: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """The profile of each language in ``labelled`` (doc_id, text, lang), from about ``sample`` texts.

    Rows with a null language or without letters add nothing. Each task returns one vector per language, and their sums are all that reaches the
    driver: languages times ``WIDTH`` numbers.
    """
    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in _parts(batches):
            vectors, langs = text_vectors(batch.column("text").to_pylist()), np.array(batch.column("lang").to_pylist())
            for lang in set(langs.tolist()):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                          pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                         names=["lang", "sums"])

    usable = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    parts = bounded(usable, "doc_id", sample).select("text", "lang").mapInArrow(
        run, "lang string, sums array<double>")
    totals = (parts.select("lang", F.posexplode("sums").alias("at", "part"))
              .groupBy("lang", "at").agg(F.sum("part").alias("total"))
              .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "total"))).alias("totals")))
    profiles = {r.lang: np.array([x.total for x in r.totals]) for r in totals.collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(profiles.items()) if np.linalg.norm(v) > 0}


def predict(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns lang_pred and score, found from ``text`` alone.

    ``score`` is the cosine with the best profile, not below 0. A text that is null
    or has no letter, or any text while no language is known, is ``und`` at 0.
    ``keep`` names the columns to return besides; all by default. Columns that
    already bear a new name are replaced.
    """
    langs = list(profiles)
    shared = docs.sparkSession.sparkContext.broadcast(
        np.array([profiles[x] for x in langs], np.float32).reshape(len(langs), WIDTH))
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("lang_pred", "score")]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def run(batches):
        for batch in _parts(batches):
            vectors = text_vectors(batch.column("text").to_pylist())
            cosines = np.column_stack([np.zeros(len(vectors)), vectors @ shared.value.T])
            known = vectors.any(axis=1) & bool(langs)
            best = np.where(known, 1 + cosines[:, 1:].argmax(axis=1) if langs else 0, 0)
            scores = cosines[np.arange(len(best)), best].clip(0, 1).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([[UNKNOWN, *langs][i] for i in best], pa.string()),
                 pa.array(scores)], names=schema.names)

    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, schema)
