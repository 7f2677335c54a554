"""A quality classifier on learned subword embeddings.

A text is the mean of the vectors of its words and of the runs of three and four
characters within them. Vectors are looked up by hash in one table; a softmax
layer on the mean gives the class. Table and layer are trained together by
stochastic gradient descent in numpy, on a bounded sample of labelled texts; any
number of texts is then scored in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.samples import bounded

BUCKETS = 1 << 16
WIDTH = 8
EPOCHS = 5
RATE = 0.2
# Labelled texts to fit on; more are left out by a hash of their id.
SAMPLE = 3_000
# Steps on the table are this much larger, as each row has a small share of a text.
SPREAD = 100
# A word that repeats the word before it counts as this one, whatever it is.
AGAIN = 0
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31))) * _FACTOR
    return (1 + (mixed >> np.uint64(33)) % np.uint64(BUCKETS - 1)).astype(np.int64)


def features(text: str | None) -> np.ndarray:
    """The table rows of a text's words and of the character runs within them, one each time they occur."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.int64)
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    gap = codes == 32
    starts = np.flatnonzero(gap)[:-1] + 1
    place = np.arange(len(codes)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(codes)]])))
    whole = np.add.reduceat((codes + np.uint64(7)) * _powers(int(place.max()) + 1)[place], starts)
    rows = _bucket(whole)
    rows[1:][whole[1:] == whole[:-1]] = AGAIN
    found = [rows]
    for n in (3, 4):
        ends = max(0, len(codes) - n + 1)
        run, broken = np.full(ends, n, np.uint64), np.zeros(ends, bool)
        for i in range(n):
            run = run * np.uint64(1_000_003) + codes[i:i + ends]
            if 0 < i < n - 1:
                broken |= gap[i:i + ends]
        found.append(_bucket(run[~broken]))
    return np.concatenate(found)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _FACTOR, np.uint64))


class Model:
    """The vector table and the softmax layer."""

    def __init__(self, vectors: np.ndarray, layer: np.ndarray, bias: np.ndarray):
        self.vectors, self.layer, self.bias = vectors, layer, bias

    def score(self, text: str | None) -> float:
        """The chance that the text is of class 1."""
        rows = features(text)
        mean = self.vectors[rows].mean(axis=0) if len(rows) else np.zeros(WIDTH)
        return float(_softmax(mean @ self.layer + self.bias)[1])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fit(samples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 0) -> Model:
    """Train on (distinct table rows, their shares of the text, class 0 or 1).

    Each class has the same total weight. Without samples every text scores 0.5.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    sizes = np.bincount([y for *_, y in samples], minlength=2)
    weights = len(samples) / (2 * np.maximum(sizes, 1))
    for epoch in range(EPOCHS):
        for i in rng.permutation(len(samples)):
            rows, shares, y = samples[i]
            mean = shares @ vectors[rows]
            error = _softmax(mean @ layer + bias)
            error[y] -= 1
            error *= RATE * (1 - epoch / EPOCHS) * min(weights[y], 10)
            back = layer @ error
            layer -= np.outer(mean, error)
            bias -= 0.1 * error
            vectors[rows] -= np.outer(shares, back) * SPREAD
    return Model(vectors, layer, bias)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on about ``sample`` of the texts that ``labels`` (doc_id, label 0 or 1) marks.

    Rows whose label is null or another number are left out. The sampled labels
    are broadcast (``sample`` rows), so only their texts leave the scan, already
    turned into table rows: at most ``BUCKETS`` for each text.
    """
    def run(batches):
        for batch in batches:
            rows, shares = [], []
            for text in batch.column("text"):
                found, counts = np.unique(features(text.as_py()), return_counts=True)
                rows.append(found.astype(np.int32))
                shares.append((counts / max(1, counts.sum())).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, pa.list_(pa.int32())),
                 pa.array(shares, pa.list_(pa.float32())), batch.column("label")],
                names=["doc_id", "rows", "shares", "label"])

    usable = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int"))
    marked = F.broadcast(bounded(usable, "doc_id", sample))
    taken = docs.select("doc_id", "text").join(marked, "doc_id").select(F.col("doc_id").cast("long"), "text", "label")
    found = taken.mapInArrow(run, "doc_id long, rows array<int>, shares array<float>, label int").toArrow()
    order = np.argsort(found.column("doc_id").to_numpy(), kind="stable")
    columns = [found.column(c).combine_chunks() for c in ("rows", "shares", "label")]
    return fit([(columns[0][i].values.to_numpy(), columns[1][i].values.to_numpy(), columns[2][i].as_py())
                for i in order.tolist()])


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, predicted) for every document, from its text alone.

    ``score`` is the chance of class 1, and ``predicted`` is 1 from 0.5 on. Texts
    that are null or empty get the layer's bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.vectors, model.layer, model.bias))

    def run(batches):
        known = Model(*shared.value)
        for batch in batches:
            scores = np.array([known.score(text.as_py()) for text in batch.column("text")], np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, predicted int")
