"""Bounded samples of labelled rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded(labelled: DataFrame, key: str, at_most: int) -> DataFrame:
    """About ``at_most`` rows of ``labelled``, or all if it has no more.

    Rows are taken by a hash of ``key``, so every run takes the same ones, without
    a shuffle, and they are spread evenly over the table.
    """
    rows = labelled.count()
    if rows <= at_most:
        return labelled
    parts = 1 << 30
    return labelled.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(parts)) < parts * at_most // rows)
