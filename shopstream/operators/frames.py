"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, computed exactly once per row.

    Catalyst inlines a projected expression into every consumer and into
    filters pushed below it, so a parse referenced by twenty fields would run
    twenty times. A column produced by a generator is an attribute of its
    own: exploding a one-element array evaluates ``value`` once and everything
    above reads the result.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
