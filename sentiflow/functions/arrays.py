"""Exploding computed arrays without evaluating them twice.

For ``explode`` Spark infers a filter ``size(array) > 0`` and pushes it below
the projection that computes the array, so an expensive array expression
(cleaning, tokenising, parsing) would run once in the filter and again in the
projection. ``explode_outer`` gets no such filter; the rows it emits for null
or empty arrays (a null element) are dropped afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, array: Column, alias: str, keep: tuple = ()) -> DataFrame:
    """One row per element of ``array`` (elements that are null are dropped)."""
    return df.select(*keep, F.explode_outer(array).alias(alias)).where(F.col(alias).isNotNull())


def posexplode_rows(df: DataFrame, array: Column, pos: str, alias: str, keep: tuple = ()) -> DataFrame:
    """One row per element with its 0-based position (null elements dropped)."""
    return df.select(*keep, F.posexplode_outer(array).alias(pos, alias)).where(F.col(pos).isNotNull())
