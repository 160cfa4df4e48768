"""Labelled rows for training, and the split that keeps a fifth of them for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` rows that aren't held out: a fixed random choice by document id.

    The share to draw follows from a count, so tasks send no more rows than are wanted in all.
    """
    pool = rows.where("doc_id is not null").where(~held_out())
    share = most / max(pool.count(), 1)
    if share >= 1:
        return pool
    return pool.where(F.xxhash64("doc_id") / F.lit(2.0**63) < 2 * share - 1).orderBy("doc_id").limit(most)
