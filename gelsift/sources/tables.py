"""Reading the raw tables of a screening data set.

A data set is a folder holding one Parquet dataset per table (``monomers``, ``polymers``,
``solvents``, ``experiments``, ``candidates``). Reads are lazy, so filters and column pruning
reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RUN_TABLES = ("experiments", "candidates")
LIBRARY_TABLES = ("monomers", "polymers", "solvents")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class RawTables:
    """The raw input tables of one data set."""

    monomers: DataFrame
    polymers: DataFrame
    solvents: DataFrame
    experiments: DataFrame
    candidates: DataFrame


def read_raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables(*(read_table(spark, root, t) for t in LIBRARY_TABLES + RUN_TABLES))
