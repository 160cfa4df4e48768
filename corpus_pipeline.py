"""Prepare a training corpus: from raw documents to compressed token files.

Each stage takes (spark, docs, root) and returns a DataFrame; all but the last return documents
with the columns they came with, to which mixing adds the place in training; a column of that name is
replaced. ``root`` is the folder with the other tables.

No stage fails on nulls, empty or very long texts, repeated rows or an empty table, which stays
empty. Null and empty texts count as texts without words: no stage takes them for toxic or for a
leak, all of them are copies of each other, and they are mixed and written like others. Rows
without a doc_id can't be told apart, so the stages that drop copies and leaks keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gelsift.llm.decontamination import drop_leaks
from gelsift.llm.mixing import mixed_documents
from gelsift.llm.simhash import drop_near_copies
from gelsift.llm.token_files import tokenize_to_files
from gelsift.llm.toxicity import drop_toxic, fit_toxicity
from gelsift.session import stored
from gelsift.sources.tables import read_table

#: Column with a document's place in training, from 0 to 1.
POSITION = "mix_position"


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a model trained on ``labels`` finds toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, root, "labels")))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group with linked SimHash fingerprints."""
    return drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain items of ``benchmark``."""
    return drop_leaks(docs, read_table(spark, root, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source to its target weight; a document stands there as often as it is taken."""
    return mixed_documents(docs.drop(POSITION), position=POSITION)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the documents to token files in training order and list what the files hold."""
    return tokenize_to_files(docs, order=(POSITION, "doc_id"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("token files", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage reads what the one before has written."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
