"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. Its result is written
as Parquet and read again, so a lost machine never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.llm.mixing import draw_mix
from logloom.llm.packing import pack_documents
from logloom.llm.queries import tokenizer_path
from logloom.llm.simhash import drop_near_copies
from logloom.llm.toxicity import drop_toxic, train_toxicity
from logloom.session import materialize
from logloom.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the network, trained on the labelled ones, does not call toxic."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, data_dir, "labels")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the sources' target shares, some of them repeated."""
    return draw_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
