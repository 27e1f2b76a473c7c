"""Lookups by message id: one id, or a whole table of asked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.sources.documents import to_documents


def get_message(df: DataFrame, msg_id: str) -> DataFrame:
    """The message with exactly this id (no rows for an unknown id).

    An equality filter on ``id``: Parquet statistics and the store's bloom
    filter on ``id`` skip row groups that cannot hold it.
    """
    return df.filter(F.col("id") == F.lit(msg_id))


def get_document(df: DataFrame, msg_id: str) -> DataFrame:
    """``id, document`` for exactly this id, rendered as the store keeps it."""
    return to_documents(get_message(df, msg_id))


def get_messages(df: DataFrame, lookups: DataFrame, asked_col: str = "msg_id",
                 columns=("host", "timestamp", "short_message")) -> DataFrame:
    """Every lookup row with ``found`` and the message's ``columns``.

    Ids compare exactly; a null or empty id is never found. The messages are
    first reduced to the asked ids (a semi join on the distinct asked ids),
    then joined back to every asking row, so repeated asks cost one probe.
    Adaptive execution turns either join into a broadcast once the reduced
    side has been measured small.
    """
    asked = (lookups.select(F.col(asked_col).alias("id"))
             .filter(F.col("id").isNotNull() & (F.col("id") != "")).distinct())
    hits = df.join(asked, "id", "left_semi").select(
        F.col("id").alias("_hit_id"), *columns)
    joined = lookups.join(hits, lookups[asked_col] == hits["_hit_id"], "left")
    return joined.select(
        *lookups.columns, F.col("_hit_id").isNotNull().alias("found"), *columns)
