"""Stored messages as GELF datagrams again, to replay them or to move them elsewhere.

The counterpart of :mod:`logloom.sources.wire` and :mod:`logloom.sources.gelf`: what
those make of the datagrams is the stored message.
"""

from __future__ import annotations

import gzip

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.functions.json_text import with_json_object
from logloom.sources.wire import CHUNK_HEADER_BYTES, MAX_CHUNKS

DATAGRAM_BYTES = 1420
BODY_BYTES = DATAGRAM_BYTES - CHUNK_HEADER_BYTES


def to_gelf(messages: DataFrame) -> DataFrame:
    """``id, gelf``: each message as one GELF JSON object.

    Empty texts and missing numbers are left out. The keys of ``extra`` get a ``_`` in front.
    """
    def text(name: str) -> Column:
        return F.when(F.col(name) != "", F.col(name)).alias(name)

    fields = F.to_json(F.struct("version", "host", "short_message", text("full_message"), text("facility"),
                                text("file"), "level", "line", F.unix_seconds("timestamp").alias("timestamp")))
    if dict(messages.dtypes)["extra"] == "variant":
        typed = messages.withColumn("_extra", F.col("extra"))
    else:
        typed = with_json_object(messages, "extra", "_extra")
    extra = F.try_variant_get("_extra", "$", "map<string,variant>")
    # As one more object, whose opening brace becomes a comma. A null in it stays.
    more = F.to_json(F.transform_keys(extra, lambda k, _: F.concat(F.lit("_"), k)), {"ignoreNullFields": "false"})
    return typed.select("id", F.when(F.size(extra) > 0, F.concat(
        F.substring(fields, F.lit(1), F.length(fields) - 1), F.lit(","), F.substring(more, F.lit(2), F.length(more)))
    ).otherwise(fields).alias("gelf"))


@F.pandas_udf(T.BinaryType())
def _gzip(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: gzip.compress(text.encode(), mtime=0))


def compressed_messages(messages: DataFrame) -> DataFrame:
    """``id, number, body, chunks``: GELF text under gzip, and how many datagrams it takes.

    ``number`` differs for every message of one result; write it before it is used twice.
    """
    packed = to_gelf(messages).select("id", F.monotonically_increasing_id().alias("number"),
                                      _gzip("gelf").alias("body"))
    size = F.octet_length("body")
    return packed.withColumn("chunks", F.when(size <= DATAGRAM_BYTES, 1).otherwise(
        F.ceil(size / BODY_BYTES)).cast("int"))


def too_long(compressed: DataFrame) -> DataFrame:
    """``id, chunks`` of the messages that GELF can't carry, for want of chunk numbers."""
    return compressed.filter(F.col("chunks") > MAX_CHUNKS).select("id", "chunks")


def datagrams(compressed: DataFrame) -> DataFrame:
    """``id, sequence, payload``: the datagrams of all messages that are not :func:`too_long`."""
    def number(value: Column, digits: int) -> Column:
        return F.unhex(F.lpad(F.hex(value), digits, "0"))

    pieces = compressed.filter(F.col("chunks") <= MAX_CHUNKS).withColumn(
        "sequence", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    chunk = F.concat(F.unhex(F.lit("1E0F")), number(F.col("number"), 16), number(F.col("sequence"), 2),
                     number(F.col("chunks"), 2), F.substring("body", F.col("sequence") * BODY_BYTES + 1, F.lit(BODY_BYTES)))
    return pieces.select("id", "sequence", F.when(F.col("chunks") == 1, F.col("body")).otherwise(chunk).alias(
        "payload"))
