"""Ingest jobs and reports over raw captures (``gelf_datagrams``, ``gelf_lines``).

The report jobs return lazy DataFrames; the two batch ingest jobs write a
store, a reject table and a stats table under a fresh folder in the shared
checkpoint folder (or under ``out_dir``) and return the written messages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import predicates as P
from logloom.operators import search as S
from logloom.operators import stats as ST
from logloom.session import scratch_dir
from logloom.sources import gelf as G
from logloom.sources import ingest as I
from logloom.sources import wire as W
from logloom.sources.store import read_messages
from logloom.sources.tables import read_table

DATAGRAMS = "gelf_datagrams"
LINES = "gelf_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES)


def _datagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DATAGRAMS)


# ------------------------------------------------------------- JSON lines

def parse_gelf_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id``, the typed GELF fields and ``error`` for every line."""
    parsed = G.parse_gelf(_lines(spark, data_dir), "value", keep=("line_id",))
    return parsed.select("line_id", *G.PARSED_COLUMNS, "error")


def normalize_gelf_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id`` and the stored message columns (no id) for every good line."""
    parsed = G.parse_gelf(_lines(spark, data_dir), "value", keep=("line_id", "received_at"))
    good = parsed.filter(F.col("error").isNull())
    return G.normalize_messages(good, "received_at", keep=("line_id",))


def extract_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, extra, extra_keys``: each good line's additional fields."""
    parsed = G.parse_gelf(_lines(spark, data_dir), "value", keep=("line_id",))
    extra = G.extra_fields(F.col("gelf"))
    return (parsed.filter(F.col("error").isNull())
            .select("line_id", extra.alias("extra"))
            .withColumn("extra_keys", F.coalesce(
                F.size(F.try_variant_get("extra", "$", "map<string,variant>")), F.lit(0))
                .cast("int")))


def assign_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, id``: a repeatable id per good line, keyed by its line id."""
    parsed = G.parse_gelf(_lines(spark, data_dir), "value", keep=("line_id",))
    good = parsed.filter(F.col("error").isNull()).select("line_id")
    return G.assign_ids(good, ("line_id",), namespace="gelf-lines").select("line_id", "id")


def ingest_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file: offered, written, rejected, short, first and last
    arrival. One aggregate over the parsed lines."""
    lines = _lines(spark, data_dir)
    parsed = G.parse_gelf(lines, "value", keep=("capture", "received_at"))
    return ST.capture_stats(parsed)


# -------------------------------------------------------------- datagrams

def reassemble_gelf_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sender, received_at, payload, chunks``: whole payloads."""
    return W.reassemble_chunks(_datagrams(spark, data_dir))


def inflate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sender, received_at, chunks, text, error``: whole payloads inflated."""
    inflated = W.decompress_payloads(W.reassemble_chunks(_datagrams(spark, data_dir)))
    return inflated.select("sender", "received_at", "chunks", "text", "error")


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sender, received_at, payload, error`` for every datagram input that
    ingest cannot turn into a message."""
    return I.datagram_rejects(_datagrams(spark, data_dir))


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source, error, rejects, first_seen, last_seen`` across both inputs."""
    datagram = I.datagram_rejects(_datagrams(spark, data_dir)).select(
        F.lit("datagram").alias("source"), "error", "received_at")
    parsed = I.decode_json_lines(_lines(spark, data_dir))
    line = parsed.filter(F.col("error").isNotNull()).select(
        F.lit("line").alias("source"), "error", "received_at")
    return ST.reject_summary(datagram.unionByName(line))


# ------------------------------------------------------------ batch jobs

def _job_dirs(spark: SparkSession, out_dir: str | None, purpose: str) -> tuple[str, str, str]:
    base = out_dir or scratch_dir(spark, purpose)
    return f"{base}/messages", f"{base}/rejects", f"{base}/stats"


def ingest_datagram_capture(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            batch: str | None = None) -> DataFrame:
    """Batch ingest of a datagram capture; returns the stored messages.

    Writes the store (``<out>/messages``, partitioned by day and batch), the
    rejects (``<out>/rejects``) and the batch counts (``<out>/stats``).
    """
    store, rejects, stats = _job_dirs(spark, out_dir, "ingest-datagrams")
    batch = batch or f"datagrams-{uuid.uuid4().hex[:12]}"
    I.ingest_datagrams(spark, _datagrams(spark, data_dir), store, rejects, batch, stats)
    return read_messages(spark, store).select(*I.MESSAGE_OUTPUT)


def ingest_json_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      batch: str | None = None) -> DataFrame:
    """Batch ingest of JSON-lines captures; returns the stored messages with
    their ``source_line``."""
    store, rejects, stats = _job_dirs(spark, out_dir, "ingest-lines")
    batch = batch or f"lines-{uuid.uuid4().hex[:12]}"
    I.ingest_json_lines(spark, _lines(spark, data_dir), store, rejects, batch, stats)
    return read_messages(spark, store).select("id", "source_line", *I.MESSAGE_OUTPUT[1:])


def ingested_store_search(spark: SparkSession, data_dir: str, words: str = "timed",
                          start="2024-03-10 00:00:00", end="2024-03-20 00:00:00",
                          limit: int = 10, offset: int = 0,
                          out_dir: str | None = None) -> DataFrame:
    """The main search over a store the JSON-lines ingest just wrote.

    Ingests ``gelf_lines`` as one batch, then searches the written store with
    the time bounds also applied to the ``day`` partition column, so whole
    day folders outside the range are never listed or read, and the page reads only
    the newest days that fill it. Columns as in
    :func:`logloom.operators.search.search`.
    """
    store, rejects, stats = _job_dirs(spark, out_dir, "store-search")
    I.ingest_json_lines(spark, _lines(spark, data_dir), store, rejects, "lines-0", stats)
    messages = read_messages(spark, store)
    return S.search_newest_days(messages, P.text_match("short_message", words), start, end, limit, offset)
