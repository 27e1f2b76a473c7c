"""Streaming jobs over captured JSON lines, run to completion on a table.

Each job reads ``gelf_lines.parquet`` of ``data_dir`` as a file stream, runs
the standing query until the input is drained (``availableNow``), and
returns what the query wrote. Checkpoints and outputs go to a fresh folder
under the shared checkpoint folder (or ``out_dir``); running the same job
again on the same folder resumes from its checkpoint without double
counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import requests as RQ
from logloom.session import scratch_dir
from logloom.sources.store import read_messages
from logloom.sources.tables import read_table
from logloom.streaming import ingest as SI
from logloom.streaming import monitors as SM

# A pattern, since a stream accepts a single file only as the match of one.
LINES_TABLE = "gelf_lines.parqu?t"
MESSAGE_COLUMNS = ("id", "source_line", "version", "host", "short_message", "full_message",
                   "timestamp", "level", "facility", "file", "line", "extra", "day")


def _lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.stream_gelf_lines(spark, f"{data_dir.rstrip('/')}/{LINES_TABLE}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_json_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream JSON-lines captures into a store; returns the stored messages."""
    base = out_dir or scratch_dir(spark, "stream-lines")
    _run(SI.start_line_ingest(_lines_stream(spark, data_dir), f"{base}/messages",
                              f"{base}/rejects", f"{base}/checkpoint", f"{base}/stats",
                              available_now=True))
    return read_messages(spark, f"{base}/messages").select(*MESSAGE_COLUMNS)


def stream_saved_search_counts(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """``request_id, matches``: standing saved searches over streamed lines."""
    base = out_dir or scratch_dir(spark, "stream-search-counts")
    requests = RQ.normalize_requests(read_table(spark, data_dir, "search_requests")).cache()
    _run(SM.start_saved_search_counts(_lines_stream(spark, data_dir), requests, f"{base}/counts",
                                      f"{base}/checkpoint", available_now=True))
    return SM.saved_search_counts(spark, f"{base}/counts", requests)


def stream_ingest_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``hour_start, offered, written, rejected`` per hour of arrival."""
    base = out_dir or scratch_dir(spark, "stream-stats")
    _run(SM.start_ingest_stats(_lines_stream(spark, data_dir), f"{base}/hourly",
                               f"{base}/checkpoint", available_now=True))
    return SM.ingest_stats(spark, f"{base}/hourly")


def stream_term_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``field, term, source_line, day, positions`` indexed per micro-batch."""
    base = out_dir or scratch_dir(spark, "stream-terms")
    _run(SM.start_term_index(_lines_stream(spark, data_dir), f"{base}/terms",
                             f"{base}/checkpoint", available_now=True))
    return SM.term_index(spark, f"{base}/terms")
