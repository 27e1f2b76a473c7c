"""Standing queries over an ingest stream: counts, stats and the term index.

Each micro-batch's contribution is written by ``foreachBatch`` under its own
``micro_batch`` partition with dynamic overwrite, so a replayed micro-batch
replaces its earlier contribution and nothing is counted twice. Running
totals are the sum of the per-batch contributions, which keeps every write
proportional to its micro-batch rather than to the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators import requests as RQ
from logloom.operators.terms import build_term_table
from logloom.session import scratch_scope
from logloom.sources import ingest as I
from logloom.streaming.ingest import DEFAULT_TRIGGER, _start


def _write_delta(df: DataFrame, path: str, batch_id: int, partition_cols=()) -> None:
    (df.withColumn("micro_batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, "micro_batch").parquet(path))


def start_saved_search_counts(lines: DataFrame, requests: DataFrame, out_path: str,
                              checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                              available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Keep per-request match counts of streamed messages up to date.

    ``requests`` are normalized saved searches (a static table). Each
    micro-batch writes its per-request match counts; read the running totals
    with :func:`saved_search_counts`.
    """

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        # Intermediate tables of this micro-batch are removed once it is written.
        with scratch_scope(batch_df.sparkSession):
            parsed = I.decode_json_lines(batch_df)
            messages = I.line_messages(parsed)
            counts = RQ.search_totals(messages, requests).filter("total > 0").select(
                "request_id", F.col("total").alias("matches"))
            _write_delta(counts, out_path, batch_id)

    return _start(lines, handle, checkpoint, trigger, available_now, name)


def saved_search_counts(spark: SparkSession, out_path: str, requests: DataFrame) -> DataFrame:
    """``request_id, matches``: running totals, 0 for requests never matched."""
    deltas = spark.read.schema("request_id string, matches bigint, micro_batch bigint").parquet(out_path)
    totals = deltas.groupBy("request_id").agg(F.sum("matches").alias("matches"))
    return (requests.select("request_id").join(totals, "request_id", "left")
            .select("request_id", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")))


def start_ingest_stats(lines: DataFrame, out_path: str, checkpoint: str,
                       trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                       name: str | None = None) -> StreamingQuery:
    """Per hour of arrival: lines offered, written and rejected, one
    contribution per micro-batch (read them with :func:`ingest_stats`)."""

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        parsed = I.decode_json_lines(batch_df)
        hourly = parsed.groupBy(F.date_trunc("hour", "received_at").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("offered"),
            F.count_if(F.col("error").isNull()).alias("written"))
        _write_delta(hourly, out_path, batch_id)

    return _start(lines, handle, checkpoint, trigger, available_now, name)


def ingest_stats(spark: SparkSession, out_path: str) -> DataFrame:
    """``hour_start, offered, written, rejected`` summed over micro-batches."""
    deltas = spark.read.schema(
        "hour_start timestamp, offered bigint, written bigint, micro_batch bigint").parquet(out_path)
    return (deltas.groupBy("hour_start")
            .agg(F.sum("offered").alias("offered"), F.sum("written").alias("written"))
            .withColumn("rejected", F.col("offered") - F.col("written")))


def start_term_index(lines: DataFrame, out_path: str, checkpoint: str,
                     trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                     name: str | None = None) -> StreamingQuery:
    """Index each micro-batch of ingested lines as it arrives; postings are
    keyed by ``source_line`` and partitioned by field, day and micro-batch."""

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        messages = I.line_messages(I.decode_json_lines(batch_df))
        terms = build_term_table(messages, id_col="source_line")
        _write_delta(terms, out_path, batch_id, partition_cols=("field", "day"))

    return _start(lines, handle, checkpoint, trigger, available_now, name)


def term_index(spark: SparkSession, out_path: str) -> DataFrame:
    """``field, term, source_line, day, positions`` from a streamed index."""
    return (spark.read.schema("term string, source_line bigint, positions array<int>, "
                              "field string, day date, micro_batch bigint").parquet(out_path)
            .select("field", "term", "source_line", "day", "positions"))
