"""Reports on rejected input and on search pages, which must agree with the jobs they describe."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from logloom.plans import ingest_jobs, message_reports


def test_rejects_and_their_summary_agree(spark, small_dir):
    datagrams = collections.Counter(r["error"] for r in ingest_jobs.quarantine_rejects(spark, small_dir).collect())
    parsed = ingest_jobs.parse_gelf_json(spark, small_dir)
    lines = collections.Counter(r["error"] for r in parsed.filter("error is not null").select("error").collect())
    summary = {(r["source"], r["error"]): r["rejects"]
               for r in ingest_jobs.reject_reason_summary(spark, small_dir).collect()}
    want = {("datagram", error): n for error, n in datagrams.items()} | {
        ("line", error): n for error, n in lines.items()}
    assert summary == want and datagrams and lines


def test_batch_stats_count_every_line(spark, small_dir):
    stats = {r["capture"]: r for r in ingest_jobs.ingest_batch_stats(spark, small_dir).collect()}
    lines = spark.read.parquet(f"{small_dir}/gelf_lines.parquet").groupBy("capture").count().collect()
    assert {c: r["offered"] for c, r in stats.items()} == {r["capture"]: r["count"] for r in lines}
    assert all(r["written"] + r["rejected"] == r["offered"] and r["short"] == (r["rejected"] > 0)
               for r in stats.values())


def test_page_documents_are_those_of_the_page(spark, small_dir):
    page = message_reports.search_page_documents(spark, small_dir)
    documents = {r["id"]: r["document"] for r in message_reports.export_stored_documents(spark, small_dir).collect()}
    rows = page.select("id", "document").collect()
    assert rows and all(documents[r["id"]] == r["document"] for r in rows)
    assert page.select("rank").distinct().count() == page.agg(F.count("rank")).first()[0]
