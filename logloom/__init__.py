"""logloom: GELF log ingestion and search as Spark DataFrame jobs.

The package turns captured GELF traffic (UDP datagrams or JSON-lines files)
into a day-partitioned Parquet message store, and answers searches over that
store with plain DataFrame operators: term, phrase, proximity, wildcard,
regex, fuzzy, range and boolean predicates, newest-first paging with exact
totals, lookups by id, bulk evaluation of saved searches, a term index and
age-based retention.

Layout:

* ``functions`` -- Column-level building blocks: analyzers and predicates.
* ``sources``   -- reading and decoding inputs, and the message store.
* ``operators`` -- DataFrame-level operators: search, lookup, requests, terms,
  statistics.
* ``plans``     -- ready-made jobs over a folder of tables, one per report.
* ``streaming`` -- Structured Streaming ingest and standing queries.
"""

from logloom.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
