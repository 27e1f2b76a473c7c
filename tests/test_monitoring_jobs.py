"""Monitoring reports against their reference SQL and against plain search."""

from __future__ import annotations

import itertools

import pytest

from logloom.functions import analysis as A
from logloom.plans import monitoring_jobs as M
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (M.error_context, M.ERROR_CONTEXT_SQL),
    (M.silent_hosts, M.SILENT_HOSTS_SQL),
    (M.message_patterns, M.MESSAGE_PATTERNS_SQL),
    (M.storage_usage, M.STORAGE_USAGE_SQL),
    (M.daily_surges, M.DAILY_SURGES_SQL),
    (M.failure_precursors, M.FAILURE_PRECURSORS_SQL),
])
def test_report_matches_sql(spark, duck, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_repeated_words_need_their_own_positions(spark, duck, sf_dir):
    want = set()
    for id_, text in duck.execute("SELECT id, full_message FROM log_messages "
                                  "WHERE full_message ILIKE '%session%'").fetchall():
        tokens = A.analyze_text(text)
        ats = [i for i, t in enumerate(tokens) if t == "at"]
        if any(max(a, s - 1, b - 2) - min(a, s - 1, b - 2) <= 6
               for s in (i for i, t in enumerate(tokens) if t == "session")
               for a, b in itertools.permutations([i for i in ats if abs(i - s) < 12], 2)):
            want.add(id_)
    assert {r["id"] for r in M.proximity_repeated_words(spark, sf_dir).collect()} == want
