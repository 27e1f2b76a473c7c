"""The vocabulary index and the id directory against plain scans.

All words and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from logloom.functions import predicates as P
from logloom.operators import vocabulary as V
from logloom.operators.terms import build_term_table
from logloom.plans import message_reports as R
from tests.conftest import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def words(spark):
    rng = random.Random(5)
    made = {"".join(rng.choice("abé1") for _ in range(rng.choice([1, 2, 3, 4, 5, 11, 12, 13, 14, 30])))
            for _ in range(1500)}
    made |= {"connection", "conection", "timeout", "timeouts", "readtimeout", "err07", "err", "x.y-z"}
    table = spark.createDataFrame([("t", w) for w in sorted(made)], "field string, term string").cache()
    path = tempfile.mkdtemp(prefix="logloom-words-")
    V.write_vocabulary(table, path)
    return table, path


def terms(df):
    return sorted(r["term"] for r in df.collect())


def test_misspelt_words_are_found_as_by_a_scan(spark, words):
    table, path = words
    rng = random.Random(6)
    known = terms(table)
    asked = [rng.choice(known) for _ in range(6)] + ["a", "", "abababababab1", "é" * 30, "Conection"]
    for word in asked:
        for edits in (0, 1, 2):
            want = terms(table.filter(P.fuzzy("term", word, edits, text=False)))
            assert terms(V.fuzzy_terms(spark, path, "t", word, edits)) == want, (word, edits)


@pytest.mark.parametrize("pattern", ["*timeout*", "TIME*", "*out", "a?b*", "*", "?", "x.y*", "ab*1", "nothing*"])
def test_wildcards_fit_as_in_a_scan(spark, words, pattern):
    table, path = words
    assert terms(V.wildcard_terms(spark, path, "t", pattern)) == terms(table.filter(P.wildcard("term", pattern)))


@pytest.mark.parametrize("pattern", [
    "err[0-9]+", r"err\d*", "(time|read).*", "timeouts?", "timeout|err", "ab{2}a.*", "x\\.y-z", ".*out.?",
    "a+b+a+.*", r"\x61bab.*", "[^a]abab?.*", "conn?ection", "ERR07"])
def test_expressions_fit_as_in_a_scan(spark, words, pattern):
    table, path = words
    want = terms(table.filter(P.regex("term", pattern, text=False)))
    assert terms(V.regex_terms(spark, path, "t", pattern)) == want


def test_only_fitting_words_are_read():
    assert V.literal_grams(V.wildcard_runs("*timeout*")) == ["eou", "ime", "meo", "out", "tim"]
    assert V.literal_grams(V.regex_runs("err[0-9]+")) == ["err"]


def test_indexed_searches_match_sql(spark, duck, sf_dir):
    assert_same_rows(R.fuzzy_index_matches(spark, sf_dir), duck, R.FUZZY_TOKEN_MATCHES_SQL)
    assert_same_rows(R.pattern_index_matches(spark, sf_dir), duck, R.PATTERN_INDEX_MATCHES_SQL)


def batch(spark, numbers, text="x"):
    rows = [(f"id-{n}", dt.datetime(2024, 3, 1 + n % 4, 12), text) for n in numbers]
    return spark.createDataFrame(rows, "id string, timestamp timestamp, short_message string")


def test_postings_come_from_each_message_and_stay_with_its_day(spark):
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    rows = [(f"m{i}", days[i % 2], "b a b", f"a{i} a" if i % 3 else None) for i in range(60)]
    rows.append(("m0", days[0], "c b", ""))  # a second row with the same id
    messages = spark.createDataFrame(rows, "id string, day date, short_message string, full_message string")
    terms = build_term_table(messages.repartition(8))
    found = {(r["field"], r["term"], r["id"], r["day"]): r["positions"] for r in terms.collect()}
    assert len(found) == terms.count() == 60 * 2 + 1 + 40 * 2
    assert found["short_message", "b", "m1", days[1]] == [0, 2]
    assert found["short_message", "b", "m0", days[0]] == [0, 1, 2]
    assert found["full_message", "a", "m7", days[1]] == [1]
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")  # so that small partitions stay apart
    try:
        assert terms.select("day", F.spark_partition_id()).distinct().count() == len(days)
    finally:
        spark.conf.set(name, before)
