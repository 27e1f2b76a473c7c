"""Laws that tie operators together, on the shared tables and on random text."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.functions import analysis as A
from logloom.functions import predicates as P
from logloom.operators import terms as TI
from logloom.sources.tables import read_table

ALPHABET = st.sampled_from(list("aAbB É's1-2 .:_'ジ　xY!?\t,;"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=24), min_size=1, max_size=20))
def test_word_analysis_matches_column_analysis(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", A.text_tokens("s").alias("t"), A.standard_token_list("s").alias("a")).collect()
    for r in rows:
        assert r["t"] == A.analyze_text(r["s"])
        assert r["a"] == A.analyze_standard(r["s"])


def test_index_search_equals_direct_search(spark, sf_dir):
    messages = read_table(spark, sf_dir, "log_messages")
    terms = TI.build_term_table(messages)
    for field, words, op in [("short_message", "Timed OUT", "all"), ("short_message", "disk memory", "any"),
                             ("full_message", "lease", "any"), ("full_message", "connection refused", "all")]:
        direct = {r["id"] for r in messages.filter(P.text_match(field, words, op)).select("id").collect()}
        indexed = {r["id"] for r in TI.search_indexed(terms, field, words, op).collect()}
        assert direct == indexed, (field, words, op)


def test_indexed_phrases_equal_direct_phrases(spark, sf_dir):
    messages = read_table(spark, sf_dir, "log_messages")
    for field, words in [("short_message", "connection timed out"), ("full_message", "timed out"),
                         ("short_message", "out connection"), ("full_message", "a a")]:
        terms = TI.build_term_table(messages, fields=(field,))
        direct = {r["id"] for r in messages.filter(P.phrase(field, words)).select("id").collect()}
        indexed = {r["id"] for r in TI.phrase_indexed(terms, field, words).collect()}
        assert direct == indexed, (field, words)
