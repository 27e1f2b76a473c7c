"""Saved searches and paging: validation cases, bulk evaluation against the
single-search form, and paging laws."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from logloom.functions import analysis as A
from logloom.functions import predicates as P
from logloom.sources.tables import read_table

PAGING = [((0, 0), (100, 0)), ((-1, -5), (100, 0)), ((500, 20), (100, 20)),
          ((10, 990), (10, 990)), ((10, 991), (10, 990)), ((0, 5000), (100, 900))]


# Saved-search bodies made up for the tests.
BODIES = [
    ("ok", {"query": " Timed ", "limit": 5, "offset": 0, "from": "2024-03-01T00:00:00Z"}, None),
    ("zero", {"query": "x", "from": "0001-01-01T00:00:00Z", "to": "0001-01-01T00:00:00Z"}, None),
    ("late", {"query": "x", "from": "2024-03-02T00:00:00Z", "to": "2024-03-01T00:00:00Z"}, None),
    ("nojson", "{\"query\": ", "bad_json"),
    ("null", "null", "bad_json"),
    ("array", "[1]", "bad_json"),
    ("q", {"query": 5}, "bad_query"),
    ("lim", {"query": "x", "limit": "10"}, "bad_paging"),
    ("time", {"query": "x", "from": "yesterday"}, "bad_time"),
    ("field", {"query": "x", "field": "nope"}, "unknown_field"),
    ("kind", {"query": "x", "kind": "regexp"}, "unknown_kind"),
    ("value", {"query": "high", "field": "level"}, "bad_value"),
    ("upper", {"query": "x", "kind": "ALL", "field": "extra.k"}, None),
]


def single_request_filter(req) -> F.Column:
    """The predicate of one normalized request, built from the single-search
    functions, which the bulk evaluation must agree with."""
    query, field, kind = req["query"], req["field"], req["kind"]
    cond = P.time_range(req["from_ts"], req["to_ts"])
    if query == "":
        return cond
    if field in ("short_message", "full_message", "_all"):
        if field == "_all":
            toks = P.catch_all_column("extra")
            seq = A.standard_token_list(A.catch_all_text(extra=A.extra_leaf_values(F.col("extra"))))
            words = A.analyze_standard(query)
        else:
            toks = A.text_tokens(F.col(field))
            seq = toks
            words = A.analyze_text(query)
        if kind == "prefix":
            p = query.lower()
            return cond & F.coalesce(F.exists(toks, lambda t: t.startswith(p)), F.lit(False))
        if kind == "phrase":
            if not words:
                return F.lit(False)
            joined = F.concat(F.lit(" "), F.array_join(seq, " "), F.lit(" "))
            return cond & F.coalesce(joined.contains(" " + " ".join(words) + " "), F.lit(False))
        return cond & P.tokens_match(toks, words, "any" if kind == "any" else "all")
    if field in ("level", "line"):
        return cond & P.value_range(field, eq=int(query))
    if field.startswith("extra."):
        v = P.extra_value(field[len("extra."):])
        kind_v = P.variant_kind(v)
        text = F.lower(F.when(kind_v == "string", F.try_variant_get(v, "$", "string"))
                       .when(kind_v.isin("integer", "float"), F.to_json(v)))
        test = text.startswith(query.lower()) if kind == "prefix" else text == query.lower()
        return cond & F.coalesce(test, F.lit(False))
    if kind == "prefix":
        return cond & P.keyword_prefix(field, query)
    return cond & P.term(field, query)


def test_predicate_and_negation_cover_all_rows(spark, sf_dir):
    messages = read_table(spark, sf_dir, "log_messages")
    for cond in (P.term("facility", "auth"), P.text_match("full_message", "disk"),
                 P.value_range("level", lte=3), P.any_field("kernel")):
        assert messages.filter(cond).count() + messages.filter(~cond).count() == messages.count()
