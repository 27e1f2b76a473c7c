"""Decoding GELF records and datagrams on small hand-built inputs.

All payloads and log lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import random
import zlib

from pyspark.sql import functions as F

from logloom.functions import analysis as A
from logloom.sources import gelf as G

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def parse_rows(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    return {r["line_id"]: r for r in G.parse_gelf(df, "value", keep=("line_id",)).collect()}


def test_parse_errors_in_order_of_precedence(spark):
    values = [
        "",                                        # empty
        "  \r\n",                                  # empty after trimming
        '{"host": "a", "host": "b"}',              # repeated key
        "[1, 2]",                                  # not an object
        '{"short_message": "x"',                   # truncated
        '{"host": 5}',                             # bad_field
        '{"level": "3"}',                          # bad_field
        '{"level": 2.5}',                          # bad_field
        '{"timestamp": "yesterday"}',              # bad_timestamp
        '{"timestamp": 1704067207000000}',         # microseconds: bad_timestamp
        '\ufeff  {"host": "h", "timestamp": 1704067207.999, "level": 0} \r',
        '{"host": null, "level": null}',           # nulls count as absent
    ]
    got = parse_rows(spark, values)
    errors = [got[i]["error"] for i in range(len(values))]
    assert errors == ["empty", "empty", "bad_json", "bad_json", "bad_json", "bad_field",
                      "bad_field", "bad_field", "bad_timestamp", "bad_timestamp", None, None]
    assert got[10]["host"] == "h" and got[10]["level"] == 0
    assert str(got[10]["timestamp"]) == "1704067207.999000"


def test_normalize_rules(spark):
    rows = [
        (1, '{"host": "h", "short_message": "s", "timestamp": 1704067207.999, "level": 0,'
            ' "facility": "", "_user_id": 7, "_": 1, "__x": {"a": [1, null]}, "_n": null}'),
        (2, '{"version": "1.1"}'),
    ]
    df = spark.createDataFrame(
        [(i, v, T0) for i, v in rows], "line_id long, value string, received_at timestamp")
    parsed = G.parse_gelf(df, "value", keep=("line_id", "received_at"))
    out = {r["line_id"]: r for r in G.normalize_messages(parsed, "received_at", keep=("line_id",))
           .withColumn("extra_json", F.to_json("extra")).collect()}
    one, two = out[1], out[2]
    assert one["timestamp"] == dt.datetime(2024, 1, 1, 0, 0, 7)
    assert one["level"] == 0 and one["facility"] is None and one["full_message"] is None
    assert json.loads(one["extra_json"]) == {"user_id": 7, "_x": {"a": [1, None]}, "n": None}
    assert two["host"] == "" and two["short_message"] == "" and two["level"] is None
    assert two["timestamp"] == T0 and two["extra"] is None
    assert two["day"] == T0.date()


def test_keyed_ids_are_repeatable_and_distinct(spark):
    df = spark.createDataFrame([(i, "same payload") for i in range(50)], "line_id long, value string")
    a = {r["line_id"]: r["id"] for r in G.assign_ids(df, ("line_id",)).collect()}
    b = {r["line_id"]: r["id"] for r in G.assign_ids(df, ("line_id",)).collect()}
    assert a == b and len(set(a.values())) == 50
    assert all(v[14] == "8" for v in a.values())


def chunked(msg_id: bytes, body: bytes, count: int):
    size = -(-len(body) // count)
    return [bytes([0x1E, 0x0F]) + msg_id + bytes([i, count]) + body[i * size:(i + 1) * size]
            for i in range(count)]


def test_only_one_json_object_is_a_record(spark):
    texts = {
        '{"host":"a"}\n': None, '{"host":"a"} {"host":"b"}': "bad_json", '{"host":"a"}x}': "bad_json",
        '{"host":"a"}],[{"b":1}': "bad_json", '{"host":"a"},{"b":1}': "bad_json",
        '{"host":"a","host":"b"}': "bad_json", '{"_x":{"b":1,"b":2}}': None, '[{"host":"a"}]': "bad_json",
        '{"_x":[{"b":1} ]}': None, "": "empty", '{"timestamp":1704067207.9999999}': None,
    }
    rows = G.parse_gelf(spark.createDataFrame([(t,) for t in texts], "value string"),
                        keep=("value",))
    found = {r["value"]: r for r in rows.drop("gelf").collect()}
    assert {t: r["error"] for t, r in found.items()} == texts
    good = G.normalize_messages(rows.filter("value like '%999%'"), None)
    assert good.select(F.date_format("timestamp", "ss")).first()[0] == "07"


def test_long_tokens_do_not_exhaust_the_matcher(spark):
    texts = ["a1" * 15_000, "a.b:c'" * 5_000 + "d", "x_" * 15_000]
    table = spark.createDataFrame([(t, json.dumps({"k": t + '"' * 9_000})) for t in texts],
                                  "text string, extra string")
    for row in table.select("text", A.standard_token_list("text").alias("tokens"),
                            A.extra_leaf_values("extra").alias("leaves")).collect():
        assert row["tokens"] == A.analyze_standard(row["text"])
        assert row["leaves"] == [row["text"] + '"' * 9_000]


def test_records_without_text_are_empty(spark):
    rows = spark.createDataFrame([(None,), (" \r\n",)], "value string")
    assert [r["error"] for r in G.parse_gelf(rows).collect()] == ["empty", "empty"]
