"""The stored message record and the names the rest of the package uses."""

from __future__ import annotations

from pyspark.sql import types as T

# Message fields in stored order (partition columns day and batch come last).
MESSAGE_FIELDS = ("id", "version", "host", "short_message", "full_message", "timestamp",
                  "level", "facility", "file", "line", "extra")

# Keyword fields: one lowercased token holding the whole value.
KEYWORD_FIELDS = ("version", "host", "facility", "file")
# Analyzed text fields.
TEXT_FIELDS = ("short_message", "full_message")
# Integer fields.
NUMBER_FIELDS = ("level", "line")
# Fields a saved search or a field glob may name.
SEARCHABLE_FIELDS = ("version", "host", "short_message", "full_message", "timestamp",
                     "level", "facility", "file", "line", "extra")
# The catch-all field name used when search words name no field.
ALL_FIELD = "_all"

MESSAGE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("short_message", T.StringType()),
    T.StructField("full_message", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("facility", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.IntegerType()),
    T.StructField("extra", T.VariantType()),
])

DATAGRAM_SCHEMA = "payload binary, received_at timestamp, sender string"
JSON_LINE_SCHEMA = "line_id bigint, capture string, received_at timestamp, value string"

# Paging limits of the search service.
MAX_PER_PAGE = 100
MAX_RESULTS = 1000
