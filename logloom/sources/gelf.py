"""Decoding GELF JSON records into stored messages.

``parse_gelf`` checks one JSON record and extracts the typed GELF fields with
the first reason it cannot be used; ``normalize_messages`` maps a good record
to the stored message; ``assign_ids`` gives each message its id. All of it is
JVM-side Variant and string work: ``try_parse_json`` never throws, so a bad
record becomes a reject row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.json_text import with_json_object
from logloom.functions.predicates import is_integer_type, is_number_type

GELF_STRING_FIELDS = ("version", "host", "short_message", "full_message", "facility", "file")
GELF_INTEGER_FIELDS = ("level", "line")
# Largest Unix second representable as a four-digit-year timestamp
# (9999-12-31T23:59:59Z).
MAX_UNIX_SECONDS = 253402300799

PARSED_COLUMNS = ("version", "host", "short_message", "full_message", "timestamp", "level",
                  "facility", "file", "line")


def clean_json_text(col: Column) -> Column:
    """Drop one leading byte-order mark, then surrounding white space."""
    no_bom = F.regexp_replace(col, "^\ufeff", "")
    return F.regexp_replace(no_bom, r"^\s+|\s+$", "")


GELF_FIELDS_STRUCT = ("struct<" + ", ".join(
    f"{n}:variant" for n in (*GELF_STRING_FIELDS, *GELF_INTEGER_FIELDS, "timestamp")) + ">")


def _type_col(name: str) -> str:
    return f"_type_{name}"


def with_field_types(df: DataFrame, gelf_col: str = "gelf",
                     names=(*GELF_STRING_FIELDS, *GELF_INTEGER_FIELDS, "timestamp")) -> DataFrame:
    """Add ``_f_<field>`` (each GELF field as a Variant, read from the object
    in one pass) and ``_type_<field>`` (its Variant type name: ``VOID`` for a
    JSON null, null when absent).

    The fields come out of a generator (``inline`` of a one-element array),
    so later filters on the checks stay above it instead of being rewritten
    into one copy of the field extraction per use -- which would copy
    a long ``full_message`` many times per row.
    """
    fields = F.try_variant_get(F.col(gelf_col), "$", GELF_FIELDS_STRUCT)
    staged = df.select("*", F.inline(F.array(fields)))
    staged = staged.select(*df.columns, *[F.col(n).alias(f"_f_{n}") for n in names])
    return staged.select("*", *[F.schema_of_variant(F.col(f"_f_{n}")).alias(_type_col(n))
                                for n in names])


def exact_seconds() -> Column:
    """The record's timestamp with all its digits, or null if it is no number."""
    return F.try_variant_get(F.col("_f_timestamp"), "$", "decimal(38,18)")


def gelf_error(text: Column, gelf: Column) -> Column:
    """The first reason a cleaned JSON text is not a usable GELF record, or null.

    ``empty``; ``bad_json`` unless one JSON object with no repeated key;
    ``bad_field`` for a string field that is not a string or a level/line
    that is not an integral number; ``bad_timestamp`` unless the timestamp
    is a number of seconds in 0..9999-12-31. Needs :func:`with_field_types`.
    """
    def present(name: str) -> Column:
        t = F.col(_type_col(name))
        return t.isNotNull() & (t != F.lit("VOID"))

    bad_field = F.lit(False)
    for name in GELF_STRING_FIELDS:
        bad_field = bad_field | (present(name) & (F.col(_type_col(name)) != "STRING"))
    for name in GELF_INTEGER_FIELDS:
        bad_field = bad_field | (present(name) & ~is_integer_type(F.col(_type_col(name))))
    seconds = exact_seconds()
    bad_ts = present("timestamp") & ~(
        is_number_type(F.col(_type_col("timestamp")))
        & seconds.isNotNull() & (seconds >= 0) & (seconds <= MAX_UNIX_SECONDS))
    return (F.when(text.isNull() | (text == ""), F.lit("empty"))
            .when(gelf.isNull(), F.lit("bad_json"))
            .when(bad_field, F.lit("bad_field"))
            .when(bad_ts, F.lit("bad_timestamp")))


def parse_gelf(df: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed GELF fields and an ``error`` column from a JSON text column.

    Output columns: ``keep``, the GELF fields as given (null when absent or
    JSON null; ``timestamp`` as decimal seconds; ``level``/``line`` as
    bigint), ``gelf`` (the parsed Variant, for the extra fields) and
    ``error`` (null for a good record). Field values are only meaningful
    where ``error`` is null.
    """
    text = clean_json_text(F.col(text_col))
    staged = with_json_object(df.select(*keep, text.alias("_text")), "_text", "gelf")
    staged = with_field_types(staged)
    checked = staged.withColumn("error", gelf_error(F.col("_text"), F.col("gelf")))
    v = F.col("gelf")

    def field(name: str) -> Column:
        return F.col(f"_f_{name}")

    def s(name: str) -> Column:
        return F.try_variant_get(field(name), "$", "string")

    return checked.select(
        *keep,
        s("version").alias("version"),
        s("host").alias("host"),
        s("short_message").alias("short_message"),
        s("full_message").alias("full_message"),
        # Cut to microseconds; a plain cast would round up into the next second.
        (F.floor(exact_seconds() * 1_000_000).cast("decimal(26,0)") / 1_000_000)
        .try_cast("decimal(20,6)").alias("timestamp"),
        F.try_variant_get(field("level"), "$", "bigint").alias("level"),
        s("facility").alias("facility"),
        s("file").alias("file"),
        F.try_variant_get(field("line"), "$", "bigint").alias("line"),
        v.alias("gelf"),
        F.col("error"),
    )


def split_rejects(df: DataFrame, error_col: str = "error") -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: rows without and with an error reason."""
    return df.filter(F.col(error_col).isNull()), df.filter(F.col(error_col).isNotNull())


def extra_fields(gelf: Column) -> Column:
    """The additional ``_key`` fields of a GELF object as one Variant object.

    Exactly one leading underscore is removed (a key that is only ``_`` is
    dropped); values keep their JSON types, nested values and JSON nulls
    included. Null when the record has no additional field.
    """
    as_map = F.try_variant_get(gelf, "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, _: k.startswith("_") & (k != F.lit("_")))
    renamed = F.transform_keys(kept, lambda k, _: F.substring(k, 2, 1 << 30))
    return F.when(F.size(renamed) > 0, F.call_function("to_variant_object", renamed))


def event_time(seconds: Column, fallback: Column | None = None) -> Column:
    """GELF seconds to a timestamp, cutting any fraction toward zero.

    When the record has no time, ``fallback`` (the arrival time) cut to the
    second is used, else 1970-01-01.
    """
    whole = F.timestamp_seconds(seconds.cast("decimal(38,6)").cast("bigint"))
    if fallback is None:
        fallback = F.lit(0).cast("timestamp")
    else:
        fallback = F.date_trunc("second", fallback)
    return F.when(seconds.isNotNull(), whole).otherwise(fallback)


def omit_empty(df: DataFrame) -> DataFrame:
    """Empty ``full_message``, ``facility`` and ``file`` become absent (null);
    ``version``, ``host`` and ``short_message`` are always present, if only as
    ``""``."""
    out = df
    for name in ("full_message", "facility", "file"):
        if name in df.columns:
            out = out.withColumn(name, F.when(F.col(name) != F.lit(""), F.col(name)))
    for name in ("version", "host", "short_message"):
        if name in df.columns:
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit("")))
    return out


def normalize_messages(parsed: DataFrame, received_col: str | None = "received_at",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored message columns from good :func:`parse_gelf` rows (no id yet).

    ``version``, ``host`` and ``short_message`` are always strings (``""`` when
    absent); empty ``full_message``, ``facility`` and ``file`` become null;
    ``level`` and ``line`` stay null when absent and 0 when 0; ``extra`` holds
    the additional fields; ``day`` is the UTC date of ``timestamp``.
    """
    fallback = F.col(received_col) if received_col else None
    ts = event_time(F.col("timestamp"), fallback)

    def nonempty(name: str) -> Column:
        return F.when(F.col(name) != F.lit(""), F.col(name))

    return parsed.select(
        *keep,
        F.coalesce(F.col("version"), F.lit("")).alias("version"),
        F.coalesce(F.col("host"), F.lit("")).alias("host"),
        F.coalesce(F.col("short_message"), F.lit("")).alias("short_message"),
        nonempty("full_message").alias("full_message"),
        ts.alias("timestamp"),
        F.col("level").try_cast("int").alias("level"),
        nonempty("facility").alias("facility"),
        nonempty("file").alias("file"),
        F.col("line").try_cast("int").alias("line"),
        extra_fields(F.col("gelf")).alias("extra"),
    ).withColumn("day", F.to_date("timestamp"))


def keyed_id(*key_cols, namespace: str = "logloom") -> Column:
    """A repeatable message id from a source key.

    The id is laid out like a UUID with version nibble 8 (name-based, custom),
    so it can never equal a random (version 4) id already in a store, and two
    different keys collide only if SHA-256 does.
    """
    parts = [F.lit(namespace)] + [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in key_cols]
    h = F.sha2(F.concat_ws("\u001f", *parts), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("8"), F.substring(h, 14, 3)),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def assign_ids(df: DataFrame, key_cols: tuple[str, ...] | list[str] | None = None,
               namespace: str = "logloom", id_col: str = "id") -> DataFrame:
    """Give every row a unique message id; equal payloads stay separate rows.

    With ``key_cols`` (a unique source key) the id is repeatable across runs;
    without, it is a fresh random UUID.
    """
    new_id = keyed_id(*key_cols, namespace=namespace) if key_cols else F.uuid()
    return df.withColumn(id_col, new_id)
