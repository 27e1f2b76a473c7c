"""JSON objects held as text or as Variant."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def json_value(column: Column | str) -> Column:
    """The Variant in ``column``, which holds JSON text or is a Variant already.

    Spark knows the column's type when it plans the query and keeps one of the two
    branches, so that fields of a stored Variant are read without the rest of it.
    Text that is not JSON, or repeats a key, gives null.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.when(F.typeof(c) == "variant", c.cast("variant")).otherwise(F.try_parse_json(c.cast("string")))


@contextmanager
def _repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Parsers planned inside the block keep the last value of a repeated key.

    The setting belongs to the session, whose other queries are none of our business.
    """
    before = spark.conf.get(_REPEATED_KEYS, None)
    spark.conf.set(_REPEATED_KEYS, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_REPEATED_KEYS)
        else:
            spark.conf.set(_REPEATED_KEYS, before)


def with_json_object(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the Variant of ``text_col`` where that is exactly one
    JSON object, else null.

    White space around the object is fine; anything else before or after it is
    not. A key repeated at the top level makes the text no object, one repeated
    further down keeps its last value.

    The parser stops after the first value. Inside brackets, what follows the
    value is an error or a second element; a text could close the brackets
    itself, so one that might is parsed inside braces as well.
    """
    text, listed = F.col(text_col), F.col(f"_{out_col}_list")
    keys = F.json_object_keys(text)
    first = F.try_variant_get(listed, "$[0]", "variant")
    is_object: Column = F.schema_of_variant(first).startswith("OBJECT")
    with _repeated_keys(df.sparkSession):
        staged = df.withColumn(f"_{out_col}_list",
                               F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
        braced = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
        alone = (F.try_variant_get(listed, "$[1]", "variant").isNull()
                 & F.when(text.rlike(r"\}\s*\]"), braced.isNotNull()).otherwise(F.lit(True))
                 & (F.size(keys) == F.size(F.array_distinct(keys))))
        return staged.withColumn(out_col, F.when(is_object & alone, first)).drop(f"_{out_col}_list")
