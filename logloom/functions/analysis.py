"""Text analysis: how field values and search words become tokens.

Three analyzers are used, and the same one is always applied to a field and
to the words searched in it:

* keyword  -- the whole value, lowercased (version, host, facility, file);
* text     -- message text: lowercase, drop a possessive ``'s``, then every
  maximal run of Unicode letters, marks and digits (short_message,
  full_message);
* standard -- word-shaped tokens that keep inner dots, apostrophes and
  colons (``example.org``, ``o'neil's``, ``3.14``) and underscores
  (``user_id``); used for the catch-all field and, minus English stop words,
  by the alternative text mapping.

Column versions run inside the JVM (``regexp_extract_all``); the Python
versions analyze literal search words with the same patterns.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.json_text import json_value

# Possessive 's after a letter, followed by a non-word character or the end.
POSSESSIVE_PATTERN = r"(?<=\p{L})'s(?![\p{L}\p{M}\p{N}])"
# One text token: a maximal run of letters, marks and digits.
TEXT_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# One standard token (catch-all and alternative analyzer). The quantifiers are
# possessive: they never give back what they took, so the matcher needs no
# stack, however long a token is.
STANDARD_TOKEN_PATTERN = (r"(?:\p{L}++(?:[.':]\p{L}++)*+|\p{N}++(?:[.,;']\p{N}++)*+"
                          r"|[_\p{M}]++)++")

# English stop words removed by the alternative analyzer.
ENGLISH_STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is",
    "it", "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there",
    "these", "they", "this", "to", "was", "will", "with",
)

_POSSESSIVE_RE = regex.compile(POSSESSIVE_PATTERN)
_TEXT_TOKEN_RE = regex.compile(TEXT_TOKEN_PATTERN)
_STANDARD_TOKEN_RE = regex.compile(STANDARD_TOKEN_PATTERN)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- columns

def keyword(col, case_sensitive: bool = False) -> Column:
    """The keyword token: the whole value, lowercased unless ``case_sensitive``."""
    c = _col(col)
    return c if case_sensitive else F.lower(c)


def text_tokens(col) -> Column:
    """Text tokens of a message field, in order, with repeats (null stays null)."""
    lowered = F.lower(_col(col))
    stripped = F.regexp_replace(lowered, POSSESSIVE_PATTERN, "")
    return F.regexp_extract_all(stripped, F.lit(TEXT_TOKEN_PATTERN), 0)


def standard_token_list(col) -> Column:
    """Standard tokens of a value, in order, with repeats (null stays null)."""
    return F.regexp_extract_all(F.lower(_col(col)), F.lit(STANDARD_TOKEN_PATTERN), 0)


def standard_tokens(col, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """The alternative text analyzer: standard tokens minus ``stop_words``."""
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else None
    tokens = standard_token_list(col)
    if stops is None:
        return tokens
    return F.filter(tokens, lambda t: ~F.array_contains(stops, t))


def extra_leaf_values(extra, parsed: Column | None = None) -> Column:
    """Every string, number or boolean leaf inside a JSON object, as text.

    ``extra`` holds the object as text or as Variant. Object keys are not
    values; JSON nulls give nothing. Arrays and nested objects are walked to any
    depth by one JVM-side pattern over the JSON text, so numbers keep the text
    they were written with. ``parsed`` (the object as a Variant) saves parsing
    the text again.
    """
    # Scanning left to right, each match consumes a whole key (ending in
    # ':'), a whole string value (in quotes) or a bare number / true /
    # false, so a match never starts inside a string.
    string = r"\"[^\"\\]*+(?:\\.[^\"\\]*+)*+\""
    leaf = (string + r"\s*:|" + string + r"|"
            r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false")
    text = _col(extra).cast("string")
    matches = F.filter(F.regexp_extract_all(text, F.lit(leaf), 0), lambda m: ~m.endswith(":"))

    def value(m: Column) -> Column:
        inner = F.substring(m, F.lit(2), F.length(m) - 2)
        # JSON unescaping, through from_json of a one-element array.
        unescaped = F.from_json(F.concat(F.lit("["), m, F.lit("]")), "array<string>")[0]
        return (F.when(~m.startswith('"'), m)
                .when(inner.contains("\\"), unescaped)
                .otherwise(inner))

    leaves = F.filter(F.transform(matches, value), lambda v: v.isNotNull() & (v != F.lit("")))
    # Text that is not JSON holds no leaves.
    valid = (json_value(extra) if parsed is None else parsed).isNotNull()
    return F.when(valid, leaves)


def catch_all_text(version="version", host="host", short_message="short_message",
                   full_message="full_message", facility="facility", file="file",
                   level="level", line="line", extra=None) -> Column:
    """Every catch-all value in order, joined by spaces.

    No standard token contains a space, so tokenizing the joined text gives
    exactly the tokens of the values one after another, with one regex pass.
    ``extra`` is an array Column of the extra leaf values, or None.
    """
    values = [_col(version), _col(host), _col(short_message), _col(full_message),
              _col(facility), _col(file), _col(level).cast("string"), _col(line).cast("string")]
    if extra is not None:
        values.append(F.concat_ws(" ", _col(extra)))
    return F.concat_ws(" ", *values)


def all_tokens(version="version", host="host", short_message="short_message",
               full_message="full_message", facility="facility", file="file",
               level="level", line="line", extra=None) -> Column:
    """Catch-all tokens: the distinct, ascending standard tokens of every value.

    ``extra`` is a Column holding the extra fields' leaf values as an array of
    strings (see :func:`extra_leaf_values`), or None.
    """
    text = catch_all_text(version, host, short_message, full_message, facility, file, level,
                          line, extra)
    return F.array_sort(F.array_distinct(standard_token_list(text)))


# ------------------------------------------------------------ search words

def analyze_text(words: str | None) -> list[str]:
    """Text tokens of literal search words, as :func:`text_tokens` gives them."""
    if words is None:
        return []
    stripped = _POSSESSIVE_RE.sub("", words.lower())
    return _TEXT_TOKEN_RE.findall(stripped)


def analyze_standard(words: str | None, stop_words=()) -> list[str]:
    """Standard tokens of literal search words, minus ``stop_words``."""
    if words is None:
        return []
    stops = set(stop_words)
    return [t for t in _STANDARD_TOKEN_RE.findall(words.lower()) if t not in stops]


def is_blank(words: str | None) -> bool:
    return words is None or words.strip() == ""


def distinct_in_order(tokens: list[str]) -> list[str]:
    seen: dict[str, None] = {}
    for t in tokens:
        seen.setdefault(t, None)
    return list(seen)
