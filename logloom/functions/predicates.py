"""Search predicates as boolean Columns.

Every predicate here is two-valued: a missing (null) field makes a leaf
false, never unknown, so ``~p`` matches exactly the rows ``p`` does not.
Leaves are written as ``field.isNotNull() & test`` where the test cannot be
null for a present value; that form stays eligible for Parquet pushdown.

Search words are analyzed on the driver with the same patterns the Column
analyzers use (:mod:`logloom.functions.analysis`), which turns them into
literal arrays that Catalyst folds into the plan. Token tests first check a
cheap ``contains`` on the lowercased text -- every token of a value is a
substring of its lowercased form -- so the regex tokenizer only runs on rows
that can match.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions import analysis as A
from logloom.functions.json_text import json_value


def _true() -> Column:
    return F.lit(True)


def _false() -> Column:
    return F.lit(False)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _safe(test: Column) -> Column:
    """Turn an unknown (null) test result into false."""
    return F.coalesce(test, _false())


# ------------------------------------------------------------------ basics

def ts_lit(value) -> Column:
    """A timestamp literal. Naive datetimes and strings without an offset are
    UTC wall-clock times, whatever the machine's local zone."""
    import datetime as _dt
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return F.lit(value.isoformat(sep=" ")).cast("timestamp")
    return F.lit(value).cast("timestamp")


def match_all() -> Column:
    """An empty or blank query: every row."""
    return _true()


def time_range(start=None, end=None, col="timestamp") -> Column:
    """``start <= col <= end``; either bound may be None (open)."""
    c = _col(col)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= ts_lit(start))
    if end is not None:
        cond = cond & (c <= ts_lit(end))
    return cond


def day_range(start=None, end=None, day_col="day") -> Column:
    """Partition filter implied by :func:`time_range` on the stored ``day``.

    Spark does not derive ``day`` bounds from a ``timestamp`` filter, so
    searches over the store add this to prune whole day folders.
    """
    c = _col(day_col)
    cond = _true()
    if start is not None:
        cond = cond & (c >= F.to_date(ts_lit(start)))
    if end is not None:
        cond = cond & (c <= F.to_date(ts_lit(end)))
    return cond


def value_range(col, gte=None, gt=None, lte=None, lt=None, eq=None) -> Column:
    """Equality or an open, closed or one-sided range; null never matches."""
    c = _col(col)
    cond = c.isNotNull()
    if eq is not None:
        cond = cond & (c == F.lit(eq))
    if gte is not None:
        cond = cond & (c >= F.lit(gte))
    if gt is not None:
        cond = cond & (c > F.lit(gt))
    if lte is not None:
        cond = cond & (c <= F.lit(lte))
    if lt is not None:
        cond = cond & (c < F.lit(lt))
    return cond


def has(col) -> Column:
    """Field presence: not null and, for strings, not empty."""
    c = _col(col)
    return c.isNotNull() & (c.cast("string") != F.lit(""))


def missing(col) -> Column:
    """The complement of :func:`has`."""
    return ~has(col)


# ---------------------------------------------------------------- keywords

def term(col, value: str, case_sensitive: bool = False) -> Column:
    """Whole-value keyword equality; case-insensitive unless ``case_sensitive``."""
    c = _col(col)
    if case_sensitive:
        return c.isNotNull() & (c == F.lit(value))
    return c.isNotNull() & (F.lower(c) == F.lit(value.lower()))


def keyword_prefix(col, prefix: str) -> Column:
    c = _col(col)
    return c.isNotNull() & F.lower(c).startswith(F.lit(prefix.lower()))


def term_range(col, gte=None, gt=None, lte=None, lt=None, text: bool = False) -> Column:
    """Lexicographic range on the keyword token, or on any text token.

    Bounds are lowercased; strings compare by code point (UTF-8 byte order).
    """
    def bounds(t: Column) -> Column:
        cond = _true()
        if gte is not None:
            cond = cond & (t >= F.lit(gte.lower()))
        if gt is not None:
            cond = cond & (t > F.lit(gt.lower()))
        if lte is not None:
            cond = cond & (t <= F.lit(lte.lower()))
        if lt is not None:
            cond = cond & (t < F.lit(lt.lower()))
        return cond

    c = _col(col)
    if not text:
        return c.isNotNull() & bounds(F.lower(c))
    return c.isNotNull() & _safe(F.exists(A.text_tokens(c), bounds))


# ------------------------------------------------------------- text tokens

def _contains_all(lowered: Column, tokens: Iterable[str]) -> Column:
    cond = _true()
    for t in tokens:
        cond = cond & lowered.contains(F.lit(t))
    return cond


def _contains_any(lowered: Column, tokens: Iterable[str]) -> Column:
    cond = _false()
    for t in tokens:
        cond = cond | lowered.contains(F.lit(t))
    return cond


def tokens_match(tokens_col: Column, words: Sequence[str], operator: str = "any") -> Column:
    """Membership test on a precomputed token array (no prefilter)."""
    words = A.distinct_in_order(list(words))
    if not words:
        return _false()
    if operator == "any":
        return _safe(F.arrays_overlap(tokens_col, _lit_array(words)))
    cond = tokens_col.isNotNull()
    for w in words:
        cond = cond & F.array_contains(tokens_col, F.lit(w))
    return _safe(cond)


def text_match(col, words: str | None, operator: str = "any",
               analyzer: Callable[[str], list[str]] = A.analyze_text,
               tokenizer: Callable[[Column], Column] = A.text_tokens) -> Column:
    """Token match on a text field.

    ``operator`` "any" needs one of the words' tokens, "all" every one, in any
    order. Blank words match every row; words that analyze to no token match
    none. A null field never matches.
    """
    if A.is_blank(words):
        return match_all()
    tokens = A.distinct_in_order(analyzer(words))
    if not tokens:
        return _false()
    c = _col(col)
    lowered = F.lower(c)
    pre = _contains_any(lowered, tokens) if operator == "any" else _contains_all(lowered, tokens)
    return c.isNotNull() & pre & tokens_match(tokenizer(c), tokens, operator)


def standard_match(col, words: str | None, operator: str = "any",
                   stop_words=A.ENGLISH_STOP_WORDS) -> Column:
    """Token match with the alternative (standard, stop-word) analyzer."""
    return text_match(col, words, operator,
                      analyzer=lambda w: A.analyze_standard(w, stop_words),
                      tokenizer=lambda c: A.standard_tokens(c, stop_words))


def phrase(col, words: str, analyzer=A.analyze_text, tokenizer=A.text_tokens) -> Column:
    """The words' tokens at consecutive positions, in order."""
    if A.is_blank(words):
        return match_all()
    tokens = analyzer(words)
    if not tokens:
        return _false()
    c = _col(col)
    pre = _contains_all(F.lower(c), set(tokens))
    joined = F.concat(F.lit(" "), F.array_join(tokenizer(c), " "), F.lit(" "))
    needle = " " + " ".join(tokens) + " "
    return c.isNotNull() & pre & _safe(joined.contains(F.lit(needle)))


def near(col, words: str, slop: int, analyzer=A.analyze_text, tokenizer=A.text_tokens) -> Column:
    """Proximity: positions ``p_i`` holding word ``i``, all distinct, with
    ``max(p_i - i) - min(p_i - i) <= slop``. Swapping two neighbours costs 2.
    """
    if A.is_blank(words):
        return match_all()
    tokens = analyzer(words)
    if not tokens:
        return _false()
    c = _col(col)
    pre = _contains_all(F.lower(c), set(tokens))
    return c.isNotNull() & pre & _safe(_positions_near(tokenizer(c), tokens, slop))


def _positions_near(toks: Column, words: list[str], slop: int) -> Column:
    """One pass over the text with a window that ends at offset ``e``: there,
    word ``i`` may stand from ``e - slop + i`` to ``e + i``.

    The pass counts the places that each word had up to the end of its window.
    A word takes the last of them; one that comes again in ``words`` leaves the
    later places to its later copies.
    """
    distinct = A.distinct_in_order(words)

    def places(word: str) -> Column:
        return F.filter(F.transform(toks, lambda t, p: F.when(t == word, p)), lambda p: p.isNotNull())

    def sweep(row: Column) -> Column:
        def step(state: Column, e: Column) -> Column:
            seen = [state[f"seen{i}"] + F.when(F.get(row["toks"], e + i) == w, 1).otherwise(0)
                    for i, w in enumerate(words)]
            fits = _true()
            for i, w in enumerate(words):
                copies = [j for j in range(i, len(words)) if words[j] == w]
                own = [seen[j] - later for later, j in enumerate(copies)]
                last = F.least(*own) if len(own) > 1 else own[0]
                place = F.get(row[f"places{distinct.index(w)}"], last - 1)
                fits = fits & F.coalesce(place >= e + (i - slop), _false())
            return F.struct((state["found"] | fits).alias("found"),
                            *(n.alias(f"seen{i}") for i, n in enumerate(seen)))

        start = F.struct(_false().alias("found"), *(F.lit(0).alias(f"seen{i}") for i in range(len(words))))
        ends = F.sequence(F.lit(1 - len(words)), F.size(row["toks"]) - 1)
        return F.aggregate(ends, start, step, lambda state: state["found"])

    # A list of one row gives the arrays a name, so that they are made once a text.
    row = F.struct(toks.alias("toks"), *(places(w).alias(f"places{i}") for i, w in enumerate(distinct)))
    return F.when(F.size(toks) >= len(words), F.transform(F.array(row), sweep)[0])


def glob_to_like(pattern: str) -> str:
    """``*`` / ``?`` wildcards as a LIKE pattern; every other character is literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def wildcard(col, pattern: str, text: bool = False) -> Column:
    """Whole-token wildcard match. The pattern is lowercased, not analyzed.

    For a keyword field the token is the lowercased value; for a text field
    any text token may match.
    """
    like = glob_to_like(pattern.lower())
    c = _col(col)
    if not text:
        return c.isNotNull() & F.lower(c).like(like)
    return c.isNotNull() & _safe(F.exists(A.text_tokens(c), lambda t: t.like(like)))


def regex(col, pattern: str, text: bool = True) -> Column:
    """A Java regular expression matching one whole token."""
    anchored = f"^(?:{pattern})$"
    c = _col(col)
    if not text:
        return c.isNotNull() & F.lower(c).rlike(anchored)
    return c.isNotNull() & _safe(F.exists(A.text_tokens(c), lambda t: t.rlike(anchored)))


def default_max_edits(word: str) -> int:
    """0 edits for words of up to 2 characters, 1 up to 5, else 2."""
    n = len(word)
    return 0 if n <= 2 else (1 if n <= 5 else 2)


def fuzzy(col, word: str, max_edits: int | None = None, text: bool = True) -> Column:
    """A token within ``max_edits`` Levenshtein edits of the lowercased word."""
    w = word.lower()
    k = default_max_edits(w) if max_edits is None else max_edits
    c = _col(col)
    if not text:
        return c.isNotNull() & (F.levenshtein(F.lower(c), F.lit(w), k) >= 0)
    return c.isNotNull() & _safe(F.exists(
        A.text_tokens(c), lambda t: F.levenshtein(t, F.lit(w), k) >= 0))


# ------------------------------------------------------------------- extra

def extra_value(key: str, json_col="extra") -> Column:
    """The top-level value under ``key`` of a JSON object, as a Variant.

    The column holds the object as text or as Variant; of a stored Variant only
    this key is read.
    A dot in ``key`` is part of the key, not a path step.
    """
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(json_value(json_col), f"$['{escaped}']", "variant")


def json_kind(type_name: Column) -> Column:
    """JSON type name from a Variant type name (``schema_of_variant``):
    string, integer, float, boolean, object, array or null.

    A number counts as an integer when it was written without fraction or
    exponent: Variant keeps such numbers as integers, and as decimals of
    more than 18 digits when they do not fit 64 bits.
    """
    t = type_name
    scale0 = t.rlike(r"^DECIMAL\(\d+,0\)$")
    digits = F.regexp_extract(t, r"^DECIMAL\((\d+),", 1)
    return (F.when(t == "VOID", "null")
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), "integer")
            .when(scale0 & (digits.try_cast("int") > 18), "integer")
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "float")
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .otherwise(F.lower(t)))


INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Decimals of more than 18 digits and no scale: integers too large for 64 bits.
WIDE_INTEGER_TYPE = r"^DECIMAL\((19|[2-9][0-9]),0\)$"


def is_integer_type(type_name: Column) -> Column:
    """Whether a Variant type name is that of an integral JSON number."""
    return type_name.isin(*INTEGER_TYPES) | type_name.rlike(WIDE_INTEGER_TYPE)


def is_number_type(type_name: Column) -> Column:
    """Whether a Variant type name is that of any JSON number."""
    return type_name.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")


def variant_kind(v: Column) -> Column:
    """JSON type name of a Variant (null when the Variant itself is missing)."""
    return json_kind(F.schema_of_variant(v))


def extra_integer(key: str, json_col="extra") -> Column:
    """The integer under ``key``, null unless it is an integral JSON number."""
    v = extra_value(key, json_col)
    return F.when(variant_kind(v) == "integer", F.try_variant_get(v, "$", "decimal(38,0)"))


def extra_number(key: str, json_col="extra") -> Column:
    """The number under ``key``, null unless it is a JSON number."""
    v = extra_value(key, json_col)
    return F.when(variant_kind(v).isin("integer", "float"), F.try_variant_get(v, "$", "double"))


def extra_string(key: str, json_col="extra") -> Column:
    v = extra_value(key, json_col)
    return F.when(variant_kind(v) == "string", F.try_variant_get(v, "$", "string"))


# -------------------------------------------------------------- combinators

def combine(must: Sequence[Column] = (), should: Sequence[Column] = (),
            must_not: Sequence[Column] = ()) -> Column:
    """Boolean query: all ``must``, no ``must_not``, and one ``should`` unless a
    ``must`` exists or ``should`` is empty. Leaves must be two-valued.
    """
    cond = _true()
    for m in must:
        cond = cond & m
    for n in must_not:
        cond = cond & ~n
    if should and not must:
        any_should = _false()
        for s in should:
            any_should = any_should | s
        cond = cond & any_should
    return cond


def across(field_glob: str, predicate: Callable[[str], Column], fields: Iterable[str]) -> Column:
    """OR of ``predicate(field)`` over every field name matching ``field_glob``."""
    chosen = [f for f in fields if fnmatch.fnmatchcase(f, field_glob)]
    cond = _false()
    for f in chosen:
        cond = cond | predicate(f)
    return cond


# ---------------------------------------------------------------- catch-all

CATCH_ALL_FIELDS = ("version", "host", "short_message", "full_message", "facility", "file",
                    "level", "line")


def any_field(words: str | None, operator: str = "any", extra_col: str | None = "extra") -> Column:
    """Search words that name no field, against the catch-all tokens.

    The words are analyzed with the standard pattern (no stop words). For
    "any", each field's tokens are tested separately (with a cheap substring
    prefilter) and the results ORed, which equals testing their union.
    """
    if A.is_blank(words):
        return match_all()
    tokens = A.distinct_in_order(A.analyze_standard(words))
    if not tokens:
        return _false()
    if operator != "any":
        return tokens_match(catch_all_column(extra_col), tokens, operator)
    cond = _false()
    for f in CATCH_ALL_FIELDS:
        c = F.col(f).cast("string")
        cond = cond | (c.isNotNull() & _contains_any(F.lower(c), tokens)
                       & tokens_match(A.standard_token_list(c), tokens, "any"))
    if extra_col:
        e = F.col(extra_col)
        leaves = F.flatten(F.transform(A.extra_leaf_values(e), lambda v: A.standard_token_list(v)))
        # No substring prefilter here: JSON escapes may hide a token in the raw text.
        cond = cond | (e.isNotNull() & tokens_match(leaves, tokens, "any"))
    return cond


def catch_all_column(extra_col: str | None = "extra", parsed: Column | None = None) -> Column:
    """The catch-all token set of a message row (distinct, ascending).
    ``parsed`` is the extra text already parsed as a Variant, if at hand."""
    return A.all_tokens(extra=A.extra_leaf_values(F.col(extra_col), parsed) if extra_col else None)
