"""Report jobs over a stored message table (``log_messages``).

Each job takes ``(spark, data_dir, ...)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame; keyword arguments carry the
search parameters, with defaults that show a typical use. Jobs with several
parameter sets evaluate every set in one scan and tag rows with
``param_set``.

Where plain SQL can state the answer, a ``*_SQL`` constant beside the job
gives it (DuckDB dialect, over tables registered under their names); the
tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import analysis as A
from logloom.functions import predicates as P
from logloom.operators import search as S
from logloom.operators import stats as ST
from logloom.operators import terms as TI
from logloom.operators import text as TX
from logloom.operators import vocabulary as V
from logloom.operators.lookup import get_messages
from logloom.sources import store as ST_STORE
from logloom.sources.documents import from_documents, to_documents
from logloom.sources.tables import read_table
from logloom.schema import MESSAGE_FIELDS, TEXT_FIELDS
from logloom.session import scratch_dir

MESSAGES = "log_messages"

# ------------------------------------------------------- SQL building blocks
# DuckDB forms of the analyzers (RE2 supports the same Unicode classes).
_SQL_POSSESSIVE = r"(\p{L})''s([^\p{L}\p{M}\p{N}]|$)"
_SQL_TEXT_TOKEN = r"[\p{L}\p{M}\p{N}]+"
_SQL_STANDARD_TOKEN = r"(?:\p{L}+(?:[.'':]\p{L}+)*|\p{N}+(?:[.,;'']\p{N}+)*|[_\p{M}]+)+"


def _sql_text_tokens(col: str) -> str:
    return (f"regexp_extract_all(regexp_replace(lower({col}), '{_SQL_POSSESSIVE}', '\\1\\2', 'g'), "
            f"'{_SQL_TEXT_TOKEN}')")


def _sql_standard_tokens(col: str) -> str:
    return f"regexp_extract_all(lower({col}), '{_SQL_STANDARD_TOKEN}')"


def _sql_list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MESSAGES)


def _tagged(df: DataFrame, sets: list[tuple[str, Column]], columns=("id",)) -> DataFrame:
    """One row per (param_set, row) that satisfies the set's predicate, from
    a single scan."""
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in sets]))
    return (df.select(*columns, tags.alias("_tags"))
            .select(F.explode("_tags").alias("param_set"), *columns))


# ------------------------------------------------------------ token tables

def message_text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, field, tokens``: the text analyzer over short and full messages."""
    return TX.message_text_tokens(_messages(spark, data_dir))


MESSAGE_TEXT_TOKENS_SQL = f"""
SELECT id, 'short_message' AS field, {_sql_text_tokens('short_message')} AS tokens
FROM log_messages WHERE short_message IS NOT NULL
UNION ALL
SELECT id, 'full_message' AS field, {_sql_text_tokens('full_message')} AS tokens
FROM log_messages WHERE full_message IS NOT NULL
"""


def catch_all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, tokens``: each message's catch-all token set (every field value
    and every extra leaf value, standard analyzer, distinct and ascending)."""
    return TX.catch_all_tokens(_messages(spark, data_dir))


def standard_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, field, tokens``: the alternative analyzer (standard tokens minus
    English stop words) over short and full messages."""
    return TX.standard_field_tokens(_messages(spark, data_dir))


STANDARD_TOKENS_SQL = f"""
SELECT id, field, list_filter(tokens, lambda t: NOT list_contains({_sql_list(A.ENGLISH_STOP_WORDS)}, t)) AS tokens
FROM (
  SELECT id, 'short_message' AS field, {_sql_standard_tokens('short_message')} AS tokens
  FROM log_messages WHERE short_message IS NOT NULL
  UNION ALL
  SELECT id, 'full_message' AS field, {_sql_standard_tokens('full_message')} AS tokens
  FROM log_messages WHERE full_message IS NOT NULL)
"""


# ----------------------------------------------------------- token matches

def text_term_matches(spark: SparkSession, data_dir: str, words: str = "Échec TIMED",
                      field: str = "short_message") -> DataFrame:
    """``id`` of messages whose text field shares a token with the words."""
    return _messages(spark, data_dir).filter(P.text_match(field, words, "any")).select("id")


TEXT_TERM_MATCHES_SQL = f"""
SELECT id FROM log_messages
WHERE list_has_any({_sql_text_tokens('short_message')}, ['échec', 'timed'])
"""


def all_words_matches(spark: SparkSession, data_dir: str, words: str = "Connection out",
                      field: str = "short_message") -> DataFrame:
    """``id`` of messages whose text field holds every word's token."""
    return _messages(spark, data_dir).filter(P.text_match(field, words, "all")).select("id")


ALL_WORDS_MATCHES_SQL = f"""
SELECT id FROM log_messages
WHERE list_has_all({_sql_text_tokens('short_message')}, ['connection', 'out'])
"""


def any_field_matches(spark: SparkSession, data_dir: str, words: str = "user_id Kernel") -> DataFrame:
    """``id`` of messages whose catch-all tokens include any word token."""
    return _messages(spark, data_dir).filter(P.any_field(words)).select("id")


def phrase_matches(spark: SparkSession, data_dir: str, words: str = "Connection timed-out",
                   field: str = "short_message") -> DataFrame:
    """``id`` of messages with the words' tokens adjacent and in order."""
    return _messages(spark, data_dir).filter(P.phrase(field, words)).select("id")


PHRASE_MATCHES_SQL = f"""
SELECT id FROM log_messages
WHERE contains(' ' || array_to_string({_sql_text_tokens('short_message')}, ' ') || ' ',
               ' connection timed out ')
"""


def proximity_matches(spark: SparkSession, data_dir: str, words: str = "out connection",
                      field: str = "short_message", slop: int = 3) -> DataFrame:
    """``id`` of messages where the words occur within ``slop`` positions
    (a swap of two neighbours costs 2)."""
    return _messages(spark, data_dir).filter(P.near(field, words, slop)).select("id")


def stopword_text_matches(spark: SparkSession, data_dir: str, words: str = "the Timed out",
                          field: str = "short_message", operator: str = "all") -> DataFrame:
    """``id`` of messages matching the words under the alternative analyzer,
    which drops English stop words from both sides."""
    return _messages(spark, data_dir).filter(P.standard_match(field, words, operator)).select("id")


STOPWORD_TEXT_MATCHES_SQL = f"""
SELECT id FROM log_messages
WHERE list_has_all({_sql_standard_tokens('short_message')}, ['timed', 'out'])
"""


def field_glob_matches(spark: SparkSession, data_dir: str, field_glob: str = "*_message",
                       words: str = "Disk") -> DataFrame:
    """``id`` of messages where any field matching ``field_glob`` has the
    word's token."""
    cond = P.across(field_glob, lambda f: P.text_match(f, words, "any"), MESSAGE_FIELDS)
    return _messages(spark, data_dir).filter(cond).select("id")


FIELD_GLOB_MATCHES_SQL = f"""
SELECT id FROM log_messages
WHERE list_contains({_sql_text_tokens('short_message')}, 'disk')
   OR list_contains({_sql_text_tokens('full_message')}, 'disk')
"""


# ---------------------------------------------------- keyword-style matches

def host_keyword_matches(spark: SparkSession, data_dir: str, field: str = "host",
                         value: str = "EDGE-proxy-07.FRA1.corp.test") -> DataFrame:
    """``id`` of messages whose keyword field equals the value, ignoring case."""
    return _messages(spark, data_dir).filter(P.term(field, value)).select("id")


HOST_KEYWORD_MATCHES_SQL = """
SELECT id FROM log_messages WHERE lower(host) = lower('EDGE-proxy-07.FRA1.corp.test')
"""


def exact_keyword_matches(spark: SparkSession, data_dir: str, field: str = "facility",
                          value: str = "Kernel") -> DataFrame:
    """``id`` of messages whose field equals the value exactly (case counts)."""
    return _messages(spark, data_dir).filter(P.term(field, value, case_sensitive=True)).select("id")


EXACT_KEYWORD_MATCHES_SQL = """
SELECT id FROM log_messages WHERE facility = 'Kernel'
"""


def wildcard_matches(spark: SparkSession, data_dir: str,
                     host_pattern: str = "WEB-0?.*.corp.test",
                     text_pattern: str = "Request*") -> DataFrame:
    """``param_set, id``: ``host`` is a keyword wildcard on host, ``text`` a
    token wildcard on short_message."""
    sets = [("host", P.wildcard("host", host_pattern)),
            ("text", P.wildcard("short_message", text_pattern, text=True))]
    return _tagged(_messages(spark, data_dir), sets)


WILDCARD_MATCHES_SQL = f"""
SELECT 'host' AS param_set, id FROM log_messages WHERE lower(host) LIKE 'web-0_.%.corp.test' ESCAPE '\\'
UNION ALL
SELECT 'text' AS param_set, id FROM log_messages
WHERE len(list_filter({_sql_text_tokens('short_message')}, lambda t: starts_with(t, 'request'))) > 0
"""


def regex_token_matches(spark: SparkSession, data_dir: str, field: str = "short_message",
                        pattern: str = "err[0-9]+") -> DataFrame:
    """``id`` of messages with a token the regular expression matches whole."""
    return _messages(spark, data_dir).filter(P.regex(field, pattern)).select("id")


REGEX_TOKEN_MATCHES_SQL = f"""
SELECT id FROM log_messages
WHERE len(list_filter({_sql_text_tokens('short_message')}, lambda t: regexp_full_match(t, 'err[0-9]+'))) > 0
"""


def fuzzy_token_matches(spark: SparkSession, data_dir: str, word: str = "Conection",
                        field: str = "short_message", max_edits: int | None = None) -> DataFrame:
    """``id`` of messages with a token within ``max_edits`` edits of the word
    (default by word length: 0 up to 2 characters, 1 up to 5, else 2)."""
    return _messages(spark, data_dir).filter(P.fuzzy(field, word, max_edits)).select("id")


FUZZY_TOKEN_MATCHES_SQL = f"""
SELECT id FROM log_messages
WHERE len(list_filter({_sql_text_tokens('short_message')}, lambda t: levenshtein(t, 'conection') <= 2)) > 0
"""


def numeric_range_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """``param_set, id``: ``a`` level in [0, 3]; ``b`` line > 1000;
    ``c`` timestamp before 2024-03-01 UTC. Null never matches."""
    sets = [("a", P.value_range("level", gte=0, lte=3)),
            ("b", P.value_range("line", gt=1000)),
            ("c", P.time_range(None, None) & (F.col("timestamp") < P.ts_lit("2024-03-01 00:00:00")))]
    return _tagged(_messages(spark, data_dir), sets)


NUMERIC_RANGE_MATCHES_SQL = """
SELECT 'a' AS param_set, id FROM log_messages WHERE level >= 0 AND level <= 3
UNION ALL SELECT 'b', id FROM log_messages WHERE line > 1000
UNION ALL SELECT 'c', id FROM log_messages WHERE timestamp < TIMESTAMPTZ '2024-03-01 00:00:00+00'
"""


def token_range_matches(spark: SparkSession, data_dir: str, field: str = "host",
                        lower: str = "API", upper: str = "cache") -> DataFrame:
    """``id`` of messages whose keyword token t has lower <= t < upper."""
    return _messages(spark, data_dir).filter(P.term_range(field, gte=lower, lt=upper)).select("id")


TOKEN_RANGE_MATCHES_SQL = """
SELECT id FROM log_messages WHERE lower(host) >= 'api' AND lower(host) < 'cache'
"""


def field_presence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """``param_set, id``: ``has_file``, ``missing_facility``, ``has_full_message``."""
    sets = [("has_file", P.has("file")), ("missing_facility", P.missing("facility")),
            ("has_full_message", P.has("full_message"))]
    return _tagged(_messages(spark, data_dir), sets)


FIELD_PRESENCE_MATCHES_SQL = """
SELECT 'has_file' AS param_set, id FROM log_messages WHERE file IS NOT NULL AND file <> ''
UNION ALL SELECT 'missing_facility', id FROM log_messages WHERE facility IS NULL OR facility = ''
UNION ALL SELECT 'has_full_message', id FROM log_messages WHERE full_message IS NOT NULL AND full_message <> ''
"""


def boolean_query_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """``param_set, id`` for three boolean queries: ``a`` must token ``timed``
    and must-not facility ``kernel``; ``b`` only must-not level in [0, 5];
    ``c`` should tokens ``disk`` or ``memory``."""
    sets = [
        ("a", P.combine(must=[P.text_match("short_message", "timed")],
                        must_not=[P.term("facility", "kernel")])),
        ("b", P.combine(must_not=[P.value_range("level", gte=0, lte=5)])),
        ("c", P.combine(should=[P.text_match("short_message", "disk"),
                                P.text_match("short_message", "memory")])),
    ]
    return _tagged(_messages(spark, data_dir), sets)


BOOLEAN_QUERY_MATCHES_SQL = f"""
SELECT 'a' AS param_set, id FROM log_messages
WHERE coalesce(list_contains({_sql_text_tokens('short_message')}, 'timed'), false)
  AND NOT coalesce(lower(facility) = 'kernel', false)
UNION ALL
SELECT 'b', id FROM log_messages WHERE NOT coalesce(level >= 0 AND level <= 5, false)
UNION ALL
SELECT 'c', id FROM log_messages
WHERE coalesce(list_has_any({_sql_text_tokens('short_message')}, ['disk', 'memory']), false)
"""


def extra_field_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """``param_set, id``: ``k`` extra key ``k`` an integral number >= 90;
    ``status`` extra key ``http.status`` (one dotted key) the number 500."""
    sets = [("k", P.extra_integer("k") >= 90),
            ("status", P.extra_number("http.status") == 500)]
    sets = [(name, F.coalesce(cond, F.lit(False))) for name, cond in sets]
    return _tagged(_messages(spark, data_dir), sets)


EXTRA_FIELD_MATCHES_SQL = """
SELECT 'k' AS param_set, id FROM log_messages
WHERE json_valid(extra) AND json_type(extra) = 'OBJECT'
  AND json_type(extra, '$.k') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(extra, '$.k') AS HUGEINT) >= 90
UNION ALL
SELECT 'status', id FROM log_messages
WHERE json_valid(extra) AND json_type(extra) = 'OBJECT'
  AND json_type(extra, '$."http.status"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND CAST(json_extract(extra, '$."http.status"') AS DOUBLE) = 500
"""


# ----------------------------------------------------------------- search

# Check parameters of the main search.
SEARCH_WORDS = "Timed"
SEARCH_FROM = "2024-03-10 00:00:00"
SEARCH_TO = "2024-03-20 00:00:00"


def search_messages(spark: SparkSession, data_dir: str, words: str = SEARCH_WORDS,
                    field: str = "short_message", max_level: int | None = 3,
                    start=SEARCH_FROM, end=SEARCH_TO, limit: int = 5, offset: int = 5) -> DataFrame:
    """The main search: one newest-first page with the exact total.

    Columns ``rank, id, timestamp, host, level, short_message, total,
    page_limit, page_offset``.
    """
    where = P.text_match(field, words, "any")
    if max_level is not None:
        where = where & P.value_range("level", lte=max_level)
    return S.search(_messages(spark, data_dir), where, start, end, limit, offset)


SEARCH_MESSAGES_SQL = f"""
WITH m AS (
  SELECT id, timestamp, host, level, short_message FROM log_messages
  WHERE list_contains({_sql_text_tokens('short_message')}, 'timed') AND level <= 3
    AND timestamp BETWEEN TIMESTAMPTZ '2024-03-10 00:00:00+00' AND TIMESTAMPTZ '2024-03-20 00:00:00+00'),
r AS (SELECT *, row_number() OVER (ORDER BY timestamp DESC, id ASC) AS rank, count(*) OVER () AS total FROM m)
SELECT CAST(rank AS INTEGER) AS rank, id, timestamp, host, level, short_message, total,
       5 AS page_limit, 5 AS page_offset
FROM r WHERE rank > 5 AND rank <= 10
"""


def search_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``param_set, total, page_limit, page_offset, ids``: the search reply as
    one record, for ``a`` (words ``requestdone``, limit 0, offset 5000) and
    ``b`` (words ``zzqxv``, limit 10, offset 0)."""
    m = _messages(spark, data_dir)
    a = S.search_result(m, P.text_match("short_message", "requestdone"), limit=0, offset=5000)
    b = S.search_result(m, P.text_match("short_message", "zzqxv"), limit=10, offset=0)
    return (a.select(F.lit("a").alias("param_set"), "*")
            .unionByName(b.select(F.lit("b").alias("param_set"), "*")))


def export_search_pages(spark: SparkSession, data_dir: str, words: str = "ok",
                        field: str = "short_message") -> DataFrame:
    """``page, rank, id, timestamp``: every row reachable by paging (pages of
    100, at most 1000 rows) for a token search."""
    return S.reachable_pages(_messages(spark, data_dir), P.text_match(field, words, "any"))


EXPORT_SEARCH_PAGES_SQL = f"""
WITH r AS (
  SELECT id, timestamp, row_number() OVER (ORDER BY timestamp DESC, id ASC) AS rank
  FROM log_messages WHERE list_contains({_sql_text_tokens('short_message')}, 'ok'))
SELECT CAST((rank - 1) // 100 + 1 AS INTEGER) AS page, CAST(rank AS INTEGER) AS rank, id, timestamp
FROM r WHERE rank <= 1000
"""


def search_page_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, id, document``: the main search's page with each message's
    stored JSON document."""
    m = _messages(spark, data_dir)
    page = search_messages(spark, data_dir).select("rank", "id")
    docs = to_documents(m.join(page.select("id"), "id", "left_semi"))
    return page.join(docs, "id").select("rank", "id", "document")


def time_window_matches(spark: SparkSession, data_dir: str, start=SEARCH_FROM,
                        end=SEARCH_TO) -> DataFrame:
    """``id, timestamp, day`` of messages with start <= timestamp <= end."""
    return S.matching(_messages(spark, data_dir), None, start, end).select("id", "timestamp", "day")


TIME_WINDOW_MATCHES_SQL = """
SELECT id, timestamp, day FROM log_messages
WHERE timestamp BETWEEN TIMESTAMPTZ '2024-03-10 00:00:00+00' AND TIMESTAMPTZ '2024-03-20 00:00:00+00'
"""


# -------------------------------------------------------------- retention

def retained_messages(spark: SparkSession, data_dir: str,
                      now: dt.datetime = dt.datetime(2024, 3, 15, 12),
                      max_age: dt.timedelta = dt.timedelta(hours=240)) -> DataFrame:
    """``id, timestamp`` of messages a retention pass at ``now`` would keep."""
    return ST_STORE.retained(_messages(spark, data_dir), now, max_age).select("id", "timestamp")


RETAINED_MESSAGES_SQL = """
SELECT id, timestamp FROM log_messages WHERE timestamp >= TIMESTAMPTZ '2024-03-05 12:00:00+00'
"""


def expiry_preview(spark: SparkSession, data_dir: str,
                   now: dt.datetime = dt.datetime(2024, 3, 20),
                   max_age: dt.timedelta = dt.timedelta(hours=720)) -> DataFrame:
    """``day, expired, kept`` per stored day that has anything to expire."""
    return ST_STORE.expiry_by_day(_messages(spark, data_dir), now, max_age)


EXPIRY_PREVIEW_SQL = """
SELECT day, count(*) FILTER (WHERE timestamp < TIMESTAMPTZ '2024-02-19 00:00:00+00') AS expired,
       count(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2024-02-19 00:00:00+00') AS kept
FROM log_messages GROUP BY day
HAVING count(*) FILTER (WHERE timestamp < TIMESTAMPTZ '2024-02-19 00:00:00+00') > 0
"""


# --------------------------------------------------------- documents, ids

def export_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, document`` for every stored message."""
    return to_documents(_messages(spark, data_dir))


def dump_message_document(spark: SparkSession, data_dir: str,
                          msg_ids: tuple[str, ...] | None = None) -> DataFrame:
    """``id, document`` for each of ``msg_ids`` that exists (compared exactly);
    unknown ids give no row. By default: the table's first message in file
    order, and an id that does not exist."""
    m = _messages(spark, data_dir)
    if msg_ids is None:
        first = (m.select("id", F.monotonically_increasing_id().alias("_pos"))
                 .orderBy("_pos").limit(1).select("id"))
        wanted = first.unionByName(spark.createDataFrame([("no-such-id",)], "id string"))
    else:
        wanted = spark.createDataFrame([(i,) for i in msg_ids], "id string")
    return to_documents(m.join(wanted, "id", "left_semi"))


def lookup_messages_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lookup_id, msg_id, found, host, timestamp, short_message`` for every
    row of ``lookup_ids``."""
    lookups = read_table(spark, data_dir, "lookup_ids").select("lookup_id", "msg_id")
    return get_messages(_messages(spark, data_dir), lookups)


LOOKUP_MESSAGES_BY_ID_SQL = """
SELECT l.lookup_id, l.msg_id, m.id IS NOT NULL AS found, m.host, m.timestamp, m.short_message
FROM lookup_ids l LEFT JOIN log_messages m ON m.id = l.msg_id
"""


def retry_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``first_id, copies, ids, batches``: messages stored more than once."""
    return ST.duplicate_groups(_messages(spark, data_dir))


RETRY_DUPLICATE_GROUPS_SQL = """
SELECT min(id) AS first_id, count(*) AS copies, list_sort(list(id)) AS ids,
       list_sort(list(DISTINCT batch)) AS batches
FROM log_messages
GROUP BY version, host, short_message, full_message, timestamp, level, facility, file, line, extra, day
HAVING count(*) >= 2
"""


def extra_field_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """``field_key, json_type, messages, first_seen, last_seen`` over the
    stored extra objects."""
    return ST.extra_schema(_messages(spark, data_dir))


# ------------------------------------------------------------ term index

def build_term_index(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """``field, term, id, day, positions``: the postings of both text fields,
    written partitioned by day and field (to ``out_path``, or a fresh folder
    under the shared checkpoint folder); returns the written table."""
    terms = TI.build_term_table(_messages(spark, data_dir))
    out_path = out_path or scratch_dir(spark, "term-index")
    TI.write_term_table(terms, out_path)
    return spark.read.parquet(out_path).select("field", "term", "id", "day", "positions")


def search_term_index(spark: SparkSession, data_dir: str, words: str = "Timed OUT",
                      field: str = "full_message", operator: str = "all",
                      exclude: str | None = "lease") -> DataFrame:
    """``id`` of messages whose field has the words (and not ``exclude``),
    answered from the written term index."""
    terms = build_term_index(spark, data_dir)
    return TI.search_indexed(terms, field, words, operator, exclude)


SEARCH_TERM_INDEX_SQL = f"""
SELECT id FROM log_messages
WHERE list_has_all({_sql_text_tokens('full_message')}, ['timed', 'out'])
  AND NOT list_contains({_sql_text_tokens('full_message')}, 'lease')
"""


def fuzzy_index_matches(spark: SparkSession, data_dir: str, word: str = "Conection",
                        field: str = "short_message", max_edits: int | None = None) -> DataFrame:
    """``id`` of messages with a token within ``max_edits`` edits of the word; only the
    vocabulary is searched for it, then the postings of the words found."""
    postings, words = _indexed_vocabulary(spark, data_dir)
    return V.messages_with(postings, field, V.fuzzy_terms(spark, words, field, word, max_edits))


def pattern_index_matches(spark: SparkSession, data_dir: str, wildcard: str = "*timeout*",
                          regex: str = "err[0-9]+", field: str = "short_message") -> DataFrame:
    """``param_set, id``: messages with a token that fits the ``wildcard`` or the ``regex``,
    found by way of the vocabulary's runs of three characters."""
    postings, words = _indexed_vocabulary(spark, data_dir)
    found = {"wildcard": V.wildcard_terms(spark, words, field, wildcard),
             "regex": V.regex_terms(spark, words, field, regex)}
    matches = [V.messages_with(postings, field, terms).select(F.lit(name).alias("param_set"), "id")
               for name, terms in found.items()]
    return matches[0].unionByName(matches[1])


def _indexed_vocabulary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The written term index of the stored messages, and the folder of its vocabulary."""
    postings = build_term_index(spark, data_dir)
    words = scratch_dir(spark, "vocabulary")
    V.write_vocabulary(postings, words)
    return postings, words


PATTERN_INDEX_MATCHES_SQL = f"""
SELECT 'wildcard' AS param_set, id FROM log_messages
WHERE len(list_filter({_sql_text_tokens('short_message')}, lambda t: t LIKE '%timeout%')) > 0
UNION ALL
SELECT 'regex', id FROM log_messages
WHERE len(list_filter({_sql_text_tokens('short_message')}, lambda t: regexp_full_match(t, 'err[0-9]+'))) > 0
"""


def index_phrase_matches(spark: SparkSession, data_dir: str,
                         words: str = "Connection timed-out",
                         field: str = "short_message") -> DataFrame:
    """``id`` of messages with the words' tokens adjacent and in order,
    answered from the written index's positions instead of the text."""
    terms = build_term_index(spark, data_dir)
    return TI.phrase_indexed(terms, field, words)


INDEX_PHRASE_MATCHES_SQL = PHRASE_MATCHES_SQL


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """``field, distinct_terms``: estimated distinct tokens of short_message,
    full_message (text analyzer) and ``_all`` (catch-all)."""
    m = _messages(spark, data_dir)
    text = TX.message_text_tokens(m, TEXT_FIELDS)
    catch_all = TX.catch_all_tokens(m).select(F.lit("_all").alias("field"), "tokens")
    return TI.vocabulary_size(text.select("field", "tokens").unionByName(catch_all))


def load_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed messages decoded from the stored JSON documents of
    ``log_documents``; documents that fail to decode are skipped."""
    return from_documents(read_table(spark, data_dir, "log_documents"))


SEARCH_RESULT_SUMMARY_SQL = f"""
WITH a AS (
  SELECT id, row_number() OVER (ORDER BY timestamp DESC, id ASC) AS rank FROM log_messages
  WHERE list_contains({_sql_text_tokens('short_message')}, 'requestdone')),
b AS (
  SELECT id, row_number() OVER (ORDER BY timestamp DESC, id ASC) AS rank FROM log_messages
  WHERE list_contains({_sql_text_tokens('short_message')}, 'zzqxv'))
SELECT 'a' AS param_set, (SELECT count(*) FROM a) AS total, 100 AS page_limit, 900 AS page_offset,
       coalesce((SELECT list(id ORDER BY rank) FROM a WHERE rank > 900 AND rank <= 1000), []) AS ids
UNION ALL
SELECT 'b', (SELECT count(*) FROM b), 10, 0,
       coalesce((SELECT list(id ORDER BY rank) FROM b WHERE rank <= 10), [])
"""

EXTRA_FIELD_SCHEMA_SQL = """
WITH objs AS (
  SELECT extra, timestamp FROM log_messages
  WHERE extra IS NOT NULL AND json_valid(extra) AND json_type(extra) = 'OBJECT'),
entries AS (
  SELECT unnest(json_keys(extra)) AS field_key, extra, timestamp FROM objs),
typed AS (
  SELECT field_key, timestamp,
         CASE json_type(extra, '$."' || replace(field_key, '"', '\\"') || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
           WHEN 'HUGEINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
         END AS json_type
  FROM entries)
SELECT field_key, json_type, count(*) AS messages, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen
FROM typed GROUP BY field_key, json_type
"""

BUILD_TERM_INDEX_SQL = f"""
WITH t AS (
  SELECT id, day, 'short_message' AS field, {_sql_text_tokens('short_message')} AS tokens
  FROM log_messages WHERE short_message IS NOT NULL
  UNION ALL
  SELECT id, day, 'full_message' AS field, {_sql_text_tokens('full_message')} AS tokens
  FROM log_messages WHERE full_message IS NOT NULL),
p AS (SELECT field, id, day, unnest(tokens) AS term, unnest(range(len(tokens))) AS pos FROM t)
SELECT field, term, id, day, list(pos ORDER BY pos) AS positions FROM p GROUP BY field, term, id, day
"""
