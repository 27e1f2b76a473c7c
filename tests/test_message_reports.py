"""Report jobs over the stored messages, compared with their reference SQL."""

from __future__ import annotations

import pytest

from logloom.plans import message_reports as R
from tests.conftest import assert_same_rows

PAIRS = [
    (R.message_text_tokens, R.MESSAGE_TEXT_TOKENS_SQL),
    (R.standard_tokens, R.STANDARD_TOKENS_SQL),
    (R.text_term_matches, R.TEXT_TERM_MATCHES_SQL),
    (R.all_words_matches, R.ALL_WORDS_MATCHES_SQL),
    (R.phrase_matches, R.PHRASE_MATCHES_SQL),
    (R.stopword_text_matches, R.STOPWORD_TEXT_MATCHES_SQL),
    (R.field_glob_matches, R.FIELD_GLOB_MATCHES_SQL),
    (R.host_keyword_matches, R.HOST_KEYWORD_MATCHES_SQL),
    (R.exact_keyword_matches, R.EXACT_KEYWORD_MATCHES_SQL),
    (R.wildcard_matches, R.WILDCARD_MATCHES_SQL),
    (R.regex_token_matches, R.REGEX_TOKEN_MATCHES_SQL),
    (R.fuzzy_token_matches, R.FUZZY_TOKEN_MATCHES_SQL),
    (R.numeric_range_matches, R.NUMERIC_RANGE_MATCHES_SQL),
    (R.token_range_matches, R.TOKEN_RANGE_MATCHES_SQL),
    (R.field_presence_matches, R.FIELD_PRESENCE_MATCHES_SQL),
    (R.boolean_query_matches, R.BOOLEAN_QUERY_MATCHES_SQL),
    (R.extra_field_matches, R.EXTRA_FIELD_MATCHES_SQL),
    (R.search_messages, R.SEARCH_MESSAGES_SQL),
    (R.export_search_pages, R.EXPORT_SEARCH_PAGES_SQL),
    (R.time_window_matches, R.TIME_WINDOW_MATCHES_SQL),
    (R.retained_messages, R.RETAINED_MESSAGES_SQL),
    (R.expiry_preview, R.EXPIRY_PREVIEW_SQL),
    (R.lookup_messages_by_id, R.LOOKUP_MESSAGES_BY_ID_SQL),
    (R.retry_duplicate_groups, R.RETRY_DUPLICATE_GROUPS_SQL),
    (R.search_term_index, R.SEARCH_TERM_INDEX_SQL),
    (R.search_result_summary, R.SEARCH_RESULT_SUMMARY_SQL),
    (R.extra_field_schema, R.EXTRA_FIELD_SCHEMA_SQL),
    (R.build_term_index, R.BUILD_TERM_INDEX_SQL),
    (R.index_phrase_matches, R.INDEX_PHRASE_MATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, duck, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)
