"""Batch post queries against independent DuckDB statements."""

import pytest

from oracle import assert_matches, duck
from tickerlens.plans import posts
from tickerlens.plans import posts_sql as sql

CASES = {
    "dedup_statuses": (posts.dedup_statuses, sql.DEDUP_STATUSES_SQL, ["id"]),
    "parse_created_at": (posts.parse_created_at_query, sql.PARSE_CREATED_AT_SQL, ["id"]),
    "flatten_posts": (posts.flatten_posts, sql.FLATTEN_POSTS_SQL, ["post_id"]),
    "track_cashtags": (posts.track_cashtags, sql.TRACK_CASHTAGS_SQL, ["post_id", "cashtag"]),
    "score_sentiment": (posts.score_sentiment, sql.SCORE_SENTIMENT_SQL, ["post_id"]),
    "filter_cashtag": (posts.filter_cashtag, sql.FILTER_CASHTAG_SQL, ["post_id"]),
    "hourly_slices": (posts.hourly_slices, sql.HOURLY_SLICES_SQL, ["cashtag", "post_id"]),
    "sentiment_counts": (posts.sentiment_counts, sql.SENTIMENT_COUNTS_SQL, ["cashtag", "sentiment", "timeslice"]),
    "sentiment_tokens": (posts.sentiment_tokens, sql.SENTIMENT_TOKENS_SQL, ["cashtag", "post_id", "pos"]),
    "filter_words": (posts.filter_words, sql.FILTER_WORDS_SQL, ["cashtag", "post_id", "pos"]),
    "top_words": (posts.top_words, sql.TOP_WORDS_SQL, ["cashtag", "sentiment", "rank"]),
    "sentiment_count_lines": (posts.sentiment_count_lines, sql.SENTIMENT_COUNT_LINES_SQL, ["cashtag", "line"]),
    "late_arrivals": (posts.late_arrivals, sql.LATE_ARRIVALS_SQL, ["post_id"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_post_query_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    fn, statement, keys = CASES[name]
    assert_matches(fn(spark, tables), duck(tables), statement, keys)
