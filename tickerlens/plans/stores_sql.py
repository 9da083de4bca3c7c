"""DuckDB statements for the stored tables and streams over the raw tables.

The session time zone must be UTC.
"""

from tickerlens.plans.posts_sql import POSTS_CTE, SENTIMENT_COUNTS_SQL, TOP_WORDS_SQL
from tickerlens.plans.prices_sql import LOAD_BARS_SQL

MERGE_BAR_CORRECTIONS_SQL = LOAD_BARS_SQL

POST_STORE_SQL = "WITH " + POSTS_CTE + r""",
store AS (
  SELECT t.id AS post_id, t.user.screen_name AS user_name, t.ts AS created_at,
    t.geo.latitude AS latitude, t.geo.longitude AS longitude, t.text, t.retweet_count,
    p.sentiment,
    coalesce([h.text FOR h IN t.hashtag_entities], []) AS hashtags,
    coalesce(list_filter(regexp_extract_all(upper(t.text), '\$[A-Z]+'),
                         lambda x, i: list_position(regexp_extract_all(upper(t.text), '\$[A-Z]+'), x) = i), []) AS cashtags,
    CAST(t.ts AS DATE) AS day
  FROM timed t JOIN posts p ON p.post_id = t.id)
SELECT * FROM store
"""

POST_SENTIMENT_REPORT_JOB_SQL = SENTIMENT_COUNTS_SQL

POST_WORD_REPORT_JOB_SQL = TOP_WORDS_SQL

_DELIVERY_CTE = r"""
d AS (
  SELECT *,
    CASE WHEN regexp_matches(created_at, '^(?i)(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
         THEN try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y') END AS ts,
    list_distinct(list_filter(regexp_extract_all(upper(text), '\$[A-Z]+'),
                              lambda x: x IN ('$ZORB', '$KVLT', '$QNTA', '$MRLX', '$VEXA'))) AS tracked
  FROM statuses),
runs AS (
  SELECT id, received_at, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM d),
scores AS (
  SELECT r.id, r.received_at, sum(l.weight) AS score
  FROM runs r JOIN sentiment_lexicon l ON l.word = r.word GROUP BY r.id, r.received_at),
labelled AS (
  SELECT d.*,
    CASE WHEN coalesce(s.score, 0) > 0 THEN 'positive'
         WHEN coalesce(s.score, 0) < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
  FROM d LEFT JOIN scores s ON s.id = d.id AND s.received_at = d.received_at)
"""

STREAM_ENRICH_POSTS_SQL = "WITH " + _DELIVERY_CTE + """
SELECT id AS post_id, received_at, user.screen_name AS user_name, ts AS created_at, text, retweet_count,
  sentiment, coalesce([h.text FOR h IN hashtag_entities], []) AS hashtags, list_sort(tracked) AS cashtags
FROM labelled WHERE len(tracked) > 0
"""

STREAM_DEDUP_STATUSES_SQL = """
SELECT id, created_at, text, retweet_count, user, geo, hashtag_entities, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn FROM statuses)
WHERE rn = 1
"""

STREAM_HOURLY_SENTIMENT_COUNTS_SQL = "WITH " + _DELIVERY_CTE + """,
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn FROM labelled)
  WHERE rn = 1 AND ts IS NOT NULL)
SELECT cashtag, date_trunc('hour', ts) AS timeslice, sentiment, count(*) AS n
FROM (SELECT *, unnest(tracked) AS cashtag FROM first)
GROUP BY ALL
"""

POST_STORE_VERSIONS_JOB_SQL = r"""
WITH d AS (SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM statuses),
v AS (SELECT DISTINCT day AS version FROM d),
s AS (SELECT version, arg_max(struct_pack(text := text, retweets := retweet_count), received_at) AS s FROM v JOIN d ON day <= version GROUP BY version, id),
t AS (SELECT DISTINCT s.text AS text FROM s),
w AS (SELECT text, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM t),
m AS (SELECT text, sum(weight) AS score FROM w JOIN sentiment_lexicon USING (word) GROUP BY text),
p AS (
  SELECT version, unnest(list_distinct(regexp_extract_all(upper(s.text), '\$[A-Z]+'))) AS cashtag, s.retweets AS retweets,
    CASE WHEN m.score > 0 THEN 'positive' WHEN m.score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
  FROM s LEFT JOIN m ON m.text = s.s.text)
SELECT version, cashtag, sentiment, count(*) AS n, CAST(coalesce(sum(retweets), 0) AS BIGINT) AS retweets
FROM p WHERE cashtag IN ('$ZORB', '$KVLT', '$QNTA', '$MRLX', '$VEXA') GROUP BY version, cashtag, sentiment
"""

STREAM_POST_BURSTS_SQL = r"""
WITH f AS (
  SELECT text, received_at,
    CASE WHEN regexp_matches(created_at, '^(?i)(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
         THEN try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y') END AS ts
  FROM (SELECT DISTINCT ON (id) * FROM statuses ORDER BY id, received_at)),
p AS (
  SELECT unnest(list_distinct(regexp_extract_all(upper(text), '\$[A-Z]+'))) AS cashtag, CAST(epoch(ts) AS BIGINT) // 3600 AS h
  FROM f WHERE received_at >= ts AND received_at <= ts + INTERVAL 168 HOUR),
c AS (
  SELECT cashtag, h, count(*) AS n FROM p
  WHERE cashtag IN ('$ZORB', '$KVLT', '$QNTA', '$MRLX', '$VEXA') GROUP BY cashtag, h),
b AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY cashtag ORDER BY h RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING), 0) AS week,
    min(h) OVER (PARTITION BY cashtag) AS first
  FROM c),
r AS (
  SELECT *, h - row_number() OVER (PARTITION BY cashtag ORDER BY h) AS run
  FROM b WHERE n >= 10 AND 56 * n >= week AND h - first >= 168)
SELECT cashtag, to_timestamp(min(h) * 3600) AS started_at, count(*) AS hours, CAST(sum(n) AS BIGINT) AS n_posts, max(n) AS peak
FROM r GROUP BY cashtag, run
"""
