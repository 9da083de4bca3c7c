"""DuckDB statements stating what the batch post queries return.

Tracked tags ``$ZORB $KVLT $QNTA $MRLX $VEXA``; report range 2023-11-01
inclusive to 2023-11-11 exclusive, UTC.  The session time zone must be UTC.
"""

POSTS_CTE = r"""
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS rn FROM statuses)
  WHERE rn = 1),
timed AS (
  SELECT *,
    CASE WHEN regexp_matches(created_at, '^(?i)(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
         THEN try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y') END AS ts
  FROM cur),
runs AS (
  SELECT id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM cur),
scores AS (
  SELECT r.id, CAST(sum(l.weight) AS INTEGER) AS score
  FROM runs r JOIN sentiment_lexicon l ON l.word = r.word GROUP BY r.id),
posts AS (
  SELECT t.id AS post_id, t.ts AS created_at, t.text, t.retweet_count, t.user,
    CAST(coalesce(s.score, 0) AS INTEGER) AS score,
    CASE WHEN coalesce(s.score, 0) > 0 THEN 'positive'
         WHEN coalesce(s.score, 0) < 0 THEN 'negative' ELSE 'neutral' END AS sentiment,
    coalesce(list_distinct(regexp_extract_all(upper(t.text), '\$[A-Z]+')), []) AS tags
  FROM timed t LEFT JOIN scores s ON s.id = t.id),
pairs AS (
  SELECT * FROM (SELECT *, unnest(tags) AS cashtag FROM posts)
  WHERE cashtag IN ('$ZORB', '$KVLT', '$QNTA', '$MRLX', '$VEXA')),
slices AS (
  SELECT cashtag, post_id, created_at, text, retweet_count, sentiment,
    strftime(date_trunc('hour', created_at), '%Y-%m-%d %H:00:00') AS timeslice
  FROM pairs
  WHERE created_at >= TIMESTAMPTZ '2023-11-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2023-11-11 00:00:00+00'),
counts AS (
  SELECT cashtag, sentiment, count(*) AS sentimentcount, timeslice FROM slices GROUP BY ALL),
pieces AS (
  SELECT cashtag, sentiment, post_id, unnest(string_split(text, ' ')) AS piece,
    unnest(generate_series(0, len(string_split(text, ' ')) - 1)) AS pos
  FROM slices WHERE text IS NOT NULL),
tokens AS (
  SELECT cashtag, sentiment, post_id, CAST(pos AS INTEGER) AS pos,
    regexp_replace(piece, '\p{C}', '?', 'g') AS token
  FROM pieces WHERE length(piece) > 0),
stop AS (
  SELECT DISTINCT lower(trim(word)) AS word FROM stop_words
  WHERE length(lower(trim(word))) > 0 AND NOT starts_with(lower(trim(word)), '#')),
words AS (
  SELECT * FROM (
    SELECT cashtag, sentiment, post_id, pos, regexp_replace(lower(token), '[^\p{L}\p{Nd}]', '', 'g') AS word
    FROM tokens)
  WHERE length(word) >= 4 AND word NOT IN (SELECT word FROM stop)),
freq AS (
  SELECT cashtag, sentiment, word, count(*) AS frequency FROM words
  WHERE sentiment IN ('positive', 'negative') GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY cashtag, sentiment ORDER BY frequency DESC, word ASC) AS INTEGER) AS rank
  FROM freq)
"""

DEDUP_STATUSES_SQL = "WITH " + POSTS_CTE + """
SELECT id, created_at, text, retweet_count, user, geo, hashtag_entities, received_at FROM cur
"""

PARSE_CREATED_AT_SQL = "WITH " + POSTS_CTE + "SELECT id, created_at, ts FROM timed"

FLATTEN_POSTS_SQL = "WITH " + POSTS_CTE + """
SELECT id AS post_id, user.screen_name AS user_name, ts AS created_at,
  geo.latitude AS latitude, geo.longitude AS longitude, text, retweet_count,
  coalesce([h.text FOR h IN hashtag_entities], []) AS hashtags
FROM timed
"""

TRACK_CASHTAGS_SQL = "WITH " + POSTS_CTE + "SELECT post_id, cashtag FROM pairs"

SCORE_SENTIMENT_SQL = "WITH " + POSTS_CTE + "SELECT post_id, score, sentiment FROM posts"

FILTER_CASHTAG_SQL = "WITH " + POSTS_CTE + """
SELECT post_id, created_at, text, retweet_count, sentiment FROM posts WHERE list_contains(tags, '$ZORB')
"""

HOURLY_SLICES_SQL = "WITH " + POSTS_CTE + "SELECT * FROM slices"

SENTIMENT_COUNTS_SQL = "WITH " + POSTS_CTE + "SELECT * FROM counts"

SENTIMENT_TOKENS_SQL = "WITH " + POSTS_CTE + "SELECT * FROM tokens"

FILTER_WORDS_SQL = "WITH " + POSTS_CTE + "SELECT * FROM words"

TOP_WORDS_SQL = "WITH " + POSTS_CTE + """
SELECT cashtag, sentiment, word, frequency, rank FROM ranked WHERE rank <= 600
"""

SENTIMENT_COUNT_LINES_SQL = "WITH " + POSTS_CTE + """
SELECT cashtag, concat_ws(',', sentiment, CAST(sentimentcount AS VARCHAR), timeslice) AS line FROM counts
"""

LATE_ARRIVALS_SQL = r"""
WITH d AS (
  SELECT id, received_at,
    CASE WHEN regexp_matches(created_at, '^(?i)(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
         THEN try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y') END AS ts
  FROM statuses),
f AS (SELECT id, arg_max(ts, received_at) FILTER (ts IS NOT NULL) AS created_at, min(received_at) AS first_received_at FROM d GROUP BY id)
SELECT id AS post_id, created_at, first_received_at,
  CAST(floor((epoch_us(first_received_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM f WHERE epoch_us(first_received_at) - epoch_us(created_at) > CAST(3600 AS BIGINT) * 1000000
"""

LANG_CTE = r""",
samples AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sample_id) AS rn FROM lang_samples
                 WHERE lang IS NOT NULL) WHERE rn = 1),
spos AS (
  SELECT lang, lower(text) AS t, unnest(range(1, length(lower(text)) + 1)) AS i
  FROM samples WHERE length(text) > 0),
sgrams AS (
  SELECT lang, substring(t, i, n) AS gram
  FROM (SELECT *, unnest([1, 2, 3]) AS n FROM spos) WHERE i + n - 1 <= length(t)),
gc AS (SELECT lang, gram, count(*) AS c FROM sgrams GROUP BY ALL),
tot AS (SELECT lang, sum(c) AS total FROM gc GROUP BY lang),
vocab AS (SELECT DISTINCT gram FROM gc),
nv AS (SELECT count(*) AS v FROM vocab),
grid AS (SELECT l.lang, g.gram FROM (SELECT DISTINCT lang FROM gc) l, vocab g),
profiles AS (
  SELECT grid.lang, grid.gram,
    CAST(round(ln((coalesce(gc.c, 0) + 1) / CAST(tot.total + nv.v AS DOUBLE)) * 1000) AS BIGINT) AS weight
  FROM grid LEFT JOIN gc ON gc.lang = grid.lang AND gc.gram = grid.gram
  JOIN tot ON tot.lang = grid.lang, nv),
ppos AS (
  SELECT id, lower(text) AS t, unnest(range(1, length(lower(text)) + 1)) AS i
  FROM cur WHERE length(text) > 0),
pgrams AS (
  SELECT id, substring(t, i, n) AS gram
  FROM (SELECT *, unnest([1, 2, 3]) AS n FROM ppos) WHERE i + n - 1 <= length(t)),
lscores AS (
  SELECT g.id, p.lang, sum(p.weight) AS score FROM pgrams g JOIN profiles p ON p.gram = g.gram GROUP BY ALL),
best AS (
  SELECT id, lang FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, lang) AS r FROM lscores) WHERE r = 1),
langs AS (
  SELECT c.id AS post_id, coalesce(b.lang, 'unknown') AS lang FROM cur c LEFT JOIN best b ON b.id = c.id)
"""

BUILD_LANGUAGE_PROFILES_SQL = "WITH " + POSTS_CTE + LANG_CTE + "SELECT lang, gram, weight FROM profiles"

DETECT_LANGUAGE_SQL = "WITH " + POSTS_CTE + LANG_CTE + "SELECT post_id, lang FROM langs"

SENTIMENT_COUNTS_BY_LANGUAGE_SQL = "WITH " + POSTS_CTE + LANG_CTE + """
SELECT s.cashtag, l.lang, s.sentiment, count(*) AS n
FROM slices s JOIN langs l ON l.post_id = s.post_id GROUP BY ALL
"""
