"""Language profiles and detection, approximate reports, posts beside prices."""

import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, duck
from tickerlens.operators import language as lang_ops
from tickerlens.plans import market_sql
from tickerlens.plans import posts
from tickerlens.plans import posts_sql as sql

CASES = {
    "build_language_profiles": (posts.build_language_profiles, sql.BUILD_LANGUAGE_PROFILES_SQL, ["lang", "gram"]),
    "detect_language": (posts.detect_language, sql.DETECT_LANGUAGE_SQL, ["post_id"]),
    "sentiment_counts_by_language": (posts.sentiment_counts_by_language, sql.SENTIMENT_COUNTS_BY_LANGUAGE_SQL, ["cashtag", "lang", "sentiment"]),
    "sentiment_price_daily": (posts.sentiment_price_daily, market_sql.SENTIMENT_PRICE_DAILY_SQL, ["symbol", "trade_date"]),
    "sentiment_price_correlation": (posts.sentiment_price_correlation, market_sql.SENTIMENT_PRICE_CORRELATION_SQL, ["symbol"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, odd, name):
    fn, statement, keys = CASES[name]
    assert_matches(fn(spark, odd), duck(odd), statement, keys, rel=1e-9)


def test_detection_ties_and_unknown(spark):
    # Made-up two-language profile: 'a' favours xx, 'b' favours yy, equal otherwise.
    profiles = spark.createDataFrame(
        [("xx", "a", -1), ("yy", "a", -5), ("xx", "b", -5), ("yy", "b", -1), ("xx", "c", -3), ("yy", "c", -3)],
        "lang string, gram string, weight bigint",
    )
    texts = spark.createDataFrame(
        [(1, "aa"), (2, "bb"), (3, "c"), (4, ""), (5, None), (6, "zzz"), (7, "AB")],
        "post_id bigint, text string",
    )
    got = {r.post_id: r.lang for r in lang_ops.detect_language(texts, profiles).collect()}
    assert got == {1: "xx", 2: "yy", 3: "xx", 4: "unknown", 5: "unknown", 6: "unknown", 7: "xx"}


def test_detection_is_the_same_with_profiles_of_any_size(spark, monkeypatch):
    # Made-up texts: the shortest ones, a zero character, letters outside the basic plane, a repeated key.
    texts = [(1, "a"), (2, "ab"), (3, ""), (4, None), (5, "\0ab"), (6, "\U00010400b\U0001f600a"), (7, "the"), (7, "der"), (None, "ÀÉ la"), (8, "\u0130b")]
    rows = spark.createDataFrame(texts, "post_id bigint, text string")
    samples = [(i, lang, t) for i, (lang, t) in enumerate([("en", "the \0ab"), ("de", "der \U00010428b"), ("fr", "à la i\u0307b")])]
    profiles = lang_ops.build_language_profiles(spark.createDataFrame(samples, "sample_id bigint, lang string, text string"))
    small = lang_ops.language_scores(rows, profiles)[0]
    assert "MapInArrow" in small._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in small._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(lang_ops, "MAX_SHIPPED_WEIGHTS", 0)
    large = lang_ops.language_scores(rows, profiles)[0]
    assert sorted(map(str, small.collect())) == sorted(map(str, large.collect()))


def test_profiles_cover_every_language_and_gram(spark):
    samples = spark.createDataFrame(
        [(1, "en", "ab"), (1, "en", "ab"), (2, "de", "b"), (3, None, "zz"), (4, "de", "")],
        "sample_id bigint, lang string, text string",
    )
    got = {(r.lang, r.gram): r.weight for r in lang_ops.build_language_profiles(samples).collect()}
    # grams: en {a, b, ab} (T=3), de {b} (T=1); V = 3
    want = {}
    for lang, counts, total in (("en", {"a": 1, "b": 1, "ab": 1}, 3), ("de", {"b": 1}, 1)):
        for g in ("a", "b", "ab"):
            x = 1000 * math.log((counts.get(g, 0) + 1) / (total + 3))
            want[(lang, g)] = int(math.copysign(math.floor(abs(x) + 0.5), x))
    assert got == want


def _exact_pairs(spark, tables, with_user=False):
    return posts.report_pairs(spark, tables, with_user=with_user)


def test_approx_hourly_authors_within_ten_percent(spark, sf001):
    from tickerlens.functions.time import utc_hour_text

    got = {(r.cashtag, r.timeslice): r.authors for r in posts.approx_hourly_authors(spark, sf001).collect()}
    exact = (
        _exact_pairs(spark, sf001, with_user=True)
        .filter(F.col("user_name").isNotNull())
        .groupBy("cashtag", utc_hour_text(F.col("created_at")).alias("timeslice"))
        .agg(F.countDistinct("user_name").alias("n"))
        .collect()
    )
    assert set(got) == {(r.cashtag, r.timeslice) for r in exact}
    for r in exact:
        assert abs(got[(r.cashtag, r.timeslice)] - r.n) <= 0.1 * r.n


def test_approx_retweet_quantiles_rank_error(spark, sf001):
    got = {r.cashtag: r for r in posts.approx_retweet_quantiles(spark, sf001).collect()}
    values = {}
    for r in _exact_pairs(spark, sf001).filter(F.col("retweet_count").isNotNull()).collect():
        values.setdefault(r.cashtag, []).append(r.retweet_count)
    assert set(got) == set(values)
    for tag, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[tag].n == n
        for q, v in ((0.5, got[tag].p50), (0.9, got[tag].p90), (0.99, got[tag].p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_top_words_within_error(spark, sf001):
    got = {(r.cashtag, r.sentiment, r.word): r.frequency for r in posts.approx_top_words(spark, sf001).collect()}
    exact = posts.filter_words(spark, sf001).filter(F.col("sentiment").isin("positive", "negative"))
    freq = {}
    for r in exact.groupBy("cashtag", "sentiment", "word").count().collect():
        freq.setdefault((r.cashtag, r.sentiment), {})[r.word] = r["count"]
    for group, words in freq.items():
        n = sum(words.values())
        e = 0.001 * n
        ranked = sorted(words.values(), reverse=True)
        f600 = ranked[599] if len(ranked) >= 600 else 0
        mine = {w: f for (c, s, w), f in got.items() if (c, s) == group}
        assert len(mine) <= 600
        for w, f in words.items():
            if f >= f600 + e:
                assert w in mine
            if f < f600 - e:
                assert w not in mine
        for w, f in mine.items():
            assert words[w] <= f <= words[w] + e


def test_sentiment_model_held_out_accuracy(spark, sf001):
    from tickerlens.operators.sentiment_model import apply_sentiment_model, train_sentiment_model

    scored = posts.lexicon_scored_posts(spark, sf001).cache()
    train, held = scored.randomSplit([0.8, 0.2], seed=11)
    model = train_sentiment_model(train)
    clear = held.filter((F.col("score") != 0) | (F.col("lexicon_words") == 0)).filter(F.col("text").isNotNull())
    pred = apply_sentiment_model(model, clear).withColumnRenamed("sentiment", "predicted")
    joined = pred.join(clear.select("post_id", "sentiment"), "post_id")
    n = joined.count()
    right = joined.filter(F.col("predicted") == F.col("sentiment")).count()
    assert n > 100
    assert right / n > 0.7


def test_sentiment_model_labels_every_post(spark, odd):
    out = posts.model_sentiment_labels(spark, odd)
    rows = out.collect()
    assert len(rows) == len({r.post_id for r in rows}) == posts.dedup_statuses(spark, odd).count()
    assert {r.sentiment for r in rows} <= {"positive", "negative", "neutral"}
    assert all(r.confidence is None or 0.0 <= r.confidence <= 1.0 for r in rows)


def test_large_lexicon_join_path_equals_inlined_map(spark, odd):
    from tickerlens.operators import sentiment as sent
    from tickerlens.sources.tables import Tables

    tables = Tables(spark, odd)
    texts = tables.statuses().select(F.col("id").alias("post_id"), "text").dropDuplicates(["post_id"])
    lexicon = tables.sentiment_lexicon()
    inline = {r.post_id: (r.score, r.sentiment) for r in sent.score_sentiment(texts, lexicon).collect()}
    joined = {r.post_id: (r.score, r.sentiment) for r in sent.score_by_join(texts, lexicon).collect()}
    assert inline == joined
    assert sent.lexicon_map(lexicon, limit=10) is None  # over the limit: the join path is taken
