"""Stored tables and streams: equal to their batch statements, idempotent,
independent of how deliveries are cut into micro-batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, duck
from tickerlens.operators.sentiment import scorer, text_scorer
from tickerlens.plans import posts as post_plans
from tickerlens.plans import prices as price_plans
from tickerlens.plans import stores
from tickerlens.plans import stores_sql as sql
from tickerlens.sources.bar_store import BarStore
from tickerlens.sources.post_store import PostStore
from tickerlens.sources.tables import Tables
from tickerlens.streaming.sources import status_stream


def _land_in_batches(spark, tables, folder, n_files=4):
    """Split the statuses table into files by received_at, as a feed would land them."""
    statuses = Tables(spark, tables).statuses()
    lo, hi = statuses.agg(F.min("received_at"), F.max("received_at")).first()
    step = (hi - lo) / n_files
    for i in range(n_files):
        a, b = lo + step * i, lo + step * (i + 1)
        part = statuses.filter((F.col("received_at") >= F.lit(a)) & ((F.col("received_at") < F.lit(b)) | F.lit(i == n_files - 1)))
        part.coalesce(1).write.parquet(f"{folder}/landing-{i}")
    return f"{folder}/landing-*"


def test_merge_bar_corrections_any_cutoff_equals_fresh_load(spark, odd, scratch):
    deliveries = Tables(spark, odd).daily_bars()
    want = sorted(price_plans.load_bars(spark, odd).collect())
    lo, hi = deliveries.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    for frac in (0.2, 0.9):
        cutoff = lo + (hi - lo) * frac
        store = BarStore(f"{scratch}/bars-{frac}")
        store.merge(deliveries.filter(F.col("loaded_at") <= F.lit(cutoff)))
        later = deliveries.filter(F.col("loaded_at") > F.lit(cutoff))
        store.merge(later)
        assert sorted(store.current(spark).collect()) == want
        store.merge(later)  # re-merging the same batch changes nothing
        assert sorted(store.current(spark).collect()) == want
        assert sorted(store.quarantine(spark).collect()) == sorted(price_plans.quarantine_bars(spark, odd).collect())


def test_bar_correction_can_invalidate_and_restore(spark, scratch):
    from decimal import Decimal as D

    cols = "symbol string, trade_date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4), adj_close decimal(18,4), volume bigint, loaded_at timestamp"
    day = dt.date(2023, 3, 1)
    good = ("ZORB", day, D("1"), D("2"), D("1"), D("1.5"), D("1.5"), 10, dt.datetime(2023, 3, 2))
    bad = ("ZORB", day, D("1"), D("1"), D("2"), D("1.5"), D("1.5"), 10, dt.datetime(2023, 3, 3))
    fixed = ("ZORB", day, D("1"), D("3"), D("1"), D("2.5"), D("2.5"), 20, dt.datetime(2023, 3, 4))
    store = BarStore(f"{scratch}/bars")
    store.merge(spark.createDataFrame([good], cols))
    assert store.current(spark).count() == 1
    store.merge(spark.createDataFrame([bad], cols))
    assert store.current(spark).count() == 0
    assert [r.reason for r in store.quarantine(spark).collect()] == ["inverted_range"]
    store.merge(spark.createDataFrame([fixed, good], cols))  # an older delivery never wins
    assert [r.close for r in store.current(spark).collect()] == [D("2.5000")]


@pytest.mark.parametrize("name,fn,statement,keys", [
    ("post_store_upsert", stores.post_store_upsert, sql.POST_STORE_SQL, ["post_id"]),
    ("post_ingest_stream", stores.post_ingest_stream, sql.POST_STORE_SQL, ["post_id"]),
    ("stream_enrich_posts", stores.stream_enrich_posts, sql.STREAM_ENRICH_POSTS_SQL, None),
    ("stream_dedup_statuses", stores.stream_dedup_statuses, sql.STREAM_DEDUP_STATUSES_SQL, ["id"]),
    ("stream_hourly_sentiment_counts", stores.stream_hourly_sentiment_counts, sql.STREAM_HOURLY_SENTIMENT_COUNTS_SQL, ["cashtag", "timeslice", "sentiment"]),
    ("post_sentiment_report_job", stores.post_sentiment_report_job, sql.POST_SENTIMENT_REPORT_JOB_SQL, ["cashtag", "sentiment", "timeslice"]),
    ("post_word_report_job", stores.post_word_report_job, sql.POST_WORD_REPORT_JOB_SQL, ["cashtag", "sentiment", "rank"]),
    ("merge_bar_corrections", stores.merge_bar_corrections, sql.MERGE_BAR_CORRECTIONS_SQL, ["symbol", "trade_date"]),
])
def test_store_and_stream_jobs_match_sql(spark, odd, name, fn, statement, keys):
    assert_matches(fn(spark, odd), duck(odd), statement, keys)


def test_post_store_upsert_is_idempotent(spark, odd, scratch):
    tables = Tables(spark, odd)
    add_sentiment = scorer(tables.sentiment_lexicon())
    statuses = tables.statuses()
    store = PostStore(f"{scratch}/store")
    store.upsert(statuses, add_sentiment)
    once = sorted(store.posts(spark).collect())
    store.upsert(statuses.filter(F.col("id") % 3 == 0), add_sentiment)
    assert sorted(store.posts(spark).collect()) == once


def test_ingest_stream_batches_and_restart(spark, odd, scratch):
    from tickerlens.streaming.ingest import start_post_ingest

    pattern = _land_in_batches(spark, odd, f"{scratch}/feed")
    lexicon = Tables(spark, odd).sentiment_lexicon()
    store_path, ckpt = f"{scratch}/store", f"{scratch}/ckpt"
    stream = spark.readStream.schema(Tables(spark, odd).statuses().schema).option("maxFilesPerTrigger", 1).parquet(pattern)
    q = start_post_ingest(stream, lexicon, store_path, ckpt)
    q.awaitTermination()
    assert len(q.recentProgress) >= 4
    got = sorted(PostStore(store_path).posts(spark).collect())
    want = sorted(stores.post_store_upsert(spark, odd).collect())
    assert got == want
    q = start_post_ingest(stream, lexicon, store_path, ckpt)  # restart: nothing new
    q.awaitTermination()
    assert sorted(PostStore(store_path).posts(spark).collect()) == want


def test_dedup_and_enrich_streams_restart_add_nothing(spark, odd, scratch):
    from tickerlens.streaming.dedup import read_deduplicated, start_dedup
    from tickerlens.streaming.enrich import start_enrich

    pattern = _land_in_batches(spark, odd, f"{scratch}/feed", 3)
    schema = Tables(spark, odd).statuses().schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(pattern)
    out, ckpt = f"{scratch}/first", f"{scratch}/ckpt-first"
    start_dedup(stream, out, ckpt).awaitTermination()
    first = sorted(read_deduplicated(spark, out).collect())
    assert len(first) == Tables(spark, odd).statuses().select("id").distinct().count()
    start_dedup(stream, out, ckpt).awaitTermination()
    assert sorted(read_deduplicated(spark, out).collect()) == first
    sink, ckpt2 = f"{scratch}/enriched", f"{scratch}/ckpt-enrich"
    lexicon = Tables(spark, odd).sentiment_lexicon()
    start_enrich(stream, lexicon, post_plans.TRACKED_TAGS, sink, ckpt2).awaitTermination()
    n = spark.read.parquet(sink).count()
    start_enrich(stream, lexicon, post_plans.TRACKED_TAGS, sink, ckpt2).awaitTermination()
    assert spark.read.parquet(sink).count() == n


def test_hourly_stream_in_batches_equals_batch_count(spark, odd, scratch):
    from tickerlens.streaming.dedup import start_dedup
    from tickerlens.streaming.hourly import first_delivery_stream, read_hourly_counts, start_hourly_counts

    pattern = _land_in_batches(spark, odd, f"{scratch}/feed", 3)
    schema = Tables(spark, odd).statuses().schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(pattern)
    first, out = f"{scratch}/first", f"{scratch}/hourly"
    lexicon = Tables(spark, odd).sentiment_lexicon()
    keys = ["cashtag", "timeslice", "sentiment"]
    for _ in range(2):  # the second run restarts both queries from their checkpoints
        start_dedup(stream, first, f"{scratch}/ckpt-first", add_sentiment=text_scorer(lexicon)).awaitTermination()
        counts = first_delivery_stream(spark, first)
        start_hourly_counts(counts, post_plans.TRACKED_TAGS, out, f"{scratch}/ckpt").awaitTermination()
        assert_matches(read_hourly_counts(spark, out), duck(odd), sql.STREAM_HOURLY_SENTIMENT_COUNTS_SQL, keys)


def test_post_moving_to_another_day_is_stored_once(spark, scratch):
    # Made-up deliveries of one post whose creation time is corrected later.
    rows = [
        (1, "Mon Oct 02 10:00:00 +0000 2023", "good $ZORB", 1, None, None, [], dt.datetime(2023, 10, 2, 11)),
        (2, "Mon Oct 02 12:00:00 +0000 2023", "bad $KVLT", 1, None, None, [], dt.datetime(2023, 10, 2, 13)),
        (1, "Tue Oct 03 10:00:00 +0000 2023", "good $ZORB", 5, None, None, [], dt.datetime(2023, 10, 4, 9)),
        (3, "Wed Oct 04 10:00:00 +0000 2023", "x", 0, None, None, [], dt.datetime(2023, 10, 4, 10)),
    ]
    from tickerlens import schemas

    df = spark.createDataFrame(rows, schemas.STATUSES)
    add_sentiment = scorer(spark.createDataFrame([("good", 1), ("bad", -1)], "word string, weight int"))
    store = PostStore(f"{scratch}/store")
    store.upsert(df.filter("received_at < '2023-10-03'"), add_sentiment)
    store.upsert(df.filter("received_at >= '2023-10-03'"), add_sentiment)
    got = {r.post_id: (r.day, r.retweet_count) for r in store.posts(spark).collect()}
    assert got == {1: (dt.date(2023, 10, 3), 5), 2: (dt.date(2023, 10, 2), 1), 3: (dt.date(2023, 10, 4), 0)}
    store.upsert(df.filter("received_at < '2023-10-03'"), add_sentiment)  # an older delivery never wins
    assert {r.post_id: (r.day, r.retweet_count) for r in store.posts(spark).collect()} == got


def test_future_dated_post_does_not_close_hours(spark, scratch):
    from tickerlens import schemas
    from tickerlens.streaming.dedup import start_dedup
    from tickerlens.streaming.hourly import first_delivery_stream, read_hourly_counts, start_hourly_counts
    from tickerlens.streaming.sources import table_stream

    # Made-up posts: the first landing holds one that claims to be from 2026.
    landings = [
        [(1, "Mon Nov 20 10:00:00 +0000 2023", "good $ZORB", 20), (2, "Fri Nov 20 10:00:00 +0000 2026", "good $ZORB", 20)],
        [(3, "Tue Nov 21 10:00:00 +0000 2023", "bad $ZORB", 21)],
        [(4, "Tue Nov 21 10:30:00 +0000 2023", "bad $ZORB", 22), (5, "Wed Nov 22 10:00:00 +0000 2023", "good $ZORB", 22)],
    ]
    feed, first, out = f"{scratch}/statuses.parquet", f"{scratch}/first", f"{scratch}/hourly"
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1)], "word string, weight int")
    for posts in landings:
        rows = [(i, at, text, 0, None, None, [], dt.datetime(2023, 11, day, 12)) for i, at, text, day in posts]
        spark.createDataFrame(rows, schemas.STATUSES).coalesce(1).write.mode("append").parquet(feed)
        start_dedup(
            table_stream(spark, feed), first, f"{scratch}/ckpt-first", add_sentiment=text_scorer(lexicon)
        ).awaitTermination()
        start_hourly_counts(
            first_delivery_stream(spark, first), ["$ZORB"], out, f"{scratch}/ckpt", lateness="7 days"
        ).awaitTermination()
    got = {(r.timeslice, r.sentiment): r.n for r in read_hourly_counts(spark, out).collect()}
    assert got == {
        (dt.datetime(2023, 11, 20, 10), "positive"): 1,
        (dt.datetime(2026, 11, 20, 10), "positive"): 1,
        (dt.datetime(2023, 11, 21, 10), "negative"): 2,
        (dt.datetime(2023, 11, 22, 10), "positive"): 1,
    }


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, scratch):
    from tickerlens.plans import stores

    statuses = spark.read.parquet(f"{sf0001}/statuses.parquet")
    statuses.repartition(3).write.parquet(f"{scratch}/statuses.parquet")
    one, many = (sorted(r.id for r in stores.stream_dedup_statuses(spark, d).collect()) for d in (sf0001, scratch))
    assert one == many and one


def _large_lexicon(spark, tables):
    from tickerlens.operators.sentiment import MAX_INLINE_WORDS

    # Made-up words that no post holds: letters and digits are never one word.
    filler = spark.range(MAX_INLINE_WORDS + 1).selectExpr("concat('w', id) AS word", "1 AS weight")
    return tables.sentiment_lexicon().select("word", "weight").unionByName(filler)


def test_store_scores_with_a_lexicon_too_large_to_inline(spark, odd, scratch):
    from tickerlens.streaming.ingest import start_post_ingest
    from tickerlens.streaming.sources import table_stream

    tables = Tables(spark, odd)
    large = _large_lexicon(spark, tables)
    store = PostStore(f"{scratch}/store")
    start_post_ingest(table_stream(spark, tables.path("statuses")), large, store.path, f"{scratch}/ckpt").awaitTermination()
    assert_matches(store.posts(spark), duck(odd), sql.POST_STORE_SQL, ["post_id"])


@pytest.mark.parametrize("name,statement,keys", [
    ("stream_enrich_posts", sql.STREAM_ENRICH_POSTS_SQL, None),
    ("stream_hourly_sentiment_counts", sql.STREAM_HOURLY_SENTIMENT_COUNTS_SQL, ["cashtag", "timeslice", "sentiment"]),
])
def test_streams_score_with_a_lexicon_too_large_to_inline(spark, odd, monkeypatch, name, statement, keys):
    large = _large_lexicon(spark, Tables(spark, odd))
    monkeypatch.setattr(Tables, "sentiment_lexicon", lambda self: large)
    assert_matches(getattr(stores, name)(spark, odd), duck(odd), statement, keys)


def test_merge_stopped_while_replacing_partitions_loses_nothing(spark, odd, scratch, monkeypatch):
    from tickerlens.sources import upsert as merging

    bars = Tables(spark, odd).daily_bars()
    cutoff = stores.midpoint(bars, "loaded_at")
    early, late = bars.filter(F.col("loaded_at") <= F.lit(cutoff)), bars.filter(F.col("loaded_at") > F.lit(cutoff))
    store = BarStore(f"{scratch}/store")
    store.merge(early)
    before = store.read(spark).count()

    def stop_halfway(merged, path, partition_by):
        # Each partition loses all rows but one, as if the rest had not been moved in yet.
        replace(merged.dropDuplicates([partition_by]), path, partition_by)
        raise RuntimeError("stopped")

    replace = merging.replace_partitions
    with monkeypatch.context() as patch:
        patch.setattr(merging, "replace_partitions", stop_halfway)
        with pytest.raises(RuntimeError, match="stopped"):
            store.merge(late, f"{scratch}/merge")
    assert store.read(spark).count() < before
    store.merge(late, f"{scratch}/merge")
    got = store.current(spark).select(*price_plans.load_bars(spark, odd).columns)
    assert_matches(got, duck(odd), sql.MERGE_BAR_CORRECTIONS_SQL, ["symbol", "trade_date"])
