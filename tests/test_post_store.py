"""The post store: what merges read, what readers see meanwhile, and moving posts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, duck
from tickerlens import schemas
from tickerlens.operators.sentiment import scorer
from tickerlens.plans import stores
from tickerlens.plans import stores_sql as sql
from tickerlens.sources import post_store
from tickerlens.sources.post_store import PostStore
from tickerlens.sources.tables import Tables


@pytest.fixture()
def halves(spark, odd):
    statuses = Tables(spark, odd).statuses()
    cutoff = F.lit(stores.midpoint(statuses, "received_at"))
    return statuses.where(F.col("received_at") <= cutoff), statuses.where(F.col("received_at") > cutoff)


def _deliveries(spark, *posts):
    """Made-up deliveries: id, day of creation in October 2023 (None: unknown), retweets, day of receipt."""
    at = {day: dt.date(2023, 10, day).strftime("%a %b %d 10:00:00 +0000 %Y") for day in range(1, 31)}
    rows = [(i, at.get(day), "good", n, None, None, [], dt.datetime(2023, 10, got)) for i, day, n, got in posts]
    return spark.createDataFrame(rows, schemas.STATUSES)


def _held(store, spark):
    return {r.post_id: (r.day and r.day.day, r.retweet_count) for r in store.posts(spark).collect()}


def test_merge_reads_touched_buckets_and_no_stored_post(spark, odd, halves, scratch):
    add_sentiment = scorer(Tables(spark, odd).sentiment_lexicon())
    store, read = PostStore(f"{scratch}/store"), []
    store.upsert(halves[0], add_sentiment)
    few = halves[0].where(F.col("id") == halves[0].agg(F.min("id")).first()[0])

    class Watched(PostStore):
        def homes(self, spark, buckets):
            found = super().homes(spark, buckets)
            read.append((buckets, found.inputFiles(), found._jdf.queryExecution().executedPlan().toString()))
            return found

        def read(self, *args):
            raise AssertionError("a merge must not read stored posts")

    Watched(store.path).upsert(few, add_sentiment)
    (buckets, files, plan), = read
    assert len(buckets) == 1 and files and all("/store/index/" in f for f in files)
    assert "PartitionFilters: [" in plan and f"= {buckets[0]})" in plan.split("PartitionFilters: [")[1]


def test_stopped_merge_is_not_seen_and_can_be_repeated(spark, odd, halves, scratch, monkeypatch):
    add_sentiment = scorer(Tables(spark, odd).sentiment_lexicon())
    store = PostStore(f"{scratch}/store")
    store.upsert(halves[0], add_sentiment, "first")
    before = sorted(store.posts(spark).collect())
    reader = store.posts(spark)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        # Posts are written by then, their index is not.
        patch.setattr(post_store, "_bucket", lambda c: stop() if c == "post_id" else F.lit(0))
        with pytest.raises(RuntimeError, match="stopped"):
            store.upsert(halves[1], add_sentiment, "second")
    assert sorted(store.posts(spark).collect()) == before
    store.upsert(halves[1], add_sentiment, "second")
    assert_matches(store.posts(spark), duck(odd), sql.POST_STORE_SQL, ["post_id"])
    assert sorted(reader.collect()) == before  # begun before the merge
    merges = store._merges(spark)
    store.upsert(halves[1], add_sentiment, "second")
    assert store._merges(spark) == merges


def test_post_that_moves_to_and_fro(spark, scratch):
    add_sentiment = scorer(spark.createDataFrame([("good", 1)], "word string, weight int"))
    store = PostStore(f"{scratch}/store")
    assert _held(store, spark) == {}
    steps = [
        ([(1, 2, 0, 5), (2, 2, 0, 5)], {1: (2, 0), 2: (2, 0)}),
        ([(1, 3, 1, 6)], {1: (3, 1), 2: (2, 0)}),
        ([(1, None, 2, 7), (3, None, 0, 7)], {1: (None, 2), 2: (2, 0), 3: (None, 0)}),
        ([(1, 2, 3, 8)], {1: (2, 3), 2: (2, 0), 3: (None, 0)}),
        ([(1, 9, 9, 4), (3, 4, 4, 4)], {1: (2, 3), 2: (2, 0), 3: (None, 0)}),  # received earlier
        ([], {1: (2, 3), 2: (2, 0), 3: (None, 0)}),
    ]
    for k, (posts, want) in enumerate(steps):
        store.upsert(_deliveries(spark, *posts), add_sentiment)
        assert _held(store, spark) == want
        if k == 2:
            store.compact(spark)
            assert _held(store, spark) == want
    day = dt.date(2023, 10, 3)
    assert store.read(spark, day, day).count() == 0


def test_compacted_store_reads_one_merge(spark, odd, halves, scratch):
    add_sentiment = scorer(Tables(spark, odd).sentiment_lexicon())
    store = PostStore(f"{scratch}/store")
    store.upsert(halves[0], add_sentiment)
    store.compact(spark)
    assert len({f.split("merge=")[1].split("/")[0] for f in store.posts(spark).inputFiles()}) == 1
    store.upsert(halves[1], add_sentiment)
    assert_matches(store.posts(spark), duck(odd), sql.POST_STORE_SQL, ["post_id"])
