"""Versions of the post store, and bursts of posts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, duck
from tickerlens.operators.sentiment import text_scorer
from tickerlens.plans import stores
from tickerlens.plans import stores_sql as sql
from tickerlens.sources.post_store import POST_STORE_COLUMNS
from tickerlens.sources.post_versions import PostVersions
from tickerlens.sources.tables import Tables
from tickerlens.streaming.bursts import find_bursts

CASES = {
    "post_store_versions_job": (stores.post_store_versions_job, sql.POST_STORE_VERSIONS_JOB_SQL, ["version", "cashtag", "sentiment"]),
    "stream_post_bursts": (stores.stream_post_bursts, sql.STREAM_POST_BURSTS_SQL, ["cashtag", "started_at"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_query_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    query, statement, keys = CASES[name]
    assert_matches(query(spark, tables), duck(tables), statement, keys)


def test_versions_stay_as_they_were(spark, odd, scratch):
    tables = Tables(spark, odd)
    statuses, add_sentiment = tables.statuses(), text_scorer(tables.sentiment_lexicon())
    store, middle = PostVersions(f"{scratch}/versions"), dt.datetime(2023, 11, 15)
    store.merge(statuses.where(F.col("received_at") < F.lit(middle)), add_sentiment)
    before = store.read(spark, dt.date(2023, 11, 14)).count()
    kept = sorted(store.read(spark, dt.date(2023, 11, 1)).collect(), key=str)
    stored = store.history(spark).count()
    store.merge(statuses.where(F.col("received_at") < F.lit(middle)), add_sentiment)
    assert store.history(spark).count() == stored
    # A merge that stopped half-way leaves a folder without the mark of completion.
    store.history(spark).write.partitionBy("version").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(f"{scratch}/versions/merge=half")
    assert store.history(spark).count() == stored
    store.merge(statuses, add_sentiment)
    assert store.read(spark, dt.date(2023, 11, 14)).count() == before
    assert sorted(store.read(spark, dt.date(2023, 11, 1)).collect(), key=str) == kept
    assert store.history(spark).count() <= statuses.select("id", "received_at").distinct().count()
    assert_matches(store.read(spark, dt.date(2100, 1, 1)).select(*POST_STORE_COLUMNS), duck(odd), sql.POST_STORE_SQL, ["post_id"])


def test_bursts_are_runs_of_busy_hours(spark):
    quiet = [(k, 2) for k in range(0, 300)]
    counts = dict(quiet) | {100: 90, 200: 30, 201: 12, 203: 40, 250: 9}
    rows = [("$AAA", dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), n) for h, n in counts.items()]
    found = find_bursts(spark.createDataFrame(rows, "cashtag string, timeslice timestamp, n long")).orderBy("started_at").collect()
    # Hour 100 comes before a week has passed, and hour 250 has too few posts.
    assert [(r.started_at.day, r.started_at.hour, r.hours, r.n_posts, r.peak) for r in found] == [(9, 8, 2, 42, 30), (9, 11, 1, 40, 40)]
