"""Signal changes, the trading account, and examples and model of the next day's direction."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, duck
from tickerlens import schemas
from tickerlens.operators import account, direction
from tickerlens.operators.bars import load_bars
from tickerlens.operators.sentiment import text_scorer
from tickerlens.operators.signals import price_index_full_history
from tickerlens.plans import direction as plans
from tickerlens.plans import direction_sql as sql
from tickerlens.sources.bar_store import BarStore
from tickerlens.sources.tables import Tables
from tickerlens.streaming.signals import apply_batch, read_signal_changes, start_signal_changes
from tickerlens.streaming.sources import table_stream

CASES = {
    "stream_signal_changes": (plans.stream_signal_changes, sql.SIGNAL_CHANGES_SQL, ["symbol", "trade_date"]),
    "signal_backtest": (plans.signal_backtest, sql.SIGNAL_BACKTEST_SQL, ["symbol"]),
    "direction_examples": (plans.direction_examples, sql.DIRECTION_EXAMPLES_SQL, ["symbol", "trade_date"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_query_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    query, statement, keys = CASES[name]
    assert_matches(query(spark, tables), duck(tables), statement, keys)


def test_account_equals_a_plain_loop(spark):
    rng = np.random.default_rng(6)
    start, rows, want = dt.date(2024, 1, 1), [], {}
    for symbol, n in [("AAA", 60), ("BBB", 1), ("CCC", 7)]:
        closes, signals = rng.uniform(5, 9, n).round(4), rng.choice([-1, 0, 0, 1], n)
        value, top, dip, held, buys, days = 1.0, 1.0, 1.0, False, 0, 0
        for k in range(n):
            if k and held:
                value, days = value * closes[k] / closes[k - 1], days + 1
            top = max(top, value)
            dip = min(dip, value / top)
            buys += signals[k] == 1 and not held
            held = held if signals[k] == 0 else signals[k] == 1
            rows.append((symbol, start + dt.timedelta(k), float(closes[k]), int(signals[k])))
        want[symbol] = (n, buys, days, value, closes[-1] / closes[0], dip)
    index = spark.createDataFrame(rows, "symbol string, trade_date date, close double, signal int")
    index = index.withColumn("close", F.col("close").cast("decimal(18,4)"))
    for r in account.signal_backtest(index).collect():
        assert tuple(r)[1:] == pytest.approx(want[r.symbol])


def test_changes_follow_batches_in_any_order(spark, odd, scratch):
    """Deliveries cut into batches at random, so that corrections and invalid bars come late or early."""
    deliveries = Tables(spark, odd).daily_bars()
    some = deliveries.select("symbol").distinct().orderBy("symbol").limit(12)
    deliveries = deliveries.join(some, "symbol").select(deliveries.columns).cache()
    bars, changes = BarStore(f"{scratch}/bars"), f"{scratch}/changes"
    for k in range(4):
        batch = deliveries.where(F.pmod(F.xxhash64("symbol", "trade_date", "loaded_at"), F.lit(4)) == k)
        apply_batch(batch, bars, changes, f"{scratch}/stage/{k}")
        if k == 2:
            apply_batch(batch, bars, changes, f"{scratch}/stage/again")
            so_far = deliveries.where(F.pmod(F.xxhash64("symbol", "trade_date", "loaded_at"), F.lit(4)) <= k)
            want = account.signal_changes(price_index_full_history(load_bars(so_far)))
            assert sorted(read_signal_changes(spark, changes).collect()) == sorted(want.collect())
    want = account.signal_changes(price_index_full_history(load_bars(deliveries))).collect()
    assert want and sorted(read_signal_changes(spark, changes).collect()) == sorted(want)


def test_invalid_bar_takes_its_changes_away_and_restart_adds_nothing(spark, sf0001, scratch):
    deliveries = Tables(spark, sf0001).daily_bars()
    symbol = deliveries.groupBy("symbol").count().orderBy(F.desc("count")).first()[0]
    one = deliveries.where(F.col("symbol") == symbol)
    one.coalesce(1).write.parquet(f"{scratch}/feed")

    def stream():
        feed = table_stream(spark, f"{scratch}/feed", schemas.DAILY_BARS)
        start_signal_changes(feed, f"{scratch}/bars", f"{scratch}/changes", f"{scratch}/checkpoint").awaitTermination()
        return sorted(read_signal_changes(spark, f"{scratch}/changes").collect())

    first = stream()
    assert first and stream() == first
    # Made up: every bar of the year before last is taken back.
    later = F.lit(dt.datetime(2030, 1, 1)).cast("timestamp")
    taken = one.where("year(trade_date) = 2022").withColumns({"close": F.lit(-1).cast("decimal(18,4)"), "loaded_at": later})
    taken.coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    want = account.signal_changes(price_index_full_history(load_bars(spark.read.parquet(f"{scratch}/feed")))).collect()
    assert stream() == sorted(want) != first


def test_later_posts_and_filings_never_change_an_example(spark, sf0001):
    tables = Tables(spark, sf0001)
    index = price_index_full_history(load_bars(tables.daily_bars())).cache()
    until = dt.datetime(2023, 11, 15)

    def examples(statuses, filings):
        net = direction.daily_net_sentiment(statuses, text_scorer(tables.sentiment_lexicon()))
        found = direction.direction_examples(index, net, filings, statuses.agg(F.min("received_at")).first()[0])
        return sorted(found.where("trade_date < '2023-11-15'").collect())

    past = examples(tables.statuses().where(F.col("received_at") < F.lit(until)), tables.filings().where(F.col("filed_at") < F.lit(until)))
    assert past == examples(tables.statuses(), tables.filings())
    assert any(r.net for r in past) and {r.screen for r in past} == {"bad", "good", "none"}


def test_fit_has_least_loss_and_auc_counts_pairs():
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.integers(0, 2, (300, 5)), np.ones((300, 1))], axis=1).astype(float)
    y = np.where(x @ [1, -1, 0.5, 0, 0, 0] + rng.normal(0, 1, 300) > 0.2, 1.0, -1.0)
    n = rng.integers(1, 9, 300)
    w, loss = direction.fit_squared_hinge(x, y, n)
    # A plain descent over the repeated rows, from elsewhere.
    rx, ry, v = np.repeat(x, n, axis=0), np.repeat(y, n), np.ones(6)
    for _ in range(20_000):
        v -= 0.05 * (2 * direction.RIDGE * v - 2 * rx.T @ (ry * np.maximum(0, 1 - ry * (rx @ v))) / len(rx))
    assert np.abs(w - v).max() < 1e-6
    assert loss == pytest.approx(np.mean(np.maximum(0, 1 - ry * (rx @ w)) ** 2) + direction.RIDGE * w @ w)
    score, rose = np.round(x @ w, 1), y > 0
    pairs = [(n[i] * n[j], (score[i] > score[j]) + (score[i] == score[j]) / 2) for i in np.flatnonzero(rose) for j in np.flatnonzero(~rose)]
    assert direction.area_under_curve(score, rose, n) == pytest.approx(sum(a * b for a, b in pairs) / sum(a for a, _ in pairs))
    assert direction.area_under_curve(score, rose & False, n) is None


def test_model_job_saves_one_row(spark, sf0001):
    row = plans.direction_model_job(spark, sf0001).collect()[0]
    known = plans.direction_examples(spark, sf0001).where("net is not null").toPandas()
    dates = sorted(known["trade_date"].unique())
    learn = known["trade_date"] < dates[int(0.8 * len(dates))]
    assert (row.n_train, row.n_test) == (learn.sum(), (~learn).sum())
    assert len(row.weights) == 10 and 0 <= row.auc <= 1
    none = spark.createDataFrame([], "trade_date date, x array<double>, y double, n long")
    assert direction.train_direction_model(none) is None
