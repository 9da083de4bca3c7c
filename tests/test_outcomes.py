"""Shares beside the market, authors' and screens' records, forecasts and label quality."""

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from oracle import assert_matches, duck
from tickerlens.operators import forecast
from tickerlens.operators.bars import load_bars
from tickerlens.operators.label_quality import cross_fitted_labels
from tickerlens.operators.sentiment_model import CLASSES, pipeline
from tickerlens.plans import outcomes as plans
from tickerlens.plans import outcomes_sql as sql
from tickerlens.sources.tables import Tables

CASES = {
    "market_comparison": (plans.market_comparison, sql.MARKET_COMPARISON_SQL, ["symbol"]),
    "author_track_record": (plans.author_track_record, sql.AUTHOR_TRACK_RECORD_SQL, ["author"]),
    "screen_outcome_job": (plans.screen_outcome_job, sql.SCREEN_OUTCOME_SQL, ["fiscal_year", "screen"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    query, statement, keys = CASES[name]
    assert_matches(query(spark, tables), duck(tables), statement, keys, rel=1e-7)


def test_forecasts_equal_a_plain_fit(spark, sf0001):
    bars = load_bars(Tables(spark, sf0001).daily_bars()).cache()
    found = {r.symbol: r for r in forecast.forecasts(bars).collect()}
    for symbol, rows in bars.toPandas().sort_values("trade_date").groupby("symbol"):
        close = rows["close"].astype(float).to_numpy()
        moves = np.diff(np.log(close))
        n = max(len(moves) - 5, 0)
        assert (symbol in found) == (n >= 50)
        if n < 50:
            continue
        y = moves[5:]
        x = np.stack([np.ones(n), *(moves[5 - k : len(moves) - k] for k in range(1, 6))], axis=1)
        first = int(0.8 * n)
        early = np.linalg.pinv(x[:first]) @ y[:first]
        assert found[symbol].n_examples == n
        assert found[symbol].error == pytest.approx(np.sqrt(np.mean((x[first:] @ early - y[first:]) ** 2)))
        assert found[symbol].naive_error == pytest.approx(np.sqrt(np.mean(y[first:] ** 2)))
        weights, path = np.linalg.pinv(x) @ y, list(moves)
        for _ in range(5):
            path.append(weights[0] + sum(weights[k] * path[-k] for k in range(1, 6)))
        assert found[symbol].forecast == pytest.approx(close[-1] * np.exp(np.cumsum(path[-5:])))


def test_cross_fitted_labels_equal_separate_fits(spark, sf0001):
    samples = Tables(spark, sf0001).sentiment_samples().where(F.col("label").isin(CLASSES)).dropDuplicates(["sample_id"]).cache()
    found = {r.sample_id: r.predicted for r in cross_fitted_labels(samples).collect()}
    assert len(found) == samples.count()
    index = F.array_position(F.array(*[F.lit(c) for c in CLASSES]), F.col("label")).cast("double") - 1
    assert any(isinstance(stage, HashingTF) for stage in pipeline().getStages())
    for fold in range(5):
        own = F.pmod("sample_id", F.lit(5)) == fold
        model = pipeline().fit(samples.where(~own).withColumn("label", index))
        for r in model.transform(samples.where(own).select("sample_id", "text")).select("sample_id", "prediction").collect():
            assert found[r.sample_id] == CLASSES[int(r.prediction)]


def test_samples_without_others_are_neutral(spark):
    # Made-up sample.
    one = spark.createDataFrame([(5, "positive", "great gain")], "sample_id long, label string, text string")
    assert cross_fitted_labels(one).first().predicted == "neutral"


def test_label_quality_has_equal_totals(spark, odd):
    found = plans.sentiment_label_quality(spark, odd).toPandas()
    totals = found.groupby(["method", "label"])["n"].sum().unstack("method")
    assert (totals["model"] == totals["lexicon"]).all() and len(totals) == 3


def test_late_arrival_takes_the_latest_known_creation_time(spark):
    import datetime as dt

    from tickerlens.operators.posts import late_arrivals

    # Made-up deliveries: the second corrects the time, the third has none.
    rows = [("Sun Oct 01 09:30:00 +0000 2023", 10), ("Sun Oct 01 08:00:00 +0000 2023", 11), ("junk", 12)]
    rows = [(1, text, dt.datetime(2023, 10, 1, hour)) for text, hour in rows]
    found = late_arrivals(spark.createDataFrame(rows, "id long, created_at string, received_at timestamp")).collect()
    assert [r.delay_seconds for r in found] == [7200]
