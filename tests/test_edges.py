"""A hand-sized price series with worked values, and edge cases."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tickerlens.operators import indicators as ind
from tickerlens.operators import signals as sig
from tickerlens.operators.bars import load_bars

CLOSES = [95, 96, 97, 96, 98, 99, 100, 99, 101, 102, 103, 104, 104, 102, 99, 97, 95, 94, 96, 106, 108, 110, 112, 114]
COLS = "symbol string, trade_date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4), adj_close decimal(18,4), volume bigint, loaded_at timestamp"

# i: (ll, hh, ma, obv, rsi, k, votes obv|pmo|rsi|k|ma, signal, label), worked by hand
EXPECTED = {
    11: (97, 105, 99.9, 2300, None, 87.5, "11011", 0, 1),
    12: (99, 105, 100.6, 1000, 66.5595, 83.3333, "01111", 0, -1),
    13: (100, 105, 101.2, -400, 50.1211, 40.0, "01101", 0, -1),
    14: (97, 105, 101.3, -1900, 40.4297, 25.0, "01001", 0, -1),
    15: (95, 105, 101.1, -3500, 33.9901, 20.0, "00000", -1, -1),
    16: (93, 105, 100.6, -5200, 29.4034, 16.6667, "00000", -1, -1),
    17: (92, 103, 100.1, -7000, 25.9398, 18.1818, "00000", -1, -1),
    18: (92, 100, 99.6, -5100, 33.8926, 50.0, "10000", -1, 1),
    19: (92, 107, 100.0, -3100, 34.1137, 93.3333, "11011", 0, 1),
    20: (92, 109, 100.5, -1000, 34.4062, 94.1176, "11011", 0, 1),
    21: (92, 111, 101.1, 1200, 46.3065, 94.7368, "11011", 0, 1),
    22: (94, 113, 101.9, 3500, 58.0153, 94.7368, "11111", 1, 1),
    23: (104, 115, 103.1, 5900, 69.3133, 90.9091, "11111", 1, 1),
}


def _bars(spark, closes, symbol="HAND", volume=lambda i: 100 * (i + 1), spread=(1, 1, 2)):
    start = dt.date(2017, 1, 1)
    rows = []
    for i, c in enumerate(closes):
        c = D(c)
        o, h, lo = c - spread[0], c + spread[1], c - spread[2]
        rows.append((symbol, start + dt.timedelta(days=i), o, h, lo, c, c, volume(i), dt.datetime(2017, 2, 1)))
    return spark.createDataFrame(rows, COLS)


def test_worked_series(spark):
    bars = _bars(spark, CLOSES)
    frame = sig.with_signal(ind.indicator_frame(bars).filter(F.col("i") >= 11))
    got = {r.i: r for r in frame.collect()}
    assert sorted(got) == list(range(11, 24))
    for i, (ll, hh, ma, obv, rsi, k, votes, signal, label) in EXPECTED.items():
        r = got[i]
        assert (r.ll, r.hh) == (D(ll), D(hh))
        assert r.ma == pytest.approx(ma)
        assert r.obv == obv
        assert (r.rsi is None) if rsi is None else r.rsi == pytest.approx(rsi, abs=5e-5)
        assert r.k == pytest.approx(k, abs=5e-5)
        assert "".join(str(r[v]) for v in sig.VOTES) == votes
        assert (r.signal, r.label) == (signal, label)
    assert [r.error for r in frame.orderBy("i").collect()].count(-1) == 1
    training = sig.training_table(bars).collect()
    assert sorted(r.trade_date for r in training) == [dt.date(2017, 1, 1) + dt.timedelta(days=i) for i in range(17, 24)]


@pytest.mark.parametrize("n,index_rows,training_rows", [(11, 0, 0), (12, 1, 0), (17, 6, 0), (18, 7, 1), (500, 399, 393)])
def test_row_counts_by_series_length(spark, n, index_rows, training_rows):
    bars = _bars(spark, [100 + (i % 7) for i in range(n)])
    assert sig.price_index(bars).count() == index_rows
    assert sig.training_table(bars).count() == training_rows


def test_flat_range_gives_null_k(spark):
    bars = _bars(spark, [100] * 30, spread=(0, 0, 0))
    rows = ind.stochastic_k(bars).collect()
    assert rows and all(r.k is None and r.k_pred == 0 for r in rows)


def test_strictly_rising_closes_give_null_rsi(spark):
    rows = ind.rsi(_bars(spark, list(range(100, 140)))).collect()
    assert rows and all(r.rsi is None and r.rsi_pred == 0 for r in rows)


def test_rising_close_on_zero_volume(spark):
    rows = sig.price_index(_bars(spark, list(range(100, 140)), volume=lambda i: 0)).collect()
    assert rows and all(r.obv_pred == 0 and r.label == 1 for r in rows)


def test_symbols_do_not_affect_each_other(spark):
    one = _bars(spark, CLOSES)
    other = _bars(spark, [50 + (i % 5) for i in range(40)], symbol="OTHER")
    alone = sorted(sig.price_index(one).collect())
    mixed = sorted(r for r in sig.price_index(one.unionByName(other)).collect() if r.symbol == "HAND")
    assert alone == mixed


def test_report_range_bounds_and_hour(spark):
    from tickerlens.functions.time import in_range, parse_created_at, utc_hour_text

    df = spark.createDataFrame(
        [("Wed Nov 01 00:00:00 +0000 2023",), ("Sat Nov 11 00:00:00 +0000 2023",), ("Mon May 01 13:45:10 +0200 2017",), ("junk",)],
        "s string",
    ).select(parse_created_at(F.col("s")).alias("ts"))
    got = df.select(in_range(F.col("ts"), "2023-11-01", "2023-11-11").alias("r"), utc_hour_text(F.col("ts")).alias("h")).collect()
    assert [r.r for r in got] == [True, False, False, None]
    assert got[2].h == "2017-05-01 11:00:00"


def test_tokens_and_words(spark):
    from tickerlens.operators import words as word_ops

    # Made-up post text with a newline inside a token and short words.
    pairs = spark.createDataFrame(
        [("$ZORB", "positive", 1, "a\nb  Gains! and $zorb four thr")], "cashtag string, sentiment string, post_id bigint, text string"
    )
    tokens = word_ops.sentiment_tokens(pairs).collect()
    assert sorted((t.pos, t.token) for t in tokens) == [(0, "a?b"), (2, "Gains!"), (3, "and"), (4, "$zorb"), (5, "four"), (6, "thr")]
    stop = spark.createDataFrame([("AND ",), ("# comment",), ("",)], "word string")
    words = word_ops.filter_words(word_ops.sentiment_tokens(pairs), stop).collect()
    assert sorted((w.pos, w.word) for w in words) == [(2, "gains"), (4, "zorb"), (5, "four")]


def test_index_ignores_input_order_and_partitioning(spark, odd):
    from tickerlens.sources.tables import Tables

    raw = Tables(spark, odd).daily_bars()
    shuffled = raw.orderBy(F.rand(seed=3)).repartition(7)
    base = sorted(sig.price_index(load_bars(raw)).collect())
    assert sorted(sig.price_index(load_bars(shuffled)).collect()) == base


def test_index_identities_and_ranges(spark, sf001):
    from tickerlens.sources.tables import Tables

    bars = load_bars(Tables(spark, sf001).daily_bars())
    frame = sig.with_signal(ind.indicator_frame(bars).filter(F.col("i") >= 11))
    bad = frame.filter(
        (F.col("ma_pred") != F.col("pmo_pred"))
        | ((F.col("volume") > 0) & (F.col("obv_pred") != F.when(F.col("label") == 1, 1).otherwise(0)))
        | (F.col("rsi") < 0) | (F.col("rsi") > 100)
        | ((F.col("signal") == 1) & (F.col("correct") != 1) & (F.col("volume") > 0))
    )
    assert bad.count() == 0


def test_cashtags_match_a_plain_python_reading(spark):
    import re

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from tickerlens.functions.text import cashtags

    alphabet = st.sampled_from(list("$$$ZORBzorbKV1 .!\n​"))

    @settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.text(alphabet=alphabet, max_size=25), min_size=1, max_size=20))
    def check(texts):
        rows = [(i, t) for i, t in enumerate(texts)]
        got = {r.i: r.c for r in spark.createDataFrame(rows, "i int, t string").select("i", cashtags(F.col("t")).alias("c")).collect()}
        for i, t in rows:
            seen = []
            for tag in re.findall(r"\$[A-Z]+", t.upper()):
                if tag not in seen:
                    seen.append(tag)
            assert got[i] == seen

    check()


def test_created_at_parse_round_trips_random_instants(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from tickerlens.functions.time import parse_created_at, utc_hour_text

    offsets = st.sampled_from([0, 60, -300, 330, 540, -240, 345])

    @settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(st.integers(1_500_000_000, 1_800_000_000), offsets), min_size=1, max_size=30))
    def check(items):
        rows = []
        for i, (secs, off) in enumerate(items):
            tz = dt.timezone(dt.timedelta(minutes=off))
            local = dt.datetime.fromtimestamp(secs, tz)
            rows.append((i, local.strftime("%a %b %d %H:%M:%S %z %Y"), secs))
        df = spark.createDataFrame(rows, "i int, s string, secs long")
        out = df.select(
            "i", "secs", F.unix_seconds(parse_created_at(F.col("s"))).alias("got"),
            utc_hour_text(parse_created_at(F.col("s"))).alias("hour"),
        ).collect()
        for r in out:
            assert r.got == r.secs
            utc = dt.datetime.fromtimestamp(r.secs, dt.timezone.utc)
            assert r.hour == utc.strftime("%Y-%m-%d %H:00:00")

    check()
