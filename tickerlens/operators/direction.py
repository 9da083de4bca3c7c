"""Calls of the next trading day: examples as known at each day's end, and a classifier.

Examples join three sources as of midnight UTC after each bar: posts by their
latest delivery received until then, and the filing that was current then.
Neither join compares all pairs.  A status delivery knows when the next one
replaced it, and filings meet the bars of their company in one time-ordered
window, so work grows with the rows of each side.

The classifier is a linear support vector machine with squared hinge loss.  Its
ten inputs take few values, so Spark reduces any number of examples to counts of
at most 2 x 288 patterns, and Newton's method runs on those.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.text import cashtags
from tickerlens.functions.time import parse_created_at, utc_date
from tickerlens.operators.fundamentals import bad_condition, clean_ticker, good_condition, with_ratios
from tickerlens.operators.indicators import by_symbol
from tickerlens.operators.signals import VOTES

#: Share of the trading dates, the earliest, that the classifier learns from.
TRAIN_SHARE = 0.8
#: Weight of the squared length of the weights in the loss.
RIDGE = 0.005


def day_end(day: Column) -> Column:
    """Midnight UTC at the end of a date."""
    return F.timestamp_seconds((F.unix_date(day) + 1).cast("long") * 86400)


def daily_net_sentiment(statuses: DataFrame, add_sentiment) -> DataFrame:
    """``symbol``, ``trade_date`` and positive minus negative posts, as known at that day's end.

    Per post only the latest delivery received before the end of a day counts,
    and only on the day that delivery gives as its post time.  ``add_sentiment``
    comes from ``operators.sentiment.text_scorer``.
    """
    # Copies collapse before the shuffle.
    copies = statuses.groupBy("id", "received_at").agg(F.first(F.struct("created_at", "text")).alias("s"))
    until = F.lead("received_at").over(Window.partitionBy("id").orderBy("received_at"))
    each = copies.select("received_at", until.alias("replaced_at"), "s.text", parse_created_at(F.col("s.created_at")).alias("ts"))
    each = each.withColumn("trade_date", utc_date(F.col("ts")))
    end = day_end(F.col("trade_date"))
    known = each.where((F.col("received_at") < end) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= end)))
    tagged = add_sentiment(known.select("trade_date", "text")).where("sentiment <> 'neutral'")
    tagged = tagged.select("trade_date", "sentiment", F.explode(cashtags(F.col("text"))).alias("tag"))
    return tagged.groupBy(F.substring("tag", 2, 1 << 16).alias("symbol"), "trade_date").agg(
        F.sum(F.when(F.col("sentiment") == "positive", 1).otherwise(-1)).alias("net")
    )


def screens_as_of_days(days: DataFrame, filings: DataFrame) -> DataFrame:
    """``days`` (symbol, trade_date, ...) with the ``screen`` of the filing that was current at each day's end.

    That is, of those filed until then, the one with the greatest fiscal year,
    then the latest, then the larger number.  Without any it is ``none``.
    """
    screen = F.when(bad_condition(), "bad").when(good_condition(), "good").otherwise("none")
    order = F.struct("fiscal_year", "filed_at", "accession_no").alias("order")
    filed = with_ratios(filings).select(
        clean_ticker(F.col("ticker")).alias("symbol"),
        F.col("filed_at").alias("at"),
        F.struct(order, screen.alias("screen")).alias("filing"),
    )
    row = F.struct(*days.columns)
    events = days.select("symbol", day_end(F.col("trade_date")).alias("at"), row.alias("row")).unionByName(filed, allowMissingColumns=True)
    # A filing at midnight itself is too late for the day: rows of days come first.
    so_far = Window.partitionBy("symbol").orderBy("at", F.col("row").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    current = F.max("filing").over(so_far)["screen"]
    found = events.select("row", F.coalesce(current, F.lit("none")).alias("screen")).where("row is not null")
    return found.select("row.*", "screen")


def direction_examples(index: DataFrame, net: DataFrame, filings: DataFrame, first_received: dt.datetime | None) -> DataFrame:
    """One example per row of the price index that has a next one.

    ``index`` is the uncapped price index and ``net`` comes from
    ``daily_net_sentiment``.  ``rose`` says whether the next row has a higher
    close.  ``net`` is 0 on days without posts, and null on days that ended
    before ``first_received``, when the feed began.
    """
    following = F.lead("close").over(by_symbol())
    days = index.select("symbol", "trade_date", *VOTES, (following > F.col("close")).cast("int").alias("rose"))
    known = screens_as_of_days(days.where("rose is not null"), filings)
    began = F.lit(first_received).cast("timestamp") < day_end(F.col("trade_date"))
    return known.join(net, ["symbol", "trade_date"], "left").select(
        "symbol", "trade_date", *VOTES, F.when(began, F.coalesce("net", F.lit(0))).alias("net"), "screen", "rose"
    )


def patterns(examples: DataFrame) -> DataFrame:
    """Examples with posts known, counted by date and by what the classifier sees: ``x``, ``y``."""
    flags = [F.col("net") > 0, F.col("net") < 0, F.col("screen") == "good", F.col("screen") == "bad"]
    x = F.array(*[F.col(v).cast("double") for v in VOTES], *[f.cast("double") for f in flags], F.lit(1.0))
    y = F.when(F.col("rose") == 1, 1.0).otherwise(-1.0)
    return examples.where("net is not null").groupBy("trade_date", x.alias("x"), y.alias("y")).agg(F.count("*").alias("n"))


def fit_squared_hinge(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = RIDGE) -> tuple[np.ndarray, float]:
    """Weights of least loss, and that loss, for rows of ``x`` that occur ``n`` times.

    The loss is the mean of max(0, 1 - y (w.x))^2, plus ``ridge`` times |w|^2.
    Newton's method ends when the rows within the margin no longer change.
    """
    share = n / n.sum()

    def loss(w: np.ndarray) -> float:
        return float(share @ np.maximum(0, 1 - y * (x @ w)) ** 2 + ridge * w @ w)

    w = np.zeros(x.shape[1])
    for _ in range(200):
        short = np.maximum(0, 1 - y * (x @ w))
        slope = 2 * ridge * w - 2 * x.T @ (share * y * short)
        inside = x * (share * (short > 0))[:, None]
        step = np.linalg.solve(2 * inside.T @ x + 2 * ridge * np.eye(len(w)), slope)
        size = 1.0
        while loss(w - size * step) > loss(w) - 1e-4 * size * slope @ step and size > 1e-10:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-13:
            break
    return w, loss(w)


def area_under_curve(score: np.ndarray, rose: np.ndarray, n: np.ndarray) -> float | None:
    """Share of pairs of a row that rose and one that didn't in which the first scores higher; ties count half."""
    values, at = np.unique(score, return_inverse=True)
    up, down = (np.bincount(at, n * kind, len(values)) for kind in (rose, ~rose))
    below = np.cumsum(down) - down
    pairs = up.sum() * down.sum()
    return float(up @ (below + down / 2) / pairs) if pairs else None


def train_direction_model(counted: DataFrame) -> tuple | None:
    """Fit on the earliest dates and score the later ones: weights, loss, n_train, n_test, auc.

    ``counted`` comes from ``patterns``.  Trading dates, and twice at most 576
    patterns, reach the driver.  None if there is nothing to learn from.
    """
    dates = sorted(r[0] for r in counted.select("trade_date").distinct().collect())
    first = int(len(dates) * TRAIN_SHARE)
    if not first:
        return None
    learn = (F.col("trade_date") <= F.lit(dates[first - 1])).alias("learn")
    rows = counted.groupBy(learn, "x", "y").agg(F.sum("n").alias("n")).orderBy("learn", "x", "y").toPandas()
    x, y, n = np.stack(rows["x"].to_numpy()), rows["y"].to_numpy(), rows["n"].to_numpy(np.int64)
    learned = rows["learn"].to_numpy(bool)
    w, loss = fit_squared_hinge(x[learned], y[learned], n[learned])
    score = np.round(x[~learned] @ w, 5)
    auc = area_under_curve(score, y[~learned] > 0, n[~learned])
    return w.tolist(), loss, int(n[learned].sum()), int(n[~learned].sum()), auc
