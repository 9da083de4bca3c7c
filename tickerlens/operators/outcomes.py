"""What came after: shares beside the market, after authors' posts, and after company filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import cashtags
from tickerlens.functions.time import parse_created_at, utc_date
from tickerlens.operators.fundamentals import bad_condition, clean_ticker, good_condition, with_ratios
from tickerlens.operators.indicators import by_symbol
from tickerlens.operators.posts import first_statuses


def market_comparison(bars: DataFrame, min_days: int = 3) -> DataFrame:
    """Growth of each share and of the market over the same days, and how the share follows the market.

    The market's move on a day is the mean of all shares' moves, the logarithm
    of close over previous close.  ``beta`` and ``corr`` are null for fewer than
    ``min_days`` moves, or where moves do not vary.
    """
    previous = F.lag("close").over(by_symbol())
    moves = bars.select("symbol", "trade_date", "close", previous.alias("previous")).where("previous is not null")
    moves = moves.withColumn("own", F.log(F.col("close").cast("double") / F.col("previous").cast("double")))
    market = moves.groupBy("trade_date").agg(F.avg("own").alias("market"))
    found = moves.join(market, "trade_date").groupBy("symbol").agg(
        F.count("*").alias("n_days"),
        (F.max_by("close", "trade_date").cast("double") / F.min_by("previous", "trade_date").cast("double")).alias("growth"),
        F.exp(F.sum("market")).alias("market_growth"),
        F.covar_pop("own", "market").alias("covariance"),
        F.var_pop("market").alias("variance"),
        F.corr("own", "market").alias("r"),
        (F.max("market") > F.min("market")).alias("market_varies"),
        (F.max("own") > F.min("own")).alias("own_varies"),
    )
    enough = (F.col("n_days") >= min_days) & F.col("market_varies")
    return found.select(
        "symbol", "n_days", "growth", "market_growth",
        F.when(enough, F.col("covariance") / F.col("variance")).alias("beta"),
        F.when(enough & F.col("own_varies"), F.col("r")).alias("corr"),
    )


def next_moves(bars: DataFrame) -> DataFrame:
    """For every calendar day from a symbol's first bar to the day before its last: did it rise next?

    ``rises`` compares the first bar after the day with the last one until then.
    """
    w = by_symbol()
    following = bars.select(
        "symbol", "trade_date", F.lead("trade_date").over(w).alias("next"), (F.lead("close").over(w) > F.col("close")).alias("rises")
    )
    days = F.explode(F.sequence("trade_date", F.date_sub("next", 1)))
    return following.where("next is not null").select("symbol", days.alias("day"), "rises")


def author_track_record(statuses: DataFrame, bars: DataFrame, add_sentiment) -> DataFrame:
    """How often authors' positive or negative posts about a share came true on its next trading day.

    Posts count by their first delivery.  All posts of an author on a share and
    day make one call.  Posts are counted before they meet the prices, so a busy
    author or share adds one row a day.  ``add_sentiment`` comes from
    ``operators.sentiment.text_scorer``.
    """
    first = first_statuses(statuses, ["id", "created_at", "text", "user", "received_at"])
    posts = first.select(F.col("user.screen_name").alias("author"), utc_date(parse_created_at(F.col("created_at"))).alias("day"), "text")
    scored = add_sentiment(posts.dropna(subset=["author", "day"])).where("sentiment <> 'neutral'")
    tagged = scored.select("author", "day", "sentiment", F.explode(cashtags(F.col("text"))).alias("tag"))
    calls = tagged.groupBy("author", F.substring("tag", 2, 1 << 16).alias("symbol"), "day").agg(
        F.sum(F.when(F.col("sentiment") == "positive", 1).otherwise(-1)).alias("net")
    )
    judged = calls.where("net <> 0").join(next_moves(bars), ["symbol", "day"])
    found = judged.groupBy("author").agg(
        F.count("*").alias("n_calls"), F.count_if((F.col("net") > 0) == F.col("rises")).alias("n_right")
    )
    return found.withColumn("hit_rate", F.col("n_right") / F.col("n_calls"))


def screen_outcomes(filings: DataFrame, bars: DataFrame, hold_days: int = 365, wait_days: int = 30) -> DataFrame:
    """How shares fared after filings that were screened bad, good or neither, by fiscal year.

    Each company year counts by its first filing.  The share is bought at the
    first close after that day, within ``wait_days``, and sold at the last one
    within ``hold_days`` of the purchase.  Purchases too late to be held that long
    before the newest bar are left out.
    """
    screen = F.when(bad_condition(), "bad").when(good_condition(), "good").otherwise("none")
    version = F.struct("filed_at", "accession_no", screen.alias("screen"))
    first = with_ratios(filings).groupBy(clean_ticker(F.col("ticker")).alias("symbol"), "fiscal_year").agg(F.min(version).alias("f"))
    filed = first.select("symbol", "fiscal_year", "f.screen", utc_date(F.col("f.filed_at")).alias("filed"))
    closes = bars.select("symbol", "trade_date", F.col("close").cast("double").alias("close"))
    newest = bars.agg(F.max("trade_date")).first()[0]
    keys = ["symbol", "fiscal_year", "screen"]
    after = filed.join(closes, "symbol").where(F.col("trade_date").between(F.date_add("filed", 1), F.date_add("filed", wait_days)))
    bought = after.groupBy(*keys).agg(F.min(F.struct("trade_date", "close")).alias("bought"))
    bought = bought.where(F.date_add("bought.trade_date", hold_days) <= F.lit(newest))
    held = bought.join(closes, "symbol").where(
        F.col("trade_date").between(F.col("bought.trade_date"), F.date_add("bought.trade_date", hold_days))
    )
    gain = F.max_by("close", "trade_date") / F.first("bought.close") - 1
    gains = held.groupBy(*keys).agg(gain.alias("gain"))
    return gains.groupBy("fiscal_year", "screen").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("gain") > 0).alias("n_up"),
        F.avg("gain").alias("mean_gain"),
        F.percentile("gain", F.lit(0.5)).alias("median_gain"),
    )
