"""Fixed schemas of the input tables and of exported files.

Inputs are always read with these schemas, never inferred, so a drifting
file fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(18, 4)

DAILY_BARS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("trade_date", DateType()),
        StructField("open", PRICE),
        StructField("high", PRICE),
        StructField("low", PRICE),
        StructField("close", PRICE),
        StructField("adj_close", PRICE),
        StructField("volume", LongType()),
        StructField("loaded_at", TimestampType()),
    ]
)

FILINGS = StructType(
    [
        StructField("accession_no", StringType()),
        StructField("ticker", StringType()),
        StructField("fiscal_year", IntegerType()),
        StructField("period_end", DateType()),
        StructField("form", StringType()),
        StructField("filed_at", TimestampType()),
        StructField("cash", DoubleType()),
        StructField("current_assets", DoubleType()),
        StructField("current_liabilities", DoubleType()),
        StructField("long_term_debt", DoubleType()),
        StructField("total_equity", DoubleType()),
        StructField("net_cash_flow", DoubleType()),
    ]
)

USER = StructType(
    [StructField("screen_name", StringType()), StructField("followers_count", LongType())]
)
GEO = StructType([StructField("latitude", DoubleType()), StructField("longitude", DoubleType())])
HASHTAG = StructType([StructField("text", StringType())])

STATUSES = StructType(
    [
        StructField("id", LongType()),
        StructField("created_at", StringType()),
        StructField("text", StringType()),
        StructField("retweet_count", LongType()),
        StructField("user", USER),
        StructField("geo", GEO),
        StructField("hashtag_entities", ArrayType(HASHTAG)),
        StructField("received_at", TimestampType()),
    ]
)

SENTIMENT_LEXICON = StructType(
    [StructField("word", StringType()), StructField("weight", IntegerType())]
)

STOP_WORDS = StructType([StructField("word", StringType())])

LANG_SAMPLES = StructType(
    [
        StructField("sample_id", LongType()),
        StructField("lang", StringType()),
        StructField("text", StringType()),
    ]
)

SENTIMENT_SAMPLES = StructType(
    [
        StructField("sample_id", LongType()),
        StructField("label", StringType()),
        StructField("text", StringType()),
    ]
)

# The training table as exported: the symbol lives in the folder name, the
# thirteen fields follow in this order and are bound by position on read.
TRAINING_EXPORT = StructType(
    [
        StructField("trade_date", DateType()),
        StructField("adj_close", PRICE),
        StructField("close", PRICE),
        StructField("open", PRICE),
        StructField("yc", PRICE),
        StructField("tdac", PRICE),
        StructField("ll", PRICE),
        StructField("hh", PRICE),
        StructField("ma", DoubleType()),
        StructField("volume", LongType()),
        StructField("obv", LongType()),
        StructField("rsi", DoubleType()),
        StructField("k", DoubleType()),
    ]
)

PRICE_INDEX_EXPORT = StructType(
    [
        StructField("trade_date", DateType()),
        StructField("obv", LongType()),
        StructField("obv_pred", IntegerType()),
        StructField("close", PRICE),
        StructField("tdac", PRICE),
        StructField("pmo_pred", IntegerType()),
        StructField("rsi_pred", IntegerType()),
        StructField("k_pred", IntegerType()),
        StructField("ma_pred", IntegerType()),
        StructField("p", IntegerType()),
        StructField("signal", IntegerType()),
        StructField("label", IntegerType()),
        StructField("spike", IntegerType()),
        StructField("correct", IntegerType()),
        StructField("error", IntegerType()),
    ]
)

PREDICTION_EXPORT = StructType(
    [
        StructField("trade_date", DateType()),
        StructField("label", DoubleType()),
        StructField("prediction", DoubleType()),
    ]
)

MODEL = StructType(
    [
        StructField("symbol", StringType()),
        StructField("weights", ArrayType(DoubleType())),
        StructField("n_rows", LongType()),
    ]
)
