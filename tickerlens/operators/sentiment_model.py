"""A trained sentiment classifier: multinomial naive Bayes over words.

No labelled sentiment corpus comes with the feed, so the model is trained
by distant supervision: posts the lexicon scores clearly (positive or
negative, or neutral with no lexicon word at all) are the training
examples, labelled by the lexicon.  The classifier then labels every post
from all of its words, including posts the lexicon cannot score, and
reports its confidence.

Everything is Spark ML: a regular-expression tokenizer for runs of
letters, feature hashing (no vocabulary is collected to the driver), and
naive Bayes, whose training is a single distributed aggregation of word
counts per class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import LETTER_RUN_PATTERN

CLASSES = ["negative", "neutral", "positive"]
NUM_FEATURES = 1 << 18


def _labelled(posts: DataFrame) -> DataFrame:
    """Posts with a lexicon label usable for training."""
    index = F.when(F.col("sentiment") == "negative", 0.0).when(F.col("sentiment") == "neutral", 1.0).otherwise(2.0)
    clear = (F.col("score") != 0) | (F.col("lexicon_words") == 0)
    return posts.filter(F.col("text").isNotNull() & clear).withColumn("label", index)


def pipeline(smoothing: float = 1.0) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=LETTER_RUN_PATTERN, gaps=False, toLowercase=True),
            HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def train_sentiment_model(scored_posts: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit on lexicon-labelled posts (columns ``text, score, sentiment,
    lexicon_words``)."""
    return pipeline(smoothing).fit(_labelled(scored_posts))


def apply_sentiment_model(model: PipelineModel, posts: DataFrame, key: str = "post_id") -> DataFrame:
    """``(key, sentiment, confidence)`` for every post; null text is neutral."""
    has_text = posts.filter(F.col("text").isNotNull())
    scored = model.transform(has_text.select(key, "text"))
    labels = F.array(*[F.lit(c) for c in CLASSES])
    probs = vector_to_array("probability")
    out = scored.select(
        key,
        F.element_at(labels, F.col("prediction").cast("int") + 1).alias("sentiment"),
        F.array_max(probs).alias("confidence"),
    )
    empty = posts.filter(F.col("text").isNull()).select(
        key, F.lit("neutral").alias("sentiment"), F.lit(None).cast("double").alias("confidence")
    )
    return out.unionByName(empty)
