"""How well two ways to label sentiment agree with labels given by hand.

The trained model is cross-fitted: naive Bayes with counts from all folds but
the sample's own.  One pass counts words by fold and label, and a fold's own
counts are then taken off the totals, so no model is fitted five times.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import letter_runs
from tickerlens.operators.sentiment_model import CLASSES, NUM_FEATURES

FOLDS = 5


def _cells() -> list:
    """One condition for each fold and label."""
    return [(F.col("fold") == f) & (F.col("label") == c) for f, c in product(range(FOLDS), CLASSES)]


def _without_own(cells: np.ndarray) -> np.ndarray:
    """Counts by fold and label, each replaced by the total of the other folds."""
    cells = cells.reshape(FOLDS, len(CLASSES))
    return cells.sum(axis=0) - cells


def cross_fitted_labels(samples: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """``sample_id``, ``label`` and the label ``predicted`` by a model that has not seen the sample's fold.

    ``samples`` has unique ``sample_id``, a ``label`` and ``text``.  The model is
    that of ``operators.sentiment_model``; without samples in other folds it says neutral.
    """
    folded = samples.select("sample_id", "label", "text", F.pmod("sample_id", F.lit(FOLDS)).alias("fold"))
    words = folded.select("sample_id", "label", "fold", F.explode(letter_runs(F.col("text"))).alias("word"))
    counts = words.groupBy("word").agg(F.array(*[F.count_if(c) for c in _cells()]).alias("n"))

    def totals(rows: DataFrame) -> np.ndarray:
        return _without_own(np.array(rows.agg(*[F.count_if(c) for c in _cells()]).first(), np.int64))

    documents, in_words = totals(folded), totals(words)
    with np.errstate(divide="ignore"):
        seen = np.where(documents > 0, np.log(documents + smoothing), -np.inf)
    size = np.log(in_words + smoothing * NUM_FEATURES)

    def of_fold(table: np.ndarray, k: int):
        return F.element_at(F.array(*[F.lit(float(v)) for v in table[:, k]]), F.col("fold").cast("int") + 1)

    own = [F.element_at("n", (F.col("fold") * len(CLASSES) + k + 1).cast("int")) for k in range(len(CLASSES))]
    every = [sum((F.col("n")[f * len(CLASSES) + k] for f in range(1, FOLDS)), F.col("n")[k]) for k in range(len(CLASSES))]
    evidence = [F.sum(F.log(every[k] - own[k] + smoothing) - of_fold(size, k)).alias(f"e{k}") for k in range(len(CLASSES))]
    scored = words.join(counts, "word").groupBy("sample_id").agg(*evidence)
    scores = [F.coalesce(f"e{k}", F.lit(0.0)) + of_fold(seen, k) for k in range(len(CLASSES))]
    # Of equal scores the first class wins.
    best = F.array_position(F.array(*scores), F.greatest(*scores)).cast("int")
    known = F.greatest(*scores) > float("-inf")
    predicted = F.when(known, F.element_at(F.array(*[F.lit(c) for c in CLASSES]), best)).otherwise("neutral")
    return folded.join(scored, "sample_id", "left").select("sample_id", "label", predicted.alias("predicted"))


def label_quality(samples: DataFrame, add_sentiment) -> DataFrame:
    """Samples by ``method`` (model or lexicon), hand-given ``label`` and ``predicted`` label.

    Only samples labelled positive, negative or neutral count, once per
    ``sample_id``.  ``add_sentiment`` comes from ``operators.sentiment.text_scorer``.
    """
    clean = samples.where(F.col("label").isin(CLASSES)).groupBy("sample_id").agg(F.first(F.struct("label", "text")).alias("s"))
    clean = clean.select("sample_id", "s.*")
    by_model = cross_fitted_labels(clean).select(F.lit("model").alias("method"), "label", "predicted")
    by_words = add_sentiment(clean).select(F.lit("lexicon").alias("method"), "label", F.col("sentiment").alias("predicted"))
    return by_model.unionAll(by_words).groupBy("method", "label", "predicted").agg(F.count("*").alias("n"))
