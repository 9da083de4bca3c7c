"""Document quality: a text classifier's evidence on top of site and section priors.

A sparse logistic model, fitted on a bounded sample of labelled documents,
gives each text's evidence.  All labelled documents together give the rate of
good documents of each site and of each section of a site.  Sites with few
labels are shrunk toward the overall rate, sections toward their site, with a
strength that the spread of the rates themselves suggests (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm import words
from tickerlens.llm.staging import attach, extended, staged

#: Labelled documents that the text classifier is fitted on, at most (about).
SAMPLE = 20_000
#: Word features share this many weights.
WORD_FEATURES = 1 << 18
#: Bins of each of the four style measures.
BINS = 20
FEATURES = WORD_FEATURES + 4 * BINS
#: A feature enters if it occurs this often and differs by so many standard errors.
LEAST, CLEAR = 5, 5.0
PENALTY = 3e-5
STEPS = 400


@dataclass
class TextClassifier:
    """Weights of the word and style features, and a constant."""

    weights: np.ndarray
    constant: float


def features(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: their numbers, and the text each belongs to.

    Words count in lower case without punctuation; only those of the word
    features marked in ``wanted`` are returned.  Style: shares of words in
    capitals, with unusual punctuation, without letters, and equal to the word
    before.
    """
    found, n = words.split(texts), len(texts)
    if not len(found.codes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    of_text = np.repeat(np.arange(n), np.diff(found.starts))
    plain = pc.replace_substring_regex(pc.utf8_lower(found.distinct), r"[^\pL\pM]+", "")
    hashes = (pd.util.hash_array(plain.to_numpy(zero_copy_only=False)) % WORD_FEATURES).astype(np.int64)
    blank = pc.equal(plain, "").to_numpy(zero_copy_only=False)
    capitals, odd = (
        pc.match_substring_regex(found.distinct, pattern).to_numpy(zero_copy_only=False)
        for pattern in (r"^\p{Lu}{2,}[^\p{Ll}]*$", r"[^\pL\pM\pN]{2,}$|^[^\pL\pM\pN]+$")
    )
    again = np.concatenate([[False], (found.codes[1:] == found.codes[:-1]) & (of_text[1:] == of_text[:-1])])
    total = np.diff(found.starts)
    some = np.flatnonzero(total)
    style = []
    for k, flags in enumerate((capitals[found.codes], odd[found.codes], blank[found.codes], again)):
        share = words.sums(flags.astype(np.int64), found.starts)[some] / total[some]
        style.append(WORD_FEATURES + k * BINS + np.minimum((share * BINS).astype(np.int64), BINS - 1))
    use = (wanted[hashes] & ~blank)[found.codes]
    owner = np.concatenate([of_text[use], *[some] * len(style)])
    numbers = np.concatenate([hashes[found.codes[use]], *style])
    both = np.unique(owner * FEATURES + numbers)
    return both % FEATURES, both // FEATURES


def fit(labelled: DataFrame) -> TextClassifier:
    """Fit the classifier on ``labelled`` (text, good), whose features go to the driver.

    Only features that differ clearly between good and bad documents enter.
    Among those the L1 penalty leaves a weight to the ones that add something,
    so words that merely keep company with telling ones get little.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.ones(WORD_FEATURES, bool)
        for batch in words.portions(batches, "text"):
            numbers, owner = features(batch.column(0), every)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=batch.num_rows))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers, pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1)], ["features", "good"])

    found = labelled.select("text", "good").mapInArrow(extract, "features array<int>, good double").toArrow()
    if not found.num_rows:
        return TextClassifier(np.zeros(FEATURES), 0.0)
    lists = found["features"].combine_chunks()
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    return solve(lists.flatten().to_numpy(), owner, found["good"].to_numpy())


def solve(numbers: np.ndarray, owner: np.ndarray, good: np.ndarray) -> TextClassifier:
    """L1-penalised logistic regression on features given as (number, document) pairs."""
    n, rate = len(good), np.clip(good.mean(), 1e-3, 1 - 1e-3)
    seen = np.bincount(numbers, minlength=FEATURES)
    with_good = np.bincount(numbers, good[owner], FEATURES)
    score = (with_good - seen * rate) / np.sqrt(np.maximum(seen * (1 - seen / n) * rate * (1 - rate), 1e-9))
    use = ((np.abs(score) > CLEAR) & (seen >= LEAST))[numbers]
    numbers, owner = numbers[use], owner[use]
    constant, w = float(np.log(rate / (1 - rate))), np.zeros(FEATURES)
    # Accelerated proximal gradient; rarer features take longer steps.
    scale = np.sqrt(np.maximum(seen, 1) / n)
    step = 4 / (scale * max(np.bincount(owner, scale[numbers], n).max(), 1e-9))
    ahead, pace = w, 1.0
    for _ in range(STEPS):
        z = constant + np.bincount(owner, ahead[numbers], n)
        slope = np.bincount(numbers, (1 / (1 + np.exp(-np.clip(z, -50, 50))) - good)[owner], FEATURES) / n
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        after = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, w, pace = new + (pace - 1) / after * (new - w), new, after
    return TextClassifier(w, constant)


def _logit(rate):
    return F.log(rate / (1 - rate))


def _strength(groups: DataFrame, toward: str) -> float:
    """Labels that a prior is worth, from how far group rates spread beyond chance.

    ``groups`` has ``n`` and ``good`` labels per group and the rate ``toward``
    which groups are shrunk.
    """
    rate, n = F.col("good") / F.col("n"), F.col("n")
    chance = F.col(toward) * (1 - F.col(toward))
    row = groups.agg(
        F.sum(n * (rate - F.col(toward)) ** 2), F.sum(chance), F.sum(n), F.sum(n * n), F.avg(chance)
    ).first()
    if not row[2]:
        return 1.0
    spread = (row[0] - row[1]) / max(row[2] - row[3] / row[2], 1e-9)
    return float(min(max(row[4] / max(spread, 1e-9) - 1, 1.0), 1e4))


def site_rates(labelled: DataFrame, site: str, section: str) -> tuple[float, DataFrame, DataFrame]:
    """Posterior rate of good documents: overall, per site, and per section of a site.

    ``labelled`` has the two columns and ``good`` (0 or 1).
    """
    sections = staged(labelled.groupBy(site, section).agg(F.count("*").alias("n"), F.sum("good").alias("good")), "sections")
    n, good = sections.agg(F.sum("n"), F.sum("good")).first()
    overall = ((good or 0) + 1) / ((n or 0) + 2)
    sites = sections.groupBy(site).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    m = _strength(sites.withColumn("overall", F.lit(overall)), "overall")
    by_site = staged(sites.select(site, ((F.col("good") + m * overall) / (F.col("n") + m)).alias("site_rate")), "sites")
    both = attach(sections, by_site, [site])
    m = _strength(both, "site_rate")
    by_section = both.select(site, section, ((F.col("good") + m * F.col("site_rate")) / (F.col("n") + m)).alias("section_rate"))
    return overall, by_site, staged(by_section, "sections")


def judge(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """Add ``quality``, the probability that a document is good, to ``docs``.

    Good documents are those labelled of good quality and not toxic: ``labels``
    has ``doc_id``, ``quality`` and ``toxic`` (0 or 1; rows with a null are left
    out, and of several rows for a document the worst counts).  ``site`` and
    ``section`` name columns of ``docs``; null is a site or section of its own.
    A null or empty text is judged by its site alone.  Without labels every
    document gets the same even chance.  A column ``quality`` is replaced.
    """
    docs = docs.drop("quality")
    known = staged(
        labels.dropna(subset=["doc_id", "quality", "toxic"])
        .groupBy("doc_id")
        .agg(F.min(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double")).alias("good")),
        "labels",
    )
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = staged(known.where(place < SAMPLE / max(known.count(), 1)), "labels")
    model = fit(attach(docs.select("doc_id", F.col("text").cast("string")), sample, ["doc_id"]))
    places = docs.select("doc_id", site, section).join(known, "doc_id")
    overall, by_site, by_section = site_rates(places, site, section)
    wanted = model.weights[:WORD_FEATURES] != 0
    some = np.flatnonzero(model.weights)
    held = TextClassifier(model.weights[some], model.constant)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(FEATURES)
        weights[some] = held.weights
        for batch in words.portions(batches, "text"):
            numbers, owner = features(batch.column(batch.schema.get_field_index("text")).cast(pa.string()), wanted)
            evidence = np.bincount(owner, weights[numbers], batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(evidence)], [*batch.schema.names, "_evidence"])

    weighed = docs.mapInArrow(weigh, extended(docs, "_evidence double"))
    placed = attach(attach(weighed, by_section, [site, section], "left"), by_site, [site], "left")
    prior = F.coalesce("section_rate", "site_rate", F.lit(overall))
    quality = 1 / (1 + F.exp(-(F.col("_evidence") + _logit(prior))))
    return placed.withColumn("quality", quality).select(*docs.columns, "quality")
