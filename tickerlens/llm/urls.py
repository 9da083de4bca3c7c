"""URL filter: site rules first, then a ratio of character language models.

Two variable-order Markov models over characters learn from the URLs that the
rules accept and reject.  A URL without a rule is judged by the difference of
its log-likelihoods under the two, per character, against a threshold set on
URLs held out of the models.

Contexts reach from no character back to the start of the URL.  They are
counted in a table that grows with the URLs; one seen only once is left out, so
that the next shorter one decides.  URLs are scored in blocks, each joined with
the contexts that occur in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm import words
from tickerlens.llm.staging import extended, staged

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bytes, and the mark for start and end.
SYMBOLS = 257
#: Multiplier of the hash of a context.
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of URLs handled at once; working memory is a few hundred times as much.
PORTION = 1 << 18
#: A block has up to 2 to this power URLs.
BLOCK_BITS = 11
#: Width of a bin when scores are counted to set the threshold.
BIN = 0.01
BINS = 2000


@dataclass(frozen=True)
class Rule:
    """Applies to a host with its subdomains, and to paths that start with ``path``."""

    host: str
    path: str
    allow: bool


def parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` to rows with ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, in lower case (A-Z only); the path from there to ``?``, ``#`` or the
    end.  Both are empty for a null URL or one without ``://``.
    """
    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    after = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, LETTERS, LETTERS.lower()), "path": path})


def apply_rules(split: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule`` (host and path of the longest rule that fits, or null) and ``allowed``."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host + r.path))
    name, allowed = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for r in reversed(ordered):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        name, allowed = F.when(fits, r.host + r.path).otherwise(name), F.when(fits, r.allow).otherwise(allowed)
    return split.withColumns({"rule": name, "allowed": allowed})


def _texts(urls: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all URLs, the place of each in its URL, and where each URL begins.

    The scheme is left out and A-Z count as a-z.  Each URL has a mark at its
    start and one at its end.  Null URLs are empty.
    """
    texts = [(x or "").split("://", 1)[-1].encode().lower() for x in urls.to_pylist()]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    chars = np.frombuffer(b"".join(b"\0" + x + b"\0" for x in texts), np.uint8).astype(np.uint64) + np.uint64(1)
    chars[starts[:-1]] = chars[starts[1:] - 1] = 0
    return chars + np.uint64(1), np.arange(len(chars)) - np.repeat(starts[:-1], sizes), starts


def _contexts(chars: np.ndarray, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places with a context of each length, and the contexts' hashes; shortest first.

    Lengths grow as 0, 1, 2, 3, 5, 8, ... up to the longest URL.
    """
    at = np.flatnonzero(place > 0)
    yield at, np.zeros(len(at), np.uint64)
    # In a context's hash the last character weighs 1, the one before it _BASE, and
    # so on.  Running sums give the hashes of any length in one step.
    up, down = _powers(int(_BASE), len(chars)), _powers(pow(int(_BASE), -1, 1 << 64), len(chars))
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(chars * down, out=sums[1:])
    size, after = 1, 2
    while len(at := np.flatnonzero(place >= size)):
        yield at, up[at - 1] * (sums[at] - sums[at - size])
        size, after = after, size + after


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers, from 1 on, modulo 2 to the power 64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def count_contexts(known: DataFrame) -> DataFrame:
    """Contexts seen more than once: ``context`` and ``next``, its next characters with their counts.

    ``known`` has ``url`` and ``kind``: 0 rejected, 1 accepted, and 2 more if held out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.portions(batches, "url", PORTION):
            chars, place, starts = _texts(batch.column(0))
            kind = np.repeat(batch.column(1).to_numpy(), np.diff(starts))
            for at, context in _contexts(chars, place):
                for k in range(4):
                    mine = kind[at] == k
                    of, char = context[mine], chars[at[mine]]
                    _, first, n = np.unique(of * _BASE + char, return_index=True, return_counts=True)
                    columns = [of[first].view(np.int64), char[first].astype(np.int32), np.full(len(n), k, np.int32), n.astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "char", "kind", "n"])

    cells = known.select("url", "kind").mapInArrow(count, "context long, char int, kind int, n long")
    each = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(4)]
    summed = cells.groupBy("context", "char").agg(*each)
    total = F.sum(F.col("n0") + F.col("n1") + F.col("n2") + F.col("n3"))
    table = summed.groupBy("context").agg(F.collect_list(F.struct("char", "n0", "n1", "n2", "n3")).alias("next"), total.alias("n"))
    return table.where("n > 1").drop("n")


def _mean_scores(urls: pa.Array, known: pa.Table) -> np.ndarray:
    """Mean log-likelihood ratios: without the held-out URLs, and with them.

    Witten-Bell smoothing: each context backs off to the next shorter one.
    """
    chars, place, starts = _texts(urls)
    n = np.stack([known[f"n{k}"].to_numpy() for k in range(4)], axis=1).astype(np.float64)
    n[:, 2:] += n[:, :2]
    of = known["context"].to_numpy().view(np.uint64)
    contexts, owner = np.unique(of, return_inverse=True)
    total = np.stack([np.bincount(owner, x, len(contexts)) for x in n.T], axis=1)
    kinds = np.stack([np.bincount(owner, x > 0, len(contexts)) for x in n.T], axis=1)
    grams = of * _BASE + known["char"].to_numpy().astype(np.uint64)
    order = np.argsort(grams)
    grams, n = grams[order], n[order]
    p = np.full((len(chars), 4), 1 / SYMBOLS)
    for at, context in _contexts(chars, place) if len(of) else ():
        row = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        found = contexts[row] == context
        at, row, gram = at[found], row[found], context[found] * _BASE + chars[at[found]]
        cell = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
        seen = np.where((grams[cell] == gram)[:, None], n[cell], 0)
        back = np.maximum(kinds[row], 1)
        p[at] = (seen + back * p[at]) / (total[row] + back)
    ratio = np.log(p[:, 1::2]) - np.log(p[:, ::2])
    return words.sums(ratio, starts) / (np.diff(starts) - 1)[:, None]


def score(judged: DataFrame) -> tuple[DataFrame, float]:
    """Add ``url_score``, the mean log-likelihood ratio per character, to ``judged``.

    The models learn from all rows whose ``allowed`` is not null.  Also returns
    the least score to accept: a fifth of those URLs is held out to find where
    accepted and rejected ones are told apart best; the scores count them too.
    """
    held = F.when(F.pmod(F.xxhash64("url"), F.lit(5)) == 0, 2).otherwise(0)
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    rows = staged(
        judged.drop("url_score").withColumns({"kind": (F.col("allowed").cast("int") + held), "block": block}), "urls"
    )
    table = staged(count_contexts(rows.where("kind is not null")), "url-contexts")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.portions(batches, "url", PORTION):
            chars, place, starts = _texts(batch.column(0))
            blocks = np.repeat(batch.column(1).to_numpy(), np.diff(starts))
            for at, context in _contexts(chars, place):
                for k in np.unique(blocks):
                    some = np.unique(context[blocks[at] == k]).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), k)), pa.array(some)], ["block", "context"])

    asked = rows.select("url", "block").mapInArrow(ask, "block long, context long").distinct()
    # In memory the table is some twenty times its files' size, by which Spark would send it through the driver.
    found = asked.join(table.hint("merge"), "context").select("block", "context", F.inline("next"))

    def run(urls: pa.Table, known: pa.Table) -> pa.Table:
        scores = _mean_scores(urls["url"].combine_chunks(), known)
        return urls.append_column("trial", pa.array(scores[:, 0])).append_column("url_score", pa.array(scores[:, 1]))

    scored = rows.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(run, extended(rows, "trial double, url_score double"))
    scored = staged(scored, "url-scores")
    cell = F.least(F.greatest(F.round(F.col("trial") / BIN), F.lit(-BINS)), F.lit(BINS)).cast("int")
    counts = np.zeros((2, 2 * BINS + 1))
    for r in scored.where("kind >= 2").groupBy(cell.alias("bin"), "kind").count().collect():
        counts[r["kind"] - 2, r["bin"] + BINS] = r["count"]
    return scored.drop("kind", "block", "trial"), _threshold(counts)


def _threshold(held: np.ndarray) -> float:
    """Score with the least sum of both error rates, in the middle of equally good ones.

    Without held-out URLs of both kinds it is 0.
    """
    if not held.sum(axis=1).all():
        return 0.0
    rejected, accepted = held / held.sum(axis=1, keepdims=True)
    # Errors when scores from this bin on are accepted.
    wrong = np.concatenate([[0], np.cumsum(accepted)]) + 1 - np.concatenate([[0], np.cumsum(rejected)])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    return float((best[0] + best[-1]) / 2 - BINS - 0.5) * BIN


def judge(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add host, path, rule, url_score and verdict (``allow`` or ``block``) to ``urls``.

    Columns with those names are replaced.  Null and empty URLs have no rule and
    are judged by the models like any other.
    """
    new = ["host", "path", "rule", "allowed", "url_score", "verdict"]
    judged = apply_rules(parts(urls.drop(*new).withColumn("url", F.col("url").cast("string"))), rules)
    scored, least = score(judged)
    allowed = F.coalesce("allowed", F.col("url_score") >= least)
    return scored.withColumn("verdict", F.when(allowed, "allow").otherwise("block")).drop("allowed")
