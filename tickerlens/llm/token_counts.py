"""Token counts of a corpus for every context limit, from one length histogram.

Documents are counted by encoded length.  Sums over the histogram's tail then
answer, for any limit L, how many documents and tokens lie at or beyond L and
how many tokens remain when each document is cut at L; no text is read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm import tokens, words
from tickerlens.llm.staging import staged

#: Lengths of one block; tail sums run within blocks, then over the blocks' totals.
BLOCK = 4096


def encoded_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``n_tokens`` for each row of ``docs`` (column ``text``; null text: 0).

    ``tokenizer`` is the text of a tokenizer's JSON file.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tokens.load(tokenizer)
        for batch in words.portions(batches, "text", tokens.PORTION):
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens.lengths(model, batch.column(0)), pa.int64())], ["n_tokens"]
            )

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Histogram of ``n_tokens`` with tail sums, one row per distinct length.

    * ``n_docs``: documents of exactly this length;
    * ``docs_from``, ``tokens_from``: documents this long or longer, and their tokens;
    * ``tokens_cut``: tokens of the corpus when each document is cut at this length;
    * ``quantile``: share of documents this long or shorter.

    An empty table gives no rows.
    """
    # Written once: it is used twice below, and must not encode the texts twice.
    counts = staged(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "lengths")
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    tail = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.col("n_docs") * F.col("n_tokens")
    blocks = (
        counts.groupBy("block")
        .agg(F.sum("n_docs").alias("docs"), F.sum(size).alias("tokens"))
        .select(
            "block",
            F.coalesce(F.sum("docs").over(tail), F.lit(0)).alias("docs_above"),
            F.coalesce(F.sum("tokens").over(tail), F.lit(0)).alias("tokens_above"),
            F.sum("docs").over(Window.partitionBy()).alias("all_docs"),
            F.sum("tokens").over(Window.partitionBy()).alias("all_tokens"),
        )
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    docs_from = F.sum("n_docs").over(within) + F.col("docs_above")
    tokens_from = F.sum(size).over(within) + F.col("tokens_above")
    return (
        counts.join(blocks, "block")
        .withColumns({"docs_from": docs_from, "tokens_from": tokens_from})
        .select(
            "n_tokens",
            "n_docs",
            "docs_from",
            "tokens_from",
            (F.col("all_tokens") - F.col("tokens_from") + F.col("docs_from") * F.col("n_tokens")).alias("tokens_cut"),
            (1 - (F.col("docs_from") - F.col("n_docs")) / F.col("all_docs")).alias("quantile"),
        )
    )

