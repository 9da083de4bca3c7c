"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a table that is written
and read again as the next one's ``docs``.  All but the last return the columns
of ``documents``, and any others that the table has, whatever their names.  Rows
that a stage rejects are gone; the others keep their content, but for a missing
``lang``, which the first stage fills in.  Null texts count as empty, repeated
rows are judged alike, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import jaccard, language_id, mixing, quality, transducer
from tickerlens.llm.queries import LEAST_QUALITY, PIECE_MODEL, SOURCE_WEIGHTS, sized, tokenizer_file
from tickerlens.llm.staging import attach, staged
from tickerlens.sources.tables import table_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
USED = ["doc_id", "text", "source", "lang"]


def with_all_columns(stage: Stage) -> Stage:
    """Keeps the columns that a stage does not use apart, so that no name clashes with its own."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = F.struct(F.lit(None).alias("none"), *[c for c in docs.columns if c not in USED])
        kept = stage(spark, docs.select(*USED, others.alias("others")), tables_dir)
        return kept.select([c if c in USED else F.col("others")[c].alias(c) for c in docs.columns])

    return run


@with_all_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in which no language can be told: those without letters.

    A missing ``lang`` is filled with the one predicted.  If no text has a
    ``lang``, there is nothing to learn from, and it stays missing.
    """
    model = language_id.train(docs, tokenizer_file(PIECE_MODEL))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_id.predict(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred"))


@with_all_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic and worthless texts."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return quality.judge(docs, labels).where(F.col("quality") >= LEAST_QUALITY).select(docs.columns)


@with_all_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    found = staged(jaccard.similar_documents(docs), "components")
    extra = staged(found.where("doc_id != component_id").select("doc_id", F.lit(True).alias("_extra")), "extra")
    return attach(docs, extra, ["doc_id"], "left").where("_extra is null").select(docs.columns)


@with_all_columns
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come in their target shares."""
    chosen, _, _ = mixing.mix(sized(docs), SOURCE_WEIGHTS)
    return mixing.repeated(docs, chosen)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text: doc_id, source, lang and pieces."""
    model = transducer.compile_model(tokenizer_file(PIECE_MODEL))
    return transducer.encode(docs, model).select("doc_id", "source", "lang", "pieces")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
