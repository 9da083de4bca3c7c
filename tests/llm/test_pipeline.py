"""Stages of the corpus pipeline on made-up documents with columns of any name."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

TEXT = "the cat sat on the mat and the dog lay by the door all day number"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, f"{TEXT} {k} " * (1 + k % 3), "en", f"site{k % 3}") for k in range(60)]
    rows += [(60, None, None, None), (61, "❤️ 123", "en", "site0"), (62, rows[5][1], None, "site2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    extra = ["score", "quality", "copies", "site_rate", "_extra", "n_chars"]
    return docs.select("*", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in extra]).cache()


def check_content(docs, kept):
    assert kept.columns == docs.columns
    given = {r.doc_id: r for r in docs.drop("lang").collect()}
    found = kept.drop("lang").collect()
    assert all(given[r.doc_id] == r for r in found)
    return {r.doc_id for r in found}


def test_languages(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert check_content(docs, kept) == set(range(60)) | {62}
    assert kept.where("lang is null").isEmpty()
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert check_content(docs, pipeline.keep_known_languages(spark, unlabelled, "")) == set(range(60)) | {62}


def test_quality(spark, docs, scratch):
    docs.where("doc_id < 40").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    assert check_content(docs, pipeline.keep_good_quality(spark, docs, scratch)) >= set(range(60))


def test_near_duplicates(spark, docs):
    assert check_content(docs, pipeline.keep_one_of_each(spark, docs, "")).isdisjoint({62})


def test_mixing_repeats_or_drops_whole_documents(spark, docs):
    assert check_content(docs, pipeline.mix_sources(spark, docs, "")) <= set(range(63))


def test_empty_table(spark, docs):
    for stage in (pipeline.keep_known_languages, pipeline.keep_one_of_each, pipeline.mix_sources):
        assert stage(spark, docs.limit(0), "").isEmpty()
