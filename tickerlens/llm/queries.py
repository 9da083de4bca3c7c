"""Training-data queries over a folder of tables; each is a function of (spark, tables_dir).

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``.  Tokenizer files are read on the driver from the folder
that the environment variable TOKENIZER_DIR names, and sent along with tasks.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.config import fresh_dir
from tickerlens.llm import (
    embedding_dedup,
    fill_middle,
    jaccard,
    kneser_ney,
    language_id,
    mixing,
    neighbours,
    quality,
    token_counts,
    token_file,
    transducer,
    urls,
)
from tickerlens.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Id written after each document of a token file.
END_ID = 2
#: Weights that sources take in turn when mixed.
SOURCE_WEIGHTS = [1, 2, 3]
#: Documents less likely to be good are rejected.
LEAST_QUALITY = 0.5
URL_RULES = [
    urls.Rule("org", "/", True),
    urls.Rule("example.org", "/es/", False),
    urls.Rule("example.org", "/en/1", False),
    urls.Rule("com", "/fr/", True),
    urls.Rule("com", "/de/", False),
]


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents by encoded length, with the sums that answer any context limit."""
    docs = _table(spark, tables_dir, "documents")
    return token_counts.length_histogram(token_counts.encoded_lengths(docs, tokenizer_file(WORD_TOKENIZER).decode()))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's piece ids, and whether decoding them gives its text back."""
    model = transducer.compile_model(tokenizer_file(PIECE_MODEL))
    encoded = transducer.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return transducer.decode(encoded, model).select(
        "doc_id",
        F.size("pieces").alias("n_pieces"),
        "pieces",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("same_text"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good, and whether it is kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    judged = quality.judge(docs, _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "quality", (F.col("quality") >= LEAST_QUALITY).alias("kept"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepts or rejects every page's URL, by rule or by language models of URLs."""
    judged = urls.judge(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url_score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to a token file and returns each one's place and checksum, read back."""
    path = fresh_dir(spark, "token-file")
    docs = _table(spark, tables_dir, "documents")
    token_file.write(docs, tokenizer_file(WORD_TOKENIZER).decode(), END_ID, path)
    return token_file.documents(token_file.read(spark, path))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    chosen, sizes, quotas = mixing.mix(sized(_table(spark, tables_dir, "documents")), SOURCE_WEIGHTS)
    totals = spark.createDataFrame(
        [(s, sizes[s], quotas[s]) for s in sizes], "source string, source_size long, target double"
    )
    source = F.col("sources")[0]
    return (
        chosen.withColumn("source", source)
        .join(F.broadcast(totals.withColumnRenamed("source", "_source")), source.eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
    )


def sized(docs: DataFrame) -> DataFrame:
    """Documents with their number of words and the source each belongs to."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    return docs.select("doc_id", size.cast("long").alias("size"), F.array("source").alias("sources"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    )
    model = language_id.train(docs.where("not held_out"), tokenizer_file(PIECE_MODEL))
    return language_id.predict(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word sequences."""
    return jaccard.similar_documents(_table(spark, tables_dir, "documents"))


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors linked by a cosine of 0.95 or more, and the one kept of each group."""
    return embedding_dedup.near_duplicates(_table(spark, tables_dir, "embeddings"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability, by a model of six sevenths of them and by single words."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    scored, tokens = kneser_ney.score(_table(spark, tables_dir, "documents"), learn)
    return scored.select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut and rearranged, with checksums of the result and of the text rebuilt from it."""
    made = fill_middle.rearrange(_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
