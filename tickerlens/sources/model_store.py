"""Persist and reload the per-symbol model table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens import schemas
from tickerlens.sources.files import is_empty_or_missing


class ModelStore:
    """A Parquet table of ``(symbol, weights, n_rows)`` at ``path``.

    ``save`` refuses a target that already holds files, so two trainings
    can never mix their models; an empty or missing folder is accepted.
    """

    def __init__(self, path: str):
        self.path = path

    def save(self, models: DataFrame) -> None:
        spark = models.sparkSession
        if not is_empty_or_missing(spark, self.path):
            raise FileExistsError(f"model store {self.path} is not empty")
        models.select("symbol", "weights", "n_rows").write.mode("append").parquet(self.path)

    def load(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.MODEL).parquet(self.path)
