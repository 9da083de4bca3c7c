"""A stored table of current bars, updated in place by later deliveries.

The store keeps the latest delivery of every ``(symbol, trade_date)``,
valid or not, with its rejection ``reason`` (null when valid), partitioned
by trading month.  Current bars are the valid rows; the quarantine is the
rest.  Keeping invalid latest deliveries lets a correction that turns a
key invalid hide it without deleting anything, and a later valid
correction bring it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tickerlens import schemas
from tickerlens.operators import bars as bar_ops
from tickerlens.sources.upsert import upsert

STORE_SCHEMA = StructType(
    list(schemas.DAILY_BARS.fields)
    + [StructField("reason", StringType()), StructField("month", DateType())]
)


def _store_rows(deliveries: DataFrame) -> DataFrame:
    latest = bar_ops.latest_deliveries(deliveries)
    return latest.select(
        *bar_ops.BAR_COLUMNS,
        bar_ops.rejection_reason().alias("reason"),
        F.trunc("trade_date", "month").alias("month"),
    )


class BarStore:
    def __init__(self, path: str):
        self.path = path

    def merge(self, deliveries: DataFrame, stage_dir: str | None = None) -> None:
        """Apply a batch of deliveries: the latest ``loaded_at`` per key wins.

        Repeated with the same ``stage_dir`` after a stop, it finishes the merge.
        """
        upsert(_store_rows(deliveries), self.path, bar_ops.KEY, "month", newer="loaded_at", stage_dir=stage_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(STORE_SCHEMA).parquet(self.path)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).filter(F.col("reason").isNull()).select(*bar_ops.BAR_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return (
            self.read(spark)
            .filter(F.col("reason").isNotNull())
            .select("symbol", "trade_date", "loaded_at", "reason")
        )
