"""Signal changes kept current while new and corrected bars stream in.

Each micro-batch is merged into the bar store.  Then the price index is computed
again for the symbols it touched, and compared with the stored changes from each
symbol's first touched day on, since indicators never look ahead.  Only changes
that differ are written, so an ordinary day rewrites one month of a small table,
and a correction of an old bar also rewrites the months that it affects.

A change that no longer holds is overwritten by a row without a signal, which
readers leave out; nothing is deleted.  A batch replayed after a stop finishes
its merges and finds nothing else to do, and the order and size of batches do
not matter, because the bar store keeps the latest delivery of each bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlens.config import fresh_dir
from tickerlens.operators.account import signal_changes
from tickerlens.operators.signals import price_index_full_history
from tickerlens.sources.bar_store import BarStore
from tickerlens.sources.files import is_empty_or_missing
from tickerlens.sources.upsert import upsert

KEY = ["symbol", "trade_date"]
VALUES = ["close", "old_signal", "signal"]
SCHEMA = "symbol string, trade_date date, close decimal(18,4), old_signal int, signal int, month date"


def read_signal_changes(spark: SparkSession, path: str) -> DataFrame:
    """The current changes: symbol, trade_date, close, old_signal, signal."""
    if is_empty_or_missing(spark, path):
        return spark.createDataFrame([], SCHEMA).drop("month")
    return spark.read.schema(SCHEMA).parquet(path).where("signal is not null").select(*KEY, *VALUES)


def apply_batch(deliveries: DataFrame, bars: BarStore, changes_path: str, stage_dir: str) -> None:
    """Merge bar deliveries and bring the changes of their symbols up to date."""
    spark = deliveries.sparkSession
    bars.merge(deliveries, f"{stage_dir}/bars")
    touched = deliveries.groupBy("symbol").agg(F.min("trade_date").alias("since"))
    staged = fresh_dir(spark, "touched")
    touched.write.parquet(staged)
    touched = spark.read.schema(touched.schema).parquet(staged)
    since = touched.agg(F.min("since")).first()[0]
    if since is None:
        return
    history = bars.current(spark).join(touched.select("symbol"), "symbol", "left_semi")
    new = signal_changes(price_index_full_history(history)).withColumn("month", F.trunc("trade_date", "month"))
    new = new.join(touched, "symbol").where("trade_date >= since").drop("since")
    if not is_empty_or_missing(spark, changes_path):
        old = spark.read.schema(SCHEMA).parquet(changes_path).where(F.col("month") >= F.trunc(F.lit(since), "month"))
        old = old.join(touched, "symbol").where("trade_date >= since")
        old = old.select(*KEY, "month", F.struct(*VALUES).alias("old"))
        both = new.select(*KEY, "month", F.struct(*VALUES).alias("new")).join(old, [*KEY, "month"], "full")
        stood = F.col("old.signal").isNotNull()
        differs = (F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))) | (F.col("new").isNull() & stood)
        new = both.where(differs).select(*KEY, "new.*", "month")
    upsert(new.select(*KEY, *VALUES, "month"), changes_path, KEY, "month", stage_dir=f"{stage_dir}/changes")


def start_signal_changes(
    deliveries: DataFrame, bars_path: str, changes_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start following the stream of bar ``deliveries``; the tables are made if missing."""
    bars = BarStore(bars_path)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, bars, changes_path, f"{checkpoint}/merges/{batch_id}")

    writer = deliveries.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
