"""Ingest: raw status stream -> flattened, sentiment-tagged post store.

Each micro-batch is merged into the day-partitioned post store by post id
(``foreachBatch``).  The merge is idempotent, so a micro-batch replayed
after a failure, or a restart from the checkpoint, neither loses nor
repeats posts; the final store does not depend on how deliveries were cut
into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerlens.operators.sentiment import scorer
from tickerlens.sources.post_store import PostStore


def start_post_ingest(
    statuses: DataFrame,
    lexicon: DataFrame,
    store_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start merging the ``statuses`` stream into the store at ``store_path``."""
    add_sentiment = scorer(lexicon)
    store = PostStore(store_path)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch, add_sentiment, f"{checkpoint}/{batch_id}")

    writer = statuses.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
