"""First rows of a table in a stated order."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, order_by: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order_by``.

    Plans as a top-k (``TakeOrderedAndProject``): each partition keeps its
    own best ``n`` rows and only those reach the final merge, so nothing
    near the table's size is sorted or moved.  Name enough columns to make
    the order unique, or ties are broken arbitrarily.
    """
    return df.orderBy(*order_by).limit(n)


def start_preview(stream: DataFrame, order_by: list[str], n: int = 10, show=None, available_now: bool = True):
    """Show the first ``n`` rows of every micro-batch of ``stream``.

    Each batch is reduced to its top ``n`` rows on the executors (a top-k,
    as in :func:`preview`); only those rows reach the driver.  ``show``
    receives ``(batch_id, rows)``; by default the rows are printed.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = preview(batch, order_by, n).collect()
        if show is None:
            print(f"batch {batch_id}")
            for row in rows:
                print(row)
        else:
            show(batch_id, rows)

    writer = stream.writeStream.foreachBatch(each)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
