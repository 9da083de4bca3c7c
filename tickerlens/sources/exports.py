"""Headerless text exports, one folder per key value, and their readers.

Exports are what downstream tools consume: plain comma-separated files
without a header, one folder per symbol (``symbol=ZORB/``).  Readers bind
fields by position with a fixed schema; the key comes back from the folder
name with the type the schema gives it, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_csv(
    df: DataFrame,
    path: str,
    by: str | list[str] | None = "symbol",
    order_by: list[str] | None = None,
) -> None:
    """Write ``df`` as headerless CSV, one folder per value of ``by``.

    Fails if ``path`` exists.  Rows are sorted within each task by the key
    and ``order_by``; a frame already clustered by the key (a window or
    aggregate output) is written without another shuffle.  With ``by=None``
    each task writes its own file.
    """
    keys = [by] if isinstance(by, str) else list(by or [])
    order = keys + list(order_by or [])
    writer_df = df
    if order:
        writer_df = writer_df.sortWithinPartitions(*order)
    writer = writer_df.write.mode("errorifexists").option("header", False)
    if keys:
        writer = writer.partitionBy(*keys)
    writer.csv(path)


def read_csv_by_position(
    spark: SparkSession,
    path: str,
    fields: StructType,
    by: str | list[str] | None = "symbol",
    key_types: dict | None = None,
) -> DataFrame:
    """Read a headerless export; ``fields`` binds the columns by position."""
    keys = [by] if isinstance(by, str) else list(by or [])
    key_types = key_types or {}
    schema = StructType(list(fields.fields) + [StructField(k, key_types.get(k, StringType())) for k in keys])
    df = spark.read.schema(schema).option("header", False).option("mode", "FAILFAST").csv(path)
    return df.select(*keys, *[f.name for f in fields.fields])


def lines(df: DataFrame, columns: list[str], sep: str = ",") -> DataFrame:
    """One text line per row: values joined by ``sep``, nulls as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    return df.select(*[c for c in df.columns if c not in columns], F.concat_ws(sep, *parts).alias("line"))


def write_lines(df: DataFrame, path: str, by: str | None = None) -> None:
    """Write the ``line`` column as text, one folder per value of ``by``."""
    keys = [by] if by else []
    out = df.select(*keys, "line")
    writer = out.write.mode("errorifexists")
    if by:
        writer = writer.partitionBy(by)
    writer.text(path)
