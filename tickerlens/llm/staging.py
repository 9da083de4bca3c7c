"""Write a table once and read it back, and joins with tables of unknown size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlens.config import fresh_dir

#: Rows of a narrow table that may be sent to every executor (some tens of MB, which the driver holds too).
BROADCAST_ROWS = 200_000


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df``, written as Parquet below the shared folder and read again.

    This cuts lineage, and the copy survives lost executors.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joinable(table: DataFrame) -> DataFrame:
    """``table``, whose rows are staged, kept from being sent to every executor if it has over ``BROADCAST_ROWS`` rows.

    Spark goes by the size of the files.  A few MB of them can hold millions of
    rows, which take hundreds of MB in the driver's memory.
    """
    return table.hint("merge") if _is_large(table) else table


def _is_large(table: DataFrame) -> bool:
    return table.limit(BROADCAST_ROWS + 1).count() > BROADCAST_ROWS


def attach(wide: DataFrame, narrow: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join a wide table with a staged narrow one without moving the wide rows, if that fits.

    The narrow table is counted; beyond ``BROADCAST_ROWS`` both sides are
    shuffled, and Spark may split keys with very many rows.  Null keys match.
    """
    side = narrow.hint("merge") if _is_large(narrow) else F.broadcast(narrow)
    side = side.withColumnsRenamed({k: f"_{k}" for k in keys})
    on = F.lit(True)
    for k in keys:
        on &= wide[k].eqNullSafe(side[f"_{k}"])
    return wide.join(side, on, how).drop(*(f"_{k}" for k in keys))


def extended(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` and, behind it, columns given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])
