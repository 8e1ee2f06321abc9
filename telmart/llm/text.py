"""Small helpers shared by the document operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from telmart.session import fresh_work_path

# Words of a text are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8, nulls as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def in_pieces(batches, max_bytes: int = 8_000_000):
    """Split Arrow batches so that long texts never pile up in one piece.

    Yields record batches of at most ``max_bytes`` of data each, or of a single row
    where one row is longer than that.
    """
    for batch in batches:
        parts = max(1, -(-batch.nbytes // max_bytes))
        step = max(1, batch.num_rows // parts)
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs only a read of the stored table.
    """
    path = fresh_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
