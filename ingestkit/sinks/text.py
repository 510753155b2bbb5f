"""Text outputs: one line per row, written as sharded files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, column: str = "value", mode: str = "append") -> None:
    """Write one line per row of ``column``; a path is required."""
    if not path:
        raise ValueError("an output path is required for the text sink")
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)
