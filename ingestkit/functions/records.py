"""Row formatting: ``id-score`` text lines and JSON strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_line(cols: Sequence[str], sep: str = "-") -> Column:
    """Join the decimal text of ``cols`` with ``sep``; a null value becomes ``null``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def format_rows(df: DataFrame, cols: Sequence[str] = ("id", "score"), sep: str = "-",
                name: str = "line") -> DataFrame:
    """One text line per row, such as ``123-45``, ``123-null`` or ``123--5``."""
    return df.select(format_line(cols, sep).alias(name))


def rows_to_json(df: DataFrame, cols: Sequence[str] | None = None, keep: Sequence[str] = (),
                 name: str = "value") -> DataFrame:
    """Serialise each row (or ``cols``) to a JSON object; null fields are left out."""
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keep]
    return df.select(*keep, F.to_json(F.struct(*cols)).alias(name))
