"""Threshold checks on window counts and the alert rows they raise.

The limit is a count of failures, not a ratio: a window alerts when its count is
strictly greater than ``max_errors``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALERT_TITLE = "High Error rate"
ALERT_COLOR = "danger"

log = logging.getLogger(__name__)


def breaches(counts: DataFrame, max_errors: int | Column, count_col: str = "error_count") -> DataFrame:
    """Keep the windows whose count is strictly greater than ``max_errors``."""
    limit = max_errors if isinstance(max_errors, Column) else F.lit(int(max_errors))
    return counts.where(F.col(count_col) > limit)


def alert_records(breached: DataFrame, job_name: str | Column | None = None,
                  channel: str | Column | None = None, max_errors: int | Column | None = None,
                  count_col: str = "error_count") -> DataFrame:
    """One alert per breached window: title, colour, channel, job, limit and count."""

    def as_col(v, kind):
        return v if isinstance(v, Column) else F.lit(v).cast(kind)

    return breached.select(
        "window_start", "window_end",
        F.lit(ALERT_TITLE).alias("title"),
        F.lit(ALERT_COLOR).alias("color"),
        as_col(channel, "string").alias("channel"),
        as_col(job_name, "string").alias("job_name"),
        as_col(max_errors, "bigint").alias("max_errors"),
        F.col(count_col).cast("bigint").alias("error_count"),
    )


def notify_each(alerts: DataFrame, notify) -> None:
    """Call ``notify(row_dict)`` on the executors for every alert.

    A failing call is logged and skipped, so delivery problems never stop ingestion.
    """
    if notify is None:
        return

    def send(rows):
        for row in rows:
            try:
                notify(row.asDict())
            except Exception:  # delivery is best effort; the alert is already stored
                log.exception("alert delivery failed for %s", row)

    alerts.foreachPartition(send)
