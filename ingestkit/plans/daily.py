"""The dead-letter job as a daily load into catalog tables.

A run loads what arrived on one day. Every stored row belongs to the day of the run that wrote
it, and a run replaces its day alone: days can be loaded again, after a failure or for late
files, and nothing is counted twice. No run reads or rewrites what earlier ones stored.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.functions.timewindows import utc_day
from ingestkit.operators import deadletter as dl
from ingestkit.operators.alerts import alert_records, breaches
from ingestkit.operators.windows import window_count
from ingestkit.plans.ingest import ALERTS_TABLE, messages
from ingestkit.plans.news import unique_news
from ingestkit.session import run_dir
from ingestkit.sinks.tables import conform, create_daily_table, replace_day

DAILY_NEWS = ("subscription string, message_id bigint, event_time timestamp, `by` string, score bigint, "
              "title string, first_received timestamp, deliveries bigint, decoded bigint")


class Tables(NamedTuple):
    """Names in the catalog. The news of single days are in a table named ``<news>_days``."""

    news: str
    errors: str
    alerts: str

    @property
    def news_days(self) -> str:
        return f"{self.news}_days"


def create_tables(spark: SparkSession, tables: Tables, location: str | None = None) -> None:
    """Create what is missing of the ``tables``, in the warehouse or under ``location``.

    ``tables.news`` is a view with one row per subscription and message, over all days: merging
    when it is read spares every run from rewriting the messages of earlier days.
    """
    for name, schema in ((tables.news_days, DAILY_NEWS), (tables.errors, dl.DEAD_LETTER_TABLE),
                         (tables.alerts, ALERTS_TABLE)):
        create_daily_table(spark, name, schema, location and f"{location}/{name}")
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS {tables.news} AS
        SELECT subscription, message_id, n.event_time, n.`by`, n.score, n.title, first_received, deliveries
        FROM (SELECT subscription, message_id, min(first_received) AS first_received,
                     sum(deliveries) AS deliveries,
                     min_by(struct(event_time, `by`, score, title), first_received) AS n
              FROM {tables.news_days} GROUP BY subscription, message_id)""")


def ingest_day(received: DataFrame, day: dt.date, tables: Tables, job_name: str = "daily-ingest",
               channel: str | None = None, window_seconds: int = 10, max_errors: int = 0) -> DataFrame:
    """Load the rows of ``received`` that arrived on ``day`` (UTC) and return that run's alerts."""
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    classified = dl.classify(received.where(
        (F.col("receive_time") >= F.lit(start)) & (F.col("receive_time") < F.lit(start + dt.timedelta(days=1)))))
    replace_day(unique_news(classified), tables.news_days, day)
    replace_day(dl.error_records(classified), tables.errors, day)
    of_day = lambda table: received.sparkSession.table(table).where(F.col("day") == F.lit(day)).drop("day")
    counts = window_count(of_day(tables.errors), "time_received", window_seconds)
    alerts = alert_records(breaches(counts, max_errors), job_name, channel, max_errors)
    replace_day(conform(alerts, ALERTS_TABLE), tables.alerts, day)
    return of_day(tables.alerts)


def runs_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """What the run of each day added to the ``tables``, and their sizes after it."""
    first = F.min("day").over(Window.partitionBy("subscription", "message_id"))
    news = spark.table(tables.news_days).select("day", "decoded", (F.col("day") == first).alias("new"))
    parts = [
        news.groupBy("day").agg(F.sum("decoded").alias("decoded"), F.count_if("new").alias("inserted"),
                                F.count_if(~F.col("new")).alias("updated")),
        spark.table(tables.errors).groupBy("day").agg(F.count(F.lit(1)).alias("dead_letters")),
        spark.table(tables.alerts).groupBy("day").agg(F.count(F.lit(1)).alias("alerts")),
    ]
    days = parts[0].join(parts[1], "day", "full").join(parts[2], "day", "full").na.fill(0)
    so_far = Window.orderBy("day")  # one row per day
    return days.select(
        "day", (F.col("decoded") + F.col("dead_letters")).alias("deliveries"), "inserted", "updated",
        "dead_letters", "alerts", F.sum("inserted").over(so_far).alias("news_total"),
        F.sum("dead_letters").over(so_far).alias("errors_total"))


def ingest_daily_runs(spark: SparkSession, folder: str, tables: Tables | None = None) -> DataFrame:
    """Load every day with deliveries, in order, and report what each run added.

    Without ``tables``, new ones are made in a folder of their own.
    """
    location = None
    if tables is None:
        location, name = run_dir(spark, "daily-ingest"), f"daily_{uuid.uuid4().hex[:12]}"
        tables = Tables(f"{name}_news", f"{name}_errors", f"{name}_alerts")
    create_tables(spark, tables, location)
    received = messages(spark, folder)
    for row in received.select(utc_day(F.col("receive_time")).alias("day")).distinct().orderBy("day").collect():
        ingest_day(received, row["day"], tables)
    return runs_report(spark, tables)
