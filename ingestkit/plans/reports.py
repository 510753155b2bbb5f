"""Reports over the delivered messages: failures, lag, duplicates, health, coverage.

Every report aggregates with map-side partial aggregation on keys that include a
time bucket or a message id, so a subscription carrying a large share of all rows
is spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.functions.decode import TYPE_MISMATCH, UNKNOWN_FIELD
from ingestkit.functions.timewindows import hour_start, seconds_between, utc_day
from ingestkit.operators import deadletter as dl
from ingestkit.operators.quantiles import approx_percentiles, nearest_rank
from ingestkit.operators.sequences import prior_max
from ingestkit.plans.ingest import classified_messages, error_counts
from ingestkit.sources.tables import read_table

LATE_AFTER_SECONDS = 60


def _failed():
    return dl.error_class().isNotNull()


def _late():
    return (F.unix_micros("receive_time") - F.unix_micros("publish_time")) > LATE_AFTER_SECONDS * 1_000_000


def error_counts_by_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per subscription and 10-second window."""
    return error_counts(classified_messages(spark, folder), 10, keys=("subscription",))


def error_class_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters of each cause per UTC hour of publish time."""
    c = classified_messages(spark, folder).where(_failed())
    return c.groupBy(hour_start(F.col("publish_time")).alias("hour_start"),
                     dl.error_class().alias("error_class")).agg(F.count(F.lit(1)).alias("failures"))


def error_rate_by_subscription_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of deliveries that fail to decode, per subscription and hour."""
    c = classified_messages(spark, folder)
    return (
        c.groupBy("subscription", hour_start(F.col("publish_time")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(_failed()).alias("failures"))
        .withColumn("error_rate", F.col("failures") / F.col("deliveries"))
    )


def dead_letter_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which unknown or badly typed fields cause dead letters."""
    c = classified_messages(spark, folder).where(
        dl.error_class().isin(UNKNOWN_FIELD, TYPE_MISMATCH))
    return c.groupBy(dl.error_class().alias("error_class"),
                     F.col(f"{dl.DECODE_COL}.error_field").alias("field")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("message_id").alias("messages"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered more than once, with how often and over what span."""
    m = read_table(spark, folder, "broker_messages")
    return (
        m.groupBy("subscription", "message_id")
        .agg(F.count(F.lit(1)).alias("deliveries"),
             F.min("receive_time").alias("first_received"),
             F.max("receive_time").alias("last_received"),
             F.max("delivery_attempt").alias("max_attempt"))
        .where(F.col("deliveries") >= 2)
    )


def late_arrivals_by_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries later than the default one-minute watermark delay, per subscription and day."""
    m = read_table(spark, folder, "broker_messages")
    return m.groupBy("subscription", utc_day(F.col("publish_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(_late()).alias("late"),
        F.max(seconds_between(F.col("receive_time"), F.col("publish_time"))).alias("max_lag_seconds"),
    )


def delivery_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank lag percentiles per subscription and day."""
    m = read_table(spark, folder, "broker_messages").select(
        "subscription", utc_day(F.col("publish_time")).alias("day"),
        seconds_between(F.col("receive_time"), F.col("publish_time")).alias("lag"))
    return nearest_rank(m, ["subscription", "day"], "lag", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_lag_quantiles_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based lag percentiles per UTC hour of arrival, across all subscriptions."""
    m = read_table(spark, folder, "broker_messages").select(
        hour_start(F.col("receive_time")).alias("hour_start"),
        seconds_between(F.col("receive_time"), F.col("publish_time")).alias("lag"))
    return approx_percentiles(m, ["hour_start"], "lag", [0.5, 0.99, 0.999], ["p50", "p99", "p999"])


def subscription_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ingestion summary per subscription."""
    c = classified_messages(spark, folder)
    return c.groupBy("subscription", utc_day(F.col("publish_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("message_id").alias("messages"),
        F.count_if(~_failed()).alias("decoded"),
        F.count_if(_failed()).alias("dead_letters"),
        F.count_if(_late()).alias("late"),
    )


def approx_distinct_messages_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Exact deliveries and a HyperLogLog estimate of distinct messages per subscription and day."""
    m = read_table(spark, folder, "broker_messages")
    return m.groupBy("subscription", utc_day(F.col("publish_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.approx_count_distinct("message_id", 0.01).alias("messages_estimate"),
    )


def approx_error_heavy_hitters(spark: SparkSession, folder: str, share: float = 0.05) -> DataFrame:
    """Per day, the subscriptions producing at least ``share`` of that day's dead letters.

    Counting per (day, subscription) with partial aggregation is already as cheap as a
    frequency sketch and gives exact counts; the ranking then works on one row per
    (day, subscription), partitioned by day.
    """
    c = classified_messages(spark, folder).where(_failed())
    per = c.groupBy(utc_day(F.col("publish_time")).alias("day"), "subscription").agg(
        F.count(F.lit(1)).alias("failures_estimate"))
    total = F.sum("failures_estimate").over(Window.partitionBy("day"))
    return per.withColumn("_total", total).where(
        F.col("failures_estimate") >= F.col("_total") * F.lit(share)).select(
        "day", "subscription", "failures_estimate")


def monitor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions with traffic against configured jobs: unmonitored ones and idle jobs."""
    traffic = read_table(spark, folder, "broker_messages").groupBy("subscription").agg(
        F.count(F.lit(1)).alias("deliveries"))
    jobs = read_table(spark, folder, "monitor_jobs").groupBy("subscription").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("channel").isNull()).alias("silent_channels"))
    return traffic.join(jobs, "subscription", "full_outer").select(
        "subscription",
        F.coalesce("jobs", F.lit(0)).alias("jobs"),
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
        F.coalesce("silent_channels", F.lit(0)).alias("silent_channels"),
    )


# Reference SQL (DuckDB, tables as views under their names) for the reports that do not
# depend on decoding. Lags are microsecond differences; days and hours are UTC.

DUPLICATE_DELIVERIES_SQL = """
SELECT subscription, message_id, count(*) AS deliveries,
       timezone('UTC', min(receive_time)) AS first_received,
       timezone('UTC', max(receive_time)) AS last_received,
       max(delivery_attempt) AS max_attempt
FROM broker_messages
GROUP BY subscription, message_id
HAVING count(*) >= 2
"""

LATE_ARRIVALS_BY_SUBSCRIPTION_SQL = """
SELECT subscription, CAST(timezone('UTC', publish_time) AS DATE) AS day, count(*) AS deliveries,
       count(*) FILTER (WHERE epoch_us(receive_time) - epoch_us(publish_time) > 60000000) AS late,
       max((epoch_us(receive_time) - epoch_us(publish_time)) / 1e6) AS max_lag_seconds
FROM broker_messages
GROUP BY 1, 2
"""

DELIVERY_LAG_PERCENTILES_SQL = """
WITH lags AS (
  SELECT subscription, CAST(timezone('UTC', publish_time) AS DATE) AS day,
         (epoch_us(receive_time) - epoch_us(publish_time)) / 1e6 AS lag
  FROM broker_messages),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subscription, day ORDER BY lag) AS i,
         count(*) OVER (PARTITION BY subscription, day) AS n
  FROM lags)
SELECT subscription, day, n,
       max(lag) FILTER (WHERE i = (n * 50 + 99) // 100) AS p50,
       max(lag) FILTER (WHERE i = (n * 90 + 99) // 100) AS p90,
       max(lag) FILTER (WHERE i = (n * 99 + 99) // 100) AS p99
FROM ranked
GROUP BY subscription, day, n
"""

MONITOR_COVERAGE_SQL = """
WITH traffic AS (SELECT subscription, count(*) AS deliveries FROM broker_messages GROUP BY 1),
     jobs AS (SELECT subscription, count(*) AS jobs,
                     count(*) FILTER (WHERE channel IS NULL) AS silent_channels
              FROM monitor_jobs GROUP BY 1)
SELECT COALESCE(t.subscription, j.subscription) AS subscription, COALESCE(j.jobs, 0) AS jobs,
       COALESCE(t.deliveries, 0) AS deliveries, COALESCE(j.silent_channels, 0) AS silent_channels
FROM traffic t FULL OUTER JOIN jobs j ON t.subscription = j.subscription
"""


def redelivery_overhead_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscription and UTC day of publish time: deliveries beyond the first of each
    message, and the payload bytes those extra deliveries carried.

    Counted per (subscription, day, message) first, so the shuffle keys on the message
    id and a busy subscription spreads over many tasks.
    """
    m = read_table(spark, folder, "broker_messages")
    per_message = m.groupBy("subscription", utc_day(F.col("publish_time")).alias("day"),
                            "message_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("bytes"),
        F.min(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("first_bytes"),
    )
    return per_message.groupBy("subscription", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("n").alias("deliveries"),
        F.sum(F.col("n") - 1).alias("extra_deliveries"),
        F.sum(F.col("bytes") - F.col("first_bytes")).alias("extra_bytes"),
    )


def ordering_key_out_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per ordering key and UTC day of arrival: deliveries, and those received after a
    later-published message of the same key (publish time below the largest publish
    time of the key's earlier arrivals), to check that ordered subscriptions keep order."""
    m = read_table(spark, folder, "broker_messages").where(F.col("ordering_key").isNotNull()).select(
        "ordering_key", "receive_time", F.unix_micros("publish_time").alias("pub"))
    seen = prior_max(m, ["ordering_key"], "receive_time", "pub")
    return seen.groupBy("ordering_key", utc_day(F.col("receive_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("pub") < F.col("prior_max")).alias("out_of_order"),
    )
