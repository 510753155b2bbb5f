"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import json

import duckdb
import pytest

from ingestkit.plans import batching, reports, switch
from tests.helpers import norm, spark_rows

TABLES = ("broker_messages", "stories", "text_feed", "monitor_jobs")

CASES = [
    (batching.extract_story_lines, batching.EXTRACT_STORY_LINES_SQL),
    (batching.window_collect_lines, batching.WINDOW_COLLECT_LINES_SQL),
    (batching.window_batch_predict, batching.WINDOW_BATCH_PREDICT_SQL),
    (batching.window_batch_predict_sharded, batching.WINDOW_BATCH_PREDICT_SHARDED_SQL),
    (batching.buffer_batches_repeatable, batching.BUFFER_BATCHES_REPEATABLE_SQL),
    (batching.stories_latest_snapshot, batching.STORIES_LATEST_SNAPSHOT_SQL),
    (switch.batch_or_stream_bounded, switch.BATCH_OR_STREAM_BOUNDED_SQL),
    (switch.batch_or_stream_unbounded, switch.BATCH_OR_STREAM_UNBOUNDED_SQL),
    (switch.stream_messages_read, switch.STREAM_MESSAGES_READ_SQL),
    (switch.feed_window_counts, switch.FEED_WINDOW_COUNTS_SQL),
    (reports.duplicate_deliveries, reports.DUPLICATE_DELIVERIES_SQL),
    (reports.late_arrivals_by_subscription, reports.LATE_ARRIVALS_BY_SUBSCRIPTION_SQL),
    (reports.delivery_lag_percentiles, reports.DELIVERY_LAG_PERCENTILES_SQL),
    (reports.monitor_coverage, reports.MONITOR_COVERAGE_SQL),
]


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    v = norm(v)
    if isinstance(v, str) and v.startswith("{"):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, float):
        return round(v, 6)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    cols, want = duck(path, sql)
    got = spark_rows(job(spark, path), cols)
    key = repr
    assert sorted((tuple(canon(v) for v in r) for r in got), key=key) == sorted(
        (tuple(canon(v) for v in r) for r in want), key=key)
