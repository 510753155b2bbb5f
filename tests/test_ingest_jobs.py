"""Dead-letter jobs and reports against brute-force pandas versions of the same rules."""

import base64

import numpy as np
import pandas as pd
import pytest

from ingestkit.plans import ingest, monitoring, reports
from tests import brute
from tests.helpers import assert_same, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, brute.load_messages(folder)


def failures(msgs):
    return msgs[msgs.error_class.notna()]


def window_counts(rows, seconds, keys=()):
    rows = rows.assign(window_start=brute.bucket(rows.publish_time, seconds))
    out = rows.groupby([*keys, "window_start"]).size().rename("error_count").reset_index()
    out["window_end"] = out.window_start + pd.Timedelta(seconds=seconds)
    return out


def test_decoded_news(spark, case):
    folder, msgs = case
    ok = msgs[msgs.error_class.isna()].assign(event_time=msgs.publish_time)
    assert_same(ingest.decoded_news(spark, folder), ok,
                ["message_id", "subscription", "event_time", "by", "score", "title"])


def test_dead_letter_records(spark, case):
    folder, msgs = case
    bad = failures(msgs).copy()
    recs = [brute.dead_letter(p) for p in bad.payload]
    bad["error_msg"] = [r[1] for r in recs]
    bad["error_stack"] = [r[2] for r in recs]
    bad["msg"] = [r[3] for r in recs]
    bad["time_received"] = bad.publish_time
    got = ingest.dead_letter_records(spark, folder)
    assert_same(got, bad, ["message_id", "error_class", "error_msg", "error_stack", "msg",
                           "time_received"])
    for r in got.where("msg is not null").select("msg").limit(200).collect():
        assert "\n" not in r.msg and "\r" not in r.msg
        base64.b64decode(r.msg, validate=True)


def test_error_window_counts_and_breaches(spark, case):
    folder, msgs = case
    want = window_counts(failures(msgs), 10)
    assert_same(ingest.error_window_counts(spark, folder), want)
    assert_same(ingest.threshold_breaches(spark, folder), want[want.error_count > 1],
                ["window_start", "window_end", "error_count"])


def test_hourly_error_alerts(spark, case):
    folder, msgs = case
    want = window_counts(failures(msgs), 3600)
    want = want[want.error_count > 1].assign(title="High Error rate", color="danger", max_errors=1)
    assert_same(ingest.hourly_error_alerts(spark, folder), want)


def test_dead_letter_ingest(spark, case):
    folder, msgs = case
    got = ingest.dead_letter_ingest(spark, folder, job_name="job", channel="#c")
    want = window_counts(failures(msgs), 10).assign(
        title="High Error rate", color="danger", channel="#c", job_name="job", max_errors=0)
    assert_same(got, want)


def test_ingest_writes_every_row_once(spark, case, scratch):
    folder, msgs = case
    from ingestkit.operators.deadletter import DEAD_LETTER_TABLE, NEWS_TABLE
    from ingestkit.sinks.tables import read_table

    alerts = ingest.ingest(ingest.messages(spark, folder), f"{scratch}/n", f"{scratch}/d",
                           f"{scratch}/a", job_name="j", channel=None, max_errors=3)
    news_rows = read_table(spark, f"{scratch}/n", NEWS_TABLE).count()
    dead_rows = read_table(spark, f"{scratch}/d", DEAD_LETTER_TABLE).count()
    assert news_rows + dead_rows == len(msgs)
    assert dead_rows == len(failures(msgs))
    assert alerts.where("error_count <= 3").count() == 0
    with pytest.raises(ValueError):
        ingest.ingest(ingest.messages(spark, folder), "", f"{scratch}/d", f"{scratch}/a", "j")


def test_notify_failures_do_not_stop_the_job(spark, case, scratch):
    folder, _ = case

    def broken(row):
        raise RuntimeError("delivery refused")

    alerts = ingest.ingest(ingest.messages(spark, folder), f"{scratch}/n", f"{scratch}/d",
                           f"{scratch}/a", job_name="j", notify=broken)
    assert alerts.count() > 0


def test_window_message_and_error_counts(spark, case):
    folder, msgs = case
    rows = msgs.assign(window_start=brute.bucket(msgs.publish_time, 10),
                       failed=msgs.error_class.notna())
    want = rows.groupby("window_start").agg(messages=("failed", "size"),
                                             error_count=("failed", "sum")).reset_index()
    want["window_end"] = want.window_start + pd.Timedelta(seconds=10)
    assert_same(ingest.window_message_and_error_counts(spark, folder), want)


def test_error_counts_by_subscription(spark, case):
    folder, msgs = case
    assert_same(reports.error_counts_by_subscription(spark, folder),
                window_counts(failures(msgs), 10, ["subscription"]))


def test_error_class_hourly(spark, case):
    folder, msgs = case
    f = failures(msgs).assign(hour_start=lambda d: brute.bucket(d.publish_time, 3600))
    want = f.groupby(["hour_start", "error_class"]).size().rename("failures").reset_index()
    assert_same(reports.error_class_hourly(spark, folder), want)


def test_error_rate_by_subscription_hour(spark, case):
    folder, msgs = case
    rows = msgs.assign(hour_start=brute.bucket(msgs.publish_time, 3600),
                       failed=msgs.error_class.notna())
    want = rows.groupby(["subscription", "hour_start"]).agg(
        deliveries=("failed", "size"), failures=("failed", "sum")).reset_index()
    want["error_rate"] = want.failures / want.deliveries
    assert_same(reports.error_rate_by_subscription_hour(spark, folder), want)


def test_dead_letter_field_report(spark, case):
    folder, msgs = case
    f = msgs[msgs.error_class.isin(["UNKNOWN_FIELD", "TYPE_MISMATCH"])]
    want = f.groupby(["error_class", "error_field"]).agg(
        failures=("message_id", "size"), messages=("message_id", "nunique"),
        first_seen=("publish_time", "min"), last_seen=("publish_time", "max")).reset_index()
    want = want.rename(columns={"error_field": "field"})
    assert_same(reports.dead_letter_field_report(spark, folder), want)


def test_duplicate_deliveries(spark, case):
    folder, msgs = case
    g = msgs.groupby(["subscription", "message_id"]).agg(
        deliveries=("payload", "size"), first_received=("receive_time", "min"),
        last_received=("receive_time", "max"), max_attempt=("delivery_attempt", "max")).reset_index()
    assert_same(reports.duplicate_deliveries(spark, folder), g[g.deliveries >= 2])


def _lag(msgs):
    return (brute.micros(msgs.receive_time) - brute.micros(msgs.publish_time)) / 1e6


def test_late_arrivals_by_subscription(spark, case):
    folder, msgs = case
    rows = msgs.assign(day=brute.utc_date(msgs.publish_time), lag=_lag(msgs))
    rows["late"] = rows.lag > 60
    want = rows.groupby(["subscription", "day"]).agg(
        deliveries=("lag", "size"), late=("late", "sum"), max_lag_seconds=("lag", "max")).reset_index()
    assert_same(reports.late_arrivals_by_subscription(spark, folder), want)


def _nearest_rank(values, q):
    values = np.sort(np.asarray(values))
    import fractions

    f = fractions.Fraction(str(q))
    pos = -(-(len(values) * f.numerator) // f.denominator)
    return values[pos - 1]


def test_delivery_lag_percentiles(spark, case):
    folder, msgs = case
    rows = msgs.assign(day=brute.utc_date(msgs.publish_time), lag=_lag(msgs))
    want = rows.groupby(["subscription", "day"]).lag.agg(
        n="size", p50=lambda v: _nearest_rank(v, 0.5), p90=lambda v: _nearest_rank(v, 0.9),
        p99=lambda v: _nearest_rank(v, 0.99)).reset_index()
    assert_same(reports.delivery_lag_percentiles(spark, folder), want)


def _rank_ok(values, got, q, tolerance=0.01):
    values = np.sort(np.asarray(values))
    n = len(values)
    import fractions

    f = fractions.Fraction(str(q))
    target = -(-(n * f.numerator) // f.denominator)
    lo = np.searchsorted(values, got, "left") + 1
    hi = np.searchsorted(values, got, "right")
    allowed = max(1, int(tolerance * n))
    return lo <= hi and lo - allowed <= target <= hi + allowed


def test_approx_lag_quantiles_hourly(spark, case):
    folder, msgs = case
    rows = msgs.assign(hour=brute.bucket(msgs.receive_time, 3600), lag=_lag(msgs))
    groups = {k: g.lag.values for k, g in rows.groupby("hour")}
    got = spark_rows(reports.approx_lag_quantiles_hourly(spark, folder))
    assert len(got) == len(groups)
    for hour, n, p50, p99, p999 in got:
        values = groups[pd.Timestamp(hour)]
        assert n == len(values)
        for q, v in ((0.5, p50), (0.99, p99), (0.999, p999)):
            assert _rank_ok(values, v, q)


def test_subscription_health_daily(spark, case):
    folder, msgs = case
    rows = msgs.assign(day=brute.utc_date(msgs.publish_time), failed=msgs.error_class.notna(),
                       late=_lag(msgs) > 60)
    rows["decoded"] = ~rows.failed
    want = rows.groupby(["subscription", "day"]).agg(
        deliveries=("failed", "size"), messages=("message_id", "nunique"),
        decoded=("decoded", "sum"), dead_letters=("failed", "sum"), late=("late", "sum")).reset_index()
    assert_same(reports.subscription_health_daily(spark, folder), want)


def test_approx_distinct_messages_daily(spark, case):
    folder, msgs = case
    rows = msgs.assign(day=brute.utc_date(msgs.publish_time))
    exact = rows.groupby(["subscription", "day"]).agg(
        deliveries=("message_id", "size"), exact=("message_id", "nunique")).reset_index()
    exact = {(r.subscription, r.day): (r.deliveries, r.exact) for r in exact.itertuples()}
    got = spark_rows(reports.approx_distinct_messages_daily(spark, folder))
    assert len(got) == len(exact)
    for sub, day, deliveries, estimate in got:
        d, e = exact[(sub, day)]
        assert deliveries == d
        assert abs(estimate - e) <= max(0.05 * e, 2)


def test_approx_error_heavy_hitters(spark, case):
    folder, msgs = case
    f = failures(msgs).assign(day=lambda d: brute.utc_date(d.publish_time))
    per = f.groupby(["day", "subscription"]).size()
    share = per / per.groupby(level=0).transform("sum")
    got = {(d, s): n for d, s, n in spark_rows(reports.approx_error_heavy_hitters(spark, folder))}
    for key, sh in share.items():
        if sh >= 0.05:
            assert key in got
            assert abs(got[key] - per[key]) <= 0.01 * per.groupby(level=0).sum()[key[0]]
        if sh < 0.04:
            assert key not in got


def test_monitor_coverage(spark, case):
    folder, msgs = case
    jobs = pd.read_parquet(f"{folder}/monitor_jobs.parquet")
    d = msgs.groupby("subscription").size().rename("deliveries")
    j = jobs.groupby("subscription").agg(jobs=("job_name", "size"),
                                         silent_channels=("channel", lambda c: c.isna().sum()))
    want = pd.concat([d, j], axis=1).fillna(0).reset_index().rename(columns={"index": "subscription"})
    want = want.astype({"jobs": int, "deliveries": int, "silent_channels": int})
    assert_same(reports.monitor_coverage(spark, folder), want,
                ["subscription", "jobs", "deliveries", "silent_channels"])


def _unique(msgs):
    ok = msgs[msgs.error_class.isna()]
    g = msgs.groupby(["subscription", "message_id"]).agg(
        first_received=("receive_time", "min"), deliveries=("receive_time", "size")).reset_index()
    first = ok.sort_values("receive_time").drop_duplicates(["subscription", "message_id"])
    first = first[["subscription", "message_id", "publish_time", "by", "score", "title"]]
    return first.merge(g, on=["subscription", "message_id"]).rename(
        columns={"publish_time": "event_time"})


def _job_alerts(folder, msgs):
    jobs = pd.read_parquet(f"{folder}/monitor_jobs.parquet")
    f = failures(msgs).merge(jobs, on="subscription")
    m = brute.micros(f.publish_time)
    span = f.window_seconds * 1_000_000
    f["window_start"] = pd.to_datetime(m - m % span, unit="us")
    g = f.groupby(["job_name", "window_start"]).agg(
        error_count=("message_id", "size"), window_seconds=("window_seconds", "first"),
        channel=("channel", "first"), max_errors=("max_errors", "first")).reset_index()
    g["window_end"] = g.window_start + pd.to_timedelta(g.window_seconds, unit="s")
    g = g[g.error_count > g.max_errors]
    return g.assign(title="High Error rate", color="danger")


def test_dead_letter_ingest_per_job(spark, case):
    folder, msgs = case
    assert_same(monitoring.dead_letter_ingest_per_job(spark, folder), _job_alerts(folder, msgs),
                ["job_name", "window_start", "window_end", "title", "color", "channel",
                 "max_errors", "error_count"])


def test_alerts_per_channel_daily(spark, case):
    folder, msgs = case
    a = _job_alerts(folder, msgs).assign(day=lambda d: d.window_start.dt.date)
    a["channel"] = a.channel.fillna("\0none")
    want = a.groupby(["channel", "day"], dropna=False).agg(
        alerts=("job_name", "size"), jobs=("job_name", "nunique"), errors=("error_count", "sum")
    ).reset_index()
    want["channel"] = want.channel.replace("\0none", None)
    assert_same(monitoring.alerts_per_channel_daily(spark, folder), want)


def test_alert_incidents(spark, case):
    folder, msgs = case
    w = window_counts(failures(msgs), 10).sort_values("window_start")
    incidents, cur = [], None
    for r in w.itertuples():
        if cur is not None and cur[1] == r.window_start:
            cur = [cur[0], r.window_end, cur[2] + 1, cur[3] + r.error_count, max(cur[4], r.error_count)]
        else:
            if cur is not None:
                incidents.append(cur)
            cur = [r.window_start, r.window_end, 1, r.error_count, r.error_count]
    incidents.append(cur)
    want = pd.DataFrame(incidents, columns=["incident_start", "incident_end", "windows",
                                            "errors", "peak"])
    assert_same(monitoring.alert_incidents(spark, folder), want)


def _replay(msgs, delay):
    """Step through arrival minutes in order, tracking the watermark like a stream would."""
    rows = msgs.assign(minute=brute.bucket(msgs.receive_time, 60),
                       pub=brute.micros(msgs.publish_time))
    rows["wstart"] = rows.pub - rows.pub % 10_000_000
    prior = None
    dropped = np.zeros(len(rows), bool)
    marks = []
    for minute, idx in rows.groupby("minute").groups.items():
        batch = rows.loc[idx]
        wm = None if prior is None else prior - delay * 1_000_000
        if wm is not None:
            dropped[rows.index.get_indexer(idx)] = (batch.wstart + 10_000_000 <= wm).values
        marks.append((minute, wm))
        m = batch.pub.max()
        prior = m if prior is None else max(prior, m)
    return rows.assign(dropped=dropped), marks, rows.pub.max()


def test_late_rows_dropped(spark, case):
    folder, msgs = case
    rows, _, _ = _replay(msgs, 60)
    d = rows[rows.dropped].assign(window_start=lambda x: pd.to_datetime(x.wstart, unit="us"))
    assert_same(monitoring.late_rows_dropped(spark, folder), d,
                ["message_id", "subscription", "publish_time", "receive_time", "window_start",
                 "error_class"])


def test_stream_alert_timeline(spark, case):
    folder, msgs = case
    rows, marks, _ = _replay(msgs, 60)
    kept = rows[~rows.dropped & rows.error_class.notna()]
    counts = kept.groupby("wstart").size()
    out = []
    for wstart, n in counts.items():
        end = wstart + 10_000_000
        for minute, wm in marks:
            if wm is not None and wm >= end:
                out.append((pd.to_datetime(wstart, unit="us"), pd.to_datetime(end, unit="us"), n,
                            minute))
                break
    want = pd.DataFrame(out, columns=["window_start", "window_end", "error_count", "emitted_at"])
    assert_same(monitoring.stream_alert_timeline(spark, folder), want)


def test_watermark_delay_tradeoff(spark, case):
    folder, msgs = case
    out = []
    for delay in (0, 60, 600, 3600):
        rows, _, last = _replay(msgs, delay)
        failed = rows.error_class.notna()
        kept = rows[~rows.dropped & failed]
        ends = kept.wstart.drop_duplicates() + 10_000_000
        out.append((delay, int(rows.dropped.sum()), int((rows.dropped & failed).sum()),
                    int((ends <= last - delay * 1_000_000).sum())))
    want = pd.DataFrame(out, columns=["delay_seconds", "dropped", "dropped_failures",
                                      "closed_windows"])
    got = monitoring.watermark_delay_tradeoff(spark, folder)
    assert_same(got, want)
    dropped = [r.dropped for r in got.orderBy("delay_seconds").collect()]
    assert dropped == sorted(dropped, reverse=True)


def test_redelivery_overhead_daily(spark, case):
    folder, msgs = case
    rows = msgs.assign(day=brute.utc_date(msgs.publish_time),
                       size=msgs.payload.map(lambda p: 0 if p is None else len(p)))
    per = rows.groupby(["subscription", "day", "message_id"]).agg(
        n=("size", "size"), total=("size", "sum"), first=("size", "min")).reset_index()
    per["extra"] = per.n - 1
    per["extra_b"] = per.total - per["first"]
    want = per.groupby(["subscription", "day"]).agg(
        messages=("n", "size"), deliveries=("n", "sum"), extra_deliveries=("extra", "sum"),
        extra_bytes=("extra_b", "sum")).reset_index()
    assert_same(reports.redelivery_overhead_daily(spark, folder), want)


def test_notify_gets_every_alert(spark, data_root, scratch, tmp_path):
    folder = f"{data_root}/sf0.01"
    sent = str(tmp_path)

    def notify(alert):
        name = alert["window_start"].strftime("%Y%m%d%H%M%S")
        with open(f"{sent}/{name}.txt", "w") as out:
            out.write(str(alert["error_count"]))

    alerts = ingest.ingest(ingest.messages(spark, folder), f"{scratch}/n", f"{scratch}/d",
                           f"{scratch}/a", job_name="j", max_errors=2, notify=notify)
    import os

    assert len(os.listdir(sent)) == alerts.count() > 0


def test_ordering_key_out_of_order(spark, case):
    folder, msgs = case
    rows = msgs[msgs.ordering_key.notna()].copy()
    rows["pub"] = brute.micros(rows.publish_time)
    rows["rt"] = brute.micros(rows.receive_time)
    rows["day"] = brute.utc_date(rows.receive_time)
    late = []
    for _, g in rows.groupby("ordering_key"):
        by_time = g.groupby("rt").pub.max().sort_index()
        prior = by_time.cummax().shift(1)
        p = g.rt.map(prior)
        late.append(g.assign(ooo=(g.pub < p).fillna(False)))
    rows = pd.concat(late)
    want = rows.groupby(["ordering_key", "day"]).agg(
        deliveries=("pub", "size"), out_of_order=("ooo", "sum")).reset_index()
    assert_same(reports.ordering_key_out_of_order(spark, folder), want)


def test_prior_max_spans_partitions(spark):
    from ingestkit.operators.sequences import prior_max

    # Made-up rows: one hot key with many arrivals, a few small keys, and ties in time.
    rows = [("hot", i // 2, (i * 7919) % 1000) for i in range(4000)] + [
        (f"k{i % 3}", i, i % 5) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, t bigint, v bigint").repartition(6)
    # Keep the ranges apart so the hot key really spans several partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.k, r.t, r.v): r.prior_max for r in prior_max(df, ["k"], "t", "v").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for k in {r[0] for r in rows}:
        series = sorted((t, v) for kk, t, v in rows if kk == k)
        best, by_t = None, {}
        for t, v in series:
            by_t.setdefault(t, []).append(v)
        for t in sorted(by_t):
            for v in by_t[t]:
                assert got[(k, t, v)] == best, (k, t)
            m = max(by_t[t])
            best = m if best is None else max(best, m)


def test_buckets_do_not_depend_on_session_zone(spark, data_root):
    from pyspark.sql import functions as F

    folder = f"{data_root}/sf0.01"

    def epoch_rows(df):
        cols = [F.unix_micros(f.name).alias(f.name) if f.dataType.simpleString() == "timestamp"
                else F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields]
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)

    jobs = [reports.error_class_hourly, reports.late_arrivals_by_subscription,
            monitoring.alerts_per_channel_daily, monitoring.stream_alert_timeline]
    utc = [epoch_rows(job(spark, folder)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [epoch_rows(job(spark, folder)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
