"""Streams read a table stored as many part files like one stored as a single file."""

import pytest

from ingestkit.plans.switch import batch_or_stream_unbounded, stream_messages_read
from ingestkit.sources.streams import stream_messages
from ingestkit.sources.tables import read_table
from ingestkit.streaming.runner import run_batches


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_all_parts(spark, data_root, scratch, parts):
    folder = f"{data_root}/sf0.001"
    for name in ("broker_messages", "text_feed"):
        read_table(spark, folder, name).repartition(parts).write.parquet(f"{scratch}/{name}.parquet")
    for job, name in ((stream_messages_read, "broker_messages"), (batch_or_stream_unbounded, "text_feed")):
        want = read_table(spark, folder, name).count()
        assert job(spark, scratch).count() == want == job(spark, folder).count()


def test_a_late_batch_is_an_error(spark, data_root, scratch):
    stream = stream_messages(spark, f"{data_root}/sf0.001")
    with pytest.raises(TimeoutError):
        run_batches(stream.writeStream.format("noop"), f"{scratch}/late", batches=99, timeout_seconds=0.5)
