"""Stream jobs give the same result in one batch and over reordered, repeated and late deliveries with stops between."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from contrail.plans import streams
from contrail.session import job_dir
from contrail.sources.tables import read_table
from contrail.streaming import sinks

RERUN = ["stream_best_itineraries", "feed_health"]


@pytest.mark.parametrize("name", RERUN)
def test_batches_and_stops_do_not_matter(spark, name, monkeypatch):
    query = getattr(streams, name)
    want = sorted(map(tuple, query(spark, data_dir("sf0.001")).collect()))
    monkeypatch.setattr(streams, "BATCH_FILES", 1)
    monkeypatch.setattr(sinks.merge_log, "__defaults__", (3,))  # the logs are merged on the way
    feed, base, out = read_table(spark, data_dir("sf0.001"), "flight_feed"), job_dir(spark, "feed"), job_dir(spark, name)
    for part in (2, 0, 3, 1):  # each message in one part, in no order of time
        feed.filter(F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(4)) == part).repartition(2).write.mode(
            "append").parquet(f"{base}/flight_feed.parquet")
        got = query(spark, base, out)
    assert sorted(map(tuple, got.collect())) == want
    assert sorted(map(tuple, query(spark, base, out).collect())) == want  # nothing new
    if name == "stream_best_itineraries":  # copies change nothing
        feed.limit(200).withColumn("offset", F.col("offset") + 10**6).write.mode("append").parquet(f"{base}/flight_feed.parquet")
        assert sorted(map(tuple, query(spark, base, out).collect())) == want
