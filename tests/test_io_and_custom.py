"""Archive reading, small IO helpers, the user-function surface and per-batch streams."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pandas as pd
from pyspark.sql import functions as F

from contrail.operators import custom
from contrail.sources import io as sio
from contrail.sources.archives import read_zipped_lines
from contrail.sources.ontime_lines import classify_lines
from contrail.streaming.sinks import latest_snapshot, per_batch, run_available


def test_zipped_archives_with_a_corrupt_one(spark):
    folder = tempfile.mkdtemp(prefix="zips-")
    with zipfile.ZipFile(os.path.join(folder, "On_Time_2008_1.zip"), "w") as z:
        z.writestr("readme.html", "not data")
        z.writestr("On_Time_2008_1.csv", 'Year,Month\n2008,"Chicago, IL"\n2008,1\n')
    with open(os.path.join(folder, "On_Time_2008_2.zip"), "wb") as f:
        f.write(b"PK\x03\x04 this is not a zip")  # deliberately corrupted archive for the test
    rows = read_zipped_lines(spark, folder).collect()
    good = sorted((r.archive, r.line_no, r.line) for r in rows if r.error is None)
    assert good == [("On_Time_2008_1.zip", 0, "Year,Month"),
                    ("On_Time_2008_1.zip", 1, '2008,"Chicago, IL"'),
                    ("On_Time_2008_1.zip", 2, "2008,1")]
    bad = [r for r in rows if r.error is not None]
    assert [r.archive for r in bad] == ["On_Time_2008_2.zip"]
    lines = read_zipped_lines(spark, folder).filter("error IS NULL").drop("error")
    assert classify_lines(lines).filter("reason = 'header'").count() == 1


def test_split_record_types(spark):
    # Made-up country and customer records, pipe-separated, mixed in one file.
    text = ["Canada|CA", "Mexico|MX", "Ann|gold|CA", "Bob|silver|ZZ", "Cy|gold|CA", "bad"]
    lines = spark.createDataFrame([(t,) for t in text], "value string")
    parts = sio.split_record_types(lines, r"\|", {2: ["name", "code"], 3: ["name", "type", "code"]})
    assert parts[2].count() == 2 and parts[3].count() == 3
    from contrail.operators.relational import count_by_lookup
    counts = {(r.country, r.type): r.customers for r in count_by_lookup(
        parts[3], parts[2], "code", "code", "name", "type").collect()}
    assert counts == {("Canada", "gold"): 2, ("ZZ - Unknown Country", "silver"): 1}


def test_query_and_tables(spark):
    people = spark.createDataFrame([("a", 30), ("b", None), ("c", 19)], "name string, age bigint")
    teens = sio.query(spark, "SELECT name FROM people WHERE age BETWEEN 13 AND 19", people=people)
    assert [r.name for r in teens.collect()] == ["c"]
    sio.write_table(people, "people_bucketed", bucket_by=["name"], buckets=4, sort_by=["name"])
    assert spark.table("people_bucketed").count() == 3
    t = sio.load_table(spark, "people_loaded", "name string, age bigint", people)
    assert t.count() == 3
    assert custom.count_by(people, ["age"]).count() == 3
    assert custom.union_distinct(people, people).count() == 3


def test_labeled_text_vectors(spark):
    path = tempfile.mkdtemp(prefix="vec-")
    with open(os.path.join(path, "data.txt"), "w") as f:
        f.write("1 0.5 2.0\n-1 1.0 0.0\n")
    df = sio.read_labeled_vectors(spark, path, fmt="text", zero_negative=True).collect()
    assert sorted(r.label for r in df) == [0.0, 1.0]
    assert [list(r.features) for r in df if r.label == 1.0] == [[0.5, 2.0]]


def test_user_functions(spark):
    df = spark.createDataFrame([(1, "x", 2.0), (1, "y", 3.0), (2, "z", 5.0)], "k int, s string, v double")
    doubled = custom.map_column(df, "v", lambda s: s * 2, "double", out="v2")
    assert sorted(r.v2 for r in doubled.collect()) == [4.0, 6.0, 10.0]
    rep = custom.flat_map(df, lambda b: b.loc[b.index.repeat(b["k"])], "k int, s string, v double")
    assert rep.count() == 4
    sums = custom.reduce_groups(df, ["k"], lambda g: pd.DataFrame({"k": [g.k.iloc[0]], "first": [g.s.iloc[0]]}),
                                "k int, first string", order_by=["s"])
    assert {r.k: r.first for r in sums.collect()} == {1: "x", 2: "z"}


def test_keyed_state_and_per_batch(spark):
    folder = tempfile.mkdtemp(prefix="kv-")
    for i in range(3):
        spark.createDataFrame([("a", i), ("b", 10 * i)], "k string, v long").coalesce(1).write.parquet(
            f"{folder}/p{i}")
    stream = (spark.readStream.schema("k string, v long").option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(folder))

    def running(key, rows, state):
        total = (state[0] if state else 0) + int(rows["v"].sum())
        return pd.DataFrame({"k": [key[0]], "total": [total]}), (total,)

    out = tempfile.mkdtemp(prefix="state-")
    q = custom.update_by_key(stream, ["k"], running, "k string, total long", "total long", mode="append")
    run_available(q.writeStream.format("parquet").option("path", f"{out}/t").outputMode("append"),
                  f"{out}/ck")
    final = spark.read.parquet(f"{out}/t").groupBy("k").agg(F.max("total").alias("t"))
    assert {r.k: r.t for r in final.collect()} == {"a": 3, "b": 30}
    stream2 = (spark.readStream.schema("k string, v long").option("maxFilesPerTrigger", 1)
               .option("recursiveFileLookup", "true").parquet(folder))
    per_batch(stream2, lambda b: b.groupBy("k").count(), f"{out}/pb", f"{out}/ck2")
    assert spark.read.parquet(f"{out}/pb").select("epoch").distinct().count() == 3
    assert latest_snapshot(spark, f"{out}/pb").count() == 2


def test_evolving_folders_and_date_pruning(spark):
    import datetime as dt

    from contrail.operators.flights import date_range
    from contrail.sources.files import read_evolving, write_partitioned
    root = tempfile.mkdtemp(prefix="evolve-")
    spark.createDataFrame([("AA", 1)], "carrier string, n int").write.parquet(f"{root}/year=2007")
    spark.createDataFrame([("BB", 2, "N1")], "carrier string, n int, tail string").write.parquet(
        f"{root}/year=2008")
    rows = {(r.year, r.carrier, r.tail) for r in read_evolving(spark, root).collect()}
    assert rows == {(2007, "AA", None), (2008, "BB", "N1")}
    days = spark.createDataFrame([(dt.date(2008, 1, d), "X", d) for d in range(1, 32)] * 2,
                                 "flight_date date, origin string, n int")
    path = f"{tempfile.mkdtemp(prefix='days-')}/t"
    write_partitioned(days, path, ["flight_date"], ["origin", "n"])
    span = date_range(spark.read.parquet(path), "2008-01-10", "2008-01-12")
    assert span.count() == 6
    assert scan_partitions_read(span) == 3


def scan_partitions_read(df) -> int:
    """Run ``df`` and return how many folder partitions its file scans read."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()

    def walk(p):
        yield p
        it = p.children().iterator()
        while it.hasNext():
            yield from walk(it.next())

    total = 0
    for node in walk(plan):
        if "Scan" in node.nodeName() and node.metrics().contains("numPartitions"):
            total += node.metrics().apply("numPartitions").value()
    return total
