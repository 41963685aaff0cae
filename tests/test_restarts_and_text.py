"""Folder tables as streams, resumed and replaced outputs, and text that comes back unchanged."""

from __future__ import annotations

import io
import json
import zipfile

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from contrail.functions.csv import WELL_FORMED_CSV, csv_fields
from contrail.operators.relational import parse_json_column
from contrail.plans import flights, streams
from contrail.sources.archives import read_zipped_lines
from contrail.sources.files import read_delimited, write_delimited
from contrail.streaming import learn


def rows(df):
    return sorted(map(str, df.collect()))


def test_stream_reads_a_table_stored_as_part_files(spark, tmp_path):
    base = data_dir("sf0.001")
    feed = spark.read.parquet(f"{base}/flight_feed.parquet")
    feed.repartition(3).write.parquet(f"{tmp_path}/flight_feed.parquet")
    got = streams.parse_flight_feed(spark, str(tmp_path))
    assert got.count() and rows(got) == rows(streams.parse_flight_feed(spark, base))


def test_stream_resumes_in_its_folder(spark, tmp_path):
    """Two calls with new files in between equal one call over all files."""
    base, table = data_dir("sf0.001"), f"{tmp_path}/in/flight_feed.parquet"
    first, second = spark.read.parquet(f"{base}/flight_feed.parquet").randomSplit([0.5, 0.5], seed=1)
    first.write.parquet(table)
    streams.stream_route_delay(spark, f"{tmp_path}/in", out=f"{tmp_path}/out")
    second.write.mode("append").parquet(table)
    got = streams.stream_route_delay(spark, f"{tmp_path}/in", out=f"{tmp_path}/out")
    want = streams.stream_route_delay(spark, f"{tmp_path}/in")
    key = lambda df: {(r.origin, r.dest): (r.flights, round(r.mean_delay, 6)) for r in df.collect()}
    assert key(got) == key(want)


def test_published_routes_replace_those_with_the_same_key(spark, tmp_path):
    ontime = spark.read.parquet(f"{data_dir('sf0.001')}/ontime.parquet")
    for name, part in (("a", ontime.filter("month <= 6")), ("b", ontime.filter("month > 6 and origin < 'M'"))):
        part.write.parquet(f"{tmp_path}/{name}/ontime.parquet")
    out = f"{tmp_path}/routes"
    key = lambda df: {(r.origin, r.dest): r.flights for r in df.collect()}
    before = key(flights.route_mean_arrival_delay(spark, f"{tmp_path}/a", out))
    after = key(flights.route_mean_arrival_delay(spark, f"{tmp_path}/b", out))
    assert after == before | key(flights.route_mean_arrival_delay(spark, f"{tmp_path}/b"))
    ranks = f"{tmp_path}/ranks"
    flights.top_carriers_by_origin(spark, f"{tmp_path}/a", ranks)
    assert rows(flights.top_carriers_by_origin(spark, f"{tmp_path}/b", ranks)) == rows(
        flights.top_carriers_by_origin(spark, f"{tmp_path}/b"))


def test_csv_lines_of_any_length_and_with_doubled_quotes(spark):
    """Deliberately odd lines, made up for this test."""
    lines = ['"a ""b"" c",1,', "," * 100_000, '"open,1', '"x,y",z', "", '"' + '""' * 50_000 + '"']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r.i: (r.ok, r.f) for r in df.select(
        "i", F.col("line").rlike(WELL_FORMED_CSV).alias("ok"), csv_fields(F.col("line")).alias("f")).collect()}
    assert got[0] == (True, ['a "b" c', "1", ""]) and got[3] == (True, ["x,y", "z"])
    assert got[1][0] and len(got[1][1]) == 100_001
    assert not got[2][0] and got[4][0] and got[5] == (True, ['"' * 50_000])


def test_delimited_text_comes_back_unchanged(spark, tmp_path):
    values = [" AB ", 'a"b', '"', "", None, "t\tb", "back\\slash", '\\"', "x,y", "  "]
    df = spark.createDataFrame(list(enumerate(values)), "i int, t string")
    write_delimited(df, f"{tmp_path}/text")
    assert {r.i: r.t for r in read_delimited(spark, f"{tmp_path}/text", df.schema, sep="\t").collect()} == dict(enumerate(values))


def test_json_must_be_one_whole_object(spark):
    texts = ['{"k":1}', '{"k":1} x', '{"k":1},{"k":2}', "[1]", '[{"k":1}]', "", None, ' {"k": 2} ', "{}",
             '{"k":1}]', '{"k":2}] x', '{"k":1}, {"x":1}]', '{"a":[1,2],"k":9}']
    df = spark.createDataFrame(list(enumerate(texts)), "i int, props string")
    got = {r.i: r.k for r in parse_json_column(df, "props", keep=("i",)).collect()}
    assert got == {0: 1, 1: None, 2: None, 3: None, 4: None, 5: None, 6: None, 7: 2, 8: None, 9: None, 10: None, 11: None, 12: 9}


def test_archives_with_a_damaged_and_a_second_member(spark, tmp_path):
    """Archive bytes are corrupted on purpose."""
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.csv", "h\nx\x85y\r\n")
        z.writestr("b.csv", "second\n")
    (tmp_path / "good.zip").write_bytes(packed.getvalue())
    broken = bytearray(packed.getvalue())
    broken[37:42] = b"\xff" * 5
    (tmp_path / "bad.zip").write_bytes(bytes(broken))
    got = read_zipped_lines(spark, str(tmp_path)).collect()
    assert [(r.line_no, r.line) for r in got if r.archive == "good.zip"] == [(0, "h"), (1, "x\xc2\x85y"), (2, "second")]
    assert any(r.error for r in got if r.archive == "bad.zip")


def test_repeated_batch_gives_the_same_model(spark, tmp_path):
    """The second stream repeats batch 0, as after a stop before its commit."""
    data = spark.createDataFrame([([float(i % 2), 1.0],) for i in range(4)], "v array<double>")
    data.write.parquet(f"{tmp_path}/in")
    stream = lambda: spark.readStream.schema(data.schema).parquet(f"{tmp_path}/in")
    for run in ("one", "two"):
        learn.streaming_kmeans(stream(), "v", 1, 2, f"{tmp_path}/models", f"{tmp_path}/{run}")
    state = learn.latest_state(spark, f"{tmp_path}/models")
    assert state["weights"] == [4.0] and np.allclose(state["centres"], [[0.5, 1.0]])
    assert json.dumps(state)


def test_encrypted_archive_gives_an_error_row(spark, tmp_path):
    """The archive is only marked as encrypted, in both of its headers."""
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("a.csv", "made up")
    data = bytearray(packed.getvalue())
    data[6] |= 1
    data[data.index(b"PK\x01\x02") + 8] |= 1
    (tmp_path / "locked.zip").write_bytes(data)
    row, = read_zipped_lines(spark, str(tmp_path)).collect()
    assert row.archive == "locked.zip" and row.line is None and "encrypted" in row.error
