"""Parsing of raw lines and messages, fixed-width readings, labels and telemetry windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions.format import size_label
from contrail.operators import telemetry
from contrail.sources import ontime_lines, weather

# Archive lines below are made up for the test, in the on-time CSV layout.
HEADER = "Year,Quarter,Month,DayofMonth,DayOfWeek,FlightDate," + ",".join(f"F{i}" for i in range(6, 55)) + ","


def line(over=None):
    f = [""] * 56
    base = {0: "2008", 2: "2", 3: "29", 5: "2008-02-29", 7: "19805", 8: '"AA"', 10: "12",
            11: '"JFK"', 12: '"New York, NY"', 17: '"LAX"', 23: '"0725"', 25: "-2.00",
            36: "5.00", 41: "0.00", 43: "0.00"}
    base.update(over or {})
    for k, v in base.items():
        f[k] = v
    return ",".join(f[:55]) + ","


def test_ingest_lines(spark):
    lines = [("m.zip", 0, HEADER), ("m.zip", 1, line()), ("m.zip", 2, line({25: "N/A"})),
             ("m.zip", 3, line()[: line().index(",\"0725\"")]), ("m.zip", 4, line({5: "2007-02-29"})),
             ("m.zip", 5, line({41: "1.00", 25: "", 36: ""})), ("m.zip", 6, "\x01\x02junk")]
    df = spark.createDataFrame(lines, "archive string, line_no long, line string")
    c = ontime_lines.classify_lines(df)
    reasons = {r.line_no: r.reason for r in c.collect()}
    assert reasons[0] == "header" and reasons[1] is None and reasons[5] is None
    assert reasons[2] == "bad number" and reasons[3] == "field count" and reasons[4] == "bad date"
    good = {r.line_no: r for r in ontime_lines.typed_flights(c).collect()}
    r = good[1]
    assert (r.origin, r.carrier, r.crs_dep_time, r.dep_delay) == ("JFK", "AA", 725, -2.0)
    assert good[5].cancelled is True and good[5].dep_delay is None
    assert ontime_lines.rejected_lines(c).count() == 4


def test_weather_maximum(spark):
    def w(year, temp, q, extra=""):
        s = list("0" * 93)
        s[15:19] = year
        s[87:92] = temp
        s[92] = q
        return "".join(s) + extra
    rows = [(w("1990", "+0100", "1"),), (w("1990", "+9999", "1"),), (w("1990", "+0300", "2"),),
            (w("1991", "-0050", "0"),), (w("1991", "-0010", "9", "MORE"),), (w("1991", "+0500", "1")[:92],)]
    df = spark.createDataFrame(rows, "line string")
    got = {r.year: r.max_temperature for r in weather.max_valid_temperature(df).collect()}
    assert got == {1990: 100, 1991: -10}


def test_size_labels(spark):
    vals = [0, 1023, 1024, 1536, 1048575, 5 * 1024 ** 3, 3 * 1024 ** 4 + 1]
    df = spark.createDataFrame([(v,) for v in vals], "t long")
    got = [r[0] for r in df.select(size_label(F.col("t"))).collect()]
    assert got == ["0.00 B", "1023.00 B", "1.00 KB", "1.50 KB", "1024.00 KB", "5.00 GB", "3.00 TB"]


def test_heartbeat_events(spark):
    # Heartbeat observations made up for the test.
    beats = [("o", "m", 0, 1), ("o", "m", 5, 2), ("o", "m", 25, 3), ("o", "m", 46, 4),
             ("o", "m", 50, 3), ("o", "m", 60, 5)]
    df = spark.createDataFrame(beats, "observer string, member string, ts long, heartbeat long")
    ev = sorted((r.ts, r.event) for r in telemetry.heartbeat_timeouts(df, as_of=100, timeout=20).collect())
    # gap 20 (5 -> 25) keeps the member; gap 21 (25 -> 46) removes at 46; stale beat at 50 ignored
    assert ev == [(0, "join"), (46, "join"), (46, "remove"), (81, "remove")]


def test_block_percentiles(spark):
    rows = [("h", i, f"q{i}", "r1", float(i)) for i in range(1, 42)]
    df = spark.createDataFrame(rows, "host string, seq long, request string, replica string, seconds double")
    got = sorted((r.block, r.median, r.p95) for r in telemetry.block_percentiles(df).collect())
    assert got == [(0, 10.0, 19.0), (1, 30.0, 39.0)]
