"""Plan shape: relational flight jobs stay inside the JVM and never pair rows blindly."""

from __future__ import annotations

import pytest

from conftest import data_dir
from contrail.operators import flights as ops
from contrail.operators import ranking
from contrail.sources.tables import read_table
from pyspark.sql import functions as F

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF"]


def test_scan_reads_only_needed_columns_and_pushes_dates(spark):
    fl = read_table(spark, data_dir("sf0.001"), "ontime")
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    plan = ops.best_itineraries(fl)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(flight_date,2008-01-01)" in plan
    assert "tail_num" not in plan and "origin_city_name" not in plan


def test_rank_within_groups_spreads_a_hot_group(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        r = ranking.global_rank(df, [F.asc("v")], partition_by=["g"])
        got = {(x.g, x.v): x.rank for x in r.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert all(got[("hot", i)] == i + 1 for i in range(500))
    assert all(got[("cold", i)] == i + 1 for i in range(7))


def test_running_aggregates_across_pieces(spark):
    import random
    rnd = random.Random(7)
    rows = [("hot", i, rnd.choice([None, 1, 2, 3])) for i in range(600)] + \
           [(f"k{j}", i, rnd.choice([None, 5])) for j in range(20) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, t int, v int").repartition(6)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = ranking.running_aggregates(df, ["g"], ["t"], {
            "s": ("sum", F.coalesce(F.col("v"), F.lit(0))), "l": ("last", F.col("v"))}).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    got = {(r.g, r.t): (r.s, r.l) for r in out}
    want = {}
    for g in {r[0] for r in rows}:
        s, last = 0, None
        for _, t, v in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            s += v or 0
            last = v if v is not None else last
            want[(g, t)] = (s, last)
    assert got == want
