"""Archives loaded in any order and grouping give one table; tables recover from interrupted writes."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from contrail.session import job_dir
from contrail.sources import archive_loads
from contrail.sources.ontime_lines import classify_lines, typed_flights
from contrail.sources.tables import newest_version, publish_version, read_table


@pytest.fixture(scope="module")
def lines(spark):
    return read_table(spark, data_dir("odd"), "ontime_lines")


def table(spark, out):
    return sorted(map(tuple, archive_loads.route_delays(spark, out).collect()))


@pytest.fixture(scope="module")
def at_once(spark, lines):
    out = job_dir(spark, "at_once")
    archive_loads.load_archives(lines, out)
    return table(spark, out)


def test_order_and_grouping_do_not_matter(spark, lines, at_once):
    names = [r.archive for r in lines.select("archive").distinct().collect()]
    random.Random(3).shuffle(names)
    out = job_dir(spark, "piecemeal")
    for at in range(0, len(names), 12):
        archive_loads.load_archives(lines.filter(F.col("archive").isin(names[at:at + 12])), out)
    assert table(spark, out) == at_once
    archive_loads.load_archives(lines.filter(F.col("archive") == names[0]), out)
    assert table(spark, out) == at_once
    assert archive_loads.not_loaded(lines, out).join(archive_loads.loaded_archives(spark, out), "archive").count() == 0


def test_reloaded_archive_replaces_and_unreadable_one_changes_nothing(spark, lines):
    first = typed_flights(classify_lines(lines)).filter("cancelled").orderBy("archive", "line_no").first()
    second = lines.filter(F.col("archive") != first.archive).orderBy("archive").first()
    both = lines.filter(F.col("archive").isin(first.archive, second.archive))
    out, alone = job_dir(spark, "replaced"), job_dir(spark, "alone")
    archive_loads.load_archives(both, out)
    archive_loads.load_archives(lines.filter(F.col("archive") == second.archive), alone)
    before = table(spark, out)
    broken = both.filter(F.col("archive") == first.archive).withColumn("line", F.lit("made-up unreadable line"))
    archive_loads.load_archives(broken, out)
    assert table(spark, out) == before != table(spark, alone)
    # the archive comes again with one cancelled flight, which leaves it without completed ones
    archive_loads.load_archives(lines.filter((F.col("archive") == first.archive) & (F.col("line_no") == first.line_no)), out)
    assert table(spark, out) == table(spark, alone)
    archive_loads.load_archives(lines.limit(0), out)
    assert table(spark, out) == table(spark, alone)


def test_interrupted_load_is_repeated(spark, lines, at_once):
    out = job_dir(spark, "interrupted")
    for path in ("sums/load=0", "archives/load=1", "routes/version=0"):  # as a job that died leaves them
        os.makedirs(f"{out}/{path}/_temporary".removeprefix("file:"))
    archive_loads.load_archives(lines, out)
    assert table(spark, out) == at_once


def test_publish_after_a_half_written_version(spark):
    out = job_dir(spark, "half_written")
    publish_version(spark.range(3), out, ["id"])
    os.makedirs(f"{out}/version=1/_temporary".removeprefix("file:"))
    assert publish_version(spark.range(4), out, ["id"]).count() == 4
    assert publish_version(spark.range(5), out, ["id"]).count() == 5
    assert newest_version(spark, out) == 3
