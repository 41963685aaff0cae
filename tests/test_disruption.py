"""Missed connections, rebooking, delay limits, feed alerts and rank confidence on small made-up flights."""

from __future__ import annotations

import datetime
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.operators import delay_limits, disruption
from contrail.operators.rank_confidence import airline_rank_confidence, redrawn_means
from contrail.operators.ranking import running_aggregates
from contrail.streaming import alerts

SCHEMA = ("flight_date date, origin string, dest string, airline_id bigint, flight_num int, crs_dep_time int, "
          "crs_arr_time int, dep_delay double, arr_delay double, cancelled double, diverted double")
DAY = datetime.date(2007, 5, 1)


def _clock(minute: int) -> int:
    return minute // 60 * 100 + minute % 60


def _random_flights(n: int, seed: int = 3) -> list[tuple]:
    """Made-up flights between three airports within three days, some cancelled, some of them twice."""
    r, rows = random.Random(seed), []
    for i in range(n):
        leave = r.randrange(0, 1440, 5)
        gone = r.random() < 0.2
        rows.append((DAY + datetime.timedelta(r.randrange(3)), *r.sample("ABC", 2), r.randrange(3), i % 7, _clock(leave),
                     _clock((leave + r.randrange(40, 200)) % 1440), None if gone else float(r.randrange(-9, 90)),
                     None if gone else float(r.randrange(-9, 90)), float(gone), 0.0))
    return rows + rows[:n // 10]


def _minutes(hhmm: int) -> int:
    return hhmm // 100 * 60 + hhmm % 100


@pytest.mark.parametrize("shortest,longest", [(30, 180), (0, 0), (7, 64)])
def test_missed_connections_equal_all_pairs(spark, shortest, longest):
    rows = _random_flights(300)
    want: dict[str, list[int]] = {}
    flown = [r for r in rows if r[9] == 0]
    for a, b in itertools.product(flown, flown):
        gap = _minutes(b[5]) - _minutes(a[6])
        if a[2] == b[1] and a[0] == b[0] and a[6] > a[5] and shortest <= gap <= longest:
            seen = want.setdefault(a[2], [0, 0])
            seen[0] += 1
            seen[1] += _minutes(a[6]) + a[8] > _minutes(b[5]) + b[7]
    once = disruption.missed_connections(spark.createDataFrame(rows, SCHEMA), shortest, longest).collect()
    assert {r["hub"]: [r["connections"], r["missed"]] for r in once} == want
    twice = disruption.missed_connections(spark.createDataFrame(rows + rows, SCHEMA), shortest, longest).collect()
    assert {r["hub"]: r["missed_share"] for r in twice} == {r["hub"]: r["missed_share"] for r in once}


def test_next_flight_out_is_the_first_later_one_that_flew(spark):
    rows = _random_flights(300)
    got = disruption.next_flights_out(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len({r[:6] for r in rows if r[9] == 1})
    for g in got:
        later = [(r[0], r[5], r[3], r[4]) for r in rows
                 if r[9] == 0 and r[1:3] == (g["origin"], g["dest"]) and (r[0], r[5]) > (g["flight_date"], g["crs_dep_time"])]
        best = min(later, default=(None,) * 4)
        assert (g["next_date"], g["next_dep_time"], g["next_airline_id"], g["next_flight_num"]) == best
        if later:
            assert g["wait_minutes"] == (best[0] - g["flight_date"]).days * 1440 + _minutes(best[1]) - _minutes(g["crs_dep_time"])
        else:
            assert g["wait_minutes"] is None


def test_cancelled_flight_without_route_or_time_keeps_its_row(spark):
    rows = [(DAY, None, "B", 1, 1, 600, 700, None, None, 1.0, 0.0), (DAY, "A", "B", 1, 1, None, 700, None, None, 1.0, 0.0),
            (DAY, None, "B", 1, 2, 700, 800, 0.0, 0.0, 0.0, 0.0), (DAY, "A", "B", 1, 2, 700, 800, 0.0, 0.0, 0.0, 0.0)]
    got = disruption.next_flights_out(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [g["next_date"] for g in got] == [None, None]


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (disruption.missed_connections, disruption.next_flights_out, delay_limits.usual_delay_limits,
                delay_limits.warning_thresholds, airline_rank_confidence):
        assert job(none).count() == 0


def test_curve_areas_equal_numpy(spark):
    rows = _random_flights(200)
    got = delay_limits.curve_areas(delay_limits.warning_thresholds(spark.createDataFrame(rows, SCHEMA))).first()
    flown = [(r[7], r[8] >= 15) for r in rows if r[9] == 0]
    late, x, y, p = sum(hit for _, hit in flown), [0.0], [0.0], []
    for t in sorted({d for d, _ in flown}, reverse=True):
        warned = [hit for d, hit in flown if d >= t]
        x.append((len(warned) - sum(warned)) / (len(flown) - late))
        y.append(sum(warned) / late)
        p.append(sum(warned) / len(warned))
    assert got["area_under_roc"] == pytest.approx(np.trapezoid(y, x))
    assert got["area_under_pr"] == pytest.approx(np.trapezoid([p[0], *p], y))


def test_rounds_follow_the_distribution_of_redrawn_means(spark):
    r = random.Random(5)
    values = {1: [r.gauss(10, 30) for _ in range(400)], 2: [5.0], 3: [0.0, 1.0]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k bigint, v double")
    # Blocks of 50 values spread the first group over several tasks; the result must not show it.
    means = redrawn_means(df, "k", "v", rounds=1000, block_values=50).toPandas().groupby("k")["mean"]
    assert means.size().tolist() == [1000] * 3
    assert means.mean()[1] == pytest.approx(np.mean(values[1]), abs=4 * np.std(values[1]) / 400 ** 0.5 / 1000 ** 0.5)
    assert means.std()[1] == pytest.approx(np.std(values[1]) / 400 ** 0.5, rel=0.1)
    assert set(means.get_group(2)) == {5.0}
    share = means.get_group(3).value_counts(normalize=True)
    assert share[0.5] == pytest.approx(0.5, abs=0.07) and share[0.0] == pytest.approx(0.25, abs=0.07)


def test_first_shares_add_up_and_equal_means_go_to_the_lower_airline(spark):
    rows = [(DAY, "A", "B", airline, 1, 600, 700, 0.0, delay, 0.0, 0.0)
            for airline, delay in [(1, 9.0), (2, 4.0), (3, 4.0), (3, None), (4, None)]]
    got = {r["airline_id"]: r for r in airline_rank_confidence(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: r["first_share"] for k, r in got.items()} == {1: 0.0, 2: 1.0, 3: 0.0}
    assert all(r["low"] == r["high"] == r["mean_arr_delay"] and r["flights"] == 1 for r in got.values())


def test_alerts_keep_the_earliest_delivery_in_any_order_of_batches(spark, tmp_path):
    """Made-up messages: one late flight delivered three times, one on time, one without a delay."""
    def message(offset, second, delay, num=7):
        return ("ontime13", 0, offset, f"2013,5,1,3,XX,{num},AAA,BBB,600,{delay},700,0,0", datetime.datetime(2013, 5, 1, 6, 0, second))

    sent = [message(3, 9, "50"), message(1, 4, "50"), message(2, 4, "50"), message(4, 1, "3"), message(5, 1, ""), message(6, 2, "50", 8)]
    schema = "topic string, partition int, offset bigint, value string, arrival_ts timestamp"
    limits = spark.createDataFrame([("AAA", 20.0)], "origin string, delay_limit double")
    for name, order in (("one", sent), ("two", sent[::-1])):
        source, out = str(tmp_path / name / "in"), str(tmp_path / name / "out")
        for part in (order[:2], order[2:]):
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
            # The second call takes up where the first one stopped.
            alerts.record_alerts(spark.readStream.schema(schema).parquet(source), limits, out, f"{out}-progress")
        assert sorted(r["offset"] for r in alerts.current_alerts(spark, out).collect()) == [1, 6]


def test_running_values_over_the_whole_table(spark):
    df = spark.range(1000).repartition(7)
    got = running_aggregates(df, [], [F.desc("id")], {"s": ("sum", F.col("id"))}).collect()
    assert all(r["s"] == sum(range(r["id"], 1000)) for r in got)
