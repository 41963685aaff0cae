"""Hand-built flights covering the edge cases of legs, itineraries and connections."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from contrail.operators import flights as ops

D = dt.date
SCHEMA = ("flight_date date, carrier string, airline_id bigint, flight_num int, origin string, "
          "dest string, crs_dep_time int, dep_delay double, arr_delay double, cancelled double, "
          "diverted double")


def flights(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


# Flights made up for the test.
ROWS = [
    # morning legs at 0725, 1159, noon (excluded) and an afternoon leg at 1201
    (D(2008, 2, 27), "AA", 1, 10, "X", "Y", 725, 5.0, 3.0, 0.0, 0.0),
    (D(2008, 2, 27), "BB", 2, 11, "X", "Y", 1159, 0.0, 3.0, 0.0, 0.0),    # tie on delay, later time
    (D(2008, 2, 27), "CC", 3, 12, "X", "Y", 1200, 0.0, -50.0, 0.0, 0.0),  # noon: neither half
    (D(2008, 2, 29), "DD", 4, 20, "Y", "Z", 1201, 1.0, 7.0, 0.0, 0.0),    # leap day second leg
    (D(2008, 2, 29), "EE", 5, 21, "Y", "X", 1500, 2.0, -1.0, 0.0, 0.0),   # round trip X-Y-X
    (D(2008, 2, 29), "EE", 5, 21, "Y", "X", 1500, 2.0, -1.0, 0.0, 0.0),   # exact repeat
    (D(2008, 12, 31), "AA", 1, 30, "X", "Q", 800, 0.0, 1.0, 0.0, 0.0),
    (D(2009, 1, 2), "AA", 1, 31, "Q", "R", 1300, 0.0, 2.0, 0.0, 0.0),     # across the year end
    (D(2008, 3, 1), "FF", 6, 40, "Y", "Z", 1300, None, None, 1.0, 0.0),   # cancelled
    (D(2008, 3, 1), "GG", 7, 41, "Y", "Z", 1300, 4.0, None, 0.0, 1.0),    # diverted
    (D(2008, 5, 1), "AA", 1, 50, "M", "N", 900, -7000.0, -7000.0, 0.0, 0.0),  # real outlier, no partner
]


def test_best_legs_noon_and_ties(spark):
    legs = {(r.flight_date, r.origin, r.dest, r.half): r
            for r in ops.best_legs(flights(spark, ROWS)).collect()}
    am = legs[(D(2008, 2, 27), "X", "Y", "am")]
    assert (am.carrier, am.crs_dep_time) == ("AA", 725)  # equal delay: earlier departure wins
    assert all(r.crs_dep_time != 1200 for r in legs.values())
    assert (D(2008, 3, 1), "Y", "Z", "pm") not in legs  # cancelled and diverted are not completed


def brute_force_itineraries(rows, year=2008):
    done = [r for r in rows if r[9] == 0 and r[10] == 0 and r[7] is not None and r[8] is not None]

    def best(half):
        out = {}
        for r in done:
            h = "am" if r[6] < 1200 else "pm" if r[6] > 1200 else None
            if h != half:
                continue
            k = (r[0], r[4], r[5])
            cand = (r[8], r[6], r[1], r[3])
            if k not in out or cand < out[k]:
                out[k] = cand
        return out

    am, pm = best("am"), best("pm")
    res = set()
    for (d, x, y), a in am.items():
        if d.year != year:
            continue
        for (d2, y2, z), b in pm.items():
            if y2 == y and d2 == d + dt.timedelta(days=2):
                res.add((d, x, y, z, a[2], a[3], b[2], b[3]))
    return res


def test_itineraries_equal_brute_force(spark):
    got = {(r.flight_date, r.origin, r.hub, r.dest, r.first_carrier, r.first_flight_num,
            r.second_carrier, r.second_flight_num)
           for r in ops.best_itineraries(flights(spark, ROWS)).collect()}
    assert got == brute_force_itineraries(ROWS)
    assert (D(2008, 2, 27), "X", "Y", "X", "AA", 10, "EE", 21) in got  # Z equals X
    assert (D(2008, 12, 31), "X", "Q", "R", "AA", 30, "AA", 31) in got  # into 2009


def test_connections_and_cheapest(spark):
    fl = flights(spark, ROWS)
    pairs = ops.all_connections(fl).collect()
    legs = [r for r in ROWS if r[9] == 0]
    expect = [(a, b) for a, b in itertools.product(legs, legs)
              if a[5] == b[4] and b[0] == a[0] + dt.timedelta(days=2)]
    assert len(pairs) == len(expect)
    cheap = {(r.flight_date, r.origin, r.hub, r.dest): r.cost for r in ops.cheapest_connections(fl).collect()}
    for (d, x, y, z), cost in cheap.items():
        costs = [(a[7] or 0) + (a[8] or 0) + (b[7] or 0) + (b[8] or 0) for a, b in expect
                 if (a[0], a[4], a[5], b[5]) == (d, x, y, z)]
        assert cost == min(costs)
    watch = spark.createDataFrame([(D(2008, 2, 27), "Y")], "flight_date date, hub string")
    w = ops.watchlist_connections(fl, watch).collect()
    assert {(r.flight_date, r.hub) for r in w} == {(D(2008, 2, 27), "Y")}


def test_traffic_counts_twice_the_rows(spark):
    fl = flights(spark, ROWS)
    total = ops.airport_traffic(fl).agg(F.sum("flights")).first()[0]
    assert total == 2 * len(ROWS)


def test_results_survive_repartitioning(spark):
    fl = flights(spark, ROWS)
    a = sorted(map(tuple, ops.best_itineraries(fl).collect()))
    b = sorted(map(tuple, ops.best_itineraries(fl.repartition(7)).collect()))
    assert a == b
