"""What delays and cancellations do to travellers: missed connections and the next flight out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.flights import clock_minutes
from contrail.operators.flights import completed_flights
from contrail.operators.ranking import running_aggregates

DAY = 1440


def _count_connections(day: pa.Table, shortest: int, longest: int) -> pa.Table:
    """Connections and missed ones per hub on one day, from its flights per hub, planned and actual time.

    Departures are put in order of hub, planned minute and actual time. An arrival looks up
    its place in each minute of its span, so the work grows with the flights, not the pairs.
    """
    hubs = day["hub"].combine_chunks().dictionary_encode()
    planned, lands, n = (day[c].to_numpy(zero_copy_only=False) for c in ("planned", "arriving", "n"))
    moments, actual = np.unique(day["actual"].to_numpy(), return_inverse=True)
    planned = planned - planned.min()
    minute = hubs.indices.to_numpy().astype(np.int64) * (planned.max() + longest + 2) + planned
    place = minute * (len(moments) + 1) + actual
    order = np.argsort(place[~lands])
    departures, before = place[~lands][order], np.concatenate(([0], np.cumsum(n[~lands][order])))
    count = lambda at, moment: before[np.searchsorted(departures, at * (len(moments) + 1) + moment)]
    first, late, many, at_hub = minute[lands], actual[lands], n[lands], hubs.indices.to_numpy()[lands]
    pairs, missed = many * (count(first + longest + 1, 0) - count(first + shortest, 0)), np.zeros(len(first), np.int64)
    for wait in range(shortest, longest + 1):
        missed += many * (count(first + wait, late) - count(first + wait, 0))
    total = lambda values: [int(values[at_hub == i].sum()) for i in range(len(hubs.dictionary))]
    return pa.table({"hub": hubs.dictionary, "connections": total(pairs), "missed": total(missed)})


def missed_connections(fl: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Per hub the same-day connections of ``shortest`` to ``longest`` scheduled minutes and those that delays broke.

    Returns hub, connections, missed and missed_share; a hub without a connection
    has no row. Flights without scheduled times take no part; repeated rows count.

    Pairs are counted, never formed. Flights of equal planned and actual time are one
    row with their number, and the rows of one day meet in one place.
    """
    done = completed_flights(fl)
    arrive, leave = clock_minutes("crs_arr_time"), clock_minutes("crs_dep_time")
    arrivals = done.filter(F.col("crs_arr_time") > F.col("crs_dep_time")).select(
        F.col("dest").alias("hub"), "flight_date", F.lit(True).alias("arriving"), arrive.alias("planned"),
        (arrive + F.col("arr_delay")).alias("actual"))
    departures = done.filter(F.col("crs_dep_time").isNotNull()).select(
        F.col("origin").alias("hub"), "flight_date", F.lit(False).alias("arriving"), leave.alias("planned"),
        (leave + F.col("dep_delay")).alias("actual"))
    times = (arrivals.unionByName(departures).filter(F.col("hub").isNotNull() & F.col("flight_date").isNotNull())
             .groupBy("hub", "flight_date", "arriving", "planned", "actual").agg(F.count("*").alias("n")))
    per_day = times.groupBy("flight_date").applyInArrow(
        lambda day: _count_connections(day, shortest, longest), "hub string, connections long, missed long")
    return (per_day.groupBy("hub").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
            .filter("connections > 0").withColumn("missed_share", F.col("missed") / F.col("connections")))


def next_flights_out(fl: DataFrame) -> DataFrame:
    """For every cancelled flight the next completed one on its route, of any airline, and the wait for it.

    Equal cancelled flights are one. The next flight is scheduled strictly later;
    of several at one time the lowest airline_id, then flight_num, is taken. Without
    one its columns are null, as for a cancelled flight without a route or scheduled time.

    One backward pass over each route carries the last completed flight along, so
    that the wait has no limit and a busy route is spread over many tasks.
    """
    key = ["flight_date", "origin", "dest", "airline_id", "flight_num", "crs_dep_time"]
    route, timed = ["origin", "dest"], F.col("flight_date").isNotNull() & F.col("crs_dep_time").isNotNull()
    gone = fl.filter(F.col("cancelled") == 1).select(*key).distinct().withColumn("flew", F.lit(False))
    flew = completed_flights(fl).filter(timed).select(*key).withColumn("flew", F.lit(True))
    # Latest first, cancelled ones before those that flew at the same time, the preferred flight last.
    order = [F.desc("flight_date"), F.desc("crs_dep_time"), F.asc("flew"), F.desc_nulls_first("airline_id"),
             F.desc_nulls_first("flight_num")]
    following = F.when(F.col("flew"), F.struct(
        F.col("flight_date").alias("next_date"), F.col("crs_dep_time").alias("next_dep_time"),
        F.col("airline_id").alias("next_airline_id"), F.col("flight_num").alias("next_flight_num")))
    ran = running_aggregates(gone.unionByName(flew), route, order, {"following": ("last", following)})
    known = timed & F.col("origin").isNotNull() & F.col("dest").isNotNull()
    wait = (F.datediff("next_date", "flight_date").cast("long") * DAY
            + clock_minutes("next_dep_time") - clock_minutes("crs_dep_time"))
    return (ran.filter(~F.col("flew")).withColumn("following", F.when(known, F.col("following")))
            .select(*key, "following.*").withColumn("wait_minutes", wait))
