"""The best two-leg trips of the flight feed, kept as a keyed table while messages arrive.

Trips X-Y-Z of one day change planes at Y: all legs that can form one meet at
the hub Y on that day. The state of a (hub, day) holds only the best morning leg
from every X and the best afternoon leg to every Z, so it is bounded by the
hub's neighbours, however many flights or copies arrive. A leg that beats the
one in the state changes the trips that use it, and only those are written.
Since the best of many is the same in every order, late, repeated and reordered
messages make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from contrail.functions.flights import day_half, zero_if_null
from contrail.streaming.sinks import run_available, update_log_sink

TRIP = ["flight_date", "origin", "hub", "dest"]
#: What ranks legs: delay first, then the leg's own fields.
RANK = ["delay", "carrier", "flight_num", "crs_dep_time"]
_LEG = "struct<other: string, delay: double, carrier: string, flight_num: int, crs_dep_time: int>"
_STATE = f"first array<{_LEG}>, second array<{_LEG}>"
_OUT = ("flight_date date, origin string, hub string, dest string, first_carrier string, first_flight_num int, "
        "second_carrier string, second_flight_num int, delay double")


def trip_legs(flights: DataFrame, layover_days: int = 2) -> DataFrame:
    """Every flight as a leg at its hub: hub, flight_date (of the trip), second, other, and RANK.

    ``other`` is the leg's far end. Cancelled flights and those at the cutoff itself are no legs.
    """
    second = day_half() == "pm"
    return flights.filter(~F.col("cancelled") & day_half().isNotNull()).select(
        F.when(second, F.col("origin")).otherwise(F.col("dest")).alias("hub"),
        F.when(second, F.date_sub("flight_date", layover_days)).otherwise(F.col("flight_date")).alias("flight_date"),
        second.alias("second"), F.when(second, F.col("dest")).otherwise(F.col("origin")).alias("other"),
        zero_if_null("arr_delay").alias("delay"), "carrier", "flight_num", "crs_dep_time")


def _best_of_part(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The best leg per hub, day, side and far end of what a task reads, so that few rows are moved."""
    for part in parts:
        yield part.sort_values(RANK).drop_duplicates(["hub", "flight_date", "second", "other"])


def _improve(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Put better legs of one (hub, day) into its state and return the trips that they change."""
    best = [{leg[0]: tuple(leg[1:]) for leg in side} for side in (state.get if state.exists else ([], []))]
    changed: tuple[set[str], set[str]] = set(), set()
    for part in parts:
        for second, other, *leg in part[["second", "other", *RANK]].itertuples(index=False, name=None):
            known = best[second].get(other)
            if known is None or tuple(leg) < known:
                best[second][other] = tuple(leg)
                changed[second].add(other)
    if any(changed):
        state.update(tuple([(other, *leg) for other, leg in side.items()] for side in best))
    hub, date = key
    trips = [(date, x, hub, z, a[1], a[2], b[1], b[2], a[0] + b[0])
             for x, a in best[0].items() for z, b in best[1].items() if x in changed[0] or z in changed[1]]
    yield pd.DataFrame(trips, columns=["flight_date", "origin", "hub", "dest", "first_carrier", "first_flight_num",
                                       "second_carrier", "second_flight_num", "delay"])


def best_trips(flights: DataFrame, out: str, checkpoint: str, layover_days: int = 2) -> None:
    """Keep the update log ``out`` of the best trip per TRIP key current with a stream of parsed flights."""
    legs = trip_legs(flights, layover_days)
    changes = legs.mapInPandas(_best_of_part, legs.schema).groupBy("hub", "flight_date").applyInPandasWithState(
        _improve, _OUT, _STATE, "update", GroupStateTimeout.NoTimeout)
    run_available(changes.writeStream.outputMode("update").foreachBatch(update_log_sink(out)), checkpoint)
