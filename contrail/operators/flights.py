"""Flight on-time analytics: traffic, delay rankings, legs, itineraries, connections.

All operators take the typed flights DataFrame (the ``ontime`` layout) and are
expressed with built-in aggregates, windows and equi-joins, so Catalyst prunes
columns, pushes filters to the scan and plans partial (map-side) aggregation.
Ranking ties are always broken by the ranked key so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.flights import (
    clean_code, day_half, is_completed, iso_weekday, zero_if_null)
from contrail.operators.ranking import top_k, top_k_per_group


def completed_flights(fl: DataFrame) -> DataFrame:
    """Flights neither cancelled nor diverted with both delays present."""
    return fl.filter(is_completed())


# ---------------------------------------------------------------- traffic ---

def airport_traffic(fl: DataFrame) -> DataFrame:
    """Flights per airport, each row credited to its origin and its destination.

    Cancelled and repeated rows count. Each task pre-counts its rows per
    airport before the shuffle, so a hub holding a large share of all rows
    costs one partial row per task, not a hot partition.
    """
    return (fl.select(F.explode(F.array("origin", "dest")).alias("airport"))
              .groupBy("airport").agg(F.count(F.lit(1)).alias("flights")))


def top_airports(fl: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest airports by departures plus arrivals, ties by code."""
    ranked = top_k(airport_traffic(fl), [F.desc("flights"), F.asc("airport")], k)
    return ranked.select("rank", "airport", "flights")


def airline_arrival_delay(fl: DataFrame, key: str = "airline_id") -> DataFrame:
    """Mean arrival delay per airline over rows with an arrival delay (skip policy)."""
    return (fl.filter(F.col("arr_delay").isNotNull())
              .groupBy(key)
              .agg(F.avg("arr_delay").alias("mean_arr_delay"),
                   F.count(F.lit(1)).alias("flights")))


def best_airlines(fl: DataFrame, k: int = 10, worst: bool = False) -> DataFrame:
    """The ``k`` airlines with the lowest (or, ``worst=True``, highest) mean arrival delay."""
    mean = F.desc("mean_arr_delay") if worst else F.asc("mean_arr_delay")
    ranked = top_k(airline_arrival_delay(fl), [mean, F.asc("airline_id")], k)
    return ranked.select("rank", "airline_id", "mean_arr_delay", "flights")


def weekday_arrival_delay(fl: DataFrame) -> DataFrame:
    """Mean arrival delay per weekday (Monday = 1), ranked best first."""
    per_day = (fl.filter(F.col("arr_delay").isNotNull())
                 .groupBy(iso_weekday("flight_date").alias("day_of_week"))
                 .agg(F.avg("arr_delay").alias("mean_arr_delay"),
                      F.count(F.lit(1)).alias("flights")))
    ranked = top_k(per_day, [F.asc("mean_arr_delay"), F.asc("day_of_week")], 7)
    return ranked.select("rank", "day_of_week", "mean_arr_delay", "flights")


def cancellation_counts(fl: DataFrame) -> DataFrame:
    """Rows per (carrier, cancellation reason); no reason is a group of its own."""
    return (fl.groupBy("unique_carrier", "cancellation_code")
              .agg(F.count(F.lit(1)).alias("flights")))


# ---------------------------------------------------------------- extracts --

CLEAN_EXTRACT_COLUMNS = ["airline_id", "carrier", "flight_num", "origin", "dest",
                         "dep_delay", "dep_del15", "arr_delay", "arr_del15"]


def clean_extract(fl: DataFrame) -> DataFrame:
    """The nine-column extract of completed flights read by the ranking jobs."""
    return (completed_flights(fl)
            .select(F.col("airline_id").cast("string").alias("airline_id"),
                    *CLEAN_EXTRACT_COLUMNS[1:]))


def route_extract(fl: DataFrame, year: int = 2008) -> DataFrame:
    """Completed flights of one year in the route layout that feeds itinerary search.

    The year is a date range so it reaches the Parquet scan as a pushed filter.
    """
    start, end = f"{year}-01-01", f"{year}-12-31"
    return (completed_flights(fl)
            .filter(F.col("flight_date").between(F.lit(start).cast("date"),
                                                 F.lit(end).cast("date")))
            .select("flight_date", "carrier", "flight_num", "origin", "dest",
                    "crs_dep_time", "arr_delay",
                    F.col("cancelled").cast("int").alias("cancelled"),
                    F.col("diverted").cast("int").alias("diverted")))


# ---------------------------------------------------------- route delays ---

def route_mean_delay(fl: DataFrame) -> DataFrame:
    """Mean arrival delay per directed (origin, dest) over completed flights."""
    return (completed_flights(fl).groupBy("origin", "dest")
            .agg(F.avg("arr_delay").alias("mean_arr_delay"),
                 F.count(F.lit(1)).alias("flights")))


def route_delay_lookup(route_means: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer (origin, dest) requests from a route-delay table; repeats answered once.

    A semi-join: the request list is de-duplicated and Spark broadcasts it
    when its measured size is under the broadcast threshold.
    """
    wanted = requests.select("origin", "dest").distinct()
    return route_means.join(wanted, ["origin", "dest"], "left_semi")


def top_carriers_by_origin(fl: DataFrame, k: int = 10) -> DataFrame:
    """Per origin, the ``k`` (carrier, airline) groups with the lowest mean departure delay."""
    means = (completed_flights(fl).groupBy("origin", "carrier", "airline_id")
             .agg(F.avg("dep_delay").alias("mean_dep_delay")))
    ranked = top_k_per_group(means, ["origin"],
                             [F.asc("mean_dep_delay"), F.asc("carrier"), F.asc("airline_id")], k)
    return ranked.select("origin", "rank", "carrier", "airline_id", "mean_dep_delay")


def top_destinations_by_origin(fl: DataFrame, k: int = 10) -> DataFrame:
    """Per origin, the ``k`` destinations with the lowest mean departure delay."""
    means = (completed_flights(fl).groupBy("origin", "dest")
             .agg(F.avg("dep_delay").alias("mean_dep_delay")))
    ranked = top_k_per_group(means, ["origin"], [F.asc("mean_dep_delay"), F.asc("dest")], k)
    return ranked.select("origin", "rank", "dest", "mean_dep_delay")


def top_airlines_by_route(fl: DataFrame, k: int = 10) -> DataFrame:
    """Per directed route, the ``k`` airline ids with the lowest mean arrival delay."""
    means = (completed_flights(fl).groupBy("origin", "dest", "airline_id")
             .agg(F.avg("arr_delay").alias("mean_arr_delay")))
    ranked = top_k_per_group(means, ["origin", "dest"],
                             [F.asc("mean_arr_delay"), F.asc("airline_id")], k)
    return ranked.select("origin", "dest", "rank", "airline_id", "mean_arr_delay")


def top_flights_by_route(fl: DataFrame, k: int = 10) -> DataFrame:
    """Per directed route, the ``k`` flight numbers (carriers pooled) with the lowest mean arrival delay."""
    means = (completed_flights(fl).groupBy("origin", "dest", "flight_num")
             .agg(F.avg("arr_delay").alias("mean_arr_delay")))
    ranked = top_k_per_group(means, ["origin", "dest"],
                             [F.asc("mean_arr_delay"), F.asc("flight_num")], k)
    return ranked.select("origin", "dest", "rank", "flight_num", "mean_arr_delay")


# ------------------------------------------------------ legs, itineraries ---

def best_legs(fl: DataFrame, cutoff: int = 1200) -> DataFrame:
    """The least-delayed completed flight per (date, origin, dest, half of day).

    Flights at exactly the cutoff are in neither half. The pick is an
    aggregate -- the minimum of (arr_delay, crs_dep_time, carrier, flight_num)
    -- so it is computed partially in every task before the shuffle and a
    busy route costs no sort.
    """
    best = (completed_flights(fl)
            .withColumn("half", day_half("crs_dep_time", cutoff))
            .filter(F.col("half").isNotNull())
            .groupBy("flight_date", "origin", "dest", "half")
            .agg(F.min(F.struct("arr_delay", "crs_dep_time", "carrier", "flight_num"))
                 .alias("b")))
    return best.select("flight_date", "origin", "dest", "half", "b.carrier", "b.flight_num",
                       "b.crs_dep_time", "b.arr_delay")


def best_itineraries(fl: DataFrame, year: int = 2008, layover_days: int = 2,
                     cutoff: int = 1200) -> DataFrame:
    """Best morning X->Y leg on day d with the best afternoon Y->Z leg on d + layover.

    Both sides are reduced to best legs before joining, and the date offset is
    an equi-join key (hub, second_date), so the join is a plain hash or
    sort-merge join. Dates follow the calendar across month, leap-day and year
    ends; Z may equal X.
    """
    start = F.lit(f"{year}-01-01").cast("date")
    end = F.lit(f"{year}-12-31").cast("date")
    legs = best_legs(fl, cutoff)
    first = (legs.filter((F.col("half") == "am") & F.col("flight_date").between(start, end))
                 .select("flight_date", "origin", F.col("dest").alias("hub"),
                         F.date_add("flight_date", layover_days).alias("second_date"),
                         F.col("carrier").alias("first_carrier"),
                         F.col("flight_num").alias("first_flight_num"),
                         F.col("crs_dep_time").alias("first_dep_time"),
                         F.col("arr_delay").alias("first_arr_delay")))
    second = (legs.filter((F.col("half") == "pm")
                          & F.col("flight_date").between(F.date_add(start, layover_days),
                                                         F.date_add(end, layover_days)))
                  .select(F.col("flight_date").alias("second_date"),
                          F.col("origin").alias("hub"), "dest",
                          F.col("carrier").alias("second_carrier"),
                          F.col("flight_num").alias("second_flight_num"),
                          F.col("crs_dep_time").alias("second_dep_time"),
                          F.col("arr_delay").alias("second_arr_delay")))
    return (first.join(second, ["hub", "second_date"])
                 .select("flight_date", "origin", "hub", "dest", "first_carrier",
                         "first_flight_num", "first_dep_time", "first_arr_delay",
                         "second_date", "second_carrier", "second_flight_num",
                         "second_dep_time", "second_arr_delay"))


def itinerary_lookup(itineraries: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer (origin, hub, dest, flight_date) trip requests; repeats answered once."""
    keys = ["flight_date", "origin", "hub", "dest"]
    return (itineraries.join(requests.select(*keys).distinct(), keys, "left_semi")
            .select(*keys, "first_carrier", "first_flight_num", "first_dep_time",
                    "second_carrier", "second_flight_num", "second_dep_time"))


# ---------------------------------------------------------- connections ---

def _connection_legs(fl: DataFrame) -> DataFrame:
    """Non-cancelled flights with delays under the zero policy."""
    return (fl.filter(F.col("cancelled").cast("double") == 0)
              .select("flight_date", "origin", "dest", "carrier", "flight_num", "crs_dep_time",
                      zero_if_null("dep_delay").alias("dep"),
                      zero_if_null("arr_delay").alias("arr")))


def _pair(first: DataFrame, second: DataFrame, layover_days: int, key: Sequence[str] = ()) -> DataFrame:
    """Every first leg with every second leg ``layover_days`` later at its hub that agrees in ``key``.

    What the route's name needs is made ready per leg, since there are many more pairs than legs.
    """
    a = first.select(*key, F.col("flight_date"), F.col("origin"), F.col("dest").alias("hub"),
                     F.date_add("flight_date", layover_days).alias("_second_date"),
                     F.col("carrier").alias("first_carrier"),
                     F.col("flight_num").alias("first_flight_num"),
                     F.col("dep").alias("_a_dep"), F.col("arr").alias("_a_arr"),
                     F.concat(F.concat_ws("_", "origin", "dest"), F.lit("_")).alias("_start"),
                     F.date_format("flight_date", "yyyy-MM-dd").alias("_day"))
    b = second.select(*key, F.col("flight_date").alias("_second_date"), F.col("origin").alias("hub"),
                      F.col("dest"), F.col("carrier").alias("second_carrier"),
                      F.col("flight_num").alias("second_flight_num"),
                      F.col("dep").alias("_b_dep"), F.col("arr").alias("_b_arr"),
                      F.coalesce(F.concat("dest", F.lit("_")), F.lit("")).alias("_end"))
    cost = F.col("_a_dep") + F.col("_a_arr") + F.col("_b_dep") + F.col("_b_arr")
    return (a.join(b, [*key, "hub", "_second_date"])
             .select(F.concat("_start", "_end", "_day").alias("route"), "flight_date", "origin", "hub", "dest",
                     "first_carrier", "first_flight_num", "second_carrier", "second_flight_num", cost.alias("cost")))


def route_key(origin="origin", hub="hub", dest="dest", date="flight_date"):
    """'X_Y_Z_yyyy-MM-dd' key of a two-leg connection."""
    return F.concat_ws("_", F.col(origin), F.col(hub), F.col(dest),
                       F.date_format(F.col(date), "yyyy-MM-dd"))


def all_connections(fl: DataFrame, layover_days: int = 2) -> DataFrame:
    """Every X->Y->Z pair of non-cancelled flights with the second leg ``layover_days`` later.

    The output is quadratic per hub and day by definition. The pairing is an
    equi-join on (hub, second-leg date); adaptive execution splits a hot
    (hub, day) partition across tasks (skew join), so one busy hub does not
    land in one task.
    """
    legs = _connection_legs(fl)
    return _pair(legs, legs, layover_days)


def cheapest_connections(fl: DataFrame, layover_days: int = 2) -> DataFrame:
    """The lowest-cost connection per (date, X, Y, Z).

    Cost is additive over the two legs, so the cheapest pair is the cheapest
    first leg per (date, X, Y) with the cheapest second leg per (date, Y, Z);
    ties go to the lower (carrier, flight_num, crs_dep_time) on each side.
    Each side is reduced by a partial aggregate before the join, which avoids
    the quadratic pairing entirely.
    """
    legs = _connection_legs(fl)

    def cheapest(df: DataFrame) -> DataFrame:
        best = (df.groupBy("flight_date", "origin", "dest")
                  .agg(F.min(F.struct((F.col("dep") + F.col("arr")).alias("c"), "carrier",
                                      "flight_num", "crs_dep_time", "dep", "arr")).alias("m")))
        return best.select("flight_date", "origin", "dest", "m.carrier", "m.flight_num",
                           "m.crs_dep_time", "m.dep", "m.arr")

    best = cheapest(legs)
    return _pair(best, best, layover_days).drop("route")


def watchlist_connections(fl: DataFrame, watchlist: DataFrame, layover_days: int = 2, piece: int = 500) -> DataFrame:
    """Connections whose (first-leg date, hub) is on a watch list, filtered before pairing.

    Only watched hubs and days reach the pairing join. They are few and may be busy, so
    the first legs of each are dealt into pieces of about ``piece`` flights: every piece
    meets all second legs, and the pairs of one hub and day are made by many tasks.
    """
    watch = watchlist.select("flight_date", "hub").distinct()
    legs = _connection_legs(fl)
    first = legs.withColumn("_draw", F.rand(1)).join(
        watch.withColumnRenamed("hub", "dest"), ["flight_date", "dest"], "left_semi")
    pieces = first.groupBy("flight_date", "dest").agg(F.ceil(F.count("*") / piece).alias("_pieces"))
    first = first.join(pieces, ["flight_date", "dest"]).withColumn("_piece", F.floor(F.col("_draw") * F.col("_pieces")))
    second = (legs.withColumn("_first_date", F.date_sub("flight_date", layover_days))
                  .join(pieces.select(F.col("flight_date").alias("_first_date"), F.col("dest").alias("origin"), "_pieces"),
                        ["_first_date", "origin"])
                  .withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_pieces") - 1))))
    return _pair(first, second, layover_days, ["_piece"]).drop("route")


def distinct_routes(fl: DataFrame, market: DataFrame) -> DataFrame:
    """Directed airport pairs seen in flights or in the passenger market (codes cleaned)."""
    a = fl.select("origin", "dest", F.lit(True).alias("in_ontime"), F.lit(False).alias("in_market"))
    b = market.select(clean_code("origin").alias("origin"), clean_code("dest").alias("dest"),
                      F.lit(False).alias("in_ontime"), F.lit(True).alias("in_market"))
    return (a.unionByName(b).groupBy("origin", "dest")
             .agg(F.max("in_ontime").alias("in_ontime"), F.max("in_market").alias("in_market")))


def date_range(fl: DataFrame, start: str, end: str, date_col: str = "flight_date") -> DataFrame:
    """Rows whose date lies in [start, end]; on a date-partitioned table only those folders are read."""
    return fl.filter(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


# ------------------------------------------------------- delay breakdowns ---

DELAY_CAUSES = ["carrier_delay", "weather_delay", "nas_delay", "security_delay",
                "late_aircraft_delay"]


def delay_causes(fl: DataFrame) -> DataFrame:
    """Per carrier, minutes of arrival delay by cause and each cause's share of the total.

    Rows without cause minutes add nothing; carriers without any cause minutes
    get null shares.
    """
    sums = fl.groupBy("unique_carrier").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in DELAY_CAUSES])
    total = sum((F.col(c) for c in DELAY_CAUSES[1:]), F.col(DELAY_CAUSES[0]))
    return sums.select("unique_carrier", *DELAY_CAUSES, total.alias("total_minutes"),
                       *[F.when(total > 0, F.col(c) / total).alias(f"{c}_share") for c in DELAY_CAUSES])


def monthly_on_time_rate(fl: DataFrame) -> DataFrame:
    """Per carrier and month, completed flights and the share arriving less than 15 minutes late."""
    done = completed_flights(fl).filter(F.col("arr_del15").isNotNull())
    return (done.groupBy("unique_carrier", "year", "month")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg((F.col("arr_del15") == 0).cast("double")).alias("on_time_rate")))


def route_market_share(market: DataFrame) -> DataFrame:
    """Per directed route (cleaned codes) and carrier, passengers and share of the route's passengers.

    Totals per route are an aggregate joined back on the route key, so a busy
    route is summed partially in every task.
    """
    pax = F.coalesce(F.col("passengers"), F.lit(0)).cast("long")
    per = (market.select(clean_code("origin").alias("origin"), clean_code("dest").alias("dest"),
                         "unique_carrier", pax.alias("p"))
                 .groupBy("origin", "dest", "unique_carrier").agg(F.sum("p").alias("passengers")))
    totals = per.groupBy("origin", "dest").agg(F.sum("passengers").alias("_route"))
    return (per.join(totals, ["origin", "dest"])
               .select("origin", "dest", "unique_carrier", "passengers",
                       F.when(F.col("_route") > 0, F.col("passengers") / F.col("_route")).alias("share")))
