"""Network telemetry and cluster-log analytics over tables.

Port counters, client latencies, membership heartbeats and replicated-store
logs, each reduced with aggregates (latest value per key as a max of
(ts, value) structs, so no sort is needed) or with windows ordered inside one
key where the answer depends on the previous sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.format import size_label

PORT = ["switch", "port"]


def host_ports(topology: DataFrame) -> DataFrame:
    """Ports that face a host, one row per (switch, port)."""
    return topology.filter(F.col("host").isNotNull()).dropDuplicates(PORT)


def latest_counters(stats: DataFrame) -> DataFrame:
    """Per (switch, port), the newest poll with both byte counters present."""
    latest = (stats.filter(F.col("tx_bytes").isNotNull() & F.col("rx_bytes").isNotNull())
              .groupBy(*PORT).agg(F.max(F.struct("ts", "tx_bytes", "rx_bytes")).alias("l")))
    return latest.select(*PORT, "l.ts", "l.tx_bytes", "l.rx_bytes")


def host_bandwidth(stats: DataFrame, topology: DataFrame) -> DataFrame:
    """Latest byte counters of each host from its edge port; switch tx is host inbound."""
    hp = host_ports(topology).select(*PORT, "host")
    return (latest_counters(stats).join(hp, PORT)
            .select("host", "switch", "port", "ts", F.col("tx_bytes").alias("in_bytes"),
                    F.col("rx_bytes").alias("out_bytes")))


def tenant_bandwidth(stats: DataFrame, topology: DataFrame) -> DataFrame:
    """Traffic per tenant VLAN summed over its hosts' latest counters, with a size label."""
    per_host = (host_bandwidth(stats, topology).groupBy("host")
                .agg(F.sum("in_bytes").alias("h_in"), F.sum("out_bytes").alias("h_out")))
    members = (host_ports(topology).select("host", F.explode("vlans").alias("vlan"))
               .filter(F.col("vlan").isNotNull()).distinct())
    per_vlan = (members.join(per_host, "host", "left").groupBy("vlan")
                .agg(F.count(F.lit(1)).alias("members"),
                     F.coalesce(F.sum("h_in"), F.lit(0)).cast("long").alias("in_bytes"),
                     F.coalesce(F.sum("h_out"), F.lit(0)).cast("long").alias("out_bytes")))
    return per_vlan.select("vlan", "members", "in_bytes", "out_bytes",
                           size_label(F.col("in_bytes") + F.col("out_bytes")).alias("label"))


def dropped_packets(stats: DataFrame) -> DataFrame:
    """Per switch, tx plus rx drops summed over its ports at their latest polls."""
    latest = (stats.groupBy(*PORT)
              .agg(F.max(F.struct("ts", "tx_dropped", "rx_dropped")).alias("l")))
    return (latest.groupBy("switch")
            .agg(F.count(F.lit(1)).alias("ports"),
                 F.sum(F.col("l.tx_dropped") + F.col("l.rx_dropped")).cast("long").alias("dropped")))


def counter_deltas(stats: DataFrame, key: Sequence[str] = PORT, ts: str = "ts",
                   counters: Sequence[str] = ("tx_bytes", "rx_bytes"),
                   names: Sequence[str] = ("tx_delta", "rx_delta")) -> DataFrame:
    """Difference of each cumulative counter from the previous poll; the first subtracts 0.

    Repeated polls collapse to one; a reset gives a negative delta.
    """
    w = Window.partitionBy(*key).orderBy(ts)
    polls = stats.dropDuplicates([*key, ts])
    return polls.select(*key, ts, *[(F.col(c) - F.lag(c, 1, 0).over(w)).alias(n)
                                    for c, n in zip(counters, names)])


def traffic_share(stats: DataFrame, topology: DataFrame) -> DataFrame:
    """Each host's latest outbound delta over the total of all hosts, to 3 places.

    Empty when the total is not positive. The total is a one-row aggregate
    joined back on a constant key, which Spark broadcasts.
    """
    d = counter_deltas(stats).filter(F.col("rx_delta").isNotNull())
    latest = d.groupBy(*PORT).agg(F.max(F.struct("ts", "rx_delta")).alias("l"))
    per_host = (latest.join(host_ports(topology).select(*PORT, "host"), PORT)
                .select("host", F.col("l.rx_delta").alias("delta")))
    total = per_host.agg(F.sum("delta").alias("_total")).withColumn("_k", F.lit(1))
    return (per_host.withColumn("_k", F.lit(1)).join(total, "_k")
            .filter(F.col("_total") > 0)
            .select("host", "delta", F.round(F.col("delta") / F.col("_total"), 3).alias("share")))


def recent_series(stats: DataFrame, n: int = 29) -> DataFrame:
    """The last ``n`` tx deltas of each port, oldest first; null deltas stay as null elements."""
    d = counter_deltas(stats)
    w = Window.partitionBy(*PORT).orderBy(F.desc("ts"))
    last = d.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    series = (last.groupBy(*PORT)
              .agg(F.sort_array(F.collect_list(F.struct("ts", "tx_delta"))).alias("_s")))
    return series.select(*PORT, F.size("_s").alias("points"),
                         F.transform("_s", lambda s: s["tx_delta"]).alias("series"))


def block_percentiles(lat: DataFrame, block: int = 20) -> DataFrame:
    """Median and 95th percentile (nearest rank) per host and full block of ``block`` samples.

    Samples are ordered by (seq, replica); a trailing partial block gives no row.
    Sample numbers come from a range-partitioned rank within each host, so a
    host with a very large share of all samples is numbered by many tasks.
    """
    from contrail.operators.ranking import global_rank

    numbered = (global_rank(lat.filter(F.col("seconds").isNotNull()), ["seq", "replica"],
                            rank_col="_n_in_host", partition_by=["host"])
                .withColumn("block", F.floor((F.col("_n_in_host") - 1) / block).cast("int")))
    blocks = (numbered.groupBy("host", "block")
              .agg(F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list("seconds")).alias("_v"))
              .filter(F.col("_n") == block))
    return blocks.select("host", "block", F.get("_v", (block + 1) // 2 - 1).alias("median"),
                         F.get("_v", -(-95 * block // 100) - 1).alias("p95"))


def fanout_latency(lat: DataFrame) -> DataFrame:
    """A request takes as long as its slowest replica (ms, 3 places); a missing reply makes it null."""
    g = lat.groupBy("request").agg(F.min("host").alias("host"),
                                   F.count(F.lit(1)).alias("replicas"),
                                   F.count("seconds").alias("_answered"),
                                   F.max("seconds").alias("_max"))
    ms = F.when(F.col("_answered") == F.col("replicas"), F.round(F.col("_max") * 1000, 3))
    return g.select("request", "host", "replicas", ms.alias("latency_ms"))


def heartbeat_timeouts(beats: DataFrame, as_of: int, timeout: int = 20) -> DataFrame:
    """Join and removal events per (observer, member) from heartbeat observations.

    Only a heartbeat higher than every earlier one refreshes. The first
    refresh joins; a silence of more than ``timeout`` ticks after a refresh r
    removes the member at r + timeout + 1, and the next refresh joins again.
    """
    pair = ["observer", "member"]
    w_prev = Window.partitionBy(*pair).orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    fresh = (beats.withColumn("_prev_max", F.max("heartbeat").over(w_prev))
                  .filter(F.col("_prev_max").isNull() | (F.col("heartbeat") > F.col("_prev_max"))))
    w = Window.partitionBy(*pair).orderBy("ts")
    r = (fresh.select(*pair, "ts")
              .withColumn("_prev", F.lag("ts").over(w))
              .withColumn("_next", F.lead("ts").over(w)))
    gap_before = F.col("ts") - F.col("_prev")
    joins = r.filter(F.col("_prev").isNull() | (gap_before > timeout)).select(
        *pair, F.lit("join").alias("event"), "ts")
    removes_between = r.filter(F.col("_prev").isNotNull() & (gap_before > timeout)).select(
        *pair, F.lit("remove").alias("event"), (F.col("_prev") + timeout + 1).alias("ts"))
    removes_end = r.filter(F.col("_next").isNull() & (F.lit(as_of) > F.col("ts") + timeout)).select(
        *pair, F.lit("remove").alias("event"), (F.col("ts") + timeout + 1).alias("ts"))
    return joins.unionByName(removes_between).unionByName(removes_end).select(
        *pair, "event", F.col("ts").cast("long").alias("ts"))


def membership_status(beats: DataFrame, suspect: int = 5, timeout: int = 20) -> DataFrame:
    """How each observer regards each member at the table's last tick: alive, stale or removed.

    Only a heartbeat higher than all earlier ones refreshes a member, so the last
    refresh is the first time that the pair's highest heartbeat was seen. That is an
    aggregate: no pair's history is sorted or held by one task.
    """
    last = beats.groupBy("observer", "member").agg(
        F.max(F.struct("heartbeat", (-F.col("ts")).alias("ts"))).alias("l"), F.max("ts").alias("_seen"))
    as_of = last.agg(F.max("_seen").alias("as_of")).withColumn("_k", F.lit(1))
    silent = F.col("as_of") + F.col("l.ts")
    status = F.when(silent <= suspect, "alive").when(silent <= timeout, "stale").otherwise("removed")
    return last.withColumn("_k", F.lit(1)).join(as_of, "_k").select(
        "observer", "member", (-F.col("l.ts")).alias("last_ts"), "l.heartbeat", silent.alias("silent"), status.alias("status"))


# ----------------------------------------------------------- cluster logs ---

MEMBERSHIP_LINE = r"^(\S+) \[(\d+)\] (joined|removed) (\S+)\s*$"
STORE_LINE = (r"^(\S+) \[(\d+)\] (replica|coordinator) (create|read|update|delete) "
              r"(success|fail) txn=(\d+) key=(\S*) value=(.*)$")


def membership_events(log: DataFrame) -> DataFrame:
    """Parsed 'NODE [TICK] joined|removed SUBJECT' lines; other lines dropped."""
    def g(i):
        return F.regexp_extract("line", MEMBERSHIP_LINE, i)
    return (log.filter(F.col("line").rlike(MEMBERSHIP_LINE))
               .select("run", g(1).alias("node"), g(2).cast("long").alias("tick"),
                       g(3).alias("event"), g(4).alias("subject")))


def membership_audit(log: DataFrame) -> DataFrame:
    """Per run and subject: distinct nodes that saw it join, that reported its removal."""
    ev = membership_events(log)
    nodes = (ev.select("run", F.explode(F.array("node", "subject")).alias("name"))
               .groupBy("run").agg(F.countDistinct("name").alias("nodes")))
    per = (ev.groupBy("run", "subject")
             .agg(F.countDistinct(F.when(F.col("event") == "joined", F.col("node"))).alias("joins_seen"),
                  F.countDistinct(F.when(F.col("event") == "removed", F.col("node"))).alias("removals")))
    return (per.join(nodes, "run")
               .select("run", "subject", "nodes", "joins_seen", "removals",
                       (F.col("joins_seen") == F.col("nodes") - 1).alias("all_joined")))


def store_events(log: DataFrame) -> DataFrame:
    """Parsed replica and coordinator lines of a replicated key-value store log."""
    def g(i):
        return F.regexp_extract("line", STORE_LINE, i)
    return (log.filter(F.col("line").rlike(STORE_LINE))
               .select("run", g(1).alias("node"), g(2).cast("long").alias("tick"),
                       g(3).alias("role"), g(4).alias("op"), g(5).alias("result"),
                       g(6).cast("long").alias("txn"), g(7).alias("key"), g(8).alias("value")))


def quorum_audit(log: DataFrame, replicas: int = 3, quorum: int = 2) -> DataFrame:
    """Per (run, txn): replica successes and replies, quorum outcome, coordinator agreement."""
    ev = store_events(log)
    rep = F.col("role") == "replica"
    coord = F.col("role") == "coordinator"
    g = (ev.groupBy("run", "txn")
           .agg(F.coalesce(F.max(F.when(coord, F.col("op"))), F.max("op")).alias("op"),
                F.count(F.when(rep & (F.col("result") == "success"), 1)).alias("successes"),
                F.count(F.when(rep, 1)).alias("replies"),
                F.max(F.when(coord, F.col("result"))).alias("coordinator")))
    outcome = F.when(F.col("successes") >= quorum, "success").otherwise("fail")
    return g.select("run", "txn", "op", "successes", "replies", outcome.alias("outcome"),
                    (F.col("replies") < replicas).alias("under_replicated"), "coordinator",
                    F.when(F.col("coordinator").isNotNull(),
                           F.col("coordinator") != outcome).alias("disagrees"))


def coordinator_requests(log: DataFrame) -> DataFrame:
    """The coordinator operations of a store log as an ordered CRUD log (run, txn, op, key, value)."""
    return (store_events(log).filter(F.col("role") == "coordinator")
            .select("run", "txn", "op", "key", "value"))
