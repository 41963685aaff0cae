"""Telemetry jobs: switch port counters, client latencies, heartbeats, cluster logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import telemetry as ops
from contrail.sources.tables import read_table

_LATEST = """
WITH hp AS (SELECT DISTINCT switch, port, host FROM host_ports WHERE host IS NOT NULL),
l AS (
  SELECT switch, port, ts, tx_bytes, rx_bytes FROM port_stats
  WHERE tx_bytes IS NOT NULL AND rx_bytes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY switch, port ORDER BY ts DESC) = 1),
hb AS (SELECT hp.host, l.switch, l.port, l.ts, l.tx_bytes AS in_bytes, l.rx_bytes AS out_bytes
       FROM l JOIN hp ON l.switch = hp.switch AND l.port = hp.port)
"""

HOST_BANDWIDTH_SQL = _LATEST + "SELECT * FROM hb"

TENANT_BANDWIDTH_SQL = _LATEST + """,
m AS (SELECT DISTINCT host, unnest(vlans) AS vlan FROM (SELECT DISTINCT switch, port, host, vlans
      FROM host_ports WHERE host IS NOT NULL)),
h AS (SELECT host, sum(in_bytes) AS i, sum(out_bytes) AS o FROM hb GROUP BY host),
v AS (SELECT vlan, CAST(count(*) AS BIGINT) AS members, CAST(coalesce(sum(i), 0) AS BIGINT) AS in_bytes,
             CAST(coalesce(sum(o), 0) AS BIGINT) AS out_bytes
      FROM m LEFT JOIN h USING (host) WHERE vlan IS NOT NULL GROUP BY vlan),
u AS (SELECT *, in_bytes + out_bytes AS t,
             CASE WHEN in_bytes + out_bytes >= 1099511627776 THEN 4
                  WHEN in_bytes + out_bytes >= 1073741824 THEN 3
                  WHEN in_bytes + out_bytes >= 1048576 THEN 2
                  WHEN in_bytes + out_bytes >= 1024 THEN 1 ELSE 0 END AS e FROM v),
w AS (SELECT *, CAST(pow(1024, e) AS HUGEINT) AS d FROM u),
x AS (SELECT *, (CAST(t AS HUGEINT) * 200 + d) // (2 * d) AS h FROM w)
SELECT vlan, members, in_bytes, out_bytes,
       printf('%d.%02d %s', h // 100, h % 100, ['B', 'KB', 'MB', 'GB', 'TB'][e + 1]) AS label
FROM x
"""

DROPPED_PACKETS_SQL = """
SELECT switch, CAST(count(*) AS BIGINT) AS ports, CAST(sum(tx_dropped + rx_dropped) AS BIGINT) AS dropped
FROM (SELECT * FROM port_stats
      QUALIFY row_number() OVER (PARTITION BY switch, port ORDER BY ts DESC) = 1) l
GROUP BY switch
"""

_DELTAS = """
WITH p AS (SELECT DISTINCT ON (switch, port, ts) * FROM port_stats),
d AS (SELECT switch, port, ts,
             tx_bytes - coalesce(lag(tx_bytes) OVER w, CASE WHEN row_number() OVER w = 1 THEN 0 END)
               AS tx_delta,
             rx_bytes - coalesce(lag(rx_bytes) OVER w, CASE WHEN row_number() OVER w = 1 THEN 0 END)
               AS rx_delta
      FROM p WINDOW w AS (PARTITION BY switch, port ORDER BY ts))
"""

COUNTER_DELTAS_SQL = _DELTAS + "SELECT * FROM d"

TRAFFIC_SHARE_SQL = _DELTAS + """,
hp AS (SELECT DISTINCT switch, port, host FROM host_ports WHERE host IS NOT NULL),
l AS (SELECT switch, port, rx_delta FROM d WHERE rx_delta IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY switch, port ORDER BY ts DESC) = 1),
h AS (SELECT hp.host, l.rx_delta AS delta FROM l JOIN hp USING (switch, port)),
t AS (SELECT sum(delta) AS total FROM h)
SELECT host, delta, round(delta / total, 3) AS share FROM h, t WHERE total > 0
"""

RECENT_SERIES_SQL = _DELTAS + """
SELECT switch, port, CAST(count(*) AS INTEGER) AS points, list(tx_delta ORDER BY ts) AS series
FROM (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY switch, port ORDER BY ts DESC) <= 29)
GROUP BY switch, port
"""

LATENCY_BLOCK_PERCENTILES_SQL = """
WITH n AS (SELECT host, seconds,
                  CAST((row_number() OVER (PARTITION BY host ORDER BY seq, replica) - 1) // 20
                       AS INTEGER) AS block
           FROM latencies WHERE seconds IS NOT NULL),
b AS (SELECT host, block, count(*) AS c, list(seconds ORDER BY seconds) AS v FROM n GROUP BY 1, 2)
SELECT host, block, v[10] AS median, v[19] AS p95 FROM b WHERE c = 20
"""

FANOUT_LATENCY_SQL = """
SELECT request, min(host) AS host, CAST(count(*) AS BIGINT) AS replicas,
       CASE WHEN count(seconds) = count(*) THEN round(max(seconds) * 1000, 3) END AS latency_ms
FROM latencies GROUP BY request
"""

HEARTBEAT_TIMEOUTS_SQL = """
WITH f AS (
  SELECT observer, member, ts, heartbeat,
         max(heartbeat) OVER (PARTITION BY observer, member ORDER BY ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM heartbeats),
r AS (
  SELECT observer, member, ts, lag(ts) OVER w AS prev, lead(ts) OVER w AS nxt
  FROM f WHERE pm IS NULL OR heartbeat > pm
  WINDOW w AS (PARTITION BY observer, member ORDER BY ts))
SELECT observer, member, 'join' AS event, ts FROM r WHERE prev IS NULL OR ts - prev > 20
UNION ALL
SELECT observer, member, 'remove', prev + 21 FROM r WHERE prev IS NOT NULL AND ts - prev > 20
UNION ALL
SELECT observer, member, 'remove', ts + 21 FROM r WHERE nxt IS NULL AND 720 > ts + 20
"""

MEMBERSHIP_STATUS_SQL = """
WITH f AS (
  SELECT observer, member, ts, heartbeat,
         max(heartbeat) OVER (PARTITION BY observer, member ORDER BY ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM heartbeats),
l AS (SELECT * FROM f WHERE pm IS NULL OR heartbeat > pm
      QUALIFY row_number() OVER (PARTITION BY observer, member ORDER BY ts DESC) = 1),
s AS (SELECT *, (SELECT max(ts) FROM heartbeats) - ts AS silent FROM l)
SELECT observer, member, ts AS last_ts, heartbeat, silent,
       CASE WHEN silent <= 5 THEN 'alive' WHEN silent <= 20 THEN 'stale' ELSE 'removed' END AS status
FROM s
"""

_MEMBERSHIP = r"""
WITH e AS (
  SELECT run, regexp_extract(line, '^(\S+) \[(\d+)\] (joined|removed) (\S+)\s*$', 1) AS node,
         regexp_extract(line, '^(\S+) \[(\d+)\] (joined|removed) (\S+)\s*$', 3) AS event,
         regexp_extract(line, '^(\S+) \[(\d+)\] (joined|removed) (\S+)\s*$', 4) AS subject
  FROM cluster_log WHERE regexp_matches(line, '^(\S+) \[(\d+)\] (joined|removed) (\S+)\s*$'))
"""

MEMBERSHIP_AUDIT_SQL = _MEMBERSHIP + """,
n AS (SELECT run, count(DISTINCT name) AS nodes
      FROM (SELECT run, node AS name FROM e UNION ALL SELECT run, subject FROM e) GROUP BY run),
s AS (SELECT run, subject, count(DISTINCT CASE WHEN event = 'joined' THEN node END) AS joins_seen,
             count(DISTINCT CASE WHEN event = 'removed' THEN node END) AS removals
      FROM e GROUP BY run, subject)
SELECT s.run, s.subject, CAST(n.nodes AS BIGINT) AS nodes, CAST(joins_seen AS BIGINT) AS joins_seen,
       CAST(removals AS BIGINT) AS removals, joins_seen = n.nodes - 1 AS all_joined
FROM s JOIN n USING (run)
"""

QUORUM_AUDIT_SQL = r"""
WITH x AS (
  SELECT run, regexp_extract(line,
           '^(\S+) \[(\d+)\] (replica|coordinator) (create|read|update|delete) (success|fail) txn=(\d+) key=(\S*) value=(.*)$',
           ['node', 'tick', 'role', 'op', 'result', 'txn']) AS s
  FROM cluster_log
  WHERE regexp_matches(line,
           '^(\S+) \[(\d+)\] (replica|coordinator) (create|read|update|delete) (success|fail) txn=(\d+) key=(\S*) value=(.*)$')),
e AS (SELECT run, s.role AS role, s.op AS op, s.result AS result, CAST(s.txn AS BIGINT) AS txn FROM x),
g AS (
  SELECT run, txn, coalesce(max(CASE WHEN role = 'coordinator' THEN op END), max(op)) AS op,
         CAST(count(CASE WHEN role = 'replica' AND result = 'success' THEN 1 END) AS BIGINT) AS successes,
         CAST(count(CASE WHEN role = 'replica' THEN 1 END) AS BIGINT) AS replies,
         max(CASE WHEN role = 'coordinator' THEN result END) AS coordinator
  FROM e GROUP BY run, txn)
SELECT run, txn, op, successes, replies,
       CASE WHEN successes >= 2 THEN 'success' ELSE 'fail' END AS outcome,
       replies < 3 AS under_replicated, coordinator,
       CASE WHEN coordinator IS NOT NULL
            THEN coordinator <> CASE WHEN successes >= 2 THEN 'success' ELSE 'fail' END END AS disagrees
FROM g
"""


def _ports(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "port_stats"), read_table(spark, base_dir, "host_ports")


def host_bandwidth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest byte counters of each host from its edge port."""
    return ops.host_bandwidth(*_ports(spark, base_dir))


def tenant_bandwidth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic per tenant VLAN with member counts and size labels."""
    return ops.tenant_bandwidth(*_ports(spark, base_dir))


def dropped_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dropped packets per switch at the latest polls."""
    return ops.dropped_packets(read_table(spark, base_dir, "port_stats"))


def counter_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-poll byte deltas of every switch port."""
    return ops.counter_deltas(read_table(spark, base_dir, "port_stats"))


def traffic_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each host's share of the latest outbound traffic."""
    return ops.traffic_share(*_ports(spark, base_dir))


def recent_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest 29 tx deltas of each port for a dashboard."""
    return ops.recent_series(read_table(spark, base_dir, "port_stats"), n=29)


def latency_block_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 95th percentile per full block of 20 samples per host."""
    return ops.block_percentiles(read_table(spark, base_dir, "latencies"), block=20)


def fanout_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latency of each fanned-out request."""
    return ops.fanout_latency(read_table(spark, base_dir, "latencies"))


def heartbeat_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join and removal events with a 20-tick timeout, as of tick 720."""
    return ops.heartbeat_timeouts(read_table(spark, base_dir, "heartbeats"), as_of=720, timeout=20)


def membership_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which members each node regards as alive, stale or removed."""
    return ops.membership_status(read_table(spark, base_dir, "heartbeats"))


def membership_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joins seen and removals reported per node and run."""
    return ops.membership_audit(read_table(spark, base_dir, "cluster_log"))


def quorum_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quorum outcome and coordinator agreement per store transaction."""
    return ops.quorum_audit(read_table(spark, base_dir, "cluster_log"), replicas=3, quorum=2)
