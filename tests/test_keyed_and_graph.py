"""Sequential replays and graph loops checked against plain Python models."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from conftest import data_dir
from contrail.operators import graph, keyed
from contrail.operators.telemetry import coordinator_requests
from contrail.sources.tables import read_table


def kv_model(ops):
    """Plain sequential model of a create/read/update/delete log per run."""
    out, state = {}, {}
    for run, txn, op, key, value in sorted(ops, key=lambda r: (r[0], r[1])):
        s = state.setdefault(run, {})
        present = key in s
        if op == "create":
            ok = True
            if not present:
                s[key] = (value, txn)
        elif op == "read":
            ok = present
        elif op == "update":
            ok = present
            if present:
                s[key] = (value, txn)
        else:
            ok = present
            s.pop(key, None)
        out[(run, txn)] = ("success" if ok else "fail", s[key][0] if key in s else None)
    final = {(run, k): v for run, s in state.items() for k, v in s.items()}
    return out, final


def test_kv_replay_equals_sequential_model(spark):
    # A store log made up for the test.
    ops = [("r1", 1, "update", "k", "x"), ("r1", 2, "create", "k", "a"), ("r1", 3, "create", "k", "b"),
           ("r1", 4, "read", "k", ""), ("r1", 5, "update", "k", ""), ("r1", 6, "delete", "k", ""),
           ("r1", 7, "delete", "k", ""), ("r1", 8, "update", "k", "c"), ("r1", 9, "create", "k", "d"),
           ("r1", 10, "update", "k", "e"), ("r2", 1, "create", "k", "z"), ("r2", 2, "delete", "j", "")]
    df = spark.createDataFrame(ops, "run string, txn long, op string, key string, value string")
    got = {(r.run, r.txn): (r.outcome, r.value) for r in keyed.kv_replay(df).collect()}
    want, final = kv_model(ops)
    assert got == want
    fs = {(r.run, r.key): (r.value, r.last_txn) for r in keyed.kv_final_state(keyed.kv_replay(df)).collect()}
    assert fs == final


def test_kv_replay_on_store_log(spark):
    log = read_table(spark, data_dir("sf0.01"), "cluster_log")
    ops = [tuple(r) for r in coordinator_requests(log).collect()]
    want, final = kv_model(ops)
    got = {(r.run, r.txn): (r.outcome, r.value)
           for r in keyed.kv_replay(coordinator_requests(log)).collect()}
    assert got == want


MOVIE_SCHEMA = ("year int, title string, info struct<plot:string, rating:decimal(3,1), "
                "genres:array<string>, actors:array<string>, directors:array<string>>")
CHANGE_SCHEMA = ("change_id long, ts timestamp, op string, year int, title string, plot string, "
                 "rating decimal(3,1), actors array<string>, genres array<string>, min_actors int, "
                 "max_rating decimal(3,1)")


def _movies(spark):
    # Made-up catalogue rows for the test.
    rows = [(2000, "A", ("p", Decimal("5.0"), ["g"], ["a1", "a2", "a3", "a4", "a5"], ["d"])),
            (2000, "B", ("q", None, ["g"], ["b1"], ["d"])),
            (2001, "C", None)]
    return spark.createDataFrame(rows, MOVIE_SCHEMA)


def _changes(spark):
    t = dt.datetime(2015, 6, 1)
    h = dt.timedelta(hours=1)
    rows = [(1, t, "trim_actors", 2000, "A", None, None, None, None, 3, None),
            (2, t + h, "trim_actors", 2000, "A", None, None, None, None, 3, None),
            (3, t + 2 * h, "trim_actors", 2000, "A", None, None, None, None, 3, None),
            (4, t, "trim_actors", 2000, "a", None, None, None, None, 3, None),   # case differs: absent
            (5, t, "add_rating", 2000, "A", None, Decimal("0.3"), None, None, None, None),
            (6, t + h, "add_rating", 2000, "A", None, Decimal("0.3"), None, None, None, None),
            (7, t, "add_rating", 2000, "B", None, Decimal("1.0"), None, None, None, None),
            (8, t, "delete", 2000, "B", None, None, None, None, None, Decimal("4.0")),
            (9, t + 3 * h, "delete", 2000, "A", None, None, None, None, None, Decimal("5.0")),
            (10, t + 4 * h, "delete", 2000, "A", None, None, None, None, None, None),
            (11, t, "put", 2002, "D", "new", Decimal("7.0"), ["x"], ["g2"], None, None),
            (12, t, "update", 2001, "C", None, Decimal("3.0"), None, None, None, None),
            (13, t + 5 * h, "update", 2000, "A", "again", None, None, None, None, None)]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def test_trim_actors_sequence(spark):
    got = {r.change_id: (r.status, r.actors) for r in keyed.trim_actors(_movies(spark), _changes(spark)).collect()}
    assert got[1] == ("updated", ["a2", "a3", "a4", "a5"])
    assert got[2] == ("updated", ["a3", "a4", "a5"])
    assert got[3] == ("refused", ["a3", "a4", "a5"])
    assert got[4][0] == "absent"


def test_add_rating_and_delete(spark):
    add = {r.title: (r.status, r.new_rating, r.requests)
           for r in keyed.add_rating(_movies(spark), _changes(spark)).collect()}
    assert add["A"] == ("updated", Decimal("5.6"), 2)
    assert add["B"][0] == "no_rating"
    statuses, remaining = keyed.conditional_delete(_movies(spark), _changes(spark))
    st = {r.change_id: r.status for r in statuses.collect()}
    assert st == {8: "refused", 9: "deleted", 10: "absent"}
    assert {r.title for r in remaining.collect()} == {"B", "C"}


def test_apply_changes_final_catalogue(spark):
    out = keyed.apply_changes(_movies(spark), _changes(spark))
    items = {r.title: r for r in out.filter("kind = 'item'").collect()}
    # A: trimmed twice, rated up to 5.6, so the delete at most 5.0 is refused; the unconditional one removes it
    assert "A" not in items
    assert items["B"].rating is None and items["B"].actors == ["b1"]
    assert items["C"].rating == Decimal("3.0")
    assert items["D"].plot == "new"


def bfs_closure(edges):
    nodes = {a for a, _ in edges} | {b for _, b in edges}
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    out = {}
    for s in nodes:
        frontier, seen, d = {s}, set(), 0
        while frontier:
            d += 1
            nxt = set()
            for u in frontier:
                for v in adj.get(u, ()):
                    if (s, v) not in out:
                        out[(s, v)] = d
                        nxt.add(v)
            frontier = nxt - seen
            seen |= nxt
    return out


def test_closure_equals_bfs(spark):
    e = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("a", "b"), ("x", "y")]
    df = spark.createDataFrame(e, "src string, dst string")
    got = {(r.src, r.dst): r.hops for r in graph.transitive_closure(df).collect()}
    assert got == bfs_closure(set(e))
    assert got[("a", "a")] == 3


def pagerank_model(edges, iterations):
    edges = sorted(set(edges))
    out = {}
    for a, b in edges:
        out.setdefault(a, []).append(b)
    ranks = {a: 1.0 for a in out}
    for _ in range(iterations):
        recv = {}
        for a, r in ranks.items():
            for b in out.get(a, ()):
                recv[b] = recv.get(b, 0.0) + r / len(out[a])
        ranks = {b: 0.15 + 0.85 * s for b, s in recv.items()}
    return ranks


@pytest.mark.parametrize("iterations", [1, 10])
def test_pagerank_equals_model(spark, iterations):
    e = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "a"), ("a", "b")]
    df = spark.createDataFrame(e, "src string, dst string")
    got = {r.node: r.rank for r in graph.pagerank(df, iterations).collect()}
    want = pagerank_model(e, iterations)
    assert got.keys() == want.keys()
    assert np.allclose([got[k] for k in want], [want[k] for k in want])


def replay_model(movies, changes):
    """Plain sequential replay of every change request over the catalogue."""
    items = {}
    for m in movies:
        info = m["info"]
        items[(m["year"], m["title"])] = (
            {"plot": info["plot"], "rating": info["rating"], "genres": info["genres"],
             "actors": info["actors"]} if info is not None else
            {"plot": None, "rating": None, "genres": None, "actors": None})
    for q in sorted(changes, key=lambda r: (r["ts"], r["change_id"])):
        k = (q["year"], q["title"])
        it = items.get(k)
        op = q["op"]
        if op == "put":
            items[k] = {"plot": q["plot"], "rating": q["rating"], "genres": q["genres"],
                        "actors": q["actors"]}
        elif it is None:
            continue
        elif op == "update":
            for f in ("plot", "rating", "actors"):
                if q[f] is not None:
                    it[f] = q[f]
        elif op == "add_rating":
            if it["rating"] is not None and q["rating"] is not None:
                it["rating"] = it["rating"] + q["rating"]
        elif op == "trim_actors":
            if it["actors"] is not None and q["min_actors"] is not None and len(it["actors"]) > q["min_actors"]:
                it["actors"] = it["actors"][1:]
        elif op == "delete":
            if q["max_rating"] is None or (it["rating"] is not None and it["rating"] <= q["max_rating"]):
                del items[k]
    return items


def test_apply_changes_equals_sequential_model(spark):
    base = data_dir("sf0.01")
    movies = read_table(spark, base, "movies")
    changes = read_table(spark, base, "movie_changes")
    want = replay_model([r.asDict(recursive=True) for r in movies.dropDuplicates(["year", "title"]).collect()],
                        [r.asDict(recursive=True) for r in changes.collect()])
    got = {(r.year, r.title): {"plot": r.plot, "rating": r.rating, "genres": r.genres, "actors": r.actors}
           for r in keyed.apply_changes(movies, changes).filter("kind = 'item'").collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def trim_model(actors, requests):
    out, a = {}, None if actors is None else list(actors)
    for cid, m in requests:
        if a is not None and m is not None and len(a) > m:
            a = a[1:]
            out[cid] = ("updated", list(a))
        else:
            out[cid] = ("refused", None if a is None else list(a))
    return out


@pytest.mark.parametrize("limits", [[3, 3, 3, 3, 3], [1, 4, 2, None, 0]])
def test_trim_actors_constant_and_mixed_limits(spark, limits):
    t = dt.datetime(2015, 6, 1)
    # Made-up catalogue and request rows for the test.
    movies = spark.createDataFrame(
        [(2000, "A", ("p", Decimal("5.0"), ["g"], ["a1", "a2", "a3", "a4", "a5", "a6"], ["d"])),
         (2000, "B", ("q", None, ["g"], None, ["d"]))], MOVIE_SCHEMA)
    reqs = [(i + 1, t + dt.timedelta(minutes=i), "trim_actors", 2000, k, None, None, None, None, m, None)
            for k in ("A", "B") for i, m in enumerate(limits)]
    reqs = [(cid + (100 if r[4] == "B" else 0),) + r[1:] for cid, r in zip(range(len(reqs)), reqs)]
    changes = spark.createDataFrame(reqs, CHANGE_SCHEMA)
    got = {r.change_id: (r.status, r.actors) for r in keyed.trim_actors(movies, changes).collect()}
    want = trim_model(["a1", "a2", "a3", "a4", "a5", "a6"],
                      [(r[0], r[9]) for r in sorted(reqs, key=lambda r: r[1]) if r[4] == "A"])
    want.update(trim_model(None, [(r[0], r[9]) for r in sorted(reqs, key=lambda r: r[1]) if r[4] == "B"]))
    assert got == want


def test_trim_actors_on_tables_equals_model(spark):
    base = data_dir("sf0.01")
    movies = read_table(spark, base, "movies")
    changes = read_table(spark, base, "movie_changes")
    cat = {(r.year, r.title): (r.info.actors if r.info is not None else None)
           for r in movies.dropDuplicates(["year", "title"]).collect()}
    reqs = sorted((r for r in changes.filter("op = 'trim_actors'").collect()),
                  key=lambda r: (r.ts, r.change_id))
    want = {}
    for key in {(r.year, r.title) for r in reqs}:
        mine = [(r.change_id, r.min_actors) for r in reqs if (r.year, r.title) == key]
        if key not in cat:
            want.update({cid: ("absent", None) for cid, _ in mine})
        else:
            want.update(trim_model(cat[key], mine))
    got = {r.change_id: (r.status, r.actors) for r in keyed.trim_actors(movies, changes).collect()}
    assert got == want
