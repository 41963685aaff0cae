"""Bulk updates of keyed tables: a table and a table of requests in, a table out.

Requests are applied per key in a stated order. Where the outcome of a
request has a closed form over the earlier requests of its key (latest put,
sum of increments, first qualifying delete, last requested field value,
create/delete epochs of a key-value log) it is computed with aggregates and
running aggregates over range partitions, so a hot key is spread over many
tasks. Only the actor trim and the full replay of mixed operations, whose
every step depends on the previous state, fold each key's ordered requests
in one pass over sorted partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOVIE_KEY = ["year", "title"]


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, as an aggregate (partial per task)."""
    payload = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in payload]))
        .alias("_best"))
    return best.select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in payload])


def upsert(table: DataFrame, rows: DataFrame, keys: Sequence[str],
           order: Sequence[str] | None = None) -> DataFrame:
    """Rows replace the table rows with the same key; the newest row per key wins.

    A key-only anti join keeps untouched table rows, then the new rows are
    appended. Without ``order`` the rows must already be unique per key.
    """
    if order:
        rows = latest_per_key(rows, keys, order).select(*rows.columns)
    kept = table.join(rows.select(*keys), list(keys), "left_anti")
    return kept.unionByName(rows.select(*table.columns))


# ------------------------------------------------------------------ movies ---

def catalogue(movies: DataFrame) -> DataFrame:
    """Movies flattened to (year, title, plot, rating, genres, actors), one row per key."""
    return (movies.dropDuplicates(MOVIE_KEY)
            .select("year", "title", F.col("info.plot").alias("plot"),
                    F.col("info.rating").alias("rating"), F.col("info.genres").alias("genres"),
                    F.col("info.actors").alias("actors")))


def _requests(changes: DataFrame, op: str) -> DataFrame:
    return changes.filter(F.col("op") == op)


def put_upsert(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Load put requests: per key the latest put by (ts, change_id) replaces the whole item."""
    cols = ["year", "title", "plot", "rating", "genres", "actors"]
    puts = latest_per_key(_requests(changes, "put").select(*cols, "ts", "change_id"),
                          MOVIE_KEY, ["ts", "change_id"]).select(*cols)
    current = catalogue(movies).withColumn("changed", F.lit(False))
    return upsert(current, puts.withColumn("changed", F.lit(True)), MOVIE_KEY)


def get_requests(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Answer get requests by exact (year, title) against the stored catalogue."""
    cat = catalogue(movies).withColumn("_found", F.lit(True))
    gets = _requests(changes, "get").select("change_id", "year", "title")
    return (gets.join(cat, MOVIE_KEY, "left")
                .select("change_id", "year", "title",
                        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
                        "plot", "rating", "actors"))


def range_query(movies: DataFrame, year: int, title_from: str, title_to: str) -> DataFrame:
    """Movies of one year with title in [from, to] (binary order), genres and first actor."""
    from contrail.operators.ranking import global_rank

    hits = (movies.dropDuplicates(MOVIE_KEY)
                  .filter((F.col("year") == year) & F.col("title").between(title_from, title_to))
                  .select("year", "title", F.col("info.genres").alias("genres"),
                          F.get(F.col("info.actors"), 0).alias("first_actor")))
    return global_rank(hits, [F.asc("title")]).select(F.col("rank").cast("int").alias("rank"), "year", "title", "genres",
                                                        "first_actor")


def set_fields(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply updates in (ts, change_id) order; non-null request fields replace the stored ones.

    The value of a field after a request is the last non-null value requested
    so far for that key, else the stored value: a running 'last non-null'
    over the key's ordered requests, computed over range partitions so a key
    with very many requests is spread over many tasks.
    """
    from contrail.operators.ranking import running_aggregates

    ups = _requests(changes, "update").select("change_id", "ts", "year", "title",
                                              F.col("plot").alias("_p"), F.col("rating").alias("_r"),
                                              F.col("actors").alias("_a"))
    cat = catalogue(movies).withColumn("_present", F.lit(True))
    joined = ups.join(cat, MOVIE_KEY, "left")
    run = running_aggregates(joined, MOVIE_KEY, ["ts", "change_id"], {
        "_lp": ("last", F.col("_p")), "_lr": ("last", F.col("_r")), "_la": ("last", F.col("_a"))})
    present = F.col("_present").isNotNull()

    def after(last: str, stored: str) -> Column:
        return F.when(present, F.coalesce(F.col(last), F.col(stored)))

    return run.select(
        "change_id", "year", "title",
        F.when(present, F.lit("updated")).otherwise(F.lit("absent")).alias("status"),
        after("_lp", "plot").alias("plot"), after("_lr", "rating").alias("rating"),
        after("_la", "actors").alias("actors"))


def add_rating(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Sum rating increments per key and add them to the stored rating, exact in tenths."""
    inc = (_requests(changes, "add_rating").groupBy(*MOVIE_KEY)
           .agg(F.sum("rating").alias("_inc"), F.count(F.lit(1)).alias("requests")))
    cat = catalogue(movies).select(*MOVIE_KEY, F.col("rating").alias("old_rating"),
                                   F.lit(True).alias("_present"))
    j = inc.join(cat, MOVIE_KEY, "left")
    status = (F.when(F.col("_present").isNull(), "absent")
               .when(F.col("old_rating").isNull(), "no_rating").otherwise("updated"))
    new = F.when(status == "updated", (F.col("old_rating") + F.col("_inc")).cast("decimal(12,1)"))
    return j.select(*MOVIE_KEY, status.alias("status"), "old_rating",
                    new.alias("new_rating"), "requests")


def trim_actors(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Drop the first actor while the list is longer than the request's limit.

    Each request sees the list left by the previous ones. When all requests
    of a key carry the same limit m, request number i (in (ts, change_id)
    order) succeeds exactly when i <= size - m, so the result is a closed
    form over the request's rank within its key -- ranked over range
    partitions, so one key with very many requests is spread over many
    tasks. Keys whose requests mix limits (or lack one) are folded request
    by request in one pass over sorted partitions.
    """
    from contrail.operators.ranking import global_rank

    reqs = _requests(changes, "trim_actors").select("change_id", "ts", "year", "title",
                                                    "min_actors")
    limits = reqs.groupBy(*MOVIE_KEY).agg(
        F.min("min_actors").alias("_lo"), F.max("min_actors").alias("_hi"),
        F.count("min_actors").alias("_with"), F.count(F.lit(1)).alias("_all"))
    constant = limits.filter((F.col("_lo") == F.col("_hi")) & (F.col("_with") == F.col("_all")))
    cat = catalogue(movies).select(*MOVIE_KEY, "actors")

    simple = reqs.join(constant.select(*MOVIE_KEY), MOVIE_KEY, "left_semi")
    ranked = global_rank(simple, ["ts", "change_id"], rank_col="_i", partition_by=MOVIE_KEY)
    j = ranked.join(cat.withColumn("_present", F.lit(True)), MOVIE_KEY, "left")
    size = F.size("actors")
    allowed = F.greatest(size - F.col("min_actors"), F.lit(0))
    done = F.least(F.col("_i"), allowed)
    status = (F.when(F.col("_present").isNull(), "absent")
               .when(F.col("actors").isNull(), "refused")
               .when(F.col("_i") <= allowed, "updated").otherwise("refused"))
    after = F.when(F.col("_present").isNotNull() & F.col("actors").isNotNull(),
                   F.slice("actors", done + 1, F.greatest(size - done, F.lit(0))))
    closed = j.select("change_id", "year", "title", status.alias("status"), after.alias("actors"))

    mixed = reqs.join(constant.select(*MOVIE_KEY), MOVIE_KEY, "left_anti")
    mixed_cat = cat.join(mixed.select(*MOVIE_KEY).distinct(), MOVIE_KEY, "left_semi")
    both = mixed_cat.withColumn("row_kind", F.lit(0)).unionByName(
        mixed.withColumn("row_kind", F.lit(1)), allowMissingColumns=True)
    schema = T.StructType([
        T.StructField("change_id", T.LongType()), T.StructField("year", T.IntegerType()),
        T.StructField("title", T.StringType()), T.StructField("status", T.StringType()),
        T.StructField("actors", T.ArrayType(T.StringType()))])

    def step(state, q):
        if q.row_kind == 0:
            return {"actors": _listed(q.actors)}, []
        if state is None:
            return None, [(q.change_id, q.year, q.title, "absent", None)]
        a = state["actors"]
        if a is not None and _present(q.min_actors) and len(a) > q.min_actors:
            state["actors"] = a[1:]
            return state, [(q.change_id, q.year, q.title, "updated", list(state["actors"]))]
        return state, [(q.change_id, q.year, q.title, "refused", None if a is None else list(a))]

    folded = fold_by_key(both, MOVIE_KEY, ["row_kind", "ts", "change_id"], step,
                         lambda key, state: [], schema)
    return closed.unionByName(folded)


def conditional_delete(movies: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete a key at its first request whose rating condition holds.

    Ratings do not change between deletes, so each request's condition is
    fixed; the first qualifying request per key (an aggregate) deletes, the
    ones before it are refused and the ones after it find the key absent.
    Returns (per-request status, catalogue without the deleted keys).
    """
    dels = _requests(changes, "delete").select("change_id", "ts", "year", "title", "max_rating")
    cat = catalogue(movies)
    j = dels.join(cat.select(*MOVIE_KEY, "rating", F.lit(True).alias("_present")), MOVIE_KEY, "left")
    ok = F.col("_present").isNotNull() & (
        F.col("max_rating").isNull()
        | (F.col("rating").isNotNull() & (F.col("rating") <= F.col("max_rating"))))
    j = j.withColumn("_ok", ok)
    first = (j.filter("_ok").groupBy(*MOVIE_KEY)
              .agg(F.min(F.struct("ts", "change_id")).alias("_first")))
    k = j.join(first, MOVIE_KEY, "left")
    me = F.struct("ts", "change_id")
    status = (F.when(F.col("_present").isNull(), "absent")
               .when(F.col("_first").isNull(), "refused")
               .when(me < F.col("_first"), "refused")
               .when(me == F.col("_first"), "deleted")
               .otherwise("absent"))
    statuses = k.select("change_id", "year", "title", status.alias("status"))
    remaining = cat.join(first.select(*MOVIE_KEY), MOVIE_KEY, "left_anti")
    return statuses, remaining


_FINAL_FIELDS = [
    T.StructField("year", T.IntegerType()), T.StructField("title", T.StringType()),
    T.StructField("plot", T.StringType()), T.StructField("rating", T.DecimalType(4, 1)),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("actors", T.ArrayType(T.StringType()))]

REPLAY_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), *_FINAL_FIELDS,
    T.StructField("op", T.StringType()), T.StructField("applied", T.BooleanType())])


def fold_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], step, finish,
                schema: T.StructType) -> DataFrame:
    """Fold each key's rows in ``order`` with a Python state machine, one pass per partition.

    Rows are hash-partitioned by key and sorted inside each partition, so a
    task sees every key's rows together and in order; ``step(state, row)``
    returns (state, output rows) and ``finish(key, state)`` the rows emitted
    when a key ends. State is carried across Arrow batches of a partition.
    One Python call handles a whole batch of many keys.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartition(parts, *keys).sortWithinPartitions(*keys, *order)
    names = schema.fieldNames()

    def run(batches):
        current, state = None, None
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                key = tuple(getattr(row, k) for k in keys)
                if key != current:
                    if current is not None:
                        out += finish(current, state)
                    current, state = key, None
                state, rows = step(state, row)
                out += rows
            yield pd.DataFrame(out, columns=names)
        if current is not None:
            yield pd.DataFrame(finish(current, state), columns=names)

    return ordered.mapInPandas(run, schema)


def _present(v) -> bool:
    return v is not None and not (isinstance(v, float) and pd.isna(v))


def _listed(v):
    """An array value from Arrow as a Python list (None stays None)."""
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else list(v)


def _catalogue_and_requests(movies: DataFrame, requests: DataFrame) -> DataFrame:
    """Catalogue rows (row_kind 0) followed by request rows (row_kind 1) in one table."""
    cat = catalogue(movies).withColumn("row_kind", F.lit(0))
    return cat.unionByName(requests.withColumn("row_kind", F.lit(1)), allowMissingColumns=True)


def _replay_step(state, q):
    """One request of the full replay; state is the item dict or None (absent)."""
    if q.row_kind == 0:
        return {"plot": q.plot, "rating": q.rating, "genres": _listed(q.genres),
                "actors": _listed(q.actors)}, []
    item, applied = state, False
    if q.op == "put":
        item = {"plot": q.plot, "rating": q.rating, "genres": _listed(q.genres),
                "actors": _listed(q.actors)}
        applied = True
    elif item is not None and q.op == "update":
        for f in ("plot", "rating", "actors"):
            v = getattr(q, f)
            if _present(v):
                item[f] = _listed(v) if f == "actors" else v
        applied = True
    elif item is not None and q.op == "add_rating":
        if _present(item["rating"]) and _present(q.rating):
            item["rating"] = Decimal(item["rating"]) + Decimal(q.rating)
            applied = True
    elif item is not None and q.op == "trim_actors":
        a = item["actors"]
        if a is not None and _present(q.min_actors) and len(a) > q.min_actors:
            item["actors"] = list(a)[1:]
            applied = True
    elif item is not None and q.op == "delete":
        if not _present(q.max_rating) or (_present(item["rating"])
                                          and Decimal(item["rating"]) <= Decimal(q.max_rating)):
            item = None
            applied = True
    return item, [("request", None, None, None, None, None, None, q.op, applied)]


def _replay_finish(key, item):
    if item is None:
        return []
    rating = item["rating"] if _present(item["rating"]) else None
    return [("item", int(key[0]), key[1], item["plot"], rating, item["genres"], item["actors"],
             None, None)]


def apply_changes(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay every request per key in (ts, change_id) order over the catalogue.

    Returns rows of kind 'item' (final catalogue) and kind 'request'
    (op, applied) for the per-op report.
    """
    reqs = changes.select("change_id", "ts", "op", "year", "title", "plot", "rating", "actors",
                          "genres", "min_actors", "max_rating")
    both = _catalogue_and_requests(movies, reqs)
    return fold_by_key(both, MOVIE_KEY, ["row_kind", "ts", "change_id"], _replay_step,
                       _replay_finish, REPLAY_SCHEMA)


# --------------------------------------------------------- key-value log ---

def kv_replay(ops: DataFrame, group: Sequence[str] = ("run",), key: str = "key",
              seq: str = "txn") -> DataFrame:
    """Outcome and resulting value of each operation of an ordered CRUD log.

    create always succeeds and never overwrites; read, update and delete fail
    on an absent key. Deletes cut a key's log into epochs (the running count
    of deletes); the key is absent when an epoch starts and becomes present
    at the epoch's first create. So an operation finds the key present when
    its epoch's first create precedes it -- for a delete, the previous
    epoch's, since the delete opens a new one. Within an epoch the value is
    set by the first create and any later update; the value after an
    operation is the last such setter so far.

    Both running quantities are computed by ``running_aggregates`` over range
    partitions, so a key holding a large share of the log is spread over
    many tasks; the per-epoch first create is a partial aggregate.
    """
    from contrail.operators.ranking import running_aggregates

    part = [*group, key]
    op = F.col("op")
    with_epoch = running_aggregates(ops, part, [seq],
                                    {"_epoch": ("sum", (op == "delete").cast("long"))})
    firsts = (with_epoch.groupBy(*part, F.col("_epoch").alias("_ref"))
              .agg(F.min(F.when(op == "create", F.col(seq))).alias("_fc")))
    ref = F.when(op == "delete", F.col("_epoch") - 1).otherwise(F.col("_epoch"))
    j = with_epoch.withColumn("_ref", ref).join(firsts, [*part, "_ref"], "left")
    present_before = F.col("_fc").isNotNull() & (F.col("_fc") < F.col(seq))
    setter = (((op == "create") & (F.col(seq) == F.col("_fc")))
              | ((op == "update") & F.col("_fc").isNotNull() & (F.col(seq) > F.col("_fc"))))
    j = j.withColumn("outcome", F.when((op == "create") | present_before, "success")
                                 .otherwise("fail"))
    valued = running_aggregates(j, part, [seq], {"_set": ("last", F.when(
        setter, F.struct(F.col(seq).alias("t"), F.col("value").alias("v"))))})
    live = (op != "delete") & F.col("_fc").isNotNull() & (F.col("_fc") <= F.col(seq))
    return valued.select(*group, seq, "op", key, "outcome",
                         F.when(live, F.col("_set.v")).alias("value"),
                         F.when(live, F.col("_set.t")).alias("set_by"))


def kv_final_state(replayed: DataFrame, group: Sequence[str] = ("run",), key: str = "key",
                   seq: str = "txn") -> DataFrame:
    """Contents after the last operation of each key: the last row's value if present."""
    last = (replayed.groupBy(*group, key)
            .agg(F.max(F.struct(F.col(seq), F.col("value"), F.col("set_by"))).alias("_l")))
    return (last.filter(F.col("_l.set_by").isNotNull())
                .select(*group, key, F.col("_l.value").alias("value"),
                        F.col("_l.set_by").alias("last_txn")))
