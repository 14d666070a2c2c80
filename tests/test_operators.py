"""Graph, session, interval and sketch operators against brute-force versions on built data."""

import random
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareway.operators import graph
from fareway.operators.intervals import overlapping_pairs
from fareway.operators.sessions import sessionize

from .tables import at


def random_graph(seed, nodes=30, edges=45):
    rng = random.Random(seed)
    names = [f"s{i:02d}" for i in range(nodes)]
    return names, [(rng.choice(names), rng.choice(names), rng.randint(1, 5)) for _ in range(edges)]


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components(spark, seed):
    names, edges = random_graph(seed)
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {n: min(m for m in names if find(m) == find(n)) for n in names}
    e = spark.createDataFrame(edges, "src string, dst string, weight long")
    v = spark.createDataFrame([(n,) for n in names], "id string")
    got = {r["id"]: r["label"] for r in graph.connected_components(v, e).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    names, edges = random_graph(3, nodes=12, edges=20)
    moves = [(a, b, w) for a, b, w in edges if a != b]
    index = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b, weight in moves:
        w[index[a], index[b]] += weight
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 0).T @ r
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    e = spark.createDataFrame(moves, "src string, dst string, weight long")
    v = spark.createDataFrame([(x,) for x in names], "id string")
    got = {row["id"]: row["rank"] for row in graph.pagerank(v, e).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name in names:
        assert got[name] == pytest.approx(r[index[name]], abs=1e-9)


def test_shortest_hops(spark):
    names, edges = random_graph(4, nodes=25, edges=40)
    adj = defaultdict(set)
    for a, b, _ in edges:
        if a != b:
            adj[a].add(b)
    source = edges[0][0]
    dist, queue = {source: 0}, deque([source])
    while queue:
        x = queue.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    e = spark.createDataFrame(edges, "src string, dst string, weight long")
    s = spark.createDataFrame([(source,)], "id string")
    got = {r["id"]: r["hops"] for r in graph.shortest_hops(s, e).collect()}
    assert got == dist


def test_sessions_match_a_plain_scan(spark):
    rng = random.Random(5)
    base = at("2026-03-20", "22:00")
    import datetime as dt
    events = []
    for user in ["u1", "u2", "guest"]:
        t = base
        for _ in range(60 if user == "guest" else 15):
            t += dt.timedelta(minutes=rng.choice([5, 30, 59, 60, 61, 200, 600]))
            events.append((user, t))
    events.append(("u1", events[0][1]))  # an exact repeat of a time
    expected = {}
    for user in {u for u, _ in events}:
        times = sorted(t for u, t in events if u == user)
        start = times[0]
        for prev, cur in zip([None] + times[:-1], times):
            if prev is not None and (cur - prev).total_seconds() > 3600:
                start = cur
            expected.setdefault((user, cur), start)
    df = spark.createDataFrame(events, "user_id string, ts timestamp_ntz")
    got = {(r["user_id"], r["ts"]): r["session_start"]
           for r in sessionize(df, "user_id", "ts", 60.0).collect()}
    assert got == expected


def test_overlapping_pairs_match_pairing(spark):
    rng = random.Random(6)
    import datetime as dt
    base = at("2026-03-20", "08:00")
    rows = []
    for i in range(80):
        start = base + dt.timedelta(minutes=rng.randint(0, 60))
        length = rng.choice([None, 0, -5, 10, 20, 45])
        end = None if length is None else start + dt.timedelta(minutes=length)
        rows.append((f"trip{rng.randint(1, 3)}", f"seat{rng.randint(1, 3)}", f"b{i}", start, end))
    far = dt.datetime(9999, 1, 1)
    expected = defaultdict(int)
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[:2] == b[:2] and max(a[3], b[3]) < min(a[4] or far, b[4] or far) \
                    and (a[4] is None or a[4] > a[3]) and (b[4] is None or b[4] > b[3]):
                expected[a[:2]] += 1
    df = spark.createDataFrame(rows, "trip string, seat string, id string, s timestamp_ntz, e timestamp_ntz")
    got = {(r["trip"], r["seat"]): r["overlapping_pairs"]
           for r in overlapping_pairs(df, ["trip", "seat"], "s", "e", "id").collect()}
    assert {k: v for k, v in got.items() if v} == dict(expected)


def test_hll_estimates_within_five_percent(spark):
    from fareway import jobs
    from .conftest import data_dir
    source = data_dir("sf0.01")
    approx = jobs.approx_distinct_riders_daily(spark, source)
    from fareway.plans.marts import valid_boardings
    from fareway.sources.tables import Landed
    t = Landed(spark, source)
    rides = valid_boardings(t.boardings).where(F.col("user_id").isNotNull() & F.col("onboarded_at").isNotNull())
    exact = (rides.join(t.trips.select(F.col("id").alias("trip_id"), "franchise_id"), "trip_id", "left")
             .groupBy(F.to_date("onboarded_at").alias("ride_date"), "franchise_id")
             .agg(F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    exact = exact.withColumnRenamed("ride_date", "d").withColumnRenamed("franchise_id", "f")
    same = (approx["ride_date"] == exact["d"]) & approx["franchise_id"].eqNullSafe(exact["f"])
    joined = approx.join(exact, same, "full").collect()
    assert joined
    for r in joined:
        assert r["boardings"] == r["n"]
        assert abs(r["approx_riders"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_within_one_percent_of_rank(spark):
    from fareway import jobs
    from fareway.plans.analytics import timed_rides
    from fareway.sources.tables import Landed
    from .conftest import data_dir
    import math
    source = data_dir("sf0.01")
    t = Landed(spark, source)
    rides = (timed_rides(t.boardings).join(t.trips.where(F.col("route_id").isNotNull())
                                          .select(F.col("id").alias("trip_id"), "route_id"), "trip_id"))
    per_route = defaultdict(list)
    for r in rides.collect():
        per_route[r["route_id"]].append(r["minutes"])
    for r in jobs.approx_ride_duration_quantiles(spark, source).collect():
        values = sorted(per_route[r["route_id"]])
        assert r["rides"] == len(values)
        for q, got in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1e-9
