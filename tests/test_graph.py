"""Connected components and hop counts against brute force on random graphs."""

from __future__ import annotations

import random
from collections import deque

from strata.operators.graph import bfs_hops, connected_components, memberships


def random_memberships(seed):
    rnd = random.Random(seed)
    actors = [f"a{i:02d}" for i in range(25)]
    rows = [(rnd.choice(actors), f"f{rnd.randrange(12)}") for _ in range(30)]
    return actors, rows + rows[:3]


def brute(actors, rows):
    groups = {}
    for a, g in rows:
        groups.setdefault(g, set()).add(a)
    adj = {a: set() for a in actors}
    for members in groups.values():
        for a in members:
            adj[a] |= members - {a}
    return adj


def test_components_match_brute_force(spark):
    for seed in range(3):
        actors, rows = random_memberships(seed)
        df = spark.createDataFrame(rows, "actorid string, filmid string")
        vertices = spark.createDataFrame([(a,) for a in actors], "v string")
        got = {r.v: r.component for r in connected_components(memberships(df, "actorid", "filmid"), vertices).collect()}
        adj = brute(actors, rows)
        for a in actors:
            seen, todo = {a}, [a]
            while todo:
                for b in adj[todo.pop()]:
                    if b not in seen:
                        seen.add(b)
                        todo.append(b)
            assert got[a] == min(seen)


def test_two_actors_linked_by_a_third_with_the_largest_id(spark):
    rows = [("a1", "x"), ("a3", "x"), ("a2", "y"), ("a3", "y")]
    df = spark.createDataFrame(rows, "actorid string, filmid string")
    vertices = df.selectExpr("actorid v")
    got = connected_components(memberships(df, "actorid", "filmid"), vertices).collect()
    assert sorted(map(tuple, got)) == [("a1", "a1"), ("a2", "a1"), ("a3", "a1")]


def test_components_of_many_small_graphs(spark):
    rnd = random.Random(5)
    rows, want = [], {}
    for k in range(400):
        own = [(f"{k:03d}-{rnd.randrange(8)}", f"{k:03d}-{rnd.randrange(6)}") for _ in range(rnd.randrange(1, 10))]
        adj = brute(sorted({a for a, _ in own}), own)
        for a in adj:
            seen, todo = {a}, [a]
            while todo:
                new = adj[todo.pop()] - seen
                seen |= new
                todo += new
            want[a] = min(seen)
        rows += own
    df = spark.createDataFrame(rows, "actorid string, filmid string")
    got = connected_components(memberships(df, "actorid", "filmid"), df.selectExpr("actorid v")).collect()
    assert len(got) == len(want) and {r.v: r.component for r in got} == want


def test_hops_match_breadth_first_search(spark):
    for seed in range(3):
        actors, rows = random_memberships(seed)
        df = spark.createDataFrame(rows, "actorid string, filmid string")
        source = rows[0][0]
        got = {r.v: r.hops for r in bfs_hops(memberships(df, "actorid", "filmid"), source).collect()}
        adj = brute(actors, rows)
        dist, q = {source: 0}, deque([source])
        while q:
            a = q.popleft()
            for b in adj[a]:
                if b not in dist:
                    dist[b] = dist[a] + 1
                    q.append(b)
        assert got == dist
