"""Graph jobs against plain-Python computations of the same definitions."""

import re

import numpy as np
import pytest

from conftest import sf_dir
from trendlens.functions import normalize_text
from trendlens.operators import graph
from trendlens.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(spark, request):
    return tables.post_dumps(spark, sf_dir(request.param))


def test_components_match_union_find(raw):
    rows = raw.select("sourcehashtag", normalize_text("content").alias("c"), "username").where(
        "c IS NOT NULL AND username IS NOT NULL").distinct().collect()
    by_text = {}
    for t, c, u in rows:
        by_text.setdefault((t, c), set()).add(u)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for users in by_text.values():
        if len(users) < 2:
            continue
        users = sorted(users)
        for u in users:
            parent.setdefault(u, u)
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    want = {u: (min(m), len(m)) for m in groups.values() for u in m}
    got = {r[0]: (r[1], r[2]) for r in graph.coposting_components(raw).collect()}
    assert got == want


def test_reply_depth_matches_walk(raw):
    parents = {}
    for i, p in raw.where("id IS NOT NULL").select("id", "inReplyToTweetId").collect():
        v = int(p) if p is not None and re.fullmatch(r"[0-9]+", p) and int(p) < 2**63 else None
        if i not in parents:
            parents[i] = v
        elif v is not None and (parents[i] is None or v < parents[i]):
            parents[i] = v

    def walk(i):
        seen, depth, cur = set(), 0, i
        while True:
            p = parents[cur]
            if p is None:
                return depth, cur, True
            if p not in parents:
                return depth + 1, p, False
            if p in seen or p == i:
                return None, None, None
            seen.add(cur)
            cur, depth = p, depth + 1
            if depth > len(parents):
                return None, None, None

    want = {i: walk(i) for i in parents}
    got = {r[0]: (r[1], r[2], r[3]) for r in graph.reply_thread_depth(raw).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(raw):
    edges = graph.amplification_edges(raw).collect()
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {h: k for k, h in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, 0.15 / n + 0.85 * r[out == 0].sum() / n)
        for s, d in edges:
            nxt[idx[d]] += 0.85 * r[idx[s]] / out[idx[s]]
        if np.abs(nxt - r).sum() < 1e-14:
            r = nxt
            break
        r = nxt
    got = {h: v for h, v in graph.pagerank(graph.amplification_edges(raw)).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0)
    for h in nodes:
        assert got[h] == pytest.approx(r[idx[h]], rel=1e-6, abs=1e-12)


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    other = spark.createDataFrame([(1000, 1001), (1002, 1001), (1003, 1003)], "a long, b long")
    got = {r["node"]: r["component"] for r in graph.connected_components(chain.union(other)).collect()}
    assert got == {**{n: 0 for n in range(301)}, 1000: 1000, 1001: 1000, 1002: 1000, 1003: 1003}
    assert graph.connected_components(chain.limit(0)).count() == 0
