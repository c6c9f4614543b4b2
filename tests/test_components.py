"""Connected components against a breadth-first search on small graphs."""

import random

from skyfence.operators.components import connected_components


def bfs_labels(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    label = {}
    for start in sorted(adj):
        if start in label:
            continue
        seen, todo = {start}, [start]
        while todo:
            n = todo.pop()
            for m in adj[n]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        low = min(seen)
        for n in seen:
            label[n] = low
    return label


def test_random_graphs(spark):
    rng = random.Random(7)
    edges = [(i, i + 1) for i in range(0, 300)]  # a long path: many hops, few rounds
    edges += [(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(400)]
    edges += [(5, 5), (1000, 1001), (1001, 1000)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = {k: v for k, v in bfs_labels([e for e in edges if e[0] != e[1]]).items()}
    want.setdefault(5, 0)
    got.setdefault(5, 0)
    assert got == want
