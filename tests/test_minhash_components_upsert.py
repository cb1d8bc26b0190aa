import random

from simprep.operators.components import connected_components


def random_baskets(seed, n=300, vocab=40):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        if i > 10 and rng.random() < 0.3:  # a near repeat of an earlier basket
            y, j, items = out[rng.randrange(len(out))]
            items = items[:-1] + [f"w{rng.randrange(vocab)}"] if len(items) > 2 else items
        else:
            items = [f"w{rng.randrange(vocab)}" for _ in range(rng.randint(1, 8))]
        out.append((2000 + rng.randrange(3), i, items))
    return out


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    edges += [(k, k + 1) for k in range(300, 340)]  # one long chain
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "id1 bigint, id2 bigint")
    got = {r.id: r.cluster_id for r in connected_components(df).collect()}
    assert got == union_find_components(edges)
