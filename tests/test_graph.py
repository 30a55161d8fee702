"""Connected components over shared address keys against a union-find in plain Python."""

from __future__ import annotations

import random

from builders import counting_reads
from clinimap.operators.graph import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        find(node)
        if key is not None:
            by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = []
    for i in range(300):
        npi = f"{i:010d}"
        if i % 3 == 0:
            edges.append((npi, "75 HARBORGATE MEDICAL PLZ|BOSTON|MA|02114"))  # a campus shared by many
        edges.append((npi, f"K{rnd.randrange(120)}"))
        if i % 50 == 7:
            edges.append((npi, None))
    edges.append(("9999999999", None))  # a provider sharing nothing
    chain = [(f"C{i:03d}", f"chain{i}") for i in range(400)] + [(f"C{i + 1:03d}", f"chain{i}") for i in range(400)]
    edges += chain
    df = spark.createDataFrame(edges, "npi string, address_key string")
    got = {r.npi: (r.group_id, r.group_size) for r in connected_components(df).collect()}
    assert got == union_find(edges)
    assert got["9999999999"] == ("9999999999", 1)


def test_edges_are_read_once(spark):
    edges = spark.createDataFrame([(f"n{i}", f"k{i // 2}") for i in range(20)], "npi string, address_key string")
    counted, read = counting_reads(spark, edges)
    assert len(connected_components(counted).collect()) == 20
    assert read.value == 20
