"""Graph analytics against brute-force Python on the sf0.001 catalogue graph, plus graph laws."""

from __future__ import annotations

import collections
import itertools

import numpy as np
import pytest

from helpers import sf_dir
from creditgraph.operators import  metrics
from creditgraph.plans.graph_build import CreditGraph
from creditgraph.session import reliable_checkpoint
from creditgraph.sources.catalogue import read_catalogue


@pytest.fixture(scope="module")
def graph(spark):
    g = CreditGraph(read_catalogue(spark, sf_dir("sf0.001")))
    nodes = reliable_checkpoint(g.nodes)
    edges = reliable_checkpoint(g.edges)
    pair_rows = g.cooccurrence_pairs.count()
    names = [r.name for r in nodes.collect()]
    wedges = [(r.source, r.target, r.weight) for r in edges.collect()]
    adj = collections.defaultdict(set)
    for a, b, _ in wedges:
        adj[a].add(b)
        adj[b].add(a)
    return nodes, edges, names, wedges, adj, pair_rows


def test_laws(graph):
    nodes, edges, names, wedges, adj, pair_rows = graph
    assert sum(w for *_, w in wedges) == pair_rows
    assert all(a < b for a, b, _ in wedges)
    spans = {r.name: (r.start, r.end) for r in nodes.collect()}
    for r in edges.collect():
        assert r.source in spans and r.target in spans
        if r.start is not None:
            for n in (r.source, r.target):
                assert spans[n][0] <= r.start and r.end <= spans[n][1]
    deg = {r.name: r.degree for r in metrics.node_degrees(nodes, edges).collect()}
    assert sum(deg.values()) == 2 * len(wedges)


def rings(spark, size=7, count=5):
    """Rings of fully linked names, each joined to the next by one light link, and a name without links."""
    pairs = [(r * size + a, r * size + b, 5) for r in range(count) for a in range(size) for b in range(a + 1, size)]
    pairs += [(r * size, (r + 1) * size, 1) for r in range(count - 1)]
    nodes = spark.createDataFrame([(i,) for i in range(size * count + 1)], "name long")
    return nodes, spark.createDataFrame(pairs, "source long, target long, weight long")
