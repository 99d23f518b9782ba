"""Generated catalogues: Spark's graph equals a plain-Python version of the rules.

All records and names are generated and made up for the test, including blank names,
stray commas and brackets, copies of records, partial dates and missing lists.
"""

from __future__ import annotations

import collections
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from catalogue_rows import catalogue, record
from creditgraph.plans.graph_build import CreditGraph

CONTROLS = "".join(chr(i) for i in range(33))
name_text = st.sampled_from(["Ann", "Bo", "Cé", "Dü", "Ann ,", ", Bo", ",", " ", "", "\tCé", "E[1]", 'F"x"', "Bo,  , Z"])


def maybe(strategy):
    return st.one_of(st.none(), strategy)



def trim(s):
    return s.strip(CONTROLS)


def clean(raw):
    if raw is None:
        return None
    s = trim(raw)
    s = trim(re.sub(r"^, ", "", s, count=1))
    s = trim(re.sub(r",[ \t\n\x0b\f\r]+, ", ", ", s))
    s = trim(re.sub(r",$", "", s, count=1))
    return s.translate(str.maketrans('[]"', "___"))


def year(date):
    return int(date[:4]) if date is not None and re.match(r"^[0-9]{4}", date) else None


records = st.lists(
    st.builds(
        lambda eid, date, pub, people, groups, artists: record(
            eid, date, pub, people=people, groups=groups, artists=artists
        ),
        st.sampled_from(["1", "2", "01", "3"]),
        st.sampled_from([None, "", "1977", "1980-05", "n.d.", " 1990", "197?"]),
        st.sampled_from([None, "", "Signal", "A Very Long Publication Title For Keys", "P...Q"]),
        maybe(st.lists(st.tuples(maybe(name_text), maybe(name_text), st.none()), max_size=3)),
        maybe(st.lists(st.tuples(maybe(name_text), st.none()), max_size=2)),
        maybe(st.lists(maybe(name_text), max_size=3)),
    ),
    max_size=6,
)


def python_graph(rows):
    mentions = []
    for r in rows:
        eid, date, pub = r[0], r[1], r[2]
        names = []
        if r[9] is not None:
            names += [f"{(p['name']['family'] or '')}, {(p['name']['given'] or '')}" for p in r[9]["item"]]
        if r[10] is not None:
            names += [g["name"] for g in r[10]["item"]]
        if r[11] is not None:
            names += list(r[11]["item"])
        key = (eid + "|" + (pub or ""))[:35] + "..."
        label = key[key.index("|") + 1 :].split("...")[0]
        for raw in names:
            n = clean(raw)
            if n:
                mentions.append((key, label, n, year(date)))
    by_key = collections.defaultdict(list)
    for m in mentions:
        by_key[m[0]].append(m)
    edges = {}
    for key, ms in by_key.items():
        years = [m[3] for m in ms if m[3] is not None]
        start, end = (min(years), max(years)) if years else (None, None)
        for i in range(len(ms)):
            for j in range(len(ms)):
                a, b = ms[i][2], ms[j][2]
                if a < b:
                    e = edges.setdefault((a, b), [0, None, None, set()])
                    e[0] += 1
                    if start is not None:
                        e[1] = start if e[1] is None else min(e[1], start)
                        e[2] = end if e[2] is None else max(e[2], end)
                    e[3].add(ms[i][1])
    nodes = collections.defaultdict(list)
    for m in mentions:
        nodes[m[2]].append(m[3])
    node_spans = {
        n: (min(y for y in ys if y is not None), max(y for y in ys if y is not None))
        if any(y is not None for y in ys) else (None, None)
        for n, ys in nodes.items()
    }
    return edges, node_spans, mentions, by_key


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records)
def test_graph_matches_plain_python(spark, rows):
    want_edges, want_nodes, mentions, by_key = python_graph(rows)
    g = CreditGraph(catalogue(spark, rows), split_size=2)
    got_edges = {
        (r.source, r.target): (r.weight, r.start, r.end, r.publications, r.duration) for r in g.edges.collect()
    }
    assert set(got_edges) == set(want_edges)
    for k, (w, s, e, labels) in want_edges.items():
        pubs = "".join("_" + x for x in sorted(labels))
        dur = None if s is None else Decimal(e - s) + Decimal("0.9")
        assert got_edges[k] == (w, s, e, pubs, dur)
    got_nodes = {r.name: (r.start, r.end) for r in g.nodes.collect()}
    assert got_nodes == want_nodes
    # total weight equals the sum over keys of (n^2 - sum m^2) / 2
    law = 0
    for ms in by_key.values():
        counts = collections.Counter(m[2] for m in ms)
        n = sum(counts.values())
        law += (n * n - sum(c * c for c in counts.values())) // 2
    assert sum(w for w, *_ in got_edges.values()) == law
