"""Linked publications, strong ties, periods, reconciled names and changes, against plain Python."""

from __future__ import annotations

import datetime
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations
from math import isclose

import pytest
from catalogue_rows import catalogue, record
from helpers import as_multiset, sf_dir

from creditgraph.operators import changes
from creditgraph.operators.catalogue import dedupe_catalogue, live_catalogue, upsert_catalogue
from creditgraph.operators.mentions import clean_mentions
from creditgraph.plans import analytics_jobs, catalogue_graph
from creditgraph.sources.catalogue import CATALOGUE_COLUMN_NAMES, CATALOGUE_SCHEMA, read_record_xml
from creditgraph.sources.xml import landed_records

SOME = "hash(eprintid) % 5 = 0"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A part of the given catalogue with made-up records that hold gaps, unknown years and spelling variants."""
    odd = [
        record("a1", "1970", "Old Paper", artists=["Ann Li", "Bo"]),
        record("a2", "1971", "Old Paper", artists=["Ann Li", "Bo", "Bo"]),
        record("a3", "1990", "New Paper", artists=["Ann Li", "ann  lí.", "Bo", "???"]),
        record("a4", "n.d.", " ", artists=["Ann Li", "Cy"]),
        record("a5", "1990", None, artists=["ann  lí.", "Cy"]),
        record("a6", "1990", "new paper", artists=["Cy", "ANN LI", "ANN LI"]),
    ]
    path = str(tmp_path_factory.mktemp("catalogue"))
    given = spark.read.schema(CATALOGUE_SCHEMA).parquet(f"{sf_dir('sf0.001')}/catalogue_records.parquet")
    given.where(SOME).unionByName(catalogue(spark, odd)).write.parquet(f"{path}/catalogue_records.parquet")
    read_record_xml(spark, sf_dir("sf0.001")).write.parquet(f"{path}/record_xml.parquet")
    return path


@pytest.fixture(scope="module")
def records(spark, folder):
    return spark.read.parquet(f"{folder}/catalogue_records.parquet")


def plain_pairs(mentions) -> list[tuple]:
    """(source, target, label, first and last year) for every two mentions of different names under one key."""
    keys = defaultdict(list)
    for m in mentions:
        keys[m.record_key].append(m)
    found = []
    for rows in keys.values():
        years = [m.year for m in rows if m.year is not None]
        span = (min(years), max(years)) if years else (None, None)
        for a, b in combinations(rows, 2):
            if a.name != b.name:
                found.append((*sorted((a.name, b.name), key=str.encode), a.label, *span))
    return found


def plain_edges(pairs) -> dict[tuple, tuple]:
    grouped = defaultdict(list)
    for source, target, label, start, end in pairs:
        grouped[source, target].append((label, start, end))
    edges = {}
    for ends, rows in grouped.items():
        known = [r for r in rows if r[1] is not None]
        labels = "".join("_" + x for x in sorted({r[0] for r in rows}, key=str.encode))
        edges[ends] = (len(rows), min((r[1] for r in known), default=None), max((r[2] for r in known), default=None), labels)
    return edges


@pytest.fixture(scope="module")
def pairs(records):
    return plain_pairs(clean_mentions(records).collect())


def test_publications_linked_by_names(spark, folder, records):
    names = defaultdict(set)
    for m in clean_mentions(records, extra_cols=["publication"]).collect():
        if (m.publication or "").strip("".join(map(chr, range(33)))):
            names[m.publication].add(m.name)
    expected = Counter()
    for a, b in combinations(sorted(names, key=str.encode), 2):
        if names[a] & names[b]:
            expected[a, b, len(names[a] & names[b]), len(names[a]), len(names[b])] += 1
    found = as_multiset(analytics_jobs.publication_network(spark, folder).collect())
    assert found == expected and ("New Paper", "Old Paper", 2, 4, 2) in found


def test_significance_of_edges(spark, folder, pairs):
    weights = {ends: edge[0] for ends, edge in plain_edges(pairs).items()}
    ties = defaultdict(list)
    for (a, b), w in weights.items():
        ties[a].append(w)
        ties[b].append(w)

    def value(name, w):
        return 1.0 if len(ties[name]) == 1 else (1 - w / sum(ties[name])) ** (len(ties[name]) - 1)

    found = {(r.source, r.target): r for r in analytics_jobs.edge_significance(spark, folder).collect()}
    assert {ends: r.weight for ends, r in found.items()} == weights
    for (a, b), r in found.items():
        assert isclose(r.alpha, min(value(a, r.weight), value(b, r.weight)), rel_tol=1e-9, abs_tol=1e-300) and 0 <= r.alpha <= 1


def test_edge_weights_by_year_and_publication(spark, folder, pairs):
    expected = Counter((a, b, start, label) for a, b, label, start, _ in pairs)
    rows = analytics_jobs.edge_year_weights_by_publication(spark, folder).collect()
    assert {tuple(r[:4]): r.weight for r in rows} == expected and len(rows) == len(expected)


def plain_periods(spans) -> list[tuple]:
    years = sorted({y for start, end in spans for y in range(start, end + 1)})
    periods = []
    for y in years:
        if periods and periods[-1][1] == y - 1:
            periods[-1][1] = y
        else:
            periods.append([y, y])
    return [(a, b, sum(a <= start <= b for start, _ in spans)) for a, b in periods]


def test_periods_of_names_and_edges(spark, folder, records, pairs):
    spans = defaultdict(list)
    for m in clean_mentions(records).collect():
        if m.year is not None:
            spans["node", m.name, None, None].append((m.year, m.year))
    for source, target, _, start, end in pairs:
        if start is not None:
            spans["edge", None, source, target].append((start, end))
    expected = Counter((*item, *period) for item, found in spans.items() for period in plain_periods(found))
    rows = analytics_jobs.active_periods(spark, folder).collect()
    assert Counter((r.section, r.id, r.source, r.target, r.start, r.end, r.weight) for r in rows) == expected
    assert all((float(r.onset), float(r.terminus), float(r.duration)) == (r.start, r.end + 0.9, r.end - r.start + 0.9) for r in rows[:50])
    assert {(r.start, r.end, r.weight) for r in rows if r.id == "Ann Li"} == {(1970, 1971, 2), (1990, 1990, 1)}


def folded(name: str) -> str:
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M"))
    return "".join(c for c in plain.lower() if c.isalnum())


def test_spellings_become_one_node(spark, folder, records):
    mentions = clean_mentions(records).collect()
    count = Counter(m.name for m in mentions)
    best = {}
    for name in sorted(count, key=lambda n: (-count[n], n.encode())):
        best.setdefault(folded(name), name)
    preferred = {name: best[folded(name)] if folded(name) else name for name in count}
    rows = catalogue_graph.reconciled_graph(spark, folder).collect()
    renamed = [type(m)(**{**m.asDict(), "name": preferred[m.name]}) for m in mentions]
    assert {r.id for r in rows if r.section == "node"} == set(preferred.values()) and preferred["ANN LI"] == "Ann Li"
    edges = {(r.source, r.target): (r.weight, r.start, r.end, r.publications) for r in rows if r.section == "edge"}
    assert edges == plain_edges(plain_pairs(renamed))


def exports(spark, records):
    """The given exports, and made-up newer versions: one deleted, one with other names, one unchanged but for its date."""
    landed = landed_records(read_record_xml(spark, sf_dir("sf0.001")))
    late = datetime.datetime(2020, 1, 1)
    rows = [
        record("a1", status="deletion", lastmod=late),
        record("a3", "1990", "New Paper", artists=["Ann Li", "Bo", "???", "Dee"], kw="", lastmod=late),
        record("a5", "1990", "", artists=["ann  lí.", "Cy"], lastmod=late),
        record("a2", "1950", "Old Paper", lastmod=datetime.datetime(1999, 1, 1)),
        record("a7", "1995", "New Paper", artists=["Bo", "Cy"], lastmod=late),
    ]
    made_up = catalogue(spark, rows).selectExpr("bigint(1000000 + monotonically_increasing_id()) as chunk_id", *CATALOGUE_COLUMN_NAMES)
    return landed.unionByName(made_up)


def test_changes_of_the_graph(spark, records):
    landed = exports(spark, records)
    before = plain_edges(plain_pairs(clean_mentions(live_catalogue(records)).collect()))
    after = plain_edges(plain_pairs(clean_mentions(upsert_catalogue(records, landed)).collect()))
    expected = Counter()
    for ends in before.keys() | after.keys():
        a, b = (side.get(ends, (None,) * 4) for side in (before, after))
        if a != b:
            kind = "added" if ends not in before else "removed" if ends not in after else "changed"
            expected[(*ends, kind, *(x for pair in zip(a, b) for x in pair))] += 1
    found = as_multiset(changes.graph_changes(records, landed).collect())
    assert found == expected and {r[2] for r in found} == {"added", "removed", "changed"}
    older = landed.where("lastmod < '2000-01-01' and eprintid like 'a%'")
    assert older.count() == 1 and changes.graph_changes(records, older).count() == 0


def blank(value):
    """None for all that counts as missing."""
    if isinstance(value, tuple):
        value = tuple(map(blank, value))
        return value if any(x is not None for x in value) else None
    if isinstance(value, list):
        return [blank(x) for x in value] or None
    return value or None


def test_changes_of_the_catalogue(spark, records):
    landed = exports(spark, records)
    sides = []
    for rows in (dedupe_catalogue(records).where("eprint_status <> 'deletion'"), upsert_catalogue(records, landed)):
        names = defaultdict(set)
        for m in clean_mentions(rows).collect():
            names[m.eprintid].add(m.name)
        sides.append(({r.eprintid: r for r in rows.collect()}, names))
    (before, had), (after, has) = sides
    expected = {}
    for key in before.keys() | after.keys():
        kind = "added" if key not in before else "removed" if key not in after else "changed"
        fields = [c for c in CATALOGUE_COLUMN_NAMES if c != "lastmod" and blank(before[key][c]) != blank(after[key][c])] if kind == "changed" else []
        if kind != "changed" or fields:
            gone, new = (sorted(x, key=str.encode) for x in (had[key] - has[key], has[key] - had[key]))
            expected[key] = (kind, sorted(fields), new, gone)
    rows = changes.catalogue_changes(records, landed).collect()
    assert {r.eprintid: tuple(r[1:]) for r in rows} == expected and len(rows) == len(expected)
    assert expected["a3"][:3] == ("changed", ["artists"], ["Dee"])
    assert "a5" not in expected and "a2" not in expected and expected["a1"][0] == "removed"


def test_edges_shuffle_a_name_once_per_record_and_not_once_per_pair(spark):
    """A made-up record with 40 names, which have 780 pairs."""
    from creditgraph.operators import graph, pairs

    names = [(f"n{i:02}", "k", "A", 1 + i % 2, 40, 60, 1980, 1981) for i in range(40)]
    members = spark.createDataFrame(
        names, "name string, record_key string, label string, m long, d long, n long, start int, end int"
    )
    gathered = pairs.gathered_pairs(members, split_size=16)
    columns = ["record_key", "label", "source", "target", "start", "end", "pair_rows"]
    want = pairs.name_pairs(members).select(columns).collect()
    assert len(want) == 780 and sorted(gathered.select(columns).collect()) == sorted(want)
    edges = graph.merge_edges(gathered)
    plan = edges._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(source" in line]
    assert len(shuffles) == 1 and "target" not in shuffles[0]
    assert "explode(split(partners" in plan  # partners travel as one text, not as a list


def test_more_pairs_are_merged_by_more_tasks(spark, monkeypatch):
    from creditgraph.operators import pairs

    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 100)
    rows = [("k", "P", f"n{i:02}", 1, 1990, 1990, 40, 40, 1990, 1990) for i in range(40)]
    columns = "record_key string, label string, name string, m long, first_year int, last_year int, d long, n long, start int, end int"
    gathered = pairs.gathered_pairs(spark.createDataFrame(rows, columns))
    assert gathered.rdd.getNumPartitions() == 8  # 780 pairs, however little room their packed names take
    assert gathered.count() == 780
