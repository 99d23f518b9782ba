"""Edge cases of cleaning, keying, weighting and dating; all names and titles are made up."""

from __future__ import annotations

from catalogue_rows import catalogue, record
from creditgraph.plans.graph_build import CreditGraph


def edges_of(spark, rows, **kw):
    g = CreditGraph(catalogue(spark, rows), **kw)
    out = {(r.source, r.target): r for r in g.edges.collect()}
    return out


def test_repeated_names_multiply_weight_without_self_loops(spark):
    e = edges_of(spark, [record("1", "1990", "P", artists=["A", "A", "B", "B"])])
    assert list(e) == [("A", "B")] and e[("A", "B")].weight == 4


def test_long_titles_cut_by_key_width(spark):
    title = "T" * 40
    g = CreditGraph(catalogue(spark, [record("9", "1990", title, artists=["A"]), record("10", "1990", title, artists=["B"])]))
    labels = sorted(len(r.label) for r in g.mentions.collect())
    assert labels == [32, 33]


def test_sanitised_names_merge_but_case_stays_apart(spark):
    g = CreditGraph(catalogue(spark, [record("1", "1990", "P", artists=["A[1]", "A_1_", "a_1_"])]))
    assert sorted(r.name for r in g.nodes.collect()) == ["A_1_", "a_1_"]


def test_copies_of_a_record_count_again(spark):
    rows = [record("1", "1990", "P", artists=["A", "B"])] * 2
    assert edges_of(spark, rows)[("A", "B")].weight == 4
    g = CreditGraph(catalogue(spark, rows))
    assert {(r.source, r.target): r.weight for r in g.edges_distinct_records.collect()} == {("A", "B"): 1}


def test_missing_list_never_borrows_another_records_names(spark):
    rows = [
        record("1", "1990", "P", people=[("Xu", "Li", "author")], artists=["A"]),
        record("2", "1991", "P", artists=["B"]),
    ]
    assert set(edges_of(spark, rows)) == {("A", "Xu, Li")}


def test_partial_and_unknown_dates(spark):
    rows = [
        record("1", "1977-05", "P", artists=["A", "B"]),
        record("2", "1980", "P", artists=["A", "B"]),
        record("3", "n.d.", "P", artists=["A", "B"]),
    ]
    e = edges_of(spark, rows)[("A", "B")]
    assert (e.weight, e.start, e.end) == (3, 1977, 1980)


def test_stray_commas_and_white_space_clean_to_one_name(spark):
    rows = [record("1", "1990", "P", artists=["X ,", ", X", ",", "\tX\n", "Y"])]
    g = CreditGraph(catalogue(spark, rows))
    assert sorted(r.name for r in g.nodes.collect()) == ["X", "Y"]
    assert {(r.source, r.target): r.weight for r in g.edges.collect()} == {("X", "Y"): 3}


def test_person_with_blank_parts_and_padded_family(spark):
    rows = [record("1", "1990", "P", people=[("Adler ,", "Ruth", None), (None, None, None), ("", "Kim", None)])]
    g = CreditGraph(catalogue(spark, rows))
    assert sorted(r.name for r in g.nodes.collect()) == ["Adler ,, Ruth", "Kim"]


def test_binary_order_of_endpoints(spark):
    e = edges_of(spark, [record("1", "1990", "P", artists=["é", "a", "Z"])])
    assert set(e) == {("Z", "a"), ("Z", "é"), ("a", "é")}


def test_wide_record_is_split_and_still_exact(spark):
    names = [f"N{i:03d}" for i in range(40)]
    rows = [record("1", "1990", "P", artists=names + names[:5]), record("2", "1991", "Q", artists=names[:3])]
    small = edges_of(spark, rows, split_size=4)
    whole = edges_of(spark, rows, split_size=10_000)
    assert {k: v.weight for k, v in small.items()} == {k: v.weight for k, v in whole.items()}
    assert small[("N000", "N001")].weight == 4 + 1
    assert len(small) == 40 * 39 // 2
