"""Graph jobs over the landed catalogue.

Each function takes a session and the folder holding the catalogue tables and
returns a DataFrame; jobs that store outputs write them under
`session.job_output_dir` (overwriting) and return what they wrote, from a copy
that a later run leaves alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.operators import credits, gml, graph, mentions, metrics
from creditgraph.plans.graph_build import CreditGraph, write_graph
from creditgraph.session import job_output_dir, staged, stored
from creditgraph.sources import xml
from creditgraph.sources.catalogue import read_catalogue
from creditgraph.sources.csv_sinks import read_edge_list, read_roster, write_edge_list, write_roster


def catalogue_graph(spark: SparkSession, data_dir: str, **kw) -> CreditGraph:
    return CreditGraph(read_catalogue(spark, data_dir), **kw)


def clean_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned, keyed row per name credited on each catalogue row."""
    return catalogue_graph(spark, data_dir).mentions


def name_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct raw credited name: the node name it becomes and its credit count."""
    return mentions.name_cleaning_audit(read_catalogue(spark, data_dir))


def cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pair of different names' mentions under one record key."""
    return catalogue_graph(spark, data_dir).cooccurrence_pairs.select(
        "record_key", "label", "source", "target", "start", "end"
    )


def record_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record key: sorted names with duplicates, year span and mention count."""
    return catalogue_graph(spark, data_dir).record_members


def record_pair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record key: mentions, distinct names and the pair rows it generates."""
    return catalogue_graph(spark, data_dir).record_pair_load


def distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (name, full date) pairs behind node lifespans."""
    return graph.distinct_activity(catalogue_graph(spark, data_dir).mentions)


def node_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One node per cleaned name with first and last year, interval and spell."""
    return catalogue_graph(spark, data_dir).nodes


def merged_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged co-credit edges, also stored as the edges table."""
    return stored(catalogue_graph(spark, data_dir).edges, f"{job_output_dir(spark, 'merged_edges')}/edges")


def merged_edges_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged edges weighted by shared record keys rather than mention pairs."""
    return catalogue_graph(spark, data_dir).edges_distinct_records


def merged_edges_full_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged edges keyed by whole record id and untruncated publication."""
    return catalogue_graph(spark, data_dir, key_width=None).edges


def per_record_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unmerged multigraph: one labelled edge per mention pair."""
    return catalogue_graph(spark, data_dir).per_record_edges


def catalogue_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes and edges stored as two tables from one shared mentions stage; returns their union."""
    g = catalogue_graph(spark, data_dir)
    out = job_output_dir(spark, "catalogue_to_graph")
    return graph.graph_elements(stored(g.nodes, f"{out}/nodes"), stored(g.edges, f"{out}/edges"))


def gml_node_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One GML node line per node."""
    return gml.gml_node_lines(catalogue_graph(spark, data_dir).nodes)


def gml_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One GML edge line per merged edge."""
    return gml.gml_edge_lines(catalogue_graph(spark, data_dir).edges)


def gml_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole GML document as numbered lines, also written as ordered text parts."""
    g = catalogue_graph(spark, data_dir)
    nodes, edges = staged(g.nodes, "nodes"), staged(g.edges, "edges")
    gml.write_gml(nodes, edges, f"{job_output_dir(spark, 'gml_document')}/graph.gml")
    return gml.gml_document(nodes, edges)


def edge_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged edges written as a tab-separated CRLF edge list, read back."""
    path = f"{job_output_dir(spark, 'edge_list_export')}/edges.tsv"
    g = catalogue_graph(spark, data_dir)
    write_edge_list(g.edges, path)
    return staged(read_edge_list(spark, path), "edge-list")


def combined_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record as id, date, publication and one combined credit list."""
    return credits.combined_credits(read_catalogue(spark, data_dir))


def person_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits.person_roster(read_catalogue(spark, data_dir))


def group_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits.group_roster(read_catalogue(spark, data_dir))


def artist_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits.artist_roster(read_catalogue(spark, data_dir))


def creator_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits.creator_roster(read_catalogue(spark, data_dir))


def roster_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits.roster_name_counts(read_catalogue(spark, data_dir))


def group_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits.group_role_counts(read_catalogue(spark, data_dir))


def normalised_xml_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalised catalogue as XML (root eprints, row eprint) and read it back."""
    path = f"{job_output_dir(spark, 'normalised_xml_sink')}/catalogue.xml"
    xml.write_normalised_xml(credits.combined_credits(read_catalogue(spark, data_dir)), path)
    return staged(xml.read_normalised_xml(spark, path), "normalised")


def roster_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the person, group and artist rosters as CSV files; return what reads back, tagged."""
    records = read_catalogue(spark, data_dir)
    out = job_output_dir(spark, "roster_csv_export")
    rosters = {
        "person": (credits.person_roster(records).select("name", "role"), True),
        "group": (credits.group_roster(records).select("name", "role"), True),
        "artist": (credits.artist_roster(records).select("name"), False),
    }
    parts = []
    for tag, (roster, with_role) in rosters.items():
        write_roster(roster, f"{out}/{tag}.csv")
        back = read_roster(spark, f"{out}/{tag}.csv", with_role)
        role = F.col("role") if with_role else F.lit(None).cast("string")
        parts.append(back.select(F.lit(tag).alias("roster"), "name", role.alias("role")))
    return staged(parts[0].unionByName(parts[1]).unionByName(parts[2]), "rosters")


def reconciled_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph in which all spellings of a name are one node, named by the commonest of them.

    Names count as spellings of one another when they differ only in case, accents, punctuation or spacing.  The
    merged spellings are stored with their preferred names, beside the GML document and the edge list.
    """
    out = job_output_dir(spark, "reconciled_graph")
    g = catalogue_graph(spark, data_dir).keep_mentions()
    by_name = g.mentions.groupBy("name").agg(F.count(F.lit(1)).alias("mentions"))
    merges = stored(metrics.preferred_names(by_name), f"{out}/merged_names")
    return write_graph(g.renamed(merges), out)


def contributors_xml_to_graph(spark: SparkSession, path: str | list[str], out: str) -> DataFrame:
    """Nodes and edges from normalised XML in which each record has one `contributors` block.

    The graph is written as GML and as an edge list under `out`.  It needs names only, so people, groups and
    artists all count the same.
    """
    records = xml.read_contributors_xml(spark, path)
    no_list = F.lit(None)
    plain = records.select(
        "eprintid",
        "date",
        "publication",
        no_list.cast("struct<item: array<struct<type: string, name: struct<family: string, given: string>>>>").alias("contributors"),
        no_list.cast("struct<item: array<struct<type: string, name: string>>>").alias("group_contributors"),
        F.struct(F.col("names").alias("item")).alias("artists"),
    )
    return write_graph(CreditGraph(plain), out)
