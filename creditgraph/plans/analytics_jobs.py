"""Analytics jobs over the catalogue's co-credit graph.

Parameters that a query needs (a centre name, a start name) default to
values the job derives from the catalogue itself with Spark: the most
credited name, chosen by an aggregate and a one-row lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.operators import algorithms, changes, metrics, networks, sketches
from creditgraph.operators.mentions import clean_mentions
from creditgraph.plans.graph_build import CreditGraph, NumberedGraph
from creditgraph.session import reliable_checkpoint, staged
from creditgraph.sources.catalogue import read_catalogue, read_record_xml
from creditgraph.sources.xml import landed_records

DEFAULT_WINDOW = (1980, 1989)


def _graph(spark: SparkSession, data_dir: str) -> CreditGraph:
    return CreditGraph(read_catalogue(spark, data_dir))


def _numbered(spark: SparkSession, data_dir: str) -> NumberedGraph:
    return NumberedGraph(_graph(spark, data_dir))


def most_credited_name(g: CreditGraph) -> str | None:
    """The name with the most mentions (ties to the smallest name)."""
    row = (
        metrics.mentions_per_name(g.members)
        .orderBy(F.col("mentions").desc(), F.col("name").asc())
        .select("name")
        .first()
    )
    return row["name"] if row else None


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return metrics.node_degrees(g.nodes, g.edges)


def top_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_collaborators(_graph(spark, data_dir).edges, k=10)


def isolated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return metrics.isolated_names(g.nodes, g.edges, metrics.mentions_per_name(g.members))


def yearly_active_names(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return metrics.yearly_active(g.nodes, g.edges)


def yearly_edge_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.yearly_edge_slices(_graph(spark, data_dir).name_pairs)


def new_edges_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return metrics.new_per_year(g.nodes, g.edges)


def contributor_publication_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.contributor_publication_links(_graph(spark, data_dir).mentions)


def publication_contributor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_catalogue(spark, data_dir)
    return metrics.publication_summary(records, clean_mentions(records, extra_cols=["publication"]))


def keyword_cooccurrence_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.keyword_cooccurrence(read_catalogue(spark, data_dir))


def ego_network(spark: SparkSession, data_dir: str, center: str | None = None) -> DataFrame:
    g = _graph(spark, data_dir)
    center = center if center is not None else most_credited_name(g)
    return metrics.ego_network(staged(g.edges, "edges"), center or "")


def graph_time_window(
    spark: SparkSession, data_dir: str, from_year: int = DEFAULT_WINDOW[0], to_year: int = DEFAULT_WINDOW[1]
) -> DataFrame:
    return metrics.time_window_edges(_graph(spark, data_dir).name_pairs, from_year, to_year)


def name_variant_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return metrics.name_variant_candidates(g.nodes, metrics.mentions_per_name(g.members))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _numbered(spark, data_dir)
    return g.named(algorithms.connected_components(g.nodes, g.edges), "name", "component")


def component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _numbered(spark, data_dir)
    found = staged(algorithms.connected_components(g.nodes, g.edges), "components")
    return g.named(algorithms.component_summary(found, g.edges), "component")


def pagerank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _numbered(spark, data_dir)
    return g.named(algorithms.pagerank(g.nodes, g.edges), "name")


def shortest_hops_from_name(spark: SparkSession, data_dir: str, start_name: str | None = None) -> DataFrame:
    graph = _graph(spark, data_dir)
    start_name = start_name if start_name is not None else most_credited_name(graph)
    g = NumberedGraph(graph)
    return g.named(algorithms.hops_from(g.nodes, g.edges, g.number(start_name)), "name")


def label_propagation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _numbered(spark, data_dir)
    return g.named(algorithms.label_propagation(g.nodes, g.edges), "name", "community")


def k_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _numbered(spark, data_dir)
    return g.named(algorithms.core_numbers(g.nodes, g.edges), "name")


def _triangles(g: NumberedGraph) -> DataFrame:
    """Triangles through each node; numbers of 4 bytes halve the lists of neighbours that are compared."""
    nodes = g.nodes.withColumn("name", F.col("name").cast("int"))
    edges = g.edges.withColumns({end: F.col(end).cast("int") for end in ("source", "target")})
    return algorithms.triangle_counts(nodes, edges)


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _numbered(spark, data_dir)
    return g.named(_triangles(g), "name")


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _numbered(spark, data_dir)
    return g.named(algorithms.local_clustering(metrics.node_degrees(g.nodes, g.edges), _triangles(g)), "name")


def approx_distinct_names_per_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    mentions = _graph(spark, data_dir).mentions
    return sketches.approx_distinct_per_group(mentions, "label", "name")


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with at least 0.5% of all mentions, counts within 0.05% of all mentions."""
    mentions = _graph(spark, data_dir).mentions
    return sketches.frequent_items(mentions.select("name"), "name", support=0.005, error=0.0005).select(
        "name", F.col("approx_names").alias("approx_mentions")
    )


def approx_credit_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_quantiles(_graph(spark, data_dir).record_pair_load, "mentions")


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return sketches.approx_quantiles(metrics.node_degrees(g.nodes, g.edges), "degree")


def similar_name_pairs_minhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node-name pairs with trigram Jaccard similarity of at least 0.8, found by MinHash bands."""
    return sketches.similar_name_pairs(_graph(spark, data_dir).nodes.select("name"))


DEFAULT_CUTOFF = 2005


def group_role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted roles for group credits without one, from a model trained on the rest."""
    from creditgraph.operators import learning

    records = read_catalogue(spark, data_dir)
    credits = reliable_checkpoint(learning.group_credits(records))
    model, _, _ = learning.train_role_model(credits)
    return learning.predict_missing_roles(model, credits)


def collaboration_link_prediction(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Top-10 predicted new collaborators per name from the graph up to `cutoff`, marked if realised."""
    from creditgraph.operators import learning

    g = _graph(spark, data_dir)
    past, new = learning.split_graph(g.name_pairs, cutoff)
    past = reliable_checkpoint(past)
    new = reliable_checkpoint(new)
    return learning.predict_links(past, new)


def publication_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication label and year: records, mentions, distinct and first-time names."""
    return metrics.publication_year_activity(_graph(spark, data_dir).mentions)


def name_credit_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node name and credit kind: mentions, roles and first year."""
    return metrics.name_credit_kinds(_graph(spark, data_dir).mentions)


def publication_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which publications share contributors, and how many."""
    return networks.publication_network(clean_mentions(read_catalogue(spark, data_dir), extra_cols=["publication"]))


def edge_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each collaboration stands out among its two names' ties."""
    return networks.edge_significance(staged(_graph(spark, data_dir).edges.select("source", "target", "weight"), "edges"))


def edge_year_weights_by_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight of each edge by year and publication label."""
    return networks.edge_year_weights_by_publication(_graph(spark, data_dir).name_pairs)


def active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The separate periods in which names and collaborations are active."""
    g = _graph(spark, data_dir).keep_mentions()
    return networks.active_periods(g.mentions, g.name_pairs)


def catalogue_changes_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the exports would change in the catalogue, record by record."""
    landed = staged(landed_records(read_record_xml(spark, data_dir)), "landed")
    return changes.catalogue_changes(read_catalogue(spark, data_dir), landed)


def graph_changes_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the exports would change in the co-credit graph, edge by edge."""
    landed = staged(landed_records(read_record_xml(spark, data_dir)), "landed")
    return changes.graph_changes(read_catalogue(spark, data_dir), landed)
