"""From catalogue records to the co-credit graph, as one lazily composed plan.

`CreditGraph` wires the operators together and exposes every intermediate
table, so a job that needs several outputs (nodes and edges, GML and edge
list) builds each shared stage once.  The per-key members table is staged on
shared storage because both sides of the pairing self-join and the node
aggregate read it.  Nothing is cached, so a later job never sees old input.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgraph.functions.keys import KEY_WIDTH
from creditgraph.operators import gml, graph, mentions, pairs
from creditgraph.operators.ordering import ordered_positions
from creditgraph.session import staged
from creditgraph.sources.csv_sinks import write_edge_list


@dataclass
class CreditGraph:
    records: DataFrame
    key_width: int | None = KEY_WIDTH
    split_size: int = pairs.DEFAULT_SPLIT_SIZE
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def mentions(self) -> DataFrame:
        return self._get("mentions", lambda: mentions.clean_mentions(self.records, self.key_width))

    def keep_mentions(self) -> "CreditGraph":
        """Stage mentions too, for jobs that count or reuse them beside the graph."""
        self._cache["mentions"] = staged(self.mentions, "mentions")
        return self

    def renamed(self, names: DataFrame) -> "CreditGraph":
        """The graph in which every `name` listed in `names` goes by its `preferred` one."""
        mentions = self.mentions.join(names, "name", "left").withColumn("name", F.coalesce("preferred", "name"))
        return CreditGraph(self.records, self.key_width, self.split_size, {"mentions": mentions.drop("preferred")})

    @property
    def members(self) -> DataFrame:
        """Per (key, name) rows, staged: both sides of the pairing self-join read them."""
        return self._get("members", lambda: staged(pairs.key_members(self.mentions), "members"))

    @property
    def name_pairs(self) -> DataFrame:
        return self._get("name_pairs", lambda: pairs.name_pairs(self.members, split_size=self.split_size))

    @property
    def gathered_pairs(self) -> DataFrame:
        return pairs.gathered_pairs(self.members, split_size=self.split_size)

    @property
    def cooccurrence_pairs(self) -> DataFrame:
        return pairs.cooccurrence_pairs(self.name_pairs)

    @property
    def record_members(self) -> DataFrame:
        return pairs.record_members(self.members)

    @property
    def record_pair_load(self) -> DataFrame:
        return pairs.record_pair_load(self.members)

    @property
    def nodes(self) -> DataFrame:
        return self._get(
            "nodes", lambda: graph.node_lifespans(self.members, ("first_year", "last_year"))
        )

    @property
    def edges(self) -> DataFrame:
        return self._get("edges", lambda: graph.merge_edges(self.gathered_pairs))

    @property
    def edges_distinct_records(self) -> DataFrame:
        return graph.merge_edges(self.gathered_pairs, distinct_records=True)

    @property
    def per_record_edges(self) -> DataFrame:
        return graph.per_record_edges(self.name_pairs)

    @property
    def elements(self) -> DataFrame:
        return graph.graph_elements(self.nodes, self.edges)


def write_graph(g: CreditGraph, out: str) -> DataFrame:
    """Write the graph as GML and as an edge list under `out`; returns its nodes and edges as one table."""
    nodes, edges = staged(g.nodes, "nodes"), staged(g.edges, "edges")
    gml.write_gml(nodes, edges, f"{out}/graph.gml")
    write_edge_list(edges, f"{out}/edges.tsv")
    return graph.graph_elements(nodes, edges)


class NumberedGraph:
    """Nodes and edges with each name replaced by its place in binary name order.

    Loops over the graph then shuffle and compare numbers, and the smallest number still stands for
    the smallest name.  `named` puts the names back into a result.
    """

    def __init__(self, g: CreditGraph):
        placed = ordered_positions(g.nodes.select("name"), [F.col("name").asc()])
        self.names = staged(placed.select("name", F.col("pos").alias("id")), "names")
        self.nodes = self.names.select(F.col("id").alias("name"))
        # Numbered before they are paired: a graph has far more edges than records have names.
        members = g.members.join(self.names, "name").drop("name").withColumnRenamed("id", "name")
        found = pairs.name_pairs(members, split_size=g.split_size)
        self.edges = staged(found.groupBy("source", "target").agg(F.sum("pair_rows").cast("bigint").alias("weight")), "edges")

    def number(self, name: str | None) -> int | None:
        row = self.names.where(F.col("name") == F.lit(name)).first()
        return row["id"] if row else None

    def named(self, result: DataFrame, *columns: str) -> DataFrame:
        order = result.columns
        for column in columns:
            texts = self.names.select(F.col("id").alias(column), F.col("name").alias("_text"))
            result = result.join(texts, column).drop(column).withColumnRenamed("_text", column)
        return result.select(*order)
