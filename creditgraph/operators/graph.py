"""Nodes and merged edges of the dynamic co-credit graph.

Nodes are cleaned names with their first and last active year; edges merge
all parallel co-credit pairs of two names into one weighted, dated edge.  Both
are single hash aggregations with map-side partial aggregation, so a name that
is credited on a large share of all records is combined per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgraph.functions.names import sanitize
from creditgraph.functions.temporal import activity_spell, interval_text
from creditgraph.operators.pairs import repeated

EDGE_COLUMNS = [
    "source",
    "target",
    "weight",
    "start",
    "end",
    "onset",
    "terminus",
    "duration",
    "publications",
]
NODE_COLUMNS = ["name", "start", "end", "sinterval", "onset", "terminus", "duration"]


def publications_text(labels_col: str) -> F.Column:
    """`_A_B` from an array of distinct labels, in ascending binary order."""
    return F.array_join(
        F.transform(F.array_sort(F.col(labels_col)), lambda x: F.concat(F.lit("_"), x)), ""
    )


def merge_edges(pairs: DataFrame, distinct_records: bool = False) -> DataFrame:
    """Merge name pairs into one undirected edge per (source, target).

    `pairs` carries one row per distinct name pair and key with `pair_rows`
    (see `name_pairs`), or has them together already (see `gathered_pairs`).  weight sums pair rows, or with `distinct_records`
    counts the keys both names share.  start/end are the earliest and latest
    known key years; the spell is null when no year is known.  publications
    joins the distinct labels as `_A_B`.
    """
    weight = F.count(F.lit(1)) if distinct_records else F.sum("pair_rows")
    gathered = ["part"] if "part" in pairs.columns else []
    merged = pairs.groupBy(*gathered, "source", "target").agg(
        weight.cast("bigint").alias("weight"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.collect_set("label").alias("labels"),
    )
    return merged.select(
        "source",
        "target",
        "weight",
        "start",
        "end",
        *activity_spell(F.col("start"), F.col("end")),
        publications_text("labels").alias("publications"),
    )


def node_lifespans(mentions: DataFrame, year_cols: tuple[str, str] = ("year", "year")) -> DataFrame:
    """One node per cleaned name with its first and last known year, interval and spell.

    Works on mentions (`year`) or on per-key members (`first_year`,
    `last_year`), which gives the same nodes from already collapsed rows.
    """
    lo, hi = year_cols
    spans = mentions.groupBy("name").agg(F.min(lo).alias("start"), F.max(hi).alias("end"))
    return spans.select(
        "name",
        "start",
        "end",
        interval_text(F.col("start"), F.col("end")).alias("sinterval"),
        *activity_spell(F.col("start"), F.col("end")),
    )


def distinct_activity(mentions: DataFrame) -> DataFrame:
    """Distinct (name, full date string) pairs with the year derived from the date."""
    return mentions.groupBy("name", "date").agg(F.first("year").alias("year"))


def per_record_edges(pairs: DataFrame) -> DataFrame:
    """The unmerged multigraph: one edge per mention pair, labelled by its record key."""
    year = F.col("start")
    edges = pairs.select(
        "source",
        "target",
        sanitize(F.col("record_key")).alias("edge_label"),
        F.col("label").alias("magazine"),
        year.alias("year"),
        "pair_rows",
    )
    year = F.col("year")
    return repeated(edges, "pair_rows").select(
        "source",
        "target",
        "edge_label",
        "magazine",
        "year",
        interval_text(year, year).alias("sinterval"),
        *activity_spell(year, year),
    )


def graph_elements(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Bag union of node rows and edge rows, tagged by section."""
    node_rows = nodes.select(
        F.lit("node").alias("section"),
        F.col("name").alias("id"),
        F.col("name").alias("label"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("target"),
        F.lit(None).cast("bigint").alias("weight"),
        "start",
        "end",
        "sinterval",
        "onset",
        "terminus",
        "duration",
        F.lit(None).cast("string").alias("publications"),
    )
    edge_rows = edges.select(
        F.lit("edge").alias("section"),
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("label"),
        "source",
        "target",
        "weight",
        "start",
        "end",
        F.lit(None).cast("string").alias("sinterval"),
        "onset",
        "terminus",
        "duration",
        "publications",
    )
    return node_rows.unionByName(edge_rows)
