"""Graph and catalogue metrics built on nodes, edges, pairs and mentions.

All are aggregations and joins over the graph tables.  Where one name's rows
can be very many (a name credited on a large share of records has that many
neighbours), work is split before it is ranked: top-k runs first per
(name, hash bucket of the neighbour) and only the bucket winners meet in the
final per-name ranking.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditgraph.functions.names import trim_controls
from creditgraph.functions.temporal import year_of
from creditgraph.operators.graph import merge_edges


def edge_ends(edges: DataFrame) -> DataFrame:
    """Each undirected edge read in both directions: (name, other, weight)."""
    there = F.struct(F.col("source").alias("name"), F.col("target").alias("other"))
    back = F.struct(F.col("target").alias("name"), F.col("source").alias("other"))
    return edges.select(F.inline(F.array(there, back)), "weight")


def node_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Degree and weighted degree per node; names without edges get 0 and 0."""
    per_name = edge_ends(edges).groupBy("name").agg(
        F.count(F.lit(1)).alias("degree"), F.sum("weight").alias("weighted_degree")
    )
    return nodes.select("name").join(per_name, "name", "left").select(
        "name",
        F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
        F.coalesce("weighted_degree", F.lit(0)).cast("bigint").alias("weighted_degree"),
    )


# Buckets a name's neighbours are spread over before the final per-name ranking.
TOP_K_BUCKETS = 16


def top_collaborators(edges: DataFrame, k: int = 10) -> DataFrame:
    """Each name's k strongest neighbours by weight, ties by neighbour name in binary order."""
    order = [F.col("weight").desc(), F.col("other").asc()]
    ends = edge_ends(edges).withColumn("bucket", F.pmod(F.xxhash64("other"), F.lit(TOP_K_BUCKETS)))
    local = ends.select("*", F.row_number().over(Window.partitionBy("name", "bucket").orderBy(*order)).alias("r"))
    finalists = local.where(F.col("r") <= k)
    ranked = finalists.select(
        "name", "other", "weight", F.row_number().over(Window.partitionBy("name").orderBy(*order)).alias("rank")
    )
    return ranked.where(F.col("rank") <= k).select(
        "name", F.col("rank").cast("int").alias("rank"), F.col("other").alias("collaborator"), "weight"
    )


def isolated_names(nodes: DataFrame, edges: DataFrame, mentions_per_name: DataFrame) -> DataFrame:
    """Nodes that are no edge's endpoint, with their span and mention count."""
    ends = edge_ends(edges).select("name").distinct()
    return (
        nodes.join(ends, "name", "left_anti")
        .join(mentions_per_name, "name", "left")
        .select("name", "start", "end", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"))
    )


def mentions_per_name(members: DataFrame) -> DataFrame:
    """Mention rows per name, from the per-key member counts."""
    return members.groupBy("name").agg(F.sum("m").cast("bigint").alias("mentions"))


def yearly_active(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per year from the first node start to the last node end: active names and edges."""
    bounds = nodes.agg(F.min("start").alias("lo"), F.max("end").alias("hi"))
    years = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("year"))

    def active(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.where(F.col("start").isNotNull())
            .select(F.explode(F.sequence("start", "end")).alias("year"))
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias(alias))
        )

    return (
        years.join(active(nodes, "active_names"), "year", "left")
        .join(active(edges, "active_edges"), "year", "left")
        .select(
            F.col("year").cast("int").alias("year"),
            F.coalesce("active_names", F.lit(0)).cast("bigint").alias("active_names"),
            F.coalesce("active_edges", F.lit(0)).cast("bigint").alias("active_edges"),
        )
    )


def yearly_edge_slices(name_pairs: DataFrame) -> DataFrame:
    """Pair weight per (year, source, target), a pair's year being its key's first year."""
    return (
        name_pairs.where(F.col("start").isNotNull())
        .groupBy(F.col("start").alias("year"), "source", "target")
        .agg(F.sum("pair_rows").cast("bigint").alias("weight"))
    )


def new_per_year(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Names and edges first seen in each known year."""
    n = nodes.where(F.col("start").isNotNull()).groupBy(F.col("start").alias("year")).agg(
        F.count(F.lit(1)).alias("new_names")
    )
    e = edges.where(F.col("start").isNotNull()).groupBy(F.col("start").alias("year")).agg(
        F.count(F.lit(1)).alias("new_edges")
    )
    return n.join(e, "year", "full").select(
        F.col("year").cast("int").alias("year"),
        F.coalesce("new_names", F.lit(0)).cast("bigint").alias("new_names"),
        F.coalesce("new_edges", F.lit(0)).cast("bigint").alias("new_edges"),
    )


def contributor_publication_links(mentions: DataFrame) -> DataFrame:
    """Bipartite (name, label) links: mentions, distinct records and year range."""
    return mentions.groupBy("name", "label").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct("eprintid").alias("records"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )


def publication_summary(records: DataFrame, mentions_with_publication: DataFrame) -> DataFrame:
    """Per exact publication text (null its own group): records, mentions, names, year range."""
    rows = records.groupBy("publication").agg(
        F.countDistinct("eprintid").alias("records"),
        F.min(year_of(F.col("date"))).alias("first_year"),
        F.max(year_of(F.col("date"))).alias("last_year"),
    )
    names = mentions_with_publication.groupBy("publication").agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("name").alias("distinct_names")
    )
    joined = rows.join(names, rows["publication"].eqNullSafe(names["publication"]), "left")
    return joined.select(
        rows["publication"],
        F.col("records").cast("bigint").alias("records"),
        F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
        F.coalesce("distinct_names", F.lit(0)).cast("bigint").alias("distinct_names"),
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
    )


def record_keywords() -> Column:
    """A row's keywords: `kw` split on `;`, trimmed, lower-cased, blanks dropped, each once."""
    parts = F.transform(F.split(F.coalesce(F.col("kw"), F.lit("")), ";"), lambda x: F.lower(trim_controls(x)))
    return F.array_distinct(F.filter(parts, lambda x: x != ""))


def keyword_cooccurrence(records: DataFrame) -> DataFrame:
    """Keyword pairs assigned to the same row: rows sharing them and year range.

    Pairs are formed inside one row's short keyword list, never across a
    group of rows.
    """
    kws = records.select(record_keywords().alias("kws"), year_of(F.col("date")).alias("year"))
    a = kws.select("kws", "year", F.explode("kws").alias("keyword_a"))
    pairs = a.select("keyword_a", "year", F.explode("kws").alias("keyword_b")).where(
        F.col("keyword_a") < F.col("keyword_b")
    )
    return pairs.groupBy("keyword_a", "keyword_b").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )


def ego_network(edges: DataFrame, center: str) -> DataFrame:
    """Edges among `center` and its neighbours; nothing for an unknown or isolated center."""
    neighbours = edge_ends(edges).where(F.col("name") == center).select(F.col("other").alias("member"))
    itself = edges.sparkSession.range(1).select(F.lit(center).alias("member"))
    members = neighbours.unionByName(itself)
    return (
        edges.join(members.withColumnRenamed("member", "source"), "source", "left_semi")
        .join(members.withColumnRenamed("member", "target"), "target", "left_semi")
        .select(*edges.columns)
    )


def time_window_edges(name_pairs: DataFrame, from_year: int, to_year: int) -> DataFrame:
    """Merged edges over pairs whose key years both lie in [from_year, to_year]."""
    inside = name_pairs.where(
        F.col("start").isNotNull()
        & (F.col("start") >= from_year)
        & (F.col("end") <= to_year)
        & F.lit(from_year <= to_year)
    )
    return merge_edges(inside)


def folded_key_udf():
    """Pandas UDF folding names for variant matching.

    NFKD decomposition, combining marks removed, lower-cased, then only
    letters and digits kept.  Built inside a function so the UDF is shipped to
    executors by value and needs nothing installed there.
    """

    def fold(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(text):
            if text is None:
                return None
            kept = "".join(c for c in ud.normalize("NFKD", text) if not ud.category(c).startswith("M"))
            return "".join(c for c in kept.lower() if c.isalnum())

        return names.map(one)

    return F.pandas_udf(fold, "string")


def name_variant_candidates(nodes: DataFrame, mentions_by_name: DataFrame) -> DataFrame:
    """Node names sharing a non-empty folded key with another node name."""
    keyed = nodes.select("name", folded_key_udf()(F.col("name")).alias("folded_key")).where(
        F.col("folded_key") != ""
    )
    shared = keyed.groupBy("folded_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return (
        keyed.join(shared.select("folded_key"), "folded_key")
        .join(mentions_by_name, "name", "left")
        .select("name", "folded_key", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"))
    )


def preferred_names(mentions_by_name: DataFrame) -> DataFrame:
    """`name` and `preferred` for every spelling that another one of the same folded key outdoes.

    The preferred spelling has the most mentions, on a tie it is the smallest in binary order.
    """
    keyed = mentions_by_name.withColumn("folded_key", folded_key_udf()(F.col("name"))).where("folded_key <> ''")
    best = keyed.groupBy("folded_key").agg(F.min_by("name", F.struct(-F.col("mentions"), "name")).alias("preferred"))
    return keyed.join(best, "folded_key").where("name <> preferred").select("name", "preferred")


def publication_year_activity(mentions: DataFrame) -> DataFrame:
    """Per publication label and known year: records, mentions, distinct names and first-time names.

    A name is new in (label, year) when that year is its first known year in
    the whole graph; the first years come from one aggregate per name joined
    back, so no window spans a name's mentions.
    """
    dated = mentions.where(F.col("year").isNotNull())
    first = dated.groupBy("name").agg(F.min("year").alias("first_year"))
    per_name = dated.groupBy("label", "year", "name").agg(F.count(F.lit(1)).alias("m"))
    with_first = per_name.join(first, "name")
    records = dated.groupBy("label", "year").agg(F.countDistinct("eprintid").alias("records"))
    names = with_first.groupBy("label", "year").agg(
        F.sum("m").cast("bigint").alias("mentions"),
        F.count(F.lit(1)).alias("distinct_names"),
        F.sum((F.col("first_year") == F.col("year")).cast("long")).alias("new_names"),
    )
    return records.join(names, ["label", "year"]).select(
        "label",
        F.col("year").cast("int").alias("year"),
        F.col("records").cast("bigint").alias("records"),
        "mentions",
        F.col("distinct_names").cast("bigint").alias("distinct_names"),
        F.col("new_names").cast("bigint").alias("new_names"),
    )


def name_credit_kinds(mentions: DataFrame) -> DataFrame:
    """Per node name and credit kind: mentions, the distinct roles (sorted, '' for none) and first year."""
    return mentions.groupBy("name", "kind").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.array_sort(F.collect_set(F.coalesce(F.col("role"), F.lit("")))).alias("roles"),
        F.min("year").cast("int").alias("first_year"),
    )
