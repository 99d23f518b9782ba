"""What newly landed exports change, in the catalogue and in its graph.

Only records that the exports touch can differ, so both sides of a comparison start from these alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from creditgraph.functions.names import clean_name
from creditgraph.operators.catalogue import live_catalogue, upsert_catalogue
from creditgraph.operators.credits import credit_array
from creditgraph.operators.graph import publications_text
from creditgraph.operators.mentions import GRAPH_COLUMNS, clean_mentions
from creditgraph.operators.pairs import key_members, name_pairs
from creditgraph.session import staged
from creditgraph.sources.catalogue import CATALOGUE_COLUMN_NAMES


def touched_records(records: DataFrame, landed: DataFrame) -> DataFrame:
    """`before` and `after`, each a whole record or null, for every `eprintid` that the exports hold."""
    ids = landed.select("eprintid").distinct()
    touched = records.join(ids, "eprintid", "left_semi")
    whole = F.struct(*CATALOGUE_COLUMN_NAMES)
    before = live_catalogue(touched).select("eprintid", whole.alias("before"))
    return before.join(upsert_catalogue(touched, landed).select("eprintid", whole.alias("after")), "eprintid", "full")


def _filled(value: Column, kind: DataType) -> Column:
    """`value` with '', empty lists and structures that hold nothing as null, inside lists too."""
    if isinstance(kind, StringType):
        return F.when(value != "", value)
    if isinstance(kind, ArrayType):
        return F.when(F.size(value) > 0, F.transform(value, lambda x: _filled(x, kind.elementType)))
    if isinstance(kind, StructType):
        fields = [_filled(value[f.name], f.dataType) for f in kind]
        held = F.struct(*(x.alias(f.name) for x, f in zip(fields, kind)))
        return F.when(F.exists(F.array(*(x.isNotNull() for x in fields)), lambda known: known), held)
    return value


def _credited(records: DataFrame, side: str) -> DataFrame:
    """Each record's distinct cleaned names in `names_<side>`."""
    names = F.transform(credit_array(name_fn=clean_name), lambda c: c["name"])
    known = F.array_distinct(F.filter(names, lambda n: n != ""))
    return records.select(F.struct("*").alias(side), known.alias(f"names_{side}"), "eprintid")


def catalogue_changes(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Per record that merging the exports would add, remove or change: the fields and the credited names.

    `fields` lists the columns that differ, `lastmod` apart, for changed records; `names_added` and
    `names_removed` list cleaned names.  All lists are sorted.  Missing and empty values count as equal.
    """
    found = staged(touched_records(records, landed), "touched-records")
    before, after = (_credited(found.where(F.col(side).isNotNull()).select(f"{side}.*"), side) for side in ("before", "after"))
    both = before.join(after, "eprintid", "full")
    kinds = {f.name: f.dataType for f in found.schema["before"].dataType if f.name not in ("eprintid", "lastmod")}
    differing = [
        F.when(~_filled(F.col(f"before.{c}"), kind).eqNullSafe(_filled(F.col(f"after.{c}"), kind)), F.lit(c)) for c, kind in kinds.items()
    ]
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    none = F.array().cast("array<string>")
    names = {side: F.coalesce(f"names_{side}", none) for side in ("before", "after")}
    rows = both.select(
        "eprintid",
        change.alias("change"),
        F.when(change == "changed", F.array_sort(F.array_compact(F.array(*differing)))).otherwise(none).alias("fields"),
        F.array_sort(F.array_except(names["after"], names["before"])).alias("names_added"),
        F.array_sort(F.array_except(names["before"], names["after"])).alias("names_removed"),
    )
    return rows.where((F.col("change") != "changed") | (F.size("fields") > 0))


def graph_changes(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Edges that merging the exports would add, remove or alter, with their values on both sides.

    Names are paired anew only under record keys in which something changed.  What other keys add to
    an edge is needed for the edges found there alone, so only their names are paired elsewhere.
    """
    found = staged(touched_records(records, landed), "touched-records")
    differs = ~F.struct(*(F.col(f"before.{c}") for c in GRAPH_COLUMNS)).eqNullSafe(F.struct(*(F.col(f"after.{c}") for c in GRAPH_COLUMNS)))
    ids = landed.select("eprintid").distinct()
    untouched = live_catalogue(records.join(ids, "eprintid", "left_anti"), GRAPH_COLUMNS)
    kept = found.where(~differs).select(*(F.col(f"after.{c}") for c in GRAPH_COLUMNS))
    columns = ["record_key", "label", "name", "year"]
    constant = staged(clean_mentions(untouched.unionByName(kept)).select(*columns), "constant-mentions")
    sides = {
        side: staged(clean_mentions(found.where(differs & F.col(side).isNotNull()).select(f"{side}.*")).select(*columns), f"{side}-mentions")
        for side in ("before", "after")
    }
    keys = staged(sides["before"].unionByName(sides["after"]).select("record_key").distinct(), "changed-keys")
    beside = constant.join(keys, "record_key", "left_semi")
    before, after = (
        name_pairs(staged(key_members(mentions.unionByName(beside)), "members")).withColumn("side", F.lit(side))
        for side, mentions in sides.items()
    )
    changed = staged(before.unionByName(after), "changed-pairs")

    ends = staged(changed.select("source", "target").distinct(), "touched-edges")
    names = ends.select(F.explode(F.array("source", "target")).alias("name")).distinct()
    elsewhere = key_members(constant.join(keys, "record_key", "left_anti")).join(names, "name", "left_semi")
    constant_pairs = name_pairs(staged(elsewhere, "members")).join(ends, ["source", "target"], "left_semi")
    every = changed.unionByName(constant_pairs.withColumn("side", F.lit("both")))

    def values(side: str) -> list[Column]:
        here = F.col("side").isin(side, "both")
        return [
            F.sum(F.when(here, F.col("pair_rows"))).cast("bigint").alias(f"weight_{side}"),
            F.min(F.when(here, F.col("start"))).alias(f"start_{side}"),
            F.max(F.when(here, F.col("end"))).alias(f"end_{side}"),
            F.collect_set(F.when(here, F.col("label"))).alias(f"labels_{side}"),
        ]

    merged = every.groupBy("source", "target").agg(*values("before"), *values("after"))
    for side in ("before", "after"):
        text = F.when(F.col(f"weight_{side}").isNotNull(), publications_text(f"labels_{side}"))
        merged = merged.withColumn(f"publications_{side}", text)
    pairs = [(F.col(f"{c}_before"), F.col(f"{c}_after")) for c in ("weight", "start", "end", "publications")]
    same = F.lit(True)
    for a, b in pairs:
        same = same & a.eqNullSafe(b)
    change = F.when(F.col("weight_before").isNull(), "added").when(F.col("weight_after").isNull(), "removed").otherwise("changed")
    return merged.where(~same).select("source", "target", change.alias("change"), *(c for pair in pairs for c in pair))
