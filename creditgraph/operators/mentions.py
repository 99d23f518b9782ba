"""Mentions: one cleaned (record, name) row per credit.

Mentions are the base of every graph output.  They are produced by narrow
projections over the scan (no shuffle): the credit lists are combined,
unnested, cleaned and keyed in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgraph.functions.keys import KEY_WIDTH, publication_label, record_key
from creditgraph.functions.names import clean_name
from creditgraph.functions.temporal import year_of
from creditgraph.operators.credits import credit_array

# What mentions are made of.
GRAPH_COLUMNS = ["eprintid", "date", "publication", "contributors", "group_contributors", "artists"]
MENTION_COLUMNS = ["eprintid", "record_key", "label", "date", "year", "kind", "role", "name"]


def raw_credits(records: DataFrame) -> DataFrame:
    """One row per credit with its uncleaned name: people, groups, then artists.

    Columns: eprintid, publication, date, kind, role (the item's type), raw_name.
    `creators` are not part of the graph.
    """
    return records.select(
        "eprintid", "publication", "date", F.inline(credit_array())
    ).select("eprintid", "publication", "date", "kind", "role", F.col("name").alias("raw_name"))


def clean_mentions(
    records: DataFrame, key_width: int | None = KEY_WIDTH, extra_cols: list[str] | None = None
) -> DataFrame:
    """Clean credited names and key them by record.

    Every record row counts, copies and older versions included.  Blank names
    (null, or '' after cleaning) are dropped.  With the default `key_width`
    the record key is `id|publication` cut to 35 characters plus `...`, and
    the label is recovered from the key; with `key_width=None` the key is the
    whole `id|publication` and the label the whole publication title.

    Names are cleaned inside the credit array, before unnesting, so the
    cleaning runs once per credit and the blank-name filter (on a generator
    output) cannot be pushed below it and re-evaluate the cleaning.
    `extra_cols` are carried through unchanged (e.g. the search that selected
    the record).
    """
    extra = list(extra_cols or [])
    key = record_key(F.col("eprintid"), F.col("publication"), key_width)
    if key_width is None:
        label = F.coalesce(F.col("publication"), F.lit(""))
    else:
        label = publication_label(key)
    keyed = records.select(
        *extra,
        "eprintid",
        key.alias("record_key"),
        label.alias("label"),
        "date",
        year_of(F.col("date")).alias("year"),
        F.inline(credit_array(name_fn=clean_name)),
    )
    return keyed.where(F.col("name") != "").select(*extra, *MENTION_COLUMNS)


def name_cleaning_audit(records: DataFrame) -> DataFrame:
    """Per (kind, exact raw name): the node name it becomes and how many credits carry it.

    Raw names are counted first and cleaned afterwards, so the cleaning
    expressions run once per distinct raw name rather than once per credit.
    """
    counts = raw_credits(records).groupBy("kind", "raw_name").agg(F.count(F.lit(1)).alias("credits"))
    cleaned = clean_name(F.col("raw_name"))
    return counts.select(
        "kind",
        "raw_name",
        F.when(cleaned != "", cleaned).alias("clean_name"),
        "credits",
    )
