"""Co-credit pairs: every two different names credited under one record key.

The naive plan crosses each record's mention list with itself.  Here the work
is shaped for skew instead:

1. Mentions are pre-aggregated to one row per (key, name) with its mention
   count `m` (map-side partial aggregation).  Records loaded many times, or
   a name credited repeatedly, collapse before any pairing; a pair of names
   credited m and k times stands for m*k pair rows.
2. Key-level facts (first and last year, number of distinct names) are a
   second, small aggregate joined back on the key.
3. The self-join on the key is salted: a key with d distinct names is split
   into ceil(d / split_size) buckets on one side and the other side is
   replicated into every bucket, so one very wide record (or a key that holds
   a large share of all names) is paired by many tasks instead of one.
   Ordinary keys get a single bucket and are not replicated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgraph.functions.names import UNSAFE_CHARS

# Distinct names of one key handled by one pairing task before the key is split.
DEFAULT_SPLIT_SIZE = 256
REPEAT_BLOCK = 10_000
# Parts into which the partners of a name are dealt, so that a name credited everywhere fills no single task.
PARTNER_PARTS = 4
# Name pairs that one task merges: few enough to be grouped in memory.
PAIRS_PER_TASK = 200_000


def key_members(mentions: DataFrame, key: str = "record_key", copies: str | None = None) -> DataFrame:
    """One row per (key, name): `m` mentions, plus the key's `start`, `end`, `n` and `d`.

    A row stands for as many mentions as its column `copies` says, without one for a single mention.

    `first_year`/`last_year` are the name's years within the key;
    `start`/`end` are the key's minimum and maximum known year over all its
    mentions; `n` is its mention count and `d` its number of distinct names.
    The key-level columns come from a second aggregate over the (key, name)
    rows, joined back on the key.
    """
    per_name = mentions.groupBy(key, "label", "name").agg(
        (F.sum(copies) if copies else F.count(F.lit(1))).alias("m"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    # Key-level facts are a partial aggregate joined back on the key, not a
    # window: a window keeps a whole key in one task, while this join lets
    # adaptive execution split a key with very many names.
    per_key = per_name.groupBy(key).agg(
        F.count(F.lit(1)).alias("d"),
        F.sum("m").alias("n"),
        F.min("first_year").alias("start"),
        F.max("last_year").alias("end"),
    )
    return per_name.join(per_key, key).select(
        key, "label", "name", "m", "first_year", "last_year", "d", "n", "start", "end"
    )


def name_pairs(
    members: DataFrame,
    key: str = "record_key",
    split_size: int = DEFAULT_SPLIT_SIZE,
    carry: list[str] | None = None,
) -> DataFrame:
    """Distinct name pairs per key with the number of mention pairs they stand for.

    Columns: key, label, source, target, start, end, pair_rows; `source <
    target` in binary UTF-8 order, so there are no self-pairs and each
    unordered pair appears once per key.  Each per-name column in `carry`
    comes out twice, as `<col>_source` and `<col>_target`.
    """
    carry = list(carry or [])
    splits = F.greatest(F.lit(1), F.ceil(F.col("d") / F.lit(split_size))).cast("int")
    left = members.select(
        key,
        "label",
        "start",
        "end",
        F.col("name").alias("source"),
        F.col("m").alias("m_source"),
        *[F.col(c).alias(f"{c}_source") for c in carry],
        F.pmod(F.xxhash64("name"), splits).cast("int").alias("salt"),
    )
    right = members.select(
        key,
        F.col("name").alias("target"),
        F.col("m").alias("m_target"),
        *[F.col(c).alias(f"{c}_target") for c in carry],
        F.explode(F.sequence(F.lit(0), splits - 1)).alias("salt"),
    )
    return (
        left.join(right, [key, "salt"])
        .where(F.col("source") < F.col("target"))
        .select(
            key,
            "label",
            "source",
            "target",
            "start",
            "end",
            (F.col("m_source") * F.col("m_target")).alias("pair_rows"),
            *[F.col(f"{c}_{side}") for c in carry for side in ("source", "target")],
        )
    )


def gathered_pairs(members: DataFrame, key: str = "record_key", split_size: int = DEFAULT_SPLIT_SIZE) -> DataFrame:
    """The rows of `name_pairs`, all those of two names in one task, with the `part` that their target belongs to.

    Grouping them by part, source and target takes no further shuffle.  A name moves there once per key with its
    partners, so its own text, the label and the years are not repeated for each pair.  The partners travel as
    one text, which takes half the room of a list; it is cut at characters that no cleaned name holds.

    The number of tasks follows from the number of pairs, since packed partners say little about the room that
    their pairs take.  `members` is read for it, so give a table rather than a long plan.
    """
    pairs = members.agg(F.sum(F.col("d") - 1)).first()[0] or 0  # each pair twice, from either name
    tasks = max(2, math.ceil(pairs / 2 / PAIRS_PER_TASK))
    splits = F.greatest(F.lit(1), F.ceil(F.col("d") / F.lit(split_size))).cast("int")
    lists = members.groupBy(
        key,
        F.pmod(F.xxhash64("name"), splits).cast("int").alias("salt"),
        F.pmod(F.hash("name"), F.lit(PARTNER_PARTS)).alias("part"),
    ).agg(F.collect_list(F.struct(F.col("name").alias("target"), F.col("m").alias("m_target"))).alias("partners"))
    names = members.select(
        key, "label", "start", "end", F.col("name").alias("source"), F.col("m").alias("m_source"),
        F.explode(F.sequence(F.lit(0), splits - 1)).alias("salt"),
    )
    later = F.filter("partners", lambda x: x["target"] > F.col("source"))
    found = names.join(lists, [key, "salt"]).select(
        key, "label", "source", "start", "end", "m_source", "part", later.alias("partners")
    )
    between, before_count = UNSAFE_CHARS[2], UNSAFE_CHARS[0]
    packed = F.transform(
        "partners", lambda x: F.when(x["m_target"] == 1, x["target"]).otherwise(F.concat_ws(before_count, x["target"], x["m_target"]))
    )
    partner = F.col("partner")
    counted = F.when(F.contains(partner, F.lit(before_count)), F.substring_index(partner, before_count, -1).cast("bigint"))
    return (
        found.where(F.size("partners") > 0)
        .withColumn("partners", F.array_join(packed, between))
        .repartition(tasks, "source", "part")
        .withColumn("partner", F.explode(F.split("partners", between)))
        .select(
            key, "label", "source", F.substring_index(partner, before_count, 1).alias("target"), "start", "end",
            (F.col("m_source") * F.coalesce(counted, F.lit(1))).alias("pair_rows"), "part",
        )
    )


def repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column `times` says (1 or more), without that column.

    It takes two steps, so that no row ever holds an array with a place for each of its copies.
    """
    blocks = F.ceil(F.col(times) / REPEAT_BLOCK)
    block = rows.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("_block"))
    left = F.least(F.lit(REPEAT_BLOCK), F.col(times) - F.col("_block") * REPEAT_BLOCK).cast("int")
    return block.select("*", F.explode(F.array_repeat(F.lit(0), left)).alias("_copy")).drop(times, "_block", "_copy")


def cooccurrence_pairs(pairs: DataFrame, key: str = "record_key") -> DataFrame:
    """Expand distinct name pairs into one row per pair of mentions (m*k rows)."""
    return repeated(pairs.select(key, "label", "source", "target", "start", "end", "pair_rows"), "pair_rows")


def record_members(members: DataFrame, key: str = "record_key") -> DataFrame:
    """Per key: its names sorted with duplicates, first and last year, mention count.

    The list is rebuilt from (name, m) rows so that repeated credits and
    copies of a record are carried as counts until the final array.
    """
    grouped = members.groupBy(key, "label").agg(
        F.array_sort(F.collect_list(F.struct("name", "m"))).alias("nm"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("m").alias("mentions"),
    )
    names = F.flatten(F.transform("nm", lambda x: F.array_repeat(x["name"], x["m"].cast("int"))))
    return grouped.select(key, "label", names.alias("names"), "start", "end", "mentions")


def record_pair_load(members: DataFrame, key: str = "record_key") -> DataFrame:
    """Per key: mentions n, distinct names and the (n^2 - sum m^2) / 2 pair rows it generates."""
    return members.groupBy(key).agg(
        F.sum("m").alias("mentions"),
        F.count(F.lit(1)).alias("distinct_names"),
        F.expr("(sum(m) * sum(m) - sum(m * m)) div 2").alias("pairs"),
    )
