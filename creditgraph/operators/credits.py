"""Credit lists: combining, rostering and flattening.

A catalogue record credits people (`contributors`), groups
(`group_contributors`), artists (`artists`) and, rarely, `creators`.  Each list
is an optional block, so a missing block always counts as an empty list and
never borrows another record's credits.  All steps here are narrow
(no shuffle): they run as projections over the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgraph.functions.names import person_name

def _null_str() -> Column:
    return F.lit(None).cast("string")


def _items(list_col: str) -> Column:
    return F.coalesce(F.col(f"{list_col}.item"), F.array())


def credit_array(
    role_default: str | None = None,
    people_list: str = "contributors",
    name_fn=None,
    include_creators: bool = False,
) -> Column:
    """All credits of a record as `ARRAY<STRUCT<kind, name, role, family, given>>`.

    Order: people, then groups, then artists, each in catalogue order, with
    duplicates kept.  People are named `family, given`; group names and
    artist texts are taken as they are.  `role_default` replaces a missing
    role of people and groups (artists never have a role).  `name_fn`, when
    given, rewrites every name inside the array, so the rewrite runs exactly
    once per credit.  With `include_creators` the rarely used `creators` list
    is a fourth list, placed right after the people (kind `creator`).
    """
    fix = name_fn or (lambda c: c)

    def people_of(list_col: str, kind: str) -> Column:
        return F.transform(
            _items(list_col),
            lambda x: F.struct(
                F.lit(kind).alias("kind"),
                fix(person_name(x["name"]["family"], x["name"]["given"])).alias("name"),
                role(x).alias("role"),
                x["name"]["family"].alias("family"),
                x["name"]["given"].alias("given"),
            ),
        )

    def role(item: Column) -> Column:
        return item["type"] if role_default is None else F.coalesce(item["type"], F.lit(role_default))

    people = people_of(people_list, "person")
    groups = F.transform(
        _items("group_contributors"),
        lambda x: F.struct(
            F.lit("group").alias("kind"),
            fix(x["name"] if role_default is None else F.coalesce(x["name"], F.lit(""))).alias("name"),
            role(x).alias("role"),
            _null_str().alias("family"),
            _null_str().alias("given"),
        ),
    )
    artists = F.transform(
        _items("artists"),
        lambda x: F.struct(
            F.lit("artist").alias("kind"),
            fix(x).alias("name"),
            _null_str().alias("role"),
            _null_str().alias("family"),
            _null_str().alias("given"),
        ),
    )
    if include_creators:
        return F.concat(people, people_of("creators", "creator"), groups, artists)
    return F.concat(people, groups, artists)


def combined_credits(records: DataFrame, include_creators: bool = False) -> DataFrame:
    """Normalise each record to id, date, publication and one combined credit list.

    People are `family, given` (missing parts as ''), group names default to
    '', roles default to '' for people and groups and are null for artists.
    Other scalar fields are dropped and no names are cleaned.  Creators join
    the list after the people only when `include_creators` is set.
    """
    return records.select(
        "eprintid",
        "date",
        "publication",
        credit_array(role_default="", include_creators=include_creators).alias("credits"),
    )


def person_roster(records: DataFrame) -> DataFrame:
    """One row per personal credit: `family, given` and its role ('' when missing)."""
    return records.select("eprintid", F.explode("contributors.item").alias("it")).select(
        "eprintid",
        person_name(F.col("it.name.family"), F.col("it.name.given")).alias("name"),
        F.coalesce(F.col("it.type"), F.lit("")).alias("role"),
    )


def group_roster(records: DataFrame) -> DataFrame:
    """One row per group credit; missing name and role are '' and the row stays."""
    return records.select("eprintid", F.explode("group_contributors.item").alias("it")).select(
        "eprintid",
        F.coalesce(F.col("it.name"), F.lit("")).alias("name"),
        F.coalesce(F.col("it.type"), F.lit("")).alias("role"),
    )


def artist_roster(records: DataFrame) -> DataFrame:
    """One row per artist credit, text exactly as stored."""
    return records.select("eprintid", F.explode("artists.item").alias("name"))


def creator_roster(records: DataFrame) -> DataFrame:
    """One row per `creators` credit, named `family, given` like people."""
    return records.select("eprintid", F.explode("creators.item").alias("it")).select(
        "eprintid", person_name(F.col("it.name.family"), F.col("it.name.given")).alias("name")
    )


def tagged_rosters(records: DataFrame, include_creators: bool = False) -> DataFrame:
    """The rosters as one table `(roster, eprintid, name, role)`, role null for artists and creators."""
    null_role = _null_str().alias("role")
    parts = [
        person_roster(records).select(F.lit("person").alias("roster"), "eprintid", "name", "role"),
        group_roster(records).select(F.lit("group").alias("roster"), "eprintid", "name", "role"),
        artist_roster(records).select(F.lit("artist").alias("roster"), "eprintid", "name", null_role),
    ]
    if include_creators:
        parts.append(
            creator_roster(records).select(
                F.lit("creator").alias("roster"), "eprintid", "name", null_role
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def roster_name_counts(records: DataFrame) -> DataFrame:
    """Per roster and exact raw name: credits and distinct records crediting it."""
    return (
        tagged_rosters(records, include_creators=True)
        .groupBy("roster", "name")
        .agg(F.count(F.lit(1)).alias("credits"), F.countDistinct("eprintid").alias("records"))
    )


def group_role_counts(records: DataFrame) -> DataFrame:
    """Per group role ('' when missing): credits and distinct group names."""
    return (
        group_roster(records)
        .groupBy("role")
        .agg(F.count(F.lit(1)).alias("credits"), F.countDistinct("name").alias("names"))
    )
