"""Catalogue maintenance: snapshots, version history, validation and upserts.

The landed catalogue holds one row per landed record version: records loaded
twice appear as identical rows, and a record may also have older versions
(same eprintid, earlier lastmod).  Rows equal in (eprintid, lastmod) are
identical, so that pair identifies a distinct version.

Latest-version selection uses `max_by` aggregations, which combine map-side:
a record with very many copies or versions is reduced per task before the
shuffle instead of being sorted in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditgraph.functions.names import clean_name, trim_controls
from creditgraph.functions.temporal import year_of
from creditgraph.operators.credits import credit_array
from creditgraph.sources.catalogue import CATALOGUE_COLUMN_NAMES

KNOWN_STATUSES = ["archive", "buffer", "inbox", "deletion"]


def _latest_by(df: DataFrame, key: str, order: F.Column, columns: list[str]) -> DataFrame:
    row = F.struct(*columns)
    return df.groupBy(key).agg(F.max_by(row, order).alias("_w")).select("_w.*")


def dedupe_catalogue(records: DataFrame) -> DataFrame:
    """Current snapshot: one row per exact eprintid, holding its greatest-lastmod row.

    Deleted records are kept; filter on `eprint_status` for a live view.
    """
    return _latest_by(records, "eprintid", F.col("lastmod"), CATALOGUE_COLUMN_NAMES).select(
        *CATALOGUE_COLUMN_NAMES
    )


def live_catalogue(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current snapshot without records whose latest status is `deletion`.

    Name the `columns` you need, and no others are shuffled.
    """
    columns = columns or CATALOGUE_COLUMN_NAMES
    latest = _latest_by(records, "eprintid", F.col("lastmod"), list(dict.fromkeys([*columns, "eprint_status"])))
    return latest.where(F.col("eprint_status") != "deletion").select(*columns)


def distinct_versions(records: DataFrame) -> DataFrame:
    """One row per distinct (eprintid, lastmod) with the number of identical copies."""
    cols = [c for c in CATALOGUE_COLUMN_NAMES if c not in ("eprintid", "lastmod")]
    return records.groupBy("eprintid", "lastmod").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in cols]
    )


def version_history(records: DataFrame) -> DataFrame:
    """Validity intervals of record versions: valid_from, valid_to (next lastmod), is_current.

    A record's versions are few, so the `lead` window over one eprintid is
    small; the window sorts and spills rather than holding a group in memory.
    """
    versions = records.groupBy("eprintid", "lastmod").agg(
        F.first("eprint_status").alias("eprint_status"), F.first("publication").alias("publication")
    )
    w = Window.partitionBy("eprintid").orderBy("lastmod")
    return versions.select(
        "eprintid",
        F.col("lastmod").alias("valid_from"),
        F.lead("lastmod").over(w).alias("valid_to"),
        F.lead("lastmod").over(w).isNull().alias("is_current"),
        "eprint_status",
        "publication",
    )


def has_clean_name() -> F.Column:
    """True when at least one people, group or artist credit survives name cleaning."""
    return F.exists(credit_array(), lambda c: F.coalesce(clean_name(c["name"]) != "", F.lit(False)))


def validate_catalogue(records: DataFrame) -> DataFrame:
    """Flag data-quality problems on every distinct catalogue row.

    Flags: duplicated (identical copies), superseded (a later lastmod
    exists), year_unknown, no_publication, no_names (nothing survives name
    cleaning) and unknown_status; `ok` when none is set.
    """
    per_version = records.groupBy("eprintid", "lastmod").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("date").alias("date"),
        F.first("publication").alias("publication"),
        F.first("eprint_status").alias("eprint_status"),
        F.first(has_clean_name()).alias("named"),
    )
    newest = records.groupBy("eprintid").agg(F.max("lastmod").alias("newest"))
    flagged = per_version.join(newest, "eprintid").select(
        "eprintid",
        "lastmod",
        (F.col("copies") > 1).alias("duplicated"),
        F.coalesce(F.col("newest") > F.col("lastmod"), F.lit(False)).alias("superseded"),
        year_of(F.col("date")).isNull().alias("year_unknown"),
        F.coalesce(trim_controls(F.col("publication")) == "", F.lit(True)).alias("no_publication"),
        (~F.col("named")).alias("no_names"),
        (~F.coalesce(F.col("eprint_status").isin(*KNOWN_STATUSES), F.lit(False))).alias(
            "unknown_status"
        ),
    )
    flags = ["duplicated", "superseded", "year_unknown", "no_publication", "no_names", "unknown_status"]
    ok = ~(F.col(flags[0]))
    for f in flags[1:]:
        ok = ok & ~F.col(f)
    return flagged.withColumn("ok", ok)


def upsert_catalogue(catalogue: DataFrame, landed: DataFrame) -> DataFrame:
    """Merge landed record versions into the catalogue, keeping each id's latest version.

    Winner per exact eprintid: greatest lastmod (an unknown lastmod loses to
    any dated one); on equal lastmod a landed record beats a catalogue row and
    the greater chunk_id wins among landed ones.  An id whose winner has
    status `deletion` is removed.  The result depends only on the inputs, so
    re-running with the same inputs gives the same table.
    """
    existing = catalogue.select(
        *CATALOGUE_COLUMN_NAMES, F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("_chunk")
    )
    incoming = landed.select(*CATALOGUE_COLUMN_NAMES, F.lit(1).alias("_src"), F.col("chunk_id").alias("_chunk"))
    order = F.struct(
        F.col("lastmod").isNotNull(),
        F.coalesce(F.col("lastmod"), F.lit("1900-01-01 00:00:00").cast("timestamp_ntz")),
        F.col("_src"),
        F.coalesce(F.col("_chunk"), F.lit(-1).cast("bigint")),
    )
    winners = _latest_by(existing.unionByName(incoming), "eprintid", order, CATALOGUE_COLUMN_NAMES)
    return winners.where(F.col("eprint_status").isNull() | (F.col("eprint_status") != "deletion")).select(
        *CATALOGUE_COLUMN_NAMES
    )
