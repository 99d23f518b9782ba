"""Catalogue maintenance and search jobs over the landed tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.operators import catalogue, pairs, selection
from creditgraph.operators.mentions import GRAPH_COLUMNS, clean_mentions
from creditgraph.operators.ordering import ordered_positions
from creditgraph.plans.graph_build import CreditGraph, write_graph
from creditgraph.session import job_output_dir, reliable_checkpoint, staged
from creditgraph.sources import xml
from creditgraph.sources.catalogue import (
    CATALOGUE_COLUMN_NAMES,
    read_catalogue,
    read_record_xml,
    read_saved_searches,
)
from creditgraph.sources.catalogue_table import CatalogueTable


def dedupe_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current snapshot: latest version of every record id, deletions kept."""
    return catalogue.dedupe_catalogue(read_catalogue(spark, data_dir))


def validate_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality flags per distinct catalogue row; rows not ok go to a quarantine table."""
    records = read_catalogue(spark, data_dir)
    flags = reliable_checkpoint(catalogue.validate_catalogue(records))
    flags.where(~F.col("ok")).write.mode("overwrite").parquet(
        f"{job_output_dir(spark, 'validate_catalogue')}/quarantine"
    )
    return flags


def catalogue_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each version of a record started and stopped being current."""
    return catalogue.version_history(read_catalogue(spark, data_dir))


def current_snapshot_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged edges of the live catalogue: latest versions, deletions left out."""
    return CreditGraph(catalogue.live_catalogue(read_catalogue(spark, data_dir), GRAPH_COLUMNS)).edges


def upsert_catalogue(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Merge newly exported versions into the catalogue, which keeps each record's latest one.

    Given a `run_dir`, the catalogue table lies there and is changed in place: the first run starts it from the
    landed catalogue, later ones rewrite only the parts in which a record changed.  Exports merged one after
    the other give what all at once would.  Without it the job starts afresh.  Each run leaves its
    rejected chunks beside the table.
    """
    out = run_dir or f"{job_output_dir(spark, 'upsert_catalogue')}/run-{uuid.uuid4().hex}"
    scanned = staged(xml.scan_chunks(read_record_xml(spark, data_dir)), "scanned")
    landed, rejects = xml.land_chunks_from_scan(scanned)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    table = CatalogueTable(spark, f"{out}/catalogue")
    table.merge(landed, read_catalogue(spark, data_dir))
    return table.records()


def _first_search(spark: SparkSession, data_dir: str, mode: str) -> str | None:
    """Terms of the earliest saved search in `mode` (a one-row parameter lookup)."""
    row = (
        read_saved_searches(spark, data_dir)
        .where((F.col("mode") == mode) & (F.size(selection.search_terms(F.col("terms"))) > 0))
        .orderBy("search_id")
        .select("terms")
        .first()
    )
    return row["terms"] if row else None


def select_visible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived, shown records."""
    return selection.select_visible(read_catalogue(spark, data_dir)).select(*selection.SELECTED_COLUMNS)


def select_by_artists(spark: SparkSession, data_dir: str, terms: str | None = None) -> DataFrame:
    """Visible records matching any artist term (default: the earliest saved artist search)."""
    terms = terms if terms is not None else _first_search(spark, data_dir, "artists")
    return selection.select_by_artists(read_catalogue(spark, data_dir), terms).select(
        *selection.SELECTED_COLUMNS
    )


def select_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `all` export: visible records with public, restricted or no full text."""
    return selection.select_by_status(read_catalogue(spark, data_dir)).select(*selection.SELECTED_COLUMNS)


def select_by_keywords(spark: SparkSession, data_dir: str, terms: str | None = None) -> DataFrame:
    """Visible records matching any keyword term (default: the earliest saved keyword search)."""
    terms = terms if terms is not None else _first_search(spark, data_dir, "keywords")
    return selection.select_by_keywords(read_catalogue(spark, data_dir), terms).select(
        *selection.SELECTED_COLUMNS
    )


def search_all_terms(spark: SparkSession, data_dir: str, terms: str | None = None) -> DataFrame:
    """Free-text search (default: the earliest saved free-text search)."""
    terms = terms if terms is not None else _first_search(spark, data_dir, "xkeywords")
    return selection.search_all_terms(read_catalogue(spark, data_dir), terms).select(
        *selection.SELECTED_COLUMNS
    )


def catalogue_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All catalogue rows numbered in export order (newest first)."""
    records = read_catalogue(spark, data_dir).select(
        "eprintid", "lastmod", "date", selection.first_contributor().alias("first_contributor"), "title"
    )
    return ordered_positions(records, selection.catalogue_order_keys()).select(
        "pos", "eprintid", "lastmod", "date", "first_contributor", "title"
    )


def run_all_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved search at once: one row per (search, selected catalogue row)."""
    matches = selection.saved_search_matches(
        read_catalogue(spark, data_dir), read_saved_searches(spark, data_dir)
    )
    return selection.expand_copies(matches).select("search_id", "eprintid", "lastmod")


def saved_search_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each saved search's ordered export, written with whole records to its output file under `out`.

    Without `out`, every run writes to a new folder of the job's output folder.
    """
    out = out or f"{job_output_dir(spark, 'saved_search_export')}/{uuid.uuid4().hex}"
    records = read_catalogue(spark, data_dir)
    searches = read_saved_searches(spark, data_dir)
    matches = selection.expand_copies(selection.saved_search_matches(records, searches))
    versions = staged(records.dropDuplicates(["eprintid", "lastmod"]), "versions")
    rows = versions.select("eprintid", "lastmod", "date", "title", selection.first_contributor().alias("first_contributor"))
    selected = matches.join(rows, ["eprintid", "lastmod"])
    numbered = staged(ordered_positions(selected, selection.catalogue_order_keys(), group_cols=["search_id"]), "numbered")
    xml.write_search_exports(searches, numbered, versions, out)
    return numbered.select("search_id", "pos", "eprintid", "date", "title")


def edges_per_saved_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged edges among the records each saved search selects, keyed by search.

    Edges are built once per distinct query (mode plus sorted terms) and then
    attached to every saved search with that query.  Names are cleaned once per version of a record,
    however many queries select it, and copies of a version are carried as a count.
    """
    records = read_catalogue(spark, data_dir)
    signatures = selection.search_signatures(read_saved_searches(spark, data_dir))
    matches = selection.signature_matches(records, signatures)
    versions = records.select(*GRAPH_COLUMNS, "lastmod").dropDuplicates(["eprintid", "lastmod"])
    mentions = clean_mentions(versions, extra_cols=["lastmod"]).join(matches, ["eprintid", "lastmod"])
    # Pairs form within one query's copy of a record key: scope the key by query.
    scoped = mentions.withColumn("record_key", F.concat(F.col("signature"), F.lit("\u0001"), "record_key"))
    members = staged(pairs.key_members(scoped, copies="copies"), "members")
    found = pairs.name_pairs(members).withColumn(
        "signature", F.substring_index("record_key", "\u0001", 1)
    )
    per_query = found.groupBy("signature", "source", "target").agg(
        F.sum("pair_rows").cast("bigint").alias("weight"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    return selection.per_search(per_query, signatures).select(
        "search_id", "source", "target", "weight", "start", "end"
    )


def search_then_graph(
    spark: SparkSession, data_dir: str, mode: str = "artists", terms: str | None = None
) -> DataFrame:
    """One search's selection turned into its own dynamic graph, written as GML and edge list."""
    if terms is None and mode != "all":
        terms = _first_search(spark, data_dir, mode)
    selected = selection.select_by_mode(read_catalogue(spark, data_dir), mode, terms)
    return write_graph(CreditGraph(selected), job_output_dir(spark, "search_then_graph"))


def search_to_xml_export(
    spark: SparkSession, data_dir: str, mode: str = "all", terms: str | None = None, out: str | None = None
) -> DataFrame:
    """Save the whole records of one search as an XML export at `out`, in catalogue order.

    Returns what the export holds when it is landed again, numbered by `pos` in document order.  Text comes back as
    it was, but for characters that XML forbids; `lastmod` keeps whole seconds.
    """
    out = out or f"{job_output_dir(spark, 'search_to_xml_export')}/export.xml"
    selected = selection.select_by_mode(read_catalogue(spark, data_dir), mode, terms)
    selected = staged(selected.withColumn("first_contributor", selection.first_contributor()), "selected")
    xml.write_export(selected, selection.catalogue_order_keys(), out)
    landed = xml.landed_records(xml.read_export_files(spark, out))
    return ordered_positions(landed, [F.col("chunk_id").asc()]).select("pos", *CATALOGUE_COLUMN_NAMES)
