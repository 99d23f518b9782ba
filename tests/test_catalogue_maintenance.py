"""Snapshots, history, validation and upserts on made-up record versions."""

from __future__ import annotations

import datetime as dt

from catalogue_rows import catalogue, record
from creditgraph.operators import catalogue as ops
from creditgraph.sources.catalogue import CATALOGUE_COLUMN_NAMES

T1, T2, T3 = dt.datetime(2010, 1, 1), dt.datetime(2011, 1, 1), dt.datetime(2012, 1, 1)


def versions(spark):
    return catalogue(
        spark,
        [
            record("1", "1977", "P", artists=["A"], lastmod=T1),
            record("1", "1977", "P", artists=["A", "B"], lastmod=T2),
            record("1", "1977", "P", artists=["A", "B"], lastmod=T2),
            record("01", "n.d.", None, artists=[","], lastmod=T1, status="weird"),
            record("2", "1990", "Q", artists=["C"], lastmod=T3, status="deletion"),
        ],
    )


def test_dedupe_and_history(spark):
    snap = {r.eprintid: r for r in ops.dedupe_catalogue(versions(spark)).collect()}
    assert set(snap) == {"1", "01", "2"} and snap["1"].lastmod == T2
    hist = {(r.eprintid, r.valid_from): (r.valid_to, r.is_current) for r in ops.version_history(versions(spark)).collect()}
    assert hist[("1", T1)] == (T2, False) and hist[("1", T2)] == (None, True)
    assert ops.live_catalogue(versions(spark)).where("eprintid = '2'").count() == 0


def test_validate_flags(spark):
    flags = {(r.eprintid, r.lastmod): r for r in ops.validate_catalogue(versions(spark)).collect()}
    assert flags[("1", T2)].duplicated and not flags[("1", T2)].superseded and flags[("1", T2)].ok is False
    assert flags[("1", T1)].superseded
    bad = flags[("01", T1)]
    assert bad.year_unknown and bad.no_publication and bad.no_names and bad.unknown_status and not bad.ok
    assert len(flags) == 4


def test_upsert_rules(spark):
    base = versions(spark)
    landed = catalogue(
        spark,
        [
            record("1", "1978", "P", artists=["A"], lastmod=T2),  # ties the catalogue: landed wins
            record("1", "1979", "P", artists=["A"], lastmod=T2),  # later chunk wins among landed
            record("2", "1991", "Q", artists=["C"], lastmod=T1),  # older than the deletion: ignored
            record("3", "1992", "R", artists=["D"], lastmod=None),
            record("01", "1993", "S", artists=["E"], lastmod=T3, status="deletion"),
        ],
    ).withColumn("chunk_id", __import__("pyspark.sql.functions", fromlist=["lit"]).monotonically_increasing_id())
    merged = {r.eprintid: r for r in ops.upsert_catalogue(base, landed.select("chunk_id", *CATALOGUE_COLUMN_NAMES)).collect()}
    assert set(merged) == {"1", "3"}
    assert merged["1"].date == "1979"
    again = ops.upsert_catalogue(base, landed.select("chunk_id", *CATALOGUE_COLUMN_NAMES))
    assert sorted(r.eprintid for r in again.collect()) == ["1", "3"]


def test_upsert_job_matches_python_rule(spark):
    import datetime as _dt

    from helpers import sf_dir
    from creditgraph.plans import catalogue_jobs
    from creditgraph.sources import xml
    from creditgraph.sources.catalogue import read_catalogue, read_record_xml

    data = sf_dir("sf0.01")
    landed, _ = xml.land_chunks(read_record_xml(spark, data))
    best = {}

    def offer(row, src, chunk):
        key = (row.lastmod is not None, row.lastmod or _dt.datetime(1900, 1, 1), src, -1 if chunk is None else chunk)
        if row.eprintid not in best or key > best[row.eprintid][0]:
            best[row.eprintid] = (key, row)

    for r in read_catalogue(spark, data).collect():
        offer(r, 0, None)
    for r in landed.collect():
        offer(r, 1, r.chunk_id)
    want = {
        (eid, r.lastmod, r.date, r.eprint_status, r.title)
        for eid, (_, r) in best.items()
        if r.eprint_status != "deletion"
    }
    got = {(r.eprintid, r.lastmod, r.date, r.eprint_status, r.title) for r in catalogue_jobs.upsert_catalogue(spark, data).collect()}
    assert got == want


def test_exports_merged_one_after_the_other_add_up(spark, scratch_dir):
    from helpers import as_multiset, sf_dir
    from creditgraph.plans import catalogue_jobs

    source = spark.read.parquet(f"{sf_dir('sf0.001')}/record_xml.parquet")
    base = spark.read.parquet(f"{sf_dir('sf0.001')}/catalogue_records.parquet")
    for name, rows in {"late": "chunk_id % 2 = 1", "early": "chunk_id % 2 = 0", "all": "true"}.items():
        source.where(rows).write.parquet(f"{scratch_dir}/{name}/record_xml.parquet")
        base.write.parquet(f"{scratch_dir}/{name}/catalogue_records.parquet")
    at_once = as_multiset(catalogue_jobs.upsert_catalogue(spark, f"{scratch_dir}/all").collect())
    run = f"{scratch_dir}/run"
    first = as_multiset(catalogue_jobs.upsert_catalogue(spark, f"{scratch_dir}/late", run).collect())
    assert first != at_once
    for _ in range(2):  # merging an export again changes nothing
        assert as_multiset(catalogue_jobs.upsert_catalogue(spark, f"{scratch_dir}/early", run).collect()) == at_once


def test_only_buckets_with_changes_are_rewritten(spark, scratch_dir, monkeypatch):
    import glob
    import os

    from creditgraph.sources import catalogue_table

    monkeypatch.setattr(catalogue_table, "BUCKET_RECORDS", 10)
    start = catalogue(spark, [record(str(i), "1990", lastmod=T2) for i in range(80)])
    table = catalogue_table.CatalogueTable(spark, f"{scratch_dir}/table")

    def merged(*rows):
        landed = catalogue(spark, rows).selectExpr("bigint(7) as chunk_id", *CATALOGUE_COLUMN_NAMES)
        table.merge(landed, start)
        files = glob.glob(f"{scratch_dir}/table/*/bucket=*/*.parquet")
        return {r.eprintid: r.date for r in table.records().collect()}, {(f, os.stat(f).st_mtime_ns) for f in files}

    rows, files = merged(record("5", "1991", lastmod=T3))
    assert len(rows) == 80 and rows["5"] == "1991" and len(files) > 6
    rows, after = merged(record("5", "1992", lastmod=T1), record("6", "1992", lastmod=None))
    assert rows["5"] == "1991" and rows["6"] == "1990" and after == files
    rows, after = merged(record("7", lastmod=T3, status="deletion"))
    assert "7" not in rows and len(rows) == 79 and len(after - files) == 1 and len(files - after) == 1
    assert merged(record("7", lastmod=T3, status="deletion")) == (rows, after)
    assert "7" not in merged(record("7", "1999", lastmod=T2))[0]
