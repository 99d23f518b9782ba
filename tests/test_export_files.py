"""XML export files: reading them, graphs from them, and the exports of saved searches."""

from __future__ import annotations

import glob
import os
import random
import re
import xml.etree.ElementTree as ET

from catalogue_rows import catalogue, record as row
from helpers import as_multiset
from creditgraph.plans import catalogue_graph, catalogue_jobs
from creditgraph.sources import xml
from creditgraph.sources.catalogue import CATALOGUE_COLUMN_NAMES, CATALOGUE_SCHEMA, SAVED_SEARCH_SCHEMA


def record(number: int, *people: str) -> str:
    items = "".join(f"<item><name><family>{p}</family></name></item>" for p in people)
    return (
        f"<eprint><eprintid>{number}</eprintid><date>1980</date><publication>P</publication>"
        f"<contributors>{items}</contributors></eprint>"
    )


def document(folder: str) -> str:
    return "".join(open(part, encoding="utf-8").read() for part in sorted(glob.glob(f"{folder}/part-*")))


def write_files(folder: str, files: dict[str, str]) -> str:
    os.mkdir(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_records_of_files_are_cut_as_by_a_plain_scan(spark, scratch_dir):
    # Made-up text in which tags lie in any order; small splits share each file among tasks.
    rng = random.Random(4)
    pieces = ["<eprint>", "</eprint>", '<eprint a="1">', "</eprint >", "<eprintid>1</eprintid>", "text\n", "<eprints>", "</eprints>", "é&"]
    files = {f"{i:02}.xml": "".join(rng.choices(pieces, k=rng.choice([1, 5, 60]))) for i in range(40)}
    folder = write_files(f"{scratch_dir}/in", files)
    tag = re.compile(r"<(/?)eprint(?: [^>]*)?>")
    expected = []
    for name, text in sorted(files.items()):
        start = None
        for found in tag.finditer(text):
            if start is not None:
                expected.append((name, text[start : found.end() if found[1] else found.start()]))
            start = None if found[1] else found.start()
        if start is not None:
            expected.append((name, text[start:]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = xml.read_export_files(spark, folder).orderBy("chunk_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len({r.chunk_id for r in rows}) == len(rows)
    assert [(os.path.basename(r.export_file), r.xml) for r in rows] == expected


def test_name_parts_keep_their_order(spark):
    names = (
        "<item><name><given>Ann &amp; Co</given><family>Li</family><honourific>Dr</honourific></name></item>"
        "<item><type>x</type></item><item><name/></item><item><name><family/><given>Bo</given></name></item>"
    )
    rows = [(1, f"<eprint><eprintid>1</eprintid><contributors>{names}</contributors></eprint>")]
    found = xml.xml_contributor_names(spark.createDataFrame(rows, "chunk_id BIGINT, xml STRING")).orderBy("position")
    assert [(r.position, r.name_text) for r in found.collect()] == [(1, "Ann & Co, Li, Dr"), (2, ""), (3, ", Bo")]


def test_saved_search_files_hold_whole_records_that_land_again(spark, scratch_dir):
    from datetime import datetime

    def whole(number, date, kw, person=None, artists=None):
        people = person and ([("writer", (*person, None))],)
        return (
            str(number), date, "P <1>", f"Title & {number}", kw, "archive", "show", "public",
            datetime(2010, 3, 14, 2, 30), people, None, artists and (artists,), None,
        )

    records = [whole(1, "1980", "clay; glass", ("Li", "Ann")), whole(2, "1990", "Glass", artists=["Bo", ""]), whole(3, "1970", "ink")]
    landed_before = spark.createDataFrame(records, CATALOGUE_SCHEMA)
    landed_before.write.parquet(f"{scratch_dir}/catalogue_records.parquet")
    searches = [(1, "keywords", "glass", None, "XML/glass.xml"), (2, "keywords", "stone", None, "../stone.xml")]
    spark.createDataFrame(searches, SAVED_SEARCH_SCHEMA).write.parquet(f"{scratch_dir}/saved_searches.parquet")

    out = f"{scratch_dir}/out"
    rows = catalogue_jobs.saved_search_export(spark, scratch_dir, out).orderBy("pos").collect()
    assert [(r.search_id, r.pos, r.eprintid) for r in rows] == [(1, 1, "2"), (1, 2, "1")]
    exported = ET.fromstring(document(f"{out}/XML/glass.xml").encode())
    assert [e.findtext("eprintid") for e in exported] == ["2", "1"]
    assert len(ET.fromstring(document(f"{out}/stone.xml").encode())) == 0
    landed, rejects = xml.land_chunks(xml.read_export_files(spark, f"{out}/XML/glass.xml"))
    assert rejects.count() == 0
    want = landed_before.where("eprintid < '3'").orderBy("eprintid").collect()
    assert landed.select(*CATALOGUE_COLUMN_NAMES).orderBy("eprintid").collect() == want


def odd_records(spark):
    """Made-up records with white space, line ends, markup and characters that XML forbids."""
    rows = [
        row("1", "1990", " P\t", people=[("Li\x01", " ", None), (None, None, "x"), ("", "Ann", "")], artists=["", "  ", "a\r\nb\rc\n"], title="\x00t\uffff "),
        row("2", "1990", "", groups=[("G & <H>", None), (None, "r")], title=" ", kw="]]></eprint>"),
        row("2", "1990", "", groups=[("G & <H>", None), (None, "r")], title=" ", kw="]]></eprint>"),
        row(" 03", None, None, people=[], artists=[], title="\U0001f642", kw=""),
        row("4", "1991", "P", people=[("Li", "Ann", None)], artists=["\x0b"], title="x" * 70_000),
        row("5", "1991", "P", title="not shown", visibility="hide"),
    ]
    return catalogue(spark, rows)


def without_forbidden(value):
    if isinstance(value, str):
        return re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]", "", value)
    return tuple(map(without_forbidden, value)) if isinstance(value, (tuple, list)) else value


def test_a_saved_search_lands_again_in_order(spark, scratch_dir):
    odd_records(spark).write.parquet(f"{scratch_dir}/catalogue_records.parquet")
    out = f"{scratch_dir}/out.xml"
    back = catalogue_jobs.search_to_xml_export(spark, scratch_dir, out=out).orderBy("pos").collect()
    assert [(r.pos, r.eprintid) for r in back] == [(1, "4"), (2, "1"), (3, "2"), (4, "2"), (5, " 03")]
    want = odd_records(spark).where("metadata_visibility = 'show'").collect()
    assert as_multiset(r[1:] for r in back) == as_multiset(without_forbidden(tuple(r)) for r in want)
    assert len(ET.fromstring(document(out).encode())) == 5
    assert catalogue_jobs.search_to_xml_export(spark, scratch_dir, "artists", "nobody", out).count() == 0
    assert len(ET.fromstring(document(out).encode())) == 0 and len(back) == 5
