"""XML cutting, parsing and landing, including a brute-force check against ElementTree."""

from __future__ import annotations

import collections
import os
import re
import xml.etree.ElementTree as ET

import duckdb
import pytest

from helpers import sf_dir
from creditgraph.sources import xml

SCHEMA = "chunk_id BIGINT, export_file STRING, search_id BIGINT, exported_at TIMESTAMP_NTZ, xml STRING"
CONTROLS = "".join(chr(i) for i in range(33))


def chunks(spark, texts):
    return spark.createDataFrame([(i + 1, "made-up.xml", None, None, t) for i, t in enumerate(texts)], SCHEMA)


def test_reject_reasons_and_namespace(spark):
    # Made-up export chunks: good, cut off, bare ampersand, mismatched tag, no id, glued pair, namespace.
    texts = [
        "<eprint><eprintid>1</eprintid><date>1977</date></eprint>",
        "<eprint><eprintid>2</eprintid><title>cut",
        "<eprint><eprintid>3</eprintid><title>a & b</title></eprint>",
        "<eprint><eprintid>4</eprintid><title>x</titel></eprint>",
        "<eprint><date>1980</date></eprint>",
        "<eprint><eprintid>6</eprintid></eprint>\n<eprint><eprintid>7</eprintid></eprint>",
        '<eprint xmlns="urn:made-up"><eprintid>007</eprintid>'
        "<group_contributors><item><name>G &amp; H</name></item></group_contributors></eprint>",
        "<eprint><eprintid> </eprintid></eprint>",
    ]
    landed, rejects = xml.land_chunks(chunks(spark, texts))
    reasons = {r.chunk_id: r.reason for r in rejects.collect()}
    assert reasons == {2: "malformed", 3: "malformed", 4: "malformed", 5: "missing_eprintid", 8: "missing_eprintid"}
    rows = {(r.chunk_id, r.eprintid) for r in landed.collect()}
    assert rows == {(1, "1"), (6, "6"), (6, "7"), (7, "007")}
    ns = landed.where("chunk_id = 7").collect()[0]
    assert ns.group_contributors.item[0].name == "G & H"


def test_record_scan_numbers_elements_and_keeps_corrupt_text(spark):
    texts = ["<eprint><eprintid>1</eprintid></eprint><eprint><eprintid>2</eprintid></eprint>", "<eprint>cut"]
    rows = sorted(xml.xml_record_scan(chunks(spark, texts)).collect())
    assert [(r.chunk_id, r.element_no, r.well_formed) for r in rows] == [(1, 1, True), (1, 2, True), (2, 1, False)]
    assert rows[2].eprint_xml == "<eprint>cut"


def test_text_kept_untrimmed_with_cdata_and_empty_children(spark):
    text = (
        "<eprint><eprintid>1</eprintid><date></date><publication> A <![CDATA[B & C ]]></publication>"
        "<contributors><item><name><family>Fam</family></name></item><item><type>x</type></item></contributors>"
        "<artists></artists></eprint>"
    )
    landed, _ = xml.land_chunks(chunks(spark, [text]))
    r = landed.collect()[0]
    assert (r.date, r.publication) == ("", " A B & C ")
    assert r.artists.item == [] and r.creators is None
    assert r.contributors.item[0].name.family == "Fam" and r.contributors.item[1].name is None
    names = xml.xml_contributor_names(chunks(spark, [text])).collect()
    assert [(n.position, n.name_text) for n in names] == [(1, "Fam")]


def test_elements_with_prefix_sections_and_spaced_tags(spark):
    # Made-up chunks: a namespace prefix, closing tags in CDATA, a comment and an attribute, a spaced closing tag.
    texts = [
        '<e:eprint xmlns:e="urn:made-up"><e:eprintid>1</e:eprintid><e:artists><e:item>A</e:item></e:artists></e:eprint>',
        "<eprint><eprintid>2</eprintid><title><![CDATA[a</eprint>b]]></title><!-- </eprint> --></eprint><eprint><eprintid>3</eprintid></eprint>",
        "<eprint a='>'><eprintid>4</eprintid></eprint\n>",
        "<eprint/>",
        "<eprints><eprintid>5</eprintid></eprints>",
        "<eprint><eprintid>6</eprintid><title><![CDATA[cut</eprint>",
    ]
    landed, rejects = xml.land_chunks(chunks(spark, texts))
    rows = {r.eprintid: r for r in landed.collect()}
    assert {key: r.chunk_id for key, r in rows.items()} == {"1": 1, "2": 2, "3": 2, "4": 3}
    assert rows["1"].artists.item == ["A"] and rows["2"].title == "a</eprint>b"
    assert {r.chunk_id: r.reason for r in rejects.collect()} == {4: "missing_eprintid", 5: "malformed", 6: "malformed"}


def _brute_force(rows):
    landed, reasons = [], {}
    for cid, text in rows:
        elements = re.findall(r"(?s)<eprint[\s>].*?</eprint>", text)
        rest = re.sub(r"(?s)<eprint[\s>].*?</eprint>", "", text).strip(CONTROLS)
        reason = None if elements and not rest else "malformed"
        parsed = []
        if reason is None:
            try:
                parsed = [ET.fromstring(e) for e in elements]
            except ET.ParseError:
                reason = "malformed"
        if reason is None:
            for p in parsed:
                ids = [c for c in p if c.tag.split("}")[-1] == "eprintid"]
                if not ids or not (ids[0].text or "").strip(CONTROLS):
                    reason = "missing_eprintid"
        if reason:
            reasons[cid] = reason
            continue
        for p in parsed:
            kids = {c.tag.split("}")[-1]: c for c in p}

            def text_of(k):
                return None if k not in kids else "".join(kids[k].itertext())

            arts = None if "artists" not in kids else tuple("".join(i.itertext()) for i in kids["artists"])

            def child(el, tag):
                found = [c for c in el if c.tag.split("}")[-1] == tag]
                return found[0] if found else None

            def text(el):
                return None if el is None else "".join(el.itertext())

            def people(tag):
                if tag not in kids:
                    return None
                out = []
                for item in kids[tag]:
                    name = child(item, "name")
                    out.append((
                        text(child(item, "type")),
                        None if name is None else (text(child(name, "family")), text(child(name, "given"))),
                    ))
                return tuple(out)

            groups = None
            if "group_contributors" in kids:
                groups = tuple((text(child(i, "type")), text(child(i, "name"))) for i in kids["group_contributors"])
            lastmod = text_of("lastmod")
            landed.append((
                cid, text_of("eprintid"), text_of("date"), text_of("publication"), text_of("kw"), arts,
                people("contributors"), people("creators"), groups,
                None if lastmod is None else lastmod.strip(CONTROLS),
            ))
    return collections.Counter(landed), reasons


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_landing_matches_element_tree(spark, scale):
    folder = sf_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    path = os.path.join(folder, "record_xml.parquet")
    rows = duckdb.sql(f"SELECT chunk_id, xml FROM read_parquet('{path}')").fetchall()
    want_landed, want_reasons = _brute_force(rows)
    from creditgraph.sources.catalogue import read_record_xml

    landed, rejects = xml.land_chunks(read_record_xml(spark, folder))
    def people(block):
        if block is None:
            return None
        return tuple(
            (i.type, None if i.name is None else (i.name.family, i.name.given)) for i in block.item
        )

    got = collections.Counter(
        (
            r.chunk_id, r.eprintid, r.date, r.publication, r.kw,
            None if r.artists is None else tuple(r.artists.item),
            people(r.contributors), people(r.creators),
            None if r.group_contributors is None else tuple((i.type, i.name) for i in r.group_contributors.item),
            None if r.lastmod is None else r.lastmod.strftime("%Y-%m-%d %H:%M:%S"),
        )
        for r in landed.collect()
    )
    assert got == want_landed
    assert {r.chunk_id: r.reason for r in rejects.collect()} == want_reasons
