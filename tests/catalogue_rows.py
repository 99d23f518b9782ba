"""Build small catalogue tables for tests.

Every record, name and title here is made up for the tests.
"""

from __future__ import annotations

import datetime

from creditgraph.sources.catalogue import CATALOGUE_SCHEMA


def record(
    eprintid,
    date=None,
    publication=None,
    people=None,
    groups=None,
    artists=None,
    creators=None,
    title="Untitled",
    kw=None,
    status="archive",
    visibility="show",
    full_text="public",
    lastmod=datetime.datetime(2010, 1, 1),
):
    """One catalogue row; people and creators are (family, given, type) tuples, groups (name, type)."""

    def person_list(items):
        if items is None:
            return None
        return {"item": [{"type": t, "name": {"family": f, "given": g, "_VALUE": None}} for f, g, t in items]}

    return (
        eprintid,
        date,
        publication,
        title,
        kw,
        status,
        visibility,
        full_text,
        lastmod,
        person_list(people),
        None if groups is None else {"item": [{"type": t, "name": n} for n, t in groups]},
        None if artists is None else {"item": list(artists)},
        person_list(creators),
    )


def catalogue(spark, rows):
    return spark.createDataFrame(rows, CATALOGUE_SCHEMA)


def four_records(spark):
    """A four-record catalogue of one periodical and two others, with hand-derived graph results."""
    return catalogue(
        spark,
        [
            record(
                "101", "1977", "Signal",
                people=[("Adler", "Ruth", "author"), ("Bélan", "Luc", "editor")],
                groups=[("Inkworks", "printer")],
                artists=["Adler, Ruth"],
            ),
            record(
                "102", "1980", "Northern Review of Art and Performance Studies",
                people=[("Adler", "Ruth", "author"), ("Bélan", "Luc", "author")],
                artists=['The "Q" [Duo]'],
            ),
            record("103", "1983", "Signal", people=[("Cole", None, None)], groups=[(None, "collaborator")]),
            record(
                "104", "1979", "Signal Inc.",
                people=[("Bélan", "Luc", "editor")],
                groups=[("Inkworks", "printer")],
            ),
        ],
    )


FOUR_RECORDS_XML = """<eprints>
  <eprint>
    <eprintid>101</eprintid><date>1977</date><publication>Signal</publication>
    <contributors>
      <item><type>author</type><name><family>Adler</family><given>Ruth</given></name></item>
      <item><type>editor</type><name><family>Bélan</family><given>Luc</given></name></item>
    </contributors>
    <group_contributors><item><type>printer</type><name>Inkworks</name></item></group_contributors>
    <artists><item>Adler, Ruth</item></artists>
  </eprint>
  <eprint>
    <eprintid>102</eprintid><date>1980</date>
    <publication>Northern Review of Art and Performance Studies</publication>
    <contributors>
      <item><type>author</type><name><family>Adler</family><given>Ruth</given></name></item>
      <item><type>author</type><name><family>Bélan</family><given>Luc</given></name></item>
    </contributors>
    <artists><item>The "Q" [Duo]</item></artists>
  </eprint>
  <eprint>
    <eprintid>103</eprintid><date>1983</date><publication>Signal</publication>
    <contributors><item><name><family>Cole</family></name></item></contributors>
    <group_contributors><item><type>collaborator</type></item></group_contributors>
  </eprint>
  <eprint>
    <eprintid>104</eprintid><date>1979</date><publication>Signal Inc.</publication>
    <contributors>
      <item><type>editor</type><name><family>Bélan</family><given>Luc</given></name></item>
    </contributors>
    <group_contributors><item><type>printer</type><name>Inkworks</name></item></group_contributors>
  </eprint>
</eprints>"""

FOUR_RECORDS_GML = [
    "graph [",
    "directed 0",
    'node [ id "Adler, Ruth" label "Adler, Ruth" SInterval "<[1977, 1980]>" onset 1977.0 start 1977 terminus 1980.9 end 1980 duration 3.9 ]',
    'node [ id "Bélan, Luc" label "Bélan, Luc" SInterval "<[1977, 1980]>" onset 1977.0 start 1977 terminus 1980.9 end 1980 duration 3.9 ]',
    'node [ id "Cole" label "Cole" SInterval "<[1983, 1983]>" onset 1983.0 start 1983 terminus 1983.9 end 1983 duration 0.9 ]',
    'node [ id "Inkworks" label "Inkworks" SInterval "<[1977, 1979]>" onset 1977.0 start 1977 terminus 1979.9 end 1979 duration 2.9 ]',
    'node [ id "The _Q_ _Duo_" label "The _Q_ _Duo_" SInterval "<[1980, 1980]>" onset 1980.0 start 1980 terminus 1980.9 end 1980 duration 0.9 ]',
    'edge [ source "Adler, Ruth" target "Bélan, Luc" weight 3 onset 1977.0 start 1977 terminus 1980.9 end 1980 duration 3.9 magazines "_Northern Review of Art and Perf_Signal" ]',
    'edge [ source "Adler, Ruth" target "Inkworks" weight 2 onset 1977.0 start 1977 terminus 1977.9 end 1977 duration 0.9 magazines "_Signal" ]',
    'edge [ source "Adler, Ruth" target "The _Q_ _Duo_" weight 1 onset 1980.0 start 1980 terminus 1980.9 end 1980 duration 0.9 magazines "_Northern Review of Art and Perf" ]',
    'edge [ source "Bélan, Luc" target "Inkworks" weight 2 onset 1977.0 start 1977 terminus 1979.9 end 1979 duration 2.9 magazines "_Signal_Signal Inc" ]',
    'edge [ source "Bélan, Luc" target "The _Q_ _Duo_" weight 1 onset 1980.0 start 1980 terminus 1980.9 end 1980 duration 0.9 magazines "_Northern Review of Art and Perf" ]',
    "]",
]
