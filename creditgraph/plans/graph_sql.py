"""Reference SQL (DuckDB dialect) for the co-credit graph, used to test the Spark plans.

Each constant is a complete query over a view named `catalogue_records`.  The
SQL states the semantics in the most direct way (a plain self-join for pairs,
one string aggregate for publications) so the Spark plans, which pre-aggregate
and salt, are checked against an independent formulation.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def clean_name_sql(raw: str) -> str:
    """Name cleaning as a DuckDB expression."""
    s = _trim(raw)
    s = _trim(f"regexp_replace({s}, '^, ', '')")
    s = _trim(f"regexp_replace({s}, ',\\s+, ', ', ', 'g')")
    s = _trim(f"regexp_replace({s}, ',$', '')")
    return f"translate({s}, '[]\"', '___')"


YEAR_SQL = "CASE WHEN regexp_matches(date, '^[0-9]{4}') THEN CAST(substring(date, 1, 4) AS INTEGER) END"

def raw_credits_sql(source: str = "catalogue_records") -> str:
    return f"""
raw_credits AS (
  SELECT eprintid, publication, date, 'person' AS kind, c.type AS role,
         coalesce(c.name.family, '') || ', ' || coalesce(c.name.given, '') AS raw_name
  FROM (SELECT eprintid, publication, date, unnest(contributors.item) AS c FROM {source})
  UNION ALL
  SELECT eprintid, publication, date, 'group', g.type, g.name
  FROM (SELECT eprintid, publication, date, unnest(group_contributors.item) AS g FROM {source})
  UNION ALL
  SELECT eprintid, publication, date, 'artist', NULL, a
  FROM (SELECT eprintid, publication, date, unnest(artists.item) AS a FROM {source})
)"""


def clean_mentions_cte(source: str = "catalogue_records", prefix: str = "WITH", full_titles: bool = False) -> str:
    """The mentions CTE over `source`; `prefix` lets callers put their own CTEs first.

    With `full_titles` the key is the whole `id|publication` and the label the
    whole publication.
    """
    if full_titles:
        return (
            prefix
            + raw_credits_sql(source)
            + f""",
clean_mentions AS (
  SELECT eprintid, eprintid || '|' || coalesce(publication, '') AS record_key, coalesce(publication, '') AS label,
         date, {YEAR_SQL} AS year, kind, role, name
  FROM (SELECT *, {clean_name_sql('raw_name')} AS name FROM raw_credits)
  WHERE name IS NOT NULL AND name <> ''
)"""
        )
    return (
        prefix
        + raw_credits_sql(source)
        + f""",
keyed AS (
  SELECT eprintid,
         substring(eprintid || '|' || coalesce(publication, ''), 1, 35) || '...' AS record_key,
         date, {YEAR_SQL} AS year, kind, role, {clean_name_sql('raw_name')} AS name
  FROM raw_credits
),
clean_mentions AS (
  SELECT eprintid, record_key,
         CASE WHEN strpos(substring(record_key, strpos(record_key, '|') + 1), '...') > 0
              THEN substring(substring(record_key, strpos(record_key, '|') + 1), 1,
                             strpos(substring(record_key, strpos(record_key, '|') + 1), '...') - 1)
              ELSE substring(record_key, strpos(record_key, '|') + 1) END AS label,
         date, year, kind, role, name
  FROM keyed WHERE name IS NOT NULL AND name <> ''
)"""
    )


CLEAN_MENTIONS_CTE = clean_mentions_cte()

CLEAN_MENTIONS_SQL = CLEAN_MENTIONS_CTE + "\nSELECT * FROM clean_mentions"

_PAIRS_CTE = """,
key_span AS (
  SELECT record_key, min(year) AS start, max(year) AS "end" FROM clean_mentions GROUP BY record_key
),
pairs AS (
  SELECT a.record_key, a.label, a.name AS source, b.name AS target, s.start, s."end"
  FROM clean_mentions a
  JOIN clean_mentions b ON a.record_key = b.record_key AND a.name < b.name
  JOIN key_span s ON s.record_key = a.record_key
)"""

COOCCURRENCE_PAIRS_SQL = CLEAN_MENTIONS_CTE + _PAIRS_CTE + "\nSELECT * FROM pairs"

_SPELL = """CAST(start AS DECIMAL(5,1)) AS onset,
  CAST("end" + 0.9 AS DECIMAL(5,1)) AS terminus,
  CAST("end" - start + 0.9 AS DECIMAL(5,1)) AS duration"""

MERGED_EDGES_SQL = (
    CLEAN_MENTIONS_CTE
    + _PAIRS_CTE
    + f"""
SELECT source, target, weight, start, "end", {_SPELL}, publications FROM (
  SELECT source, target, count(*) AS weight, min(start) AS start, max("end") AS "end",
         array_to_string(list_transform(list_sort(list_distinct(list(label))), lambda x: '_' || x), '')
           AS publications
  FROM pairs GROUP BY source, target)"""
)

NODE_LIFESPANS_SQL = (
    CLEAN_MENTIONS_CTE
    + f"""
SELECT name, start, "end",
  CASE WHEN start IS NOT NULL THEN '<[' || start || ', ' || "end" || ']>' END AS sinterval,
  {_SPELL}
FROM (SELECT name, min(year) AS start, max(year) AS "end" FROM clean_mentions GROUP BY name)"""
)

RECORD_PAIR_LOAD_SQL = (
    CLEAN_MENTIONS_CTE
    + """,
per_name AS (SELECT record_key, name, count(*) AS m FROM clean_mentions GROUP BY record_key, name)
SELECT record_key, CAST(sum(m) AS BIGINT) AS mentions, count(*) AS distinct_names,
       CAST((sum(m) * sum(m) - sum(m * m)) / 2 AS BIGINT) AS pairs
FROM per_name GROUP BY record_key"""
)

DISTINCT_ACTIVITY_SQL = CLEAN_MENTIONS_CTE + "\nSELECT DISTINCT name, date, year FROM clean_mentions"

NODE_DEGREES_SQL = (
    MERGED_EDGES_SQL.replace("\nSELECT source, target, weight, start", ",\nedges AS (\nSELECT source, target, weight, start", 1)
    + """
),
nodes AS (SELECT DISTINCT name FROM clean_mentions),
ends AS (SELECT source AS name, weight FROM edges UNION ALL SELECT target, weight FROM edges)
SELECT n.name, count(e.name) AS degree, CAST(coalesce(sum(e.weight), 0) AS BIGINT) AS weighted_degree
FROM nodes n LEFT JOIN ends e ON n.name = e.name GROUP BY n.name"""
)


def edges_cte(source: str = "catalogue_records", prefix: str = "WITH", full_titles: bool = False) -> str:
    """Mentions, pairs and merged `edges` as CTEs over `source`."""
    return (
        clean_mentions_cte(source, prefix, full_titles)
        + _PAIRS_CTE
        + f""",
edges AS (
  SELECT source, target, weight, start, "end", {_SPELL}, publications FROM (
    SELECT source, target, count(*) AS weight, min(start) AS start, max("end") AS "end",
           array_to_string(list_transform(list_sort(list_distinct(list(label))), lambda x: '_' || x), '')
             AS publications
    FROM pairs GROUP BY source, target)
),
nodes AS (SELECT name, min(year) AS start, max(year) AS "end" FROM clean_mentions GROUP BY name),
ends AS (
  SELECT source AS name, target AS other, weight FROM edges
  UNION ALL SELECT target, source, weight FROM edges
)"""
    )


NODE_DEGREES_SQL = (
    edges_cte()
    + """
SELECT n.name, count(e.name) AS degree, CAST(coalesce(sum(e.weight), 0) AS BIGINT) AS weighted_degree
FROM nodes n LEFT JOIN ends e ON n.name = e.name GROUP BY n.name"""
)

MERGED_EDGES_DISTINCT_RECORDS_SQL = (
    clean_mentions_cte()
    + _PAIRS_CTE
    + f"""
SELECT source, target, weight, start, "end", {_SPELL}, publications FROM (
  SELECT source, target, count(DISTINCT record_key) AS weight, min(start) AS start, max("end") AS "end",
         array_to_string(list_transform(list_sort(list_distinct(list(label))), lambda x: '_' || x), '')
           AS publications
  FROM pairs GROUP BY source, target)"""
)

CURRENT_SNAPSHOT_EDGES_SQL = (
    edges_cte(
        "live",
        prefix="""WITH live AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY eprintid ORDER BY lastmod DESC) AS rn FROM catalogue_records)
  WHERE rn = 1 AND eprint_status <> 'deletion'
),""",
    )
    + "\nSELECT * FROM edges"
)

TOP_COLLABORATORS_SQL = (
    edges_cte()
    + """
SELECT name, rank, other AS collaborator, weight FROM (
  SELECT name, other, weight,
         CAST(row_number() OVER (PARTITION BY name ORDER BY weight DESC, other ASC) AS INTEGER) AS rank
  FROM ends)
WHERE rank <= 10"""
)

ISOLATED_NAMES_SQL = (
    edges_cte()
    + """
SELECT n.name, n.start, n."end", (SELECT count(*) FROM clean_mentions m WHERE m.name = n.name) AS mentions
FROM nodes n WHERE n.name NOT IN (SELECT name FROM ends)"""
)

YEARLY_EDGE_SLICES_SQL = (
    clean_mentions_cte()
    + _PAIRS_CTE
    + """
SELECT start AS year, source, target, count(*) AS weight FROM pairs
WHERE start IS NOT NULL GROUP BY start, source, target"""
)

NEW_EDGES_PER_YEAR_SQL = (
    edges_cte()
    + """,
nn AS (SELECT start AS year, count(*) AS new_names FROM nodes WHERE start IS NOT NULL GROUP BY start),
ne AS (SELECT start AS year, count(*) AS new_edges FROM edges WHERE start IS NOT NULL GROUP BY start)
SELECT CAST(coalesce(nn.year, ne.year) AS INTEGER) AS year,
       coalesce(nn.new_names, 0) AS new_names, coalesce(ne.new_edges, 0) AS new_edges
FROM nn FULL OUTER JOIN ne ON nn.year = ne.year"""
)

CONTRIBUTOR_PUBLICATION_LINKS_SQL = (
    clean_mentions_cte()
    + """
SELECT name, label, count(*) AS mentions, count(DISTINCT eprintid) AS records,
       min(year) AS first_year, max(year) AS last_year
FROM clean_mentions GROUP BY name, label"""
)

RECORD_MEMBERS_SQL = (
    clean_mentions_cte()
    + """
SELECT record_key, any_value(label) AS label, list_sort(list(name)) AS names,
       min(year) AS start, max(year) AS "end", count(*) AS mentions
FROM clean_mentions GROUP BY record_key"""
)

GRAPH_TIME_WINDOW_SQL = (
    clean_mentions_cte()
    + _PAIRS_CTE
    + f""",
inside AS (SELECT * FROM pairs WHERE start BETWEEN 1980 AND 1989 AND "end" BETWEEN 1980 AND 1989)
SELECT source, target, weight, start, "end", {_SPELL}, publications FROM (
  SELECT source, target, count(*) AS weight, min(start) AS start, max("end") AS "end",
         array_to_string(list_transform(list_sort(list_distinct(list(label))), lambda x: '_' || x), '')
           AS publications
  FROM inside GROUP BY source, target)"""
)

PER_RECORD_EDGES_SQL = (
    clean_mentions_cte()
    + _PAIRS_CTE
    + """
SELECT source, target, translate(record_key, '[]"', '___') AS edge_label, label AS magazine, start AS year,
       CASE WHEN start IS NOT NULL THEN '<[' || start || ', ' || start || ']>' END AS sinterval,
       CAST(start AS DECIMAL(5,1)) AS onset, CAST(start + 0.9 AS DECIMAL(5,1)) AS terminus,
       CASE WHEN start IS NOT NULL THEN CAST(0.9 AS DECIMAL(5,1)) END AS duration
FROM pairs"""
)

NAME_CLEANING_AUDIT_SQL = (
    "WITH"
    + raw_credits_sql()
    + f""",
counted AS (SELECT kind, raw_name, count(*) AS credits FROM raw_credits GROUP BY kind, raw_name)
SELECT kind, raw_name, nullif({clean_name_sql('raw_name')}, '') AS clean_name, credits FROM counted"""
)

PUBLICATION_CONTRIBUTOR_SUMMARY_SQL = (
    clean_mentions_cte()
    + f""",
rows AS (
  SELECT publication, count(DISTINCT eprintid) AS records,
         min({YEAR_SQL}) AS first_year, max({YEAR_SQL}) AS last_year
  FROM catalogue_records GROUP BY publication
),
named AS (
  SELECT publication, count(*) AS mentions, count(DISTINCT name) AS distinct_names
  FROM (SELECT publication, {clean_name_sql('raw_name')} AS name FROM raw_credits)
  WHERE name IS NOT NULL AND name <> ''
  GROUP BY publication
)
SELECT rows.publication, rows.records, coalesce(named.mentions, 0) AS mentions,
       coalesce(named.distinct_names, 0) AS distinct_names, rows.first_year, rows.last_year
FROM rows LEFT JOIN named ON rows.publication IS NOT DISTINCT FROM named.publication"""
)

KEYWORD_COOCCURRENCE_SQL = f"""
WITH kws AS (
  SELECT {YEAR_SQL} AS year,
         list_distinct(list_filter(
           list_transform(string_split(coalesce(kw, ''), ';'),
                          lambda x: lower(regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))),
           lambda x: x <> '')) AS ks
  FROM catalogue_records
),
flat AS (SELECT year, ks, unnest(ks) AS a FROM kws)
SELECT a AS keyword_a, b AS keyword_b, count(*) AS records, min(year) AS first_year, max(year) AS last_year
FROM (SELECT year, a, unnest(ks) AS b FROM flat) WHERE a < b GROUP BY a, b"""

YEARLY_ACTIVE_NAMES_SQL = (
    edges_cte()
    + """,
years AS (SELECT unnest(range((SELECT min(start) FROM nodes), (SELECT max("end") FROM nodes) + 1)) AS year),
an AS (SELECT y.year, count(n.name) AS c FROM years y JOIN nodes n ON y.year BETWEEN n.start AND n."end" GROUP BY y.year),
ae AS (SELECT y.year, count(e.source) AS c FROM years y JOIN edges e ON y.year BETWEEN e.start AND e."end" GROUP BY y.year)
SELECT CAST(years.year AS INTEGER) AS year, coalesce(an.c, 0) AS active_names, coalesce(ae.c, 0) AS active_edges
FROM years LEFT JOIN an ON years.year = an.year LEFT JOIN ae ON years.year = ae.year"""
)

PUBLICATION_YEAR_ACTIVITY_SQL = (
    clean_mentions_cte()
    + """,
dated AS (SELECT * FROM clean_mentions WHERE year IS NOT NULL),
firsts AS (SELECT name, min(year) AS first_year FROM dated GROUP BY name),
per_name AS (SELECT label, year, name, count(*) AS m FROM dated GROUP BY label, year, name)
SELECT p.label, CAST(p.year AS INTEGER) AS year,
       (SELECT count(DISTINCT d.eprintid) FROM dated d WHERE d.label = p.label AND d.year = p.year) AS records,
       CAST(sum(p.m) AS BIGINT) AS mentions, count(*) AS distinct_names,
       CAST(sum(CASE WHEN f.first_year = p.year THEN 1 ELSE 0 END) AS BIGINT) AS new_names
FROM per_name p JOIN firsts f ON p.name = f.name
GROUP BY p.label, p.year"""
)

NAME_CREDIT_KINDS_SQL = (
    clean_mentions_cte()
    + """
SELECT name, kind, count(*) AS mentions, list_sort(list_distinct(list(coalesce(role, '')))) AS roles,
       min(year) AS first_year
FROM clean_mentions GROUP BY name, kind"""
)

VALIDATE_CATALOGUE_SQL = f"""
WITH versions AS (
  SELECT eprintid, lastmod, count(*) AS copies, any_value(date) AS date,
         any_value(publication) AS publication, any_value(eprint_status) AS eprint_status
  FROM catalogue_records GROUP BY eprintid, lastmod
),
named AS (
  SELECT DISTINCT eprintid, lastmod FROM (
    SELECT eprintid, lastmod, coalesce(c.name.family, '') || ', ' || coalesce(c.name.given, '') AS raw_name
    FROM (SELECT eprintid, lastmod, unnest(contributors.item) AS c FROM catalogue_records)
    UNION ALL
    SELECT eprintid, lastmod, g.name FROM (SELECT eprintid, lastmod, unnest(group_contributors.item) AS g FROM catalogue_records)
    UNION ALL
    SELECT eprintid, lastmod, a FROM (SELECT eprintid, lastmod, unnest(artists.item) AS a FROM catalogue_records)
  ) WHERE {clean_name_sql('raw_name')} <> ''
),
flags AS (
  SELECT v.eprintid, v.lastmod,
         v.copies > 1 AS duplicated,
         EXISTS (SELECT 1 FROM versions w WHERE w.eprintid = v.eprintid AND w.lastmod > v.lastmod) AS superseded,
         ({YEAR_SQL.replace('date', 'v.date')}) IS NULL AS year_unknown,
         coalesce(regexp_replace(v.publication, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = '', TRUE) AS no_publication,
         n.eprintid IS NULL AS no_names,
         coalesce(v.eprint_status NOT IN ('archive', 'buffer', 'inbox', 'deletion'), TRUE) AS unknown_status
  FROM versions v LEFT JOIN named n ON v.eprintid = n.eprintid AND v.lastmod = n.lastmod
)
SELECT *, NOT (duplicated OR superseded OR year_unknown OR no_publication OR no_names OR unknown_status) AS ok
FROM flags"""

_NODE_LINE = """CASE WHEN start IS NOT NULL
  THEN 'node [ id "' || name || '" label "' || name || '" SInterval "<[' || start || ', ' || "end" || ']>" onset '
       || CAST(start AS DECIMAL(5,1)) || ' start ' || start || ' terminus ' || CAST("end" + 0.9 AS DECIMAL(5,1))
       || ' end ' || "end" || ' duration ' || CAST("end" - start + 0.9 AS DECIMAL(5,1)) || ' ]'
  ELSE 'node [ id "' || name || '" label "' || name || '" ]' END"""

_EDGE_LINE = """CASE WHEN start IS NOT NULL
  THEN 'edge [ source "' || source || '" target "' || target || '" weight ' || weight || ' onset ' || onset
       || ' start ' || start || ' terminus ' || terminus || ' end ' || "end" || ' duration ' || duration
       || ' magazines "' || translate(publications, '[]"', '___') || '" ]'
  ELSE 'edge [ source "' || source || '" target "' || target || '" weight ' || weight
       || ' magazines "' || translate(publications, '[]"', '___') || '" ]' END"""

GML_NODE_LINES_SQL = edges_cte() + f"\nSELECT name, {_NODE_LINE} AS line FROM nodes"

GML_EDGE_LINES_SQL = edges_cte() + f"\nSELECT source, target, {_EDGE_LINE} AS line FROM edges"

GML_DOCUMENT_SQL = (
    edges_cte()
    + f""",
elements AS (
  SELECT 0 AS section, '0' AS k1, '' AS k2, 'graph [' AS line
  UNION ALL SELECT 0, '1', '', 'directed 0'
  UNION ALL SELECT 1, name, '', {_NODE_LINE} FROM nodes
  UNION ALL SELECT 2, source, target, {_EDGE_LINE} FROM edges
  UNION ALL SELECT 3, '0', '', ']'
)
SELECT row_number() OVER (ORDER BY section, k1, k2) AS pos, line FROM elements"""
)

MERGED_EDGES_FULL_TITLES_SQL = edges_cte(full_titles=True) + "\nSELECT * FROM edges"

CATALOGUE_TO_GRAPH_SQL = (
    edges_cte()
    + f"""
SELECT 'node' AS section, name AS id, name AS label, CAST(NULL AS VARCHAR) AS source, CAST(NULL AS VARCHAR) AS target,
       CAST(NULL AS BIGINT) AS weight, start, "end",
       CASE WHEN start IS NOT NULL THEN '<[' || start || ', ' || "end" || ']>' END AS sinterval, {_SPELL},
       CAST(NULL AS VARCHAR) AS publications
FROM nodes
UNION ALL
SELECT 'edge', NULL, NULL, source, target, weight, start, "end", NULL, onset, terminus, duration, publications
FROM edges"""
)

EGO_NETWORK_SQL = (
    edges_cte()
    + """,
center AS (
  SELECT name FROM (SELECT name, count(*) AS c FROM clean_mentions GROUP BY name) ORDER BY c DESC, name ASC LIMIT 1
),
members AS (SELECT other AS name FROM ends WHERE name = (SELECT name FROM center) UNION SELECT name FROM center)
SELECT * FROM edges WHERE source IN (SELECT name FROM members) AND target IN (SELECT name FROM members)"""
)

TRIANGLE_COUNTS_SQL = (
    edges_cte()
    + """,
tri AS (
  SELECT a.source AS x, a.target AS y, b.target AS z
  FROM edges a JOIN edges b ON a.source = b.source AND a.target < b.target
  JOIN edges c ON c.source = a.target AND c.target = b.target
),
per AS (SELECT x AS name FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri)
SELECT n.name, (SELECT count(*) FROM per p WHERE p.name = n.name) AS triangles FROM nodes n"""
)

LOCAL_CLUSTERING_SQL = (
    TRIANGLE_COUNTS_SQL.replace(
        "\nSELECT n.name, (SELECT count(*) FROM per p WHERE p.name = n.name) AS triangles FROM nodes n",
        """,
t AS (SELECT name, count(*) AS triangles FROM per GROUP BY name),
d AS (SELECT name, count(*) AS degree FROM ends GROUP BY name)
SELECT n.name, coalesce(d.degree, 0) AS degree, coalesce(t.triangles, 0) AS triangles,
       CASE WHEN coalesce(d.degree, 0) >= 2
            THEN 2.0 * coalesce(t.triangles, 0) / (d.degree * (d.degree - 1)) ELSE 0.0 END AS coefficient
FROM nodes n LEFT JOIN d ON n.name = d.name LEFT JOIN t ON n.name = t.name""",
    )
)

CONNECTED_COMPONENTS_SQL = (
    edges_cte(prefix="WITH RECURSIVE")
    + """,
reach(a, b) AS (
  SELECT name, name FROM nodes
  UNION
  SELECT r.a, e.other FROM reach r JOIN ends e ON r.b = e.name
),
comp AS (SELECT a AS name, min(b) AS component, count(*) AS size FROM reach GROUP BY a)
SELECT name, component, size FROM comp"""
)

COMPONENT_SIZE_DISTRIBUTION_SQL = CONNECTED_COMPONENTS_SQL.replace(
    "\nSELECT name, component, size FROM comp",
    """
SELECT c.component, count(*) AS names,
       coalesce(max(x.edges), 0) AS edges, CAST(coalesce(max(x.weight), 0) AS BIGINT) AS weight
FROM comp c LEFT JOIN (
  SELECT cc.component, count(*) AS edges, sum(e.weight) AS weight
  FROM edges e JOIN comp cc ON e.source = cc.name GROUP BY cc.component
) x ON x.component = c.component
GROUP BY c.component""",
)

SIMILAR_NAME_PAIRS_SQL = (
    clean_mentions_cte()
    + """,
n AS (SELECT DISTINCT name FROM clean_mentions WHERE length(name) >= 3),
g AS (
  SELECT DISTINCT name, substring(lower(name), i, 3) AS gram
  FROM (SELECT name, unnest(range(1, length(name) - 1)) AS i FROM n)
),
sz AS (SELECT name, count(*) AS size FROM g GROUP BY name),
common AS (
  SELECT a.name AS name_a, b.name AS name_b, count(*) AS inter
  FROM g a JOIN g b ON a.gram = b.gram AND a.name < b.name GROUP BY a.name, b.name
)
SELECT name_a, name_b, inter / (sa.size + sb.size - inter) AS jaccard
FROM common JOIN sz sa ON sa.name = name_a JOIN sz sb ON sb.name = name_b
WHERE 5 * inter >= 4 * (sa.size + sb.size - inter)"""
)
