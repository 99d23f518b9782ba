"""Reference SQL (DuckDB dialect) for rosters, selection and catalogue upkeep, used to test the Spark plans.

Each constant is a complete query over views named after the tables
(`catalogue_records`, `saved_searches`).
"""

from __future__ import annotations

PERSON_ROSTER_SQL = """
SELECT eprintid, coalesce(c.name.family, '') || ', ' || coalesce(c.name.given, '') AS name,
       coalesce(c.type, '') AS role
FROM (SELECT eprintid, unnest(contributors.item) AS c FROM catalogue_records)"""

GROUP_ROSTER_SQL = """
SELECT eprintid, coalesce(g.name, '') AS name, coalesce(g.type, '') AS role
FROM (SELECT eprintid, unnest(group_contributors.item) AS g FROM catalogue_records)"""

ARTIST_ROSTER_SQL = """
SELECT eprintid, a AS name FROM (SELECT eprintid, unnest(artists.item) AS a FROM catalogue_records)"""

CREATOR_ROSTER_SQL = """
SELECT eprintid, coalesce(c.name.family, '') || ', ' || coalesce(c.name.given, '') AS name
FROM (SELECT eprintid, unnest(creators.item) AS c FROM catalogue_records)"""

ROSTER_NAME_COUNTS_SQL = f"""
WITH rosters AS (
  SELECT 'person' AS roster, eprintid, name FROM ({PERSON_ROSTER_SQL})
  UNION ALL SELECT 'group', eprintid, name FROM ({GROUP_ROSTER_SQL})
  UNION ALL SELECT 'artist', eprintid, name FROM ({ARTIST_ROSTER_SQL})
  UNION ALL SELECT 'creator', eprintid, name FROM ({CREATOR_ROSTER_SQL})
)
SELECT roster, name, count(*) AS credits, count(DISTINCT eprintid) AS records FROM rosters GROUP BY roster, name"""

GROUP_ROLE_COUNTS_SQL = f"""
SELECT role, count(*) AS credits, count(DISTINCT name) AS names FROM ({GROUP_ROSTER_SQL}) GROUP BY role"""

SELECT_VISIBLE_SQL = """
SELECT eprintid, lastmod, date, title FROM catalogue_records
WHERE eprint_status = 'archive' AND metadata_visibility = 'show'"""

SELECT_BY_STATUS_SQL = """
SELECT eprintid, lastmod, date, title FROM catalogue_records
WHERE eprint_status = 'archive' AND metadata_visibility = 'show'
  AND full_text_status IN ('public', 'restricted', 'none')"""

DEDUPE_CATALOGUE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY eprintid ORDER BY lastmod DESC) AS rn FROM catalogue_records)
WHERE rn = 1"""

CATALOGUE_VERSION_HISTORY_SQL = """
WITH versions AS (
  SELECT eprintid, lastmod, any_value(eprint_status) AS eprint_status, any_value(publication) AS publication
  FROM catalogue_records GROUP BY eprintid, lastmod
)
SELECT eprintid, lastmod AS valid_from,
       lead(lastmod) OVER (PARTITION BY eprintid ORDER BY lastmod) AS valid_to,
       lead(lastmod) OVER (PARTITION BY eprintid ORDER BY lastmod) IS NULL AS is_current,
       eprint_status, publication
FROM versions"""

CATALOGUE_ORDER_SQL = """
WITH rows AS (
  SELECT eprintid, lastmod, date, title,
         CASE WHEN contributors.item[1] IS NOT NULL
              THEN coalesce(contributors.item[1].name.family, '') || ', '
                   || coalesce(contributors.item[1].name.given, '') END AS first_contributor
  FROM catalogue_records
)
SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, first_contributor ASC NULLS LAST,
                          title ASC NULLS LAST, eprintid ASC NULLS LAST, lastmod DESC NULLS LAST) AS pos,
       eprintid, lastmod, date, first_contributor, title
FROM rows"""

COMBINED_CREDITS_SQL = """
SELECT eprintid, date, publication,
  list_concat(
    list_transform(coalesce(contributors.item, []), lambda c: struct_pack(
      kind := 'person', name := coalesce(c.name.family, '') || ', ' || coalesce(c.name.given, ''),
      role := coalesce(c.type, ''), family := c.name.family, given := c.name.given)),
    list_transform(coalesce(group_contributors.item, []), lambda g: struct_pack(
      kind := 'group', name := coalesce(g.name, ''), role := coalesce(g.type, ''),
      family := CAST(NULL AS VARCHAR), given := CAST(NULL AS VARCHAR))),
    list_transform(coalesce(artists.item, []), lambda a: struct_pack(
      kind := 'artist', name := a, role := CAST(NULL AS VARCHAR),
      family := CAST(NULL AS VARCHAR), given := CAST(NULL AS VARCHAR)))
  ) AS credits
FROM catalogue_records"""

_TOKENS = "list_filter(regexp_split_to_array(lower(coalesce({x}, '')), '[^\\p{{L}}\\p{{N}}]+'), lambda t: t <> '')"


def _tokens(x: str) -> str:
    return _TOKENS.format(x=x)


SEARCH_MATCHES_CTE = f"""
WITH s AS (
  SELECT search_id, mode,
         list_distinct(list_filter(flatten(list_transform(string_split(coalesce(terms, ''), '+'),
                                                          lambda t: {_tokens('t')})), lambda x: x <> '')) AS terms
  FROM saved_searches
),
r AS (
  SELECT *,
         coalesce(eprint_status = 'archive' AND metadata_visibility = 'show', FALSE) AS visible,
         coalesce(full_text_status IN ('public', 'restricted', 'none'), FALSE) AS open,
         {_tokens("array_to_string(artists.item, ' ')")} AS artist_tokens,
         {_tokens('kw')} AS kw_tokens,
         {_tokens("concat_ws(' ', coalesce(title, ''), coalesce(array_to_string(artists.item, ' '), ''), coalesce(kw, ''))")}
           AS text_tokens
  FROM catalogue_records
),
matches AS (
  SELECT s.search_id, r.* FROM s JOIN r ON
    CASE s.mode
      WHEN 'artists' THEN r.visible AND len(list_intersect(s.terms, r.artist_tokens)) > 0
      WHEN 'all' THEN r.visible AND r.open
      WHEN 'keywords' THEN r.visible AND len(list_intersect(s.terms, r.kw_tokens)) > 0
      WHEN 'xkeywords' THEN len(s.terms) > 0
                            AND len(list_filter(s.terms, lambda t: NOT list_contains(r.text_tokens, t))) = 0
      ELSE FALSE END
)"""

RUN_ALL_SAVED_SEARCHES_SQL = SEARCH_MATCHES_CTE + "\nSELECT search_id, eprintid, lastmod FROM matches"

SAVED_SEARCH_EXPORT_SQL = (
    SEARCH_MATCHES_CTE
    + """
SELECT search_id,
       row_number() OVER (
         PARTITION BY search_id
         ORDER BY date DESC NULLS LAST,
                  CASE WHEN contributors.item[1] IS NOT NULL
                       THEN coalesce(contributors.item[1].name.family, '') || ', '
                            || coalesce(contributors.item[1].name.given, '') END ASC NULLS LAST,
                  title ASC NULLS LAST, eprintid ASC NULLS LAST, lastmod DESC NULLS LAST) AS pos,
       eprintid, date, title
FROM matches"""
)


def _first_search_selection(mode: str) -> str:
    """Rows of the earliest saved search in `mode` that has at least one term token."""
    return (
        SEARCH_MATCHES_CTE
        + f""",
first AS (SELECT min(search_id) AS search_id FROM s WHERE mode = '{mode}' AND len(terms) > 0)
SELECT eprintid, lastmod, date, title FROM matches WHERE search_id = (SELECT search_id FROM first)"""
    )


SELECT_BY_ARTISTS_SQL = _first_search_selection("artists")
SELECT_BY_KEYWORDS_SQL = _first_search_selection("keywords")
SEARCH_ALL_TERMS_SQL = _first_search_selection("xkeywords")


def _search_then_graph_sql() -> str:
    from creditgraph.plans.graph_sql import CATALOGUE_TO_GRAPH_SQL, edges_cte

    prefix = (
        SEARCH_MATCHES_CTE
        + """,
first AS (SELECT min(search_id) AS search_id FROM s WHERE mode = 'artists' AND len(terms) > 0),
selected AS (SELECT * FROM matches WHERE search_id = (SELECT search_id FROM first)),"""
    )
    graph = CATALOGUE_TO_GRAPH_SQL[len(edges_cte()):]
    return edges_cte("selected", prefix=prefix) + graph


SEARCH_THEN_GRAPH_SQL = _search_then_graph_sql()
