"""Shared pieces of the reference SQL (DuckDB dialect) that the tests run
against the same tables to check the Spark jobs."""

# Python's whitespace set as an RE2 character class.
WS_CLASS = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def valid_sql(expr: str) -> str:
    return (f"(starts_with({expr}, 'spotify:track:') AND "
            f"length({expr}) - length(replace({expr}, ':', '')) = 2)")


# List lines once each, stripped and validated: CTE ``checked`` with columns
# shard, path, line_no, line, s (stripped), valid.
LIST_LINES_CTE = f"""
list_lines AS (
  SELECT DISTINCT shard, path, line_no, line FROM uri_lines
  WHERE starts_with(path, 'track_uris/part') AND suffix(path, '.txt')
    AND strpos(substr(path, 12), '/') = 0
),
checked AS (
  SELECT shard, path, line_no, line, {strip_sql('line')} AS s,
         {valid_sql(strip_sql('line'))} AS valid
  FROM list_lines
)"""

# Nine flat columns over a relation aliased ``t`` with the track fields.
FLAT_SELECT = """
  t.name AS track_name, t.uri AS track_uri, t.popularity, t.duration_ms,
  t.album.uri AS album_uri,
  coalesce(array_to_string(list_transform(t.album.artists, lambda x: x.uri), ', '), '') AS album_artist_uris,
  coalesce(array_to_string(list_transform(t.artists, lambda x: x.name), ', '), '') AS artist_names,
  coalesce(array_to_string(list_transform(t.artists, lambda x: x.uri), ', '), '') AS artist_uris,
  coalesce(array_to_string(t.available_markets, ', '), '') AS available_markets"""


def rstrip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '{WS_CLASS}+$', '')"


def json_text_sql(doc: str, path: str = "$") -> str:
    """The text at a path of a JSON value; null where something else stands."""
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"


# Kinds of enriched JSON lines: blank, object, array or corrupt.
JSON_KIND_SQL = """CASE WHEN regexp_full_match(line, '[ \\t\\r\\n]*') THEN 'blank'
       WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN 'object'
       WHEN json_valid(line) AND json_type(line) = 'ARRAY' THEN 'array'
       ELSE 'corrupt' END"""

# ``uri`` of every record an object or array line yields, with the shard:
# CTE ``exported(shard, uri)``.
EXPORTED_CTE = f"""
kinds AS (SELECT shard, line, {JSON_KIND_SQL} AS kind FROM track_json),
exported AS (
  SELECT shard, {json_text_sql('line', '$.uri')} AS uri FROM kinds WHERE kind = 'object'
  UNION ALL
  SELECT shard, {json_text_sql('e', '$.uri')} AS uri
  FROM kinds, unnest(CAST(json_extract(line, '$[*]') AS JSON[])) AS u(e) WHERE kind = 'array'
)"""

# Records of the enriched lines with the fields the export reads, typed as a
# JSON reader with the declared schema would (a wrong type gives null):
# CTE ``fields(shard, path, line_no, uri, name, popularity, duration_ms, album_uri)``.
RECORD_FIELDS_CTE = f"""
line_kinds AS (SELECT shard, path, line_no, line, {JSON_KIND_SQL} AS kind FROM track_json),
recs AS (
  SELECT shard, path, line_no, CAST(line AS JSON) AS doc FROM line_kinds WHERE kind = 'object'
  UNION ALL
  SELECT shard, path, line_no, e AS doc
  FROM line_kinds, unnest(CAST(json_extract(line, '$[*]') AS JSON[])) AS u(e)
  WHERE kind = 'array'
),
fields AS (
  SELECT shard, path, line_no,
    {json_text_sql('doc', '$.uri')} AS uri,
    {json_text_sql('doc', '$.name')} AS name,
    CASE WHEN json_type(doc, '$.popularity') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(doc, '$.popularity') AS INTEGER) END AS popularity,
    CASE WHEN json_type(doc, '$.duration_ms') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(doc, '$.duration_ms') AS INTEGER) END AS duration_ms,
    CASE WHEN json_type(doc, '$.album') = 'OBJECT'
         THEN {json_text_sql('doc', '$.album.uri')} END AS album_uri
  FROM recs
)"""


def _joined_list(array_expr: str, element_expr: str) -> str:
    """Elements of a JSON array (null unless it is one) mapped by
    ``element_expr`` over ``x``, nulls skipped, joined with ', '; '' when
    absent."""
    return (f"coalesce(array_to_string(list_filter(list_transform("
            f"CASE WHEN json_type({array_expr}) = 'ARRAY' THEN CAST({array_expr} AS JSON[]) END, "
            f"lambda x: {element_expr}), lambda v: v IS NOT NULL), ', '), '')")


def flat_records_cte(keep: str = "") -> str:
    """Nine flat columns of every record the enriched lines yield, as the export
    writes them: CTE ``flat`` (a corrupt line gives one all-null record). ``keep`` names
    columns to carry in front, each followed by a comma."""
    return f"""
flat_kinds AS (SELECT {keep} line, {JSON_KIND_SQL} AS kind FROM track_json),
flat_docs AS (
  SELECT {keep} CAST(line AS JSON) AS doc FROM flat_kinds WHERE kind = 'object'
  UNION ALL
  SELECT {keep} e AS doc FROM flat_kinds, unnest(CAST(json_extract(line, '$[*]') AS JSON[])) AS u(e)
  WHERE kind = 'array'
  UNION ALL
  SELECT {keep} CAST(NULL AS JSON) AS doc FROM flat_kinds WHERE kind = 'corrupt'
),
flat AS (
  SELECT {keep}
    {json_text_sql('doc', '$.name')} AS track_name,
    {json_text_sql('doc', '$.uri')} AS track_uri,
    CASE WHEN json_type(doc, '$.popularity') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(doc, '$.popularity') AS INTEGER) END AS popularity,
    CASE WHEN json_type(doc, '$.duration_ms') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(doc, '$.duration_ms') AS INTEGER) END AS duration_ms,
    CASE WHEN json_type(doc, '$.album') = 'OBJECT'
         THEN {json_text_sql('doc', '$.album.uri')} END AS album_uri,
    CASE WHEN json_type(doc, '$.album') = 'OBJECT'
         THEN {_joined_list("json_extract(doc, '$.album.artists')",
                            json_text_sql('x', '$.uri'))}
         ELSE '' END AS album_artist_uris,
    {_joined_list("json_extract(doc, '$.artists')", json_text_sql('x', '$.name'))}
      AS artist_names,
    {_joined_list("json_extract(doc, '$.artists')", json_text_sql('x', '$.uri'))}
      AS artist_uris,
    {_joined_list("json_extract(doc, '$.available_markets')", json_text_sql('x', '$'))}
      AS available_markets
  FROM flat_docs
)"""


FLAT_RECORDS_CTE = flat_records_cte()
