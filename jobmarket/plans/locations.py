"""Location jobs: normalisation mappings, backfills, audits and variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmarket.functions.locations import CITY_ALIASES, FINNISH_CITIES, FOREIGN_CITIES
from jobmarket.functions.text import SQL_WHITESPACE, WS_CLASS_RE2
from jobmarket.operators import locations
from jobmarket.sources.tables import read_table, run_dir_for, write_tables


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postings")


def normalize_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stored location with the city it resolves to."""
    return locations.normalize_locations(_postings(spark, tables_dir))


def normalize_locations_simple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stored location with its light clean-up."""
    return locations.normalize_locations_simple(_postings(spark, tables_dir))


def location_mapping_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.location_mapping_audit(_postings(spark, tables_dir))


def location_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.location_variants(_postings(spark, tables_dir))


def location_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored locations that nearly spell a city, for the list of aliases."""
    return locations.location_typos(_postings(spark, tables_dir))


def rewrite_locations(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Write postings with every location normalised; return (id, location)."""
    run_dir = run_dir_for(spark, "rewrite_locations", out_dir)
    new = write_tables({"postings": locations.rewrite_locations(_postings(spark, tables_dir))},
                       run_dir)["postings"]
    return new.select("id", "location")


def rewrite_locations_simple(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write postings with the light location backfill; return (id, location)."""
    run_dir = run_dir_for(spark, "rewrite_locations_simple", out_dir)
    new = write_tables(
        {"postings": locations.rewrite_locations_simple(_postings(spark, tables_dir))},
        run_dir)["postings"]
    return new.select("id", "location")


# --- The same results in SQL -------------------------------------------------


def _title_case_sql(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda r: CASE WHEN regexp_matches(r, '^\\p{L}') THEN upper(r[1]) || lower(r[2:]) "
        "ELSE r END), '')"
    )


def _simple_sql(x: str) -> str:
    t = _title_case_sql(f"trim(split_part({x}, ',', 1), {SQL_WHITESPACE})")
    return (f"CASE WHEN {x} IS NULL OR {x} IN ('', 'Pending', 'Unknown') THEN NULL "
            f"ELSE nullif({t}, '') END")


NORMALIZE_LOCATIONS_SIMPLE_SQL = f"""
SELECT location, {_simple_sql('location')} AS normalized
FROM (SELECT DISTINCT location FROM postings)
"""

REWRITE_LOCATIONS_SIMPLE_SQL = f"""
WITH seen AS (
  SELECT original, normalized FROM (
    SELECT location AS original, {_simple_sql('location')} AS normalized
    FROM (SELECT DISTINCT location FROM postings
          WHERE extraction_status = 'done' AND location IS NOT NULL
            AND location NOT IN ('', 'Pending')))
  WHERE normalized IS NOT NULL AND normalized <> original)
SELECT p.id, coalesce(s.normalized, p.location) AS location
FROM postings p LEFT JOIN seen s ON p.location = s.original
"""

LOCATION_VARIANTS_SQL = """
SELECT DISTINCT location FROM postings
WHERE extraction_status = 'done' AND location IS NOT NULL AND location NOT IN ('', 'Pending')
"""


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _lookup_sql(x: str, pairs: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in pairs.items())
    return f"CASE {x} {whens} END"


def _city_cascade_sql(values: str) -> str:
    """SQL for the city cascade over a relation ``values`` with one column ``x``."""
    by_lower: dict[str, str] = {}
    for c in FINNISH_CITIES:
        by_lower.setdefault(c.lower(), c)
    lower_cities = _quoted(by_lower)
    aliases = _quoted(CITY_ALIASES)
    ws = WS_CLASS_RE2 + "*"
    ws1 = WS_CLASS_RE2 + "+"
    word = r"[\p{L}\p{N}_]+"
    return f"""
WITH a AS (
  SELECT x, (x IS NULL OR trim(x, {SQL_WHITESPACE}) = '') AS blank,
         trim(regexp_replace(regexp_replace(trim(x, {SQL_WHITESPACE}),
              '(?i),?{ws}Finland{ws}$', ''), '(?i),?{ws}ja{ws}Kajaani\\.?{ws}$', ''),
              {SQL_WHITESPACE}) AS s
  FROM ({values})),
b AS (SELECT *, list_filter(regexp_extract_all(s, '[A-ZÄÖÅa-zäöå]+'),
                            lambda w: lower(w) IN ({lower_cities}) OR w IN ({aliases})) AS known
      FROM a),
c AS (SELECT *, CASE WHEN regexp_matches(s, '(?i)\\p{{Nd}}{{5}}|\\p{{Nd}}+{ws1}{word}{ws1}(Street|Str|katu|tie)')
                      AND len(known) > 0 THEN known[-1] ELSE s END AS s2 FROM b),
d AS (SELECT *, list_transform(string_split(s2, ','), lambda p: trim(p, {SQL_WHITESPACE})) AS parts
      FROM c),
e AS (SELECT *, parts[1] AS prim,
             list_filter(parts, lambda p: lower(p) IN ({lower_cities}))[1] AS first_city FROM d)
SELECT x,
  CASE WHEN blank THEN 'Unknown'
       WHEN prim IN ({aliases}) THEN {_lookup_sql('prim', CITY_ALIASES)}
       WHEN lower(prim) IN ({lower_cities}) THEN {_lookup_sql('lower(prim)', by_lower)}
       WHEN lower({_title_case_sql('prim')}) IN ({_quoted(FOREIGN_CITIES)}) THEN 'Unknown'
       WHEN first_city IS NOT NULL THEN {_lookup_sql('lower(first_city)', by_lower)}
       WHEN regexp_matches(prim, '[äöåÄÖÅ]') THEN {_title_case_sql('prim')}
       ELSE 'Unknown' END AS normalized
FROM e
"""


NORMALIZE_LOCATIONS_SQL = f"""
SELECT x AS location, normalized FROM ({_city_cascade_sql(
    "SELECT DISTINCT location AS x FROM postings")})
"""

REWRITE_LOCATIONS_SQL = f"""
WITH m AS ({_city_cascade_sql(
    "SELECT DISTINCT location AS x FROM postings WHERE location IS NOT NULL")})
SELECT p.id, m.normalized AS location FROM postings p LEFT JOIN m ON p.location = m.x
"""

LOCATION_MAPPING_AUDIT_SQL = f"""
WITH m AS ({_city_cascade_sql(
    "SELECT DISTINCT location AS x FROM postings WHERE location IS NOT NULL")}),
n AS (SELECT location, count(*) AS n FROM postings WHERE location IS NOT NULL GROUP BY location)
SELECT m.x AS original, m.normalized, m.normalized <> m.x AS changed, n.n
FROM m JOIN n ON m.x = n.location
"""
