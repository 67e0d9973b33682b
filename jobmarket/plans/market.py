"""Market jobs over the insights table.

Each job takes a session and the folder holding the tables.  The SQL
constants state the same results in plain SQL over tables registered under
their names; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmarket.functions.text import WS_CLASS_RE2
from jobmarket.operators import dedup, employers, intervals, market, stacks, tags
from jobmarket.plans.locations import NORMALIZE_LOCATIONS_SQL
from jobmarket.session import new_run_dir
from jobmarket.sources.tables import read_table


def _insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "insights")


def explode_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per skill or tool mention with its list position."""
    return tags.explode_tags(_insights(spark, tables_dir))


def top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 skills by mentions without spoken languages."""
    return market.top_skills(_insights(spark, tables_dir))


def top_frameworks_tools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 frameworks and tools by mentions."""
    return market.top_frameworks_tools(_insights(spark, tables_dir))


def skill_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 skill pairs listed together at least 5 times."""
    return market.skill_cooccurrence(_insights(spark, tables_dir))


def skills_by_seniority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 skills for each of Lead, Senior, Mid and Junior."""
    return market.skills_by_seniority(_insights(spark, tables_dir))


def seniority_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.seniority_distribution(_insights(spark, tables_dir))


def experience_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.experience_distribution(_insights(spark, tables_dir))


def remote_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.remote_distribution(_insights(spark, tables_dir))


def top_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.top_roles(_insights(spark, tables_dir))


def posting_language_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.posting_language_split(_insights(spark, tables_dir))


def language_requirement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.language_requirement(_insights(spark, tables_dir))


def share_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market share with its confidence interval, copies of an ad counted as one."""
    return intervals.share_intervals(read_table(spark, tables_dir, "postings"),
                                     _insights(spark, tables_dir))


def skill_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacks of three or more skills and tools that ads list together, copies once."""
    ads = dedup.dedup_survivors(read_table(spark, tables_dir, "postings"),
                                _insights(spark, tables_dir), "first",
                                ["skills", "frameworks_tools"])
    return stacks.skill_itemsets(ads, new_run_dir(spark, "skill_itemsets"))


def employer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employer with its ads, share of the market, main role and cities."""
    return employers.employer_profiles(read_table(spark, tables_dir, "postings"),
                                       _insights(spark, tables_dir))


# --- The same results in SQL -------------------------------------------------

EXPLODE_TAGS_SQL = """
SELECT id, 'skill' AS field, CAST(i - 1 AS INTEGER) AS pos, skills[i] AS tag
FROM (SELECT id, skills, generate_subscripts(skills, 1) AS i FROM insights)
UNION ALL
SELECT id, 'tool', CAST(i - 1 AS INTEGER), frameworks_tools[i]
FROM (SELECT id, frameworks_tools, generate_subscripts(frameworks_tools, 1) AS i FROM insights)
"""

TOP_SKILLS_SQL = """
WITH d AS (SELECT count(*) AS d FROM insights WHERE skills IS NOT NULL),
m AS (SELECT unnest(skills) AS skill FROM insights WHERE skills IS NOT NULL),
c AS (SELECT skill, count(*) AS n FROM m
      WHERE skill IS NULL OR skill NOT IN ('Finnish', 'English', 'Swedish', 'Norwegian',
            'Danish', 'German', 'French', 'Spanish', 'Russian')
      GROUP BY skill)
SELECT CAST(row_number() OVER (ORDER BY n DESC, skill) AS INTEGER) AS rank, skill, n,
       CASE WHEN d = 0 THEN 0.0 ELSE CAST((20000 * n + d) // (2 * d) AS DOUBLE) / 100 END AS pct
FROM c, d ORDER BY rank LIMIT 10
"""

TOP_FRAMEWORKS_TOOLS_SQL = """
WITH d AS (SELECT count(*) AS d FROM insights WHERE frameworks_tools IS NOT NULL),
m AS (SELECT unnest(frameworks_tools) AS tool FROM insights WHERE frameworks_tools IS NOT NULL),
c AS (SELECT tool, count(*) AS n FROM m GROUP BY tool)
SELECT CAST(row_number() OVER (ORDER BY n DESC, tool) AS INTEGER) AS rank, tool, n,
       CASE WHEN d = 0 THEN 0.0 ELSE CAST((20000 * n + d) // (2 * d) AS DOUBLE) / 100 END AS pct
FROM c, d ORDER BY rank LIMIT 10
"""

SKILL_COOCCURRENCE_SQL = """
WITH m AS (SELECT id, unnest(skills) AS skill FROM insights WHERE skills IS NOT NULL),
p AS (SELECT x.skill AS skill_a, y.skill AS skill_b FROM m x JOIN m y
      ON x.id = y.id AND x.skill < y.skill),
c AS (SELECT skill_a, skill_b, count(*) AS n FROM p GROUP BY skill_a, skill_b
      HAVING count(*) >= 5),
t AS (SELECT count(*) AS t FROM insights)
SELECT CAST(row_number() OVER (ORDER BY n DESC, skill_a, skill_b) AS INTEGER) AS rank,
       skill_a, skill_b, n, CAST(100.0 AS DOUBLE) * n / t AS pct
FROM c, t ORDER BY rank LIMIT 20
"""

SKILLS_BY_SENIORITY_SQL = """
WITH m AS (SELECT seniority, unnest(skills) AS skill FROM insights
           WHERE seniority IN ('Lead', 'Senior', 'Mid', 'Junior') AND skills IS NOT NULL),
c AS (SELECT seniority, skill, count(*) AS n FROM m GROUP BY seniority, skill)
SELECT seniority, CAST(row_number() OVER (PARTITION BY seniority ORDER BY n DESC, skill)
       AS INTEGER) AS rank, skill, n
FROM c QUALIFY rank <= 5
"""

SENIORITY_DISTRIBUTION_SQL = """
WITH t AS (SELECT count(*) AS t FROM insights)
SELECT seniority, count(*) AS n,
       CAST((20000 * count(*) + any_value(t)) // (2 * any_value(t)) AS DOUBLE) / 100 AS pct
FROM insights, t GROUP BY seniority
"""

EXPERIENCE_DISTRIBUTION_SQL = """
WITH t AS (SELECT count(*) AS t FROM insights WHERE years_experience_required IS NOT NULL)
SELECT years_experience_required, count(*) AS n,
       CAST((2000 * count(*) + any_value(t)) // (2 * any_value(t)) AS DOUBLE) / 10 AS pct
FROM insights, t WHERE years_experience_required IS NOT NULL
GROUP BY years_experience_required
"""

REMOTE_DISTRIBUTION_SQL = """
WITH t AS (SELECT count(*) AS t FROM insights WHERE remote_work_available IS NOT NULL)
SELECT remote_work_available, count(*) AS n,
       CAST((2000 * count(*) + any_value(t)) // (2 * any_value(t)) AS DOUBLE) / 10 AS pct
FROM insights, t WHERE remote_work_available IS NOT NULL
GROUP BY remote_work_available
"""

TOP_ROLES_SQL = """
WITH t AS (SELECT count(*) AS t FROM insights),
c AS (SELECT standardized_role AS role, count(*) AS n FROM insights
      WHERE standardized_role IS NOT NULL AND standardized_role <> 'Unknown'
      GROUP BY standardized_role)
SELECT CAST(row_number() OVER (ORDER BY n DESC, role) AS INTEGER) AS rank, role, n,
       CAST(100.0 AS DOUBLE) * n / t AS pct
FROM c, t ORDER BY rank LIMIT 10
"""

POSTING_LANGUAGE_SPLIT_SQL = """
WITH c AS (SELECT count_if(is_english) AS english, count_if(NOT is_english) AS finnish
           FROM insights)
SELECT english, finnish,
       CASE WHEN english + finnish = 0 THEN 0.0
            ELSE CAST(100.0 AS DOUBLE) * english / (english + finnish) END AS english_pct
FROM c
"""

LANGUAGE_REQUIREMENT_SQL = """
WITH c AS (SELECT count(*) AS total,
                  count_if(finnish_language_required) AS required,
                  count_if(NOT finnish_language_required) AS not_required,
                  count_if(finnish_language_required IS NULL) AS unknown
           FROM insights)
SELECT total, required, not_required, unknown,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(100.0 AS DOUBLE) * required / total END
       AS required_pct
FROM c
"""

SHARE_INTERVALS_SQL = f"""
WITH rows AS (SELECT coalesce(p.content_hash, 'id ' || id) AS text, i.*
              FROM insights i JOIN (SELECT id, content_hash FROM postings) p USING (id)),
lists AS ({" UNION ALL ".join(
    f"SELECT text, '{c}' AS kind, list_distinct({c}) AS items FROM rows WHERE {c} IS NOT NULL"
    for c in intervals.LIST_KINDS)}
  UNION ALL {" UNION ALL ".join(
    f"SELECT text, '{c}', [CAST({c} AS VARCHAR)] FROM rows WHERE {c} IS NOT NULL"
    for c in intervals.VALUE_KINDS)}),
sizes AS (SELECT kind, text, count(*) AS b FROM lists GROUP BY ALL),
mentions AS (SELECT kind, text, unnest(items) AS item FROM lists),
counts AS (SELECT kind, text, item, count(*) AS a FROM mentions WHERE item IS NOT NULL GROUP BY ALL),
shares AS (SELECT kind, item, n, m, n / m AS p
           FROM (SELECT kind, item, sum(a) AS n FROM counts GROUP BY ALL)
           JOIN (SELECT kind, sum(b) AS m FROM sizes GROUP BY ALL) USING (kind)),
errors AS (SELECT s.kind, s.item, any_value(n) AS n, any_value(p) AS p,
                  1.96 * sqrt(sum((coalesce(c.a, 0) - p * b) ** 2)) / any_value(m) AS e
           FROM shares s JOIN sizes z USING (kind)
           LEFT JOIN counts c ON c.kind = s.kind AND c.item = s.item AND c.text = z.text
           GROUP BY s.kind, s.item)
SELECT kind, item, CAST(n AS BIGINT) AS n, 100 * p AS pct,
       greatest(100 * (p - e), 0) AS low, least(100 * (p + e), 100) AS high
FROM errors
"""

EMPLOYER_PROFILES_SQL = f"""
WITH city AS ({NORMALIZE_LOCATIONS_SQL}),
rows AS (SELECT id, trim(regexp_replace(lower(company), '{WS_CLASS_RE2}+', ' ', 'g')) AS employer,
                body, location
         FROM postings WHERE body <> ''),
known AS (SELECT * FROM rows WHERE employer NOT IN ('', 'pending', 'unknown')),
roles AS (SELECT employer, standardized_role AS role, count(*) AS n FROM known
          JOIN insights USING (id) WHERE standardized_role <> 'Unknown' GROUP BY ALL),
main AS (SELECT employer, first(role ORDER BY n DESC, role) AS main_role FROM roles GROUP BY employer)
SELECT employer, count(*) AS postings, count(DISTINCT body) AS ads,
       100.0::DOUBLE * count(DISTINCT body) / sum(count(DISTINCT body)) OVER () AS pct,
       any_value(main_role) AS main_role,
       count(DISTINCT CASE WHEN normalized <> 'Unknown' THEN normalized END) AS cities
FROM known k LEFT JOIN main USING (employer)
LEFT JOIN city c ON k.location IS NOT DISTINCT FROM c.location
GROUP BY employer
"""
