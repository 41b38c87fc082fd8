"""DuckDB reference SQL for the expected results of the data quality queries."""

from stowhouse.queries.common_sql import (
    PARSED_LINES,
    PERSON_COLUMNS_SQL,
    build_cleaned_sql,
)
from stowhouse.schemas import PEOPLE_SCHEMA

PROFILE_PEOPLE_COLUMNS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(*) FILTER ({name}::VARCHAR = '') AS empty_count, count(DISTINCT {name}) AS distinct_count,
       {"NULL" if name in ("id", "salary") else f"max(length({name}))"}::INTEGER AS max_length
FROM people"""
    for name in PEOPLE_SCHEMA.names
)

COUNTRY_SPELLINGS = """
SELECT *, first_value(country) OVER (PARTITION BY upper(trim(country, ' ')) ORDER BY row_count DESC, country)
          AS usual_spelling
FROM (SELECT country, count(*) AS row_count FROM people WHERE country IS NOT NULL GROUP BY country)
QUALIFY country <> usual_spelling"""

LANDING_DRIFT = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER (s.n IS NULL) AS new_values,
       count(*) FILTER (d.n IS NULL) AS absent_values,
       CASE WHEN count(s.n) > 0 AND count(d.n) > 0 THEN sum(abs(coalesce(s.n, 0) - coalesce(d.n, 0))) / 2 END
           AS distance
FROM (SELECT {name}, count(*) / sum(count(*)) OVER () AS n FROM {build_cleaned_sql("people")} GROUP BY {name}) s
FULL JOIN (SELECT {name}, count(*) / sum(count(*)) OVER () AS n FROM {build_cleaned_sql("people_landing")} GROUP BY {name}) d
  ON s.{name} IS NOT DISTINCT FROM d.{name}
HAVING count(*) > 0""" for name in ("country", "gender", "salary_tier", "title")
)

PARTITION_FANOUT_GUARD = "\nUNION ALL\n".join(
    f"""SELECT '{key}' AS partition_key, count(*) AS partition_count,
       coalesce(max(n), 0) AS largest_partition_rows, count(*) <= 2000 AS allowed
FROM (SELECT count(*) AS n FROM people GROUP BY {", ".join(f"nullif({name}, '')" for name in key.split(","))})"""
    for key in ("country", "country,gender", "title", "birthdate", "comments")
)

_DIFFERING_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in PEOPLE_SCHEMA.names[1:]
)

CONFLICTING_PERSON_IDS = f"""
SELECT id, count(*) AS row_count, count(DISTINCT ({PERSON_COLUMNS_SQL})) AS version_count,
       concat_ws(',', {_DIFFERING_COLUMN_EXPRS}) AS differing_columns
FROM people WHERE id IS NOT NULL GROUP BY id HAVING version_count > 1"""

LINK_PERSON_RECORDS = """
WITH RECURSIVE holdings AS (
    SELECT * FROM (SELECT id, 'email' AS kind, email AS value FROM people UNION SELECT id, 'cc', cc FROM people)
    WHERE id IS NOT NULL AND value <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 100
), links AS (
    SELECT DISTINCT one.id AS a, other.id AS b FROM holdings one JOIN holdings other USING (kind, value)
), reachable(id, other) AS (
    SELECT id, id FROM people WHERE id IS NOT NULL
    UNION
    SELECT id, b FROM reachable JOIN links ON other = a
)
SELECT id, min(other) AS person_id, count(DISTINCT other) AS group_size FROM reachable GROUP BY id"""

REPEATED_FILE_AUDIT = f"""
SELECT file_name, row_count,
       first_value(file_name) OVER (PARTITION BY content ORDER BY earliest, file_name) AS original_file,
       original_file <> file_name AS is_repeat
FROM (SELECT file_name, count(*) AS row_count, min(file_time) AS earliest,
             list_sort(list(struct_pack({PERSON_COLUMNS_SQL}))) AS content
      FROM people_landing GROUP BY file_name)"""

EMPLOYEE_LINE_REJECTS = f"SELECT file_name, line_no, line, reason FROM {PARSED_LINES} WHERE reason IS NOT NULL"

_ROW_COUNTS_BY_SIDE = """(
    SELECT id, name, age, city, year, month,
           count(*) FILTER (in_source) AS source_copies, count(*) FILTER (NOT in_source) AS target_copies
    FROM (SELECT *, true AS in_source FROM employees UNION ALL SELECT *, false FROM employees_replica)
    GROUP BY id, name, age, city, year, month)"""

RECONCILE_PARTITIONS = f"""
SELECT year, month, sum(source_copies)::BIGINT AS source_rows, sum(target_copies)::BIGINT AS target_rows,
       CASE WHEN target_rows = 0 THEN 'missing'
            WHEN source_rows = 0 THEN 'extra'
            WHEN source_rows <> target_rows THEN 'count_differs'
            WHEN bool_or(source_copies <> target_copies) THEN 'content_differs'
            ELSE 'equal' END AS status
FROM {_ROW_COUNTS_BY_SIDE} GROUP BY year, month"""

RECONCILE_ROWS = (
    f"SELECT * FROM {_ROW_COUNTS_BY_SIDE} WHERE source_copies <> target_copies"
)
