"""DuckDB reference SQL for the expected results of the load and export queries."""

from stowhouse.queries.common_sql import (
    LATEST_FIRST_WINDOW,
    PARSED_LINES,
    PEOPLE_UNION_LANDED,
    PERSON_COLUMNS_SQL,
    STORED_PERSON_COLUMNS_SQL,
)

LOAD_AND_PARTITION_PEOPLE = f"SELECT {STORED_PERSON_COLUMNS_SQL} FROM people"

APPEND_LANDED_FILES = f"SELECT * FROM {PEOPLE_UNION_LANDED}"

UPSERT_PEOPLE = f"""
SELECT {PERSON_COLUMNS_SQL} FROM people WHERE NOT EXISTS (SELECT 1 FROM people_landing l WHERE l.id = people.id)
UNION ALL
SELECT {PERSON_COLUMNS_SQL} FROM people_landing WHERE id IS NOT NULL QUALIFY row_number() OVER ({LATEST_FIRST_WINDOW}) = 1"""

REPLACE_PUBLISHED_TABLE = """
SELECT nullif(country, '') AS country, count(*) AS row_count FROM people_landing GROUP BY nullif(country, '')"""

CONFORM_TEXT_PEOPLE = r"""
SELECT * EXCLUDE (typed_id, typed_salary) REPLACE (typed_id AS id, typed_salary AS salary),
       coalesce(trim(t.id, ' ') <> '', false) AND typed_id IS NULL AS bad_id,
       coalesce(trim(t.salary, ' ') <> '', false) AND typed_salary IS NULL AS bad_salary
FROM (SELECT *,
             CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(id AS BIGINT) END AS typed_id,
             CASE WHEN regexp_full_match(salary, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                   AND isfinite(TRY_CAST(salary AS DOUBLE)) THEN TRY_CAST(salary AS DOUBLE) END AS typed_salary
      FROM people_text) t"""

LOAD_EMPLOYEE_FILES = (
    f"SELECT id, name, age, city, year, month FROM {PARSED_LINES} WHERE reason IS NULL"
)

APPEND_EMPLOYEE_BATCH = (
    "SELECT * FROM employees UNION ALL SELECT * FROM employees_batch"
)

INSERT_STATIC_PARTITION = """
SELECT * FROM employees WHERE year = 2025 AND month = 4
UNION ALL
SELECT id, name, age, city, 2025, 4 FROM employees_batch"""

OVERWRITE_EMPLOYEE_MONTHS = """
SELECT * FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM employees_batch b
                  WHERE b.year IS NOT DISTINCT FROM e.year AND b.month IS NOT DISTINCT FROM e.month)
UNION ALL
SELECT * FROM employees_batch"""

# Above a million rows the LIMIT is nondeterministic, so this is only one of the valid results.
EXTRACT_CONTACTS = "SELECT country, email, gender FROM people LIMIT 1000000"

EXPORT_PEOPLE_CSV = f"SELECT {PERSON_COLUMNS_SQL} FROM people"

ROLL_BACK_LOADED_FILES = f"""
SELECT {PERSON_COLUMNS_SQL} FROM people
UNION ALL
SELECT {PERSON_COLUMNS_SQL} FROM people_landing
QUALIFY min(file_time) OVER (PARTITION BY file_name) < TIMESTAMP '2025-03-16'
     OR min(file_time) OVER (PARTITION BY file_name) >= TIMESTAMP '2025-04-01'"""
