"""DuckDB reference SQL for the expected results of the catalog and table maintenance queries."""

from stowhouse.queries.common_sql import PERSON_COLUMNS_SQL
from stowhouse.queries.quality_sql import RECONCILE_PARTITIONS

RUN_SQL_SCRIPT = """
SELECT 'people; by country' AS report, country AS subject, count(*) AS records, max(salary) AS highest
FROM people WHERE country IS NOT NULL AND (salary IS NULL OR NOT isnan(salary)) GROUP BY country
UNION ALL
SELECT 'employees; by year', year::VARCHAR, count(*), max(age) FROM employees GROUP BY year"""

WAREHOUSE_CATALOG = """
SELECT 'landing' AS database_name, 'records' AS table_name, count(*) AS row_count, count(*) AS qualified_count
FROM people
UNION ALL SELECT 'reporting', 'records', count(*), count(*) FROM employees
UNION ALL SELECT 'reporting', 'batch', count(*), count(*) FROM employees_batch"""

DESCRIBE_TABLES = """
SELECT declared AS table_name, column_name,
       row_number() OVER (PARTITION BY declared
                          ORDER BY list_position(keys, column_name) NULLS FIRST, ordinal_position
                         )::INTEGER AS column_position,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(c.data_type) END
           AS data_type,
       true AS is_nullable, list_contains(keys, column_name) AS is_partition, 'MANAGED' AS table_type
FROM (VALUES ('people', 'people', []), ('people_by_country', 'people', ['country']),
             ('employees', 'employees', ['year', 'month'])) tables(declared, source, keys)
JOIN information_schema.columns c ON c.table_name = source"""

VERIFY_EMPLOYEE_TABLE = """
WITH months AS (SELECT DISTINCT year, month FROM employees)
SELECT check_name, observed::BIGINT AS observed, expected::BIGINT AS expected, observed >= expected AS passed
FROM (SELECT 'is_table' AS check_name, 1 AS observed, 1 AS expected
      UNION ALL SELECT 'partition_keys', 2, 2
      UNION ALL SELECT 'partitions', count(*), 35 FROM months
      UNION ALL SELECT 'rows', count(*), 100 FROM employees
      UNION ALL SELECT 'year_groups', count(DISTINCT year), 3 FROM months WHERE year BETWEEN 2000 AND 2099
      UNION ALL SELECT 'month_groups', count(*), 35 FROM months WHERE year BETWEEN 2000 AND 2099
      UNION ALL SELECT 'concurrent_clients', least(count(*), 1) * 2, 2 FROM employees)"""

PARTITION_ROUND_TRIP = """
WITH months AS (
    SELECT count(*) AS n, coalesce(year = 2099 AND month = 12, false) AS is_test FROM employees GROUP BY year, month
), totals AS (
    SELECT count(*) FILTER (NOT is_test) AS others,
           coalesce(sum(n) FILTER (NOT is_test), 0)::BIGINT AS other_rows,
           coalesce(sum(n) FILTER (is_test), 0)::BIGINT AS held
    FROM months
)
SELECT stage, others + least(test_rows, 1) AS partition_count, other_rows + test_rows AS table_rows,
       test_rows, test_rows > 0 AS test_listed
FROM (SELECT *, unnest(['before', 'inserted', 'dropped']) AS stage, unnest([held, held + 1, 0]) AS test_rows
      FROM totals)"""

PARTITION_LOOKUP = "SELECT * FROM employees WHERE year = 2024 AND month = 9"

DROP_EXPIRED_PARTITIONS = """
SELECT year, month, count(*) AS row_count FROM employees WHERE year IS NULL OR year >= 2023 GROUP BY year, month"""

DEDUPE_PEOPLE = f"SELECT DISTINCT {PERSON_COLUMNS_SQL} FROM people"

REPAIR_EMPLOYEE_REPLICA = f"SELECT year, month, status, source_rows AS row_count FROM ({RECONCILE_PARTITIONS})"

REATTACH_PARTITIONED_TABLE = """
SELECT nullif(country, '') AS country, count(*) AS table_rows, count(*) AS path_rows
FROM people GROUP BY nullif(country, '')"""
