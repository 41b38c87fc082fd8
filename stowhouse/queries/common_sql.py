"""DuckDB SQL fragments shared by the reference queries."""

from stowhouse.schemas import PEOPLE_SCHEMA

PERSON_COLUMNS_SQL = ", ".join(PEOPLE_SCHEMA.names)
STORED_PERSON_COLUMNS_SQL = PERSON_COLUMNS_SQL.replace(
    "country", "nullif(country, '') AS country"
)
PEOPLE_UNION_LANDED = f"(SELECT {PERSON_COLUMNS_SQL} FROM people UNION ALL SELECT {PERSON_COLUMNS_SQL} FROM people_landing)"
LATEST_FIRST_WINDOW = (
    "PARTITION BY id ORDER BY file_time DESC, file_name DESC, row_no DESC"
)

# Salaries are rounded from their string representation; the mean is rounded using integer cents.
_CENTS_EXPR = "(round(TRY_CAST(salary::VARCHAR AS DECIMAL(33, 18)), 2) * 100)::HUGEINT"
MEAN_SALARY_EXPR = """CASE WHEN count(cents) < count(*) THEN round(avg(salary), 2)
    ELSE (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))))::DOUBLE / 100 END"""
SALARY_AGGREGATES = f"""count(*) AS employee_count, {MEAN_SALARY_EXPR} AS avg_salary,
    max(salary) AS max_salary, min(salary) AS min_salary"""


def build_cleaned_sql(source: str) -> str:
    """Build a subquery that cleans ``source`` and adds ``cents`` and ``salary_tier``."""
    return f"""(
    SELECT *, CASE WHEN salary < 50000 THEN 'Low' WHEN salary < 100000 THEN 'Mid' ELSE 'High' END AS salary_tier
    FROM (SELECT * REPLACE (coalesce(cents::DOUBLE / 100, salary) AS salary, upper(gender) AS gender)
          FROM (SELECT *, {_CENTS_EXPR} AS cents FROM {source} WHERE country IS NOT NULL AND salary IS NOT NULL)))"""


def summary(source: str) -> str:
    """Build the salary summary query for ``source``."""
    return f"""SELECT country, gender, salary_tier, {SALARY_AGGREGATES}
    FROM {build_cleaned_sql(source)} GROUP BY country, gender, salary_tier"""


def build_published_summary_sql(source: str) -> str:
    """Build the salary summary query with empty countries as null, matching a table partitioned by country."""
    return f"SELECT * REPLACE (nullif(country, '') AS country) FROM ({summary(source)})"


def _parse_integer_sql(field_index: int, data_type: str) -> str:
    trimmed_expr = f"trim(fields[{field_index}], ' ')"
    return f"CASE WHEN regexp_full_match({trimmed_expr}, '-?[0-9]+') THEN TRY_CAST({trimmed_expr} AS {data_type}) END"


PARSED_LINES = f"""(
    SELECT *, CASE WHEN len(fields) <> 6 THEN 'field_count'
                   WHEN id IS NULL AND trim(fields[1], ' ') <> '' THEN 'id'
                   WHEN age IS NULL AND trim(fields[3], ' ') <> '' THEN 'age'
                   WHEN year IS NULL OR year NOT BETWEEN 1000 AND 9999 THEN 'year'
                   WHEN month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'month' END AS reason
    FROM (SELECT *, {_parse_integer_sql(1, "BIGINT")} AS id, nullif(fields[2], '') AS name,
                 {_parse_integer_sql(3, "INTEGER")} AS age, nullif(fields[4], '') AS city,
                 {_parse_integer_sql(5, "INTEGER")} AS year, {_parse_integer_sql(6, "INTEGER")} AS month
          FROM (SELECT *, string_split(line, ',') AS fields FROM employees_raw
                WHERE trim(line, ' ') <> '' AND line <> 'id,name,age,city,year,month')))"""
