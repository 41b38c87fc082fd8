"""DuckDB reference SQL for the expected results of the staff reports."""

YEARLY_HEADCOUNT = "SELECT year, count(*) AS cnt FROM employees GROUP BY year"

MONTHLY_HEADCOUNT = """
SELECT year, month, count(*) AS cnt FROM employees
GROUP BY year, month ORDER BY year NULLS FIRST, month NULLS FIRST"""

HEADCOUNT_TREND = """
WITH counts AS (
    SELECT make_date(year, month, 1) AS day, count(*) AS cnt
    FROM (SELECT * FROM employees WHERE year BETWEEN 2000 AND 2099 AND month BETWEEN 1 AND 12)
    GROUP BY year, month
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 MONTH))::DATE AS day FROM counts
)
SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, coalesce(counts.cnt, 0) AS cnt,
       (sum(coalesce(counts.cnt, 0)) OVER (ORDER BY day))::BIGINT AS running_total,
       lag(coalesce(counts.cnt, 0), 12) OVER (ORDER BY day) AS cnt_year_before
FROM calendar LEFT JOIN counts USING (day)"""

MISSING_MONTHS = f"SELECT year, month FROM ({HEADCOUNT_TREND}) WHERE cnt = 0"

CITY_AGE_SUMMARY = """
SELECT year, city, count(*) AS record_count, count(DISTINCT id) AS employee_count,
       avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age
FROM employees GROUP BY year, city"""

STAFF_TURNOVER = """
WITH filed AS (
    SELECT DISTINCT id, year, month, year * 12 + month AS serial
    FROM employees WHERE id IS NOT NULL AND year BETWEEN 2000 AND 2099 AND month BETWEEN 1 AND 12
), careers AS (
    SELECT id, list(serial) AS serials FROM filed GROUP BY id
)
SELECT year, month, count(*) AS employee_count,
       count(*) FILTER (list_contains(serials, serial - 1)) AS carried_over,
       count(*) FILTER (serial = list_min(serials)) AS first_seen,
       count(*) FILTER (serial = list_max(serials)) AS last_seen
FROM filed JOIN careers USING (id) GROUP BY year, month"""
