"""DuckDB reference SQL for the expected results of the salary queries."""

from stowhouse.queries.common_sql import (
    MEAN_SALARY_EXPR,
    PEOPLE_UNION_LANDED,
    SALARY_AGGREGATES,
    build_cleaned_sql,
    build_published_summary_sql,
    summary,
)

_FINITE_SALARY_ROWS = (
    "(SELECT * FROM people WHERE country IS NOT NULL AND isfinite(salary))"
)

CLEAN_PEOPLE = f"""
SELECT id, first_name, last_name, email, gender, country, birthdate, salary, title, salary_tier
FROM {build_cleaned_sql("people")}"""

SALARY_STATS = summary("people")

PUBLISH_SALARY_STATS = build_published_summary_sql("people")

CHECKED_PUBLISH_TOP_SALARIES = f"""
SELECT row_number() OVER (
           ORDER BY avg_salary DESC, country NULLS FIRST, gender NULLS FIRST, salary_tier)::INTEGER AS place,
       country, gender, employee_count, avg_salary
FROM ({PUBLISH_SALARY_STATS})
QUALIFY place <= 10"""

LANDING_TO_SALARY_STATS = build_published_summary_sql(PEOPLE_UNION_LANDED)

REFRESH_CHANGED_COUNTRIES = f"""
SELECT *, coalesce(country, '') IN (SELECT country FROM {build_cleaned_sql("people_landing")}) AS refreshed
FROM ({LANDING_TO_SALARY_STATS})"""

SALARY_STATS_ROLLUP = f"""
SELECT (3 - grouping(country) - grouping(gender) - grouping(salary_tier))::INTEGER AS group_level,
       country, gender, salary_tier, {SALARY_AGGREGATES}
FROM {build_cleaned_sql("people")}
GROUP BY ROLLUP (country, gender, salary_tier)
HAVING count(*) > 0"""

SALARY_ROW_AUDIT = f"""
SELECT count(*) AS rows_read,
       count(*) FILTER (country IS NULL) AS no_country_rows,
       count(*) FILTER (country IS NOT NULL AND salary IS NULL) AS no_salary_rows,
       count(*) FILTER (country IS NOT NULL AND salary IS NOT NULL) AS kept_rows,
       count(*) FILTER (country = '' AND salary IS NOT NULL) AS empty_country_rows,
       count(*) FILTER (country IS NOT NULL AND NOT isfinite(salary)) AS nonfinite_rows,
       (SELECT count(*) FROM ({SALARY_STATS})) AS group_count
FROM people"""

DOUBLE_LOAD_IMPACT = f"""
SELECT l.country, l.gender, l.salary_tier, l.employee_count AS loaded_count, d.distinct_count,
       l.avg_salary AS loaded_avg, d.distinct_avg
FROM ({SALARY_STATS}) l
JOIN (SELECT country, gender, salary_tier, count(*) AS distinct_count, {MEAN_SALARY_EXPR} AS distinct_avg
      FROM {build_cleaned_sql("(SELECT DISTINCT * FROM people)")} GROUP BY country, gender, salary_tier) d
  ON l.country = d.country AND l.gender IS NOT DISTINCT FROM d.gender AND l.salary_tier = d.salary_tier"""

TIER_MIX_BY_COUNTRY = f"""
SELECT country,
       count(*) FILTER (salary_tier = 'Low') AS low_count,
       count(*) FILTER (salary_tier = 'Mid') AS mid_count,
       count(*) FILTER (salary_tier = 'High') AS high_count,
       count(*) FILTER (salary_tier = 'High') / count(*) AS high_share
FROM {build_cleaned_sql("people")}
GROUP BY country"""

GENDER_PAY_GAP = f"""
SELECT *, female_avg / nullif(male_avg, 0) AS pay_ratio
FROM (SELECT country,
             count(*) FILTER (gender = 'FEMALE') AS female_count,
             count(*) FILTER (gender = 'MALE') AS male_count,
             avg(salary) FILTER (gender = 'FEMALE') AS female_avg,
             avg(salary) FILTER (gender = 'MALE') AS male_avg
      FROM {build_cleaned_sql(_FINITE_SALARY_ROWS)}
      WHERE gender IN ('FEMALE', 'MALE')
      GROUP BY country)"""

SALARY_HISTOGRAM = f"""
SELECT band, employee_count,
       sum(employee_count) OVER (ORDER BY band) / nullif(sum(employee_count) OVER (), 0) AS cumulative_share
FROM (SELECT band::INTEGER AS band, count(salary) AS employee_count
      FROM range(31) bands(band)
      LEFT JOIN {build_cleaned_sql("people")}
        ON (band = 0 OR salary >= band * 10000) AND (band = 30 OR salary < (band + 1) * 10000)
      GROUP BY band)"""

TOP_EARNERS_PER_COUNTRY = f"""
SELECT country, row_number() OVER (PARTITION BY country ORDER BY salary DESC, id NULLS FIRST)::INTEGER AS place,
       id, salary
FROM (SELECT DISTINCT country, id, salary FROM {_FINITE_SALARY_ROWS})
QUALIFY place <= 10"""


def _build_percentiles_sql(source: str) -> str:
    percentile_exprs = ", ".join(
        f"salaries[({p} * employee_count + 99) // 100] AS p{p}"
        for p in (25, 50, 75, 90)
    )
    return f"""SELECT country, employee_count, {percentile_exprs}
    FROM (SELECT country, count(*) AS employee_count, list(salary ORDER BY salary) AS salaries
          FROM {source} GROUP BY country)"""


SALARY_PERCENTILES = _build_percentiles_sql(_FINITE_SALARY_ROWS)

SALARY_OUTLIERS = f"""
SELECT id, country, salary, p25 AS q1, p75 AS q3
FROM {build_cleaned_sql(_FINITE_SALARY_ROWS)} JOIN ({_build_percentiles_sql(build_cleaned_sql(_FINITE_SALARY_ROWS))}) USING (country)
WHERE greatest(round(p25 * 100) - round(salary * 100), round(salary * 100) - round(p75 * 100))
      > 3 * (round(p75 * 100) - round(p25 * 100))"""

_POSITIVE_SALARIES = f"(SELECT salary FROM {_FINITE_SALARY_ROWS} WHERE salary > 0)"

FIT_SALARY_BANDS = f"""
WITH RECURSIVE fitting(iteration, low, high) AS (
    SELECT 0, 50000::DOUBLE, 100000::DOUBLE
    UNION ALL
    SELECT iteration + 1,
           CASE WHEN c1 + c2 + c3 IS NULL THEN low ELSE exp((c1 + c2) / 2) END,
           CASE WHEN c1 + c2 + c3 IS NULL THEN high ELSE exp((c2 + c3) / 2) END
    FROM (SELECT *,
                 (SELECT avg(ln(salary)) FROM {_POSITIVE_SALARIES} WHERE salary < low) AS c1,
                 (SELECT avg(ln(salary)) FROM {_POSITIVE_SALARIES} WHERE salary >= low AND salary < high) AS c2,
                 (SELECT avg(ln(salary)) FROM {_POSITIVE_SALARIES} WHERE salary >= high) AS c3
          FROM fitting WHERE iteration < 20)
), tiers AS (
    SELECT unnest(['Low', 'Mid', 'High']) AS salary_tier,
           unnest([NULL, low, high]) AS lower_bound, unnest([low, high, NULL]) AS upper_bound
    FROM fitting WHERE iteration = 20
)
SELECT salary_tier, lower_bound, upper_bound, count(salary) AS employee_count, exp(avg(ln(salary))) AS centre
FROM tiers LEFT JOIN {_POSITIVE_SALARIES}
  ON (lower_bound IS NULL OR salary >= lower_bound) AND (upper_bound IS NULL OR salary < upper_bound)
GROUP BY salary_tier, lower_bound, upper_bound"""

PAY_PEERS = """
WITH pay AS (
    SELECT title, salary, count(*) AS record_count
    FROM people WHERE title IS NOT NULL AND salary > 0 AND isfinite(salary) GROUP BY ALL)
SELECT own.title, own.salary, own.record_count, coalesce(sum(other.record_count), 0)::BIGINT AS peer_count
FROM pay own LEFT JOIN pay other ON own.title = other.title
    AND other.salary >= own.salary * 0.95::DOUBLE AND other.salary < own.salary * 1.05::DOUBLE
GROUP BY ALL"""
