"""Reference DuckDB SQL for the change history and point-in-time queries."""

from stowhouse.queries.common_sql import PERSON_COLUMNS_SQL
from stowhouse.queries.streams_sql import BUILD_PERSON_HISTORY

LOOKUP_PERSON_AS_OF = f"""
SELECT file_name, row_no, landed.id, landed.salary, landed.title, version_no AS prior_version_no,
       valid_from AS prior_valid_from, prior.salary AS prior_salary, prior.title AS prior_title
FROM people_landing landed LEFT JOIN ({BUILD_PERSON_HISTORY}) prior ON landed.id = prior.id AND valid_from < file_time
QUALIFY row_number() OVER (PARTITION BY file_name, row_no ORDER BY version_no DESC) = 1"""

FILL_LANDED_SALARIES = """
WITH landed AS (
    SELECT *, epoch_us(file_time) AS time, row_number() OVER (ORDER BY file_time, file_name, row_no) AS place
    FROM people_landing),
paid AS (FROM landed WHERE salary > 0 AND isfinite(salary))
SELECT gap.file_name, gap.row_no, gap.id, paid.salary, paid.file_name AS salary_file, paid.row_no AS salary_row_no
FROM landed gap LEFT JOIN paid ON gap.id = paid.id AND abs(gap.time - paid.time) <= 30 * 86400e6
WHERE gap.salary IS NULL
QUALIFY row_number() OVER (PARTITION BY gap.place
    ORDER BY abs(gap.time - paid.time), if(paid.time > gap.time, paid.place, -paid.place)) = 1
UNION ALL
SELECT file_name, row_no, id, salary, NULL, NULL FROM people_landing WHERE salary IS NOT NULL"""

_PAYROLL_INTERVALS = """(
    FROM (SELECT id, country, salary, file_time AS valid_from,
                 lead(file_time) OVER (PARTITION BY id ORDER BY file_time, file_name, row_no) AS valid_to
          FROM people_landing WHERE id IS NOT NULL)
    WHERE country IS NOT NULL AND salary > 0 AND isfinite(salary) AND valid_to IS DISTINCT FROM valid_from)"""

PAYROLL_TENURES = f"""
WITH marked AS (
    SELECT *, lag(valid_to) OVER (PARTITION BY id, country ORDER BY valid_from) IS DISTINCT FROM valid_from AS opens
    FROM {_PAYROLL_INTERVALS}),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY id, country ORDER BY valid_from) AS tenure FROM marked)
SELECT id, country, min(valid_from) AS valid_from, if(count(valid_to) = count(*), max(valid_to), NULL) AS valid_to
FROM numbered GROUP BY id, country, tenure"""

PAYROLL_HEADCOUNTS = f"""
WITH changes AS (
    SELECT country, moment, sum(step) AS net
    FROM (SELECT country, unnest([valid_from, valid_to]) AS moment, unnest([1, -1]) AS step FROM {_PAYROLL_INTERVALS})
    WHERE moment IS NOT NULL GROUP BY ALL HAVING net != 0)
SELECT country, moment AS valid_from, lead(moment) OVER in_order AS valid_to,
       (sum(net) OVER in_order)::BIGINT AS person_count
FROM changes WINDOW in_order AS (PARTITION BY country ORDER BY moment) QUALIFY person_count > 0"""

_VALIDITY_INTERVALS = """(
    SELECT id, cc, coalesce(country IS NOT NULL AND salary > 0 AND isfinite(salary), false) AS is_paid,
           file_time AS valid_from,
           lead(file_time) OVER (PARTITION BY id ORDER BY file_time, file_name, row_no) AS valid_to
    FROM people_landing WHERE id IS NOT NULL QUALIFY valid_to IS DISTINCT FROM valid_from)"""

PAYROLL_ABSENCES = f"""
WITH turns AS (
    FROM {_VALIDITY_INTERVALS} QUALIFY is_paid IS DISTINCT FROM lag(is_paid) OVER (PARTITION BY id ORDER BY valid_from))
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to
FROM turns QUALIFY NOT is_paid"""

SHARED_CARD_SPELLS = f"""
WITH spells AS (SELECT *, coalesce(valid_to, 'infinity') AS ends FROM {_VALIDITY_INTERVALS} WHERE cc <> '')
SELECT own.id, own.cc, own.valid_from, own.valid_to, count(other.id) AS other_spells
FROM spells own LEFT JOIN spells other
    ON own.cc = other.cc AND own.id <> other.id AND own.valid_from < other.ends AND other.valid_from < own.ends
GROUP BY ALL"""

RECENT_REVISIONS = """
SELECT own.file_name, own.row_no, own.id, count(other.id) AS recent_rows,
       count(other.id) - count(other.salary) AS recent_rows_without_salary
FROM people_landing own LEFT JOIN people_landing other
    ON own.id = other.id AND other.file_time >= own.file_time - INTERVAL 7 DAY AND other.file_time < own.file_time
GROUP BY ALL"""

_INTERVALS_BY_PERIOD = """(
    WITH valid AS (
        SELECT id, country, salary, file_time,
               lead(file_time) OVER (PARTITION BY id ORDER BY file_time, file_name, row_no) AS valid_to
        FROM people_landing WHERE id IS NOT NULL),
    periods AS (
        SELECT DISTINCT period_kind, date_trunc(period_kind, file_time)::TIMESTAMP AS opens, opens + length AS closes
        FROM people_landing, (VALUES ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH)) kinds(period_kind, length))
    FROM valid JOIN periods ON file_time < closes WHERE country IS NOT NULL AND salary > 0 AND isfinite(salary))"""

PAYROLL_BY_PERIOD = f"""
SELECT period_kind, opens::DATE AS period_start, country, count(DISTINCT id) AS person_count,
       sum(share) AS person_days, sum(share * salary) / sum(share) AS avg_salary
FROM (SELECT *, (epoch_us(least(valid_to, closes)) - epoch_us(greatest(file_time, opens))) / 86400e6 AS share
      FROM {_INTERVALS_BY_PERIOD})
WHERE share > 0 GROUP BY ALL"""

CLOSING_PAYROLL = f"""
SELECT period_kind, opens::DATE AS period_start, country, count(DISTINCT id) AS person_count,
       sum(salary) AS total_salary
FROM {_INTERVALS_BY_PERIOD} WHERE valid_to IS NULL OR valid_to >= closes GROUP BY ALL"""

CLASSIFY_LANDED_ROWS = f"""
SELECT file_name, row_no, landed.id, count(known.id) AS stored_rows,
       CASE WHEN landed.id IS NULL THEN 'no_id' WHEN count(known.id) = 0 THEN 'new'
            WHEN bool_or(landed.person IS NOT DISTINCT FROM known.person) THEN 'resent' ELSE 'revised' END AS status
FROM (SELECT file_name, row_no, id, struct_pack({PERSON_COLUMNS_SQL}) AS person FROM people_landing) landed
LEFT JOIN (SELECT id, struct_pack({PERSON_COLUMNS_SQL}) AS person FROM people) known ON landed.id = known.id
GROUP BY file_name, row_no, landed.id"""


def _parse_date_sql(year: int, month: int, day: int) -> str:
    date_string_expr = f"concat_ws('-', parts[{year}], parts[{month}], parts[{day}])"
    return f"CASE WHEN separator IS NOT NULL AND parts[{year}] <> '0000' THEN TRY_CAST({date_string_expr} AS DATE) END"


_DATE_CANDIDATES = rf"""(
    SELECT *, if(separator = '-', {_parse_date_sql(1, 2, 3)}, {_parse_date_sql(3, 2, 1)}) AS day_first,
              if(separator = '-', {_parse_date_sql(1, 2, 3)}, {_parse_date_sql(3, 1, 2)}) AS month_first
    FROM (SELECT file_name, row_no, birthdate, trim(birthdate, ' ') AS bare, string_split_regex(bare, '[-/.]') AS parts,
                 CASE WHEN regexp_full_match(bare, '\d\d\d\d-\d\d-\d\d') THEN '-'
                      WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d\d\d\d') THEN '/'
                      WHEN regexp_full_match(bare, '\d\d?\.\d\d?\.\d\d\d\d') THEN '.' END AS separator
          FROM people_landing))"""

BIRTHDATE_ORDERS = f"""
SELECT file_name, separator, count(day_first) AS day_first_votes, count(month_first) AS month_first_votes
FROM {_DATE_CANDIDATES} WHERE (day_first IS NULL) <> (month_first IS NULL) GROUP BY ALL"""

PARSE_BIRTHDATES = f"""
SELECT file_name, row_no, birthdate,
       CASE status WHEN 'parsed' THEN coalesce(day_first, month_first)
                   WHEN 'inferred' THEN if(day_first_votes > month_first_votes, day_first, month_first)
       END AS birth_date,
       status
FROM (SELECT *, CASE WHEN coalesce(bare, '') = '' THEN 'missing' WHEN separator IS NULL THEN 'unreadable'
                     WHEN coalesce(day_first, month_first) IS NULL THEN 'impossible'
                     WHEN coalesce(day_first = month_first, true) THEN 'parsed'
                     WHEN day_first_votes <> month_first_votes THEN 'inferred' ELSE 'ambiguous' END AS status
      FROM {_DATE_CANDIDATES} LEFT JOIN ({BIRTHDATE_ORDERS}) USING (file_name, separator))"""
