"""DuckDB reference SQL for the expected output of the streaming jobs once all input files are processed."""

from stowhouse.queries.common_sql import (
    LATEST_FIRST_WINDOW,
    PARSED_LINES,
    PERSON_COLUMNS_SQL,
    build_cleaned_sql,
    summary,
)

INGEST_NEW_FILES_ONCE = (
    f"SELECT file_name, row_no, {PERSON_COLUMNS_SQL} FROM people_landing"
)

STREAM_CLEAN_PEOPLE = f"""
SELECT file_name, row_no, id, first_name, last_name, email, gender, nullif(country, '') AS country,
       birthdate, salary, title, salary_tier
FROM {build_cleaned_sql("people_landing")}"""

STREAM_DISTINCT_PEOPLE = f"SELECT DISTINCT {PERSON_COLUMNS_SQL} FROM people_landing"

STREAM_LATEST_PEOPLE = f"""
SELECT {PERSON_COLUMNS_SQL}, file_name, count(*) OVER (PARTITION BY id) AS update_count
FROM people_landing WHERE id IS NOT NULL QUALIFY row_number() OVER ({LATEST_FIRST_WINDOW}) = 1"""

STREAM_SALARY_STATS = summary("people_landing")

STREAM_DAILY_INTAKE = """
SELECT file_time::DATE AS intake_date, count(DISTINCT file_name) AS file_count, count(*) AS row_count,
       count(*) FILTER (country IS NOT NULL AND salary IS NOT NULL) AS usable_rows
FROM people_landing GROUP BY intake_date"""

STREAM_MONTHLY_HEADCOUNT = f"""
SELECT year, month, count(*) AS cnt FROM {PARSED_LINES} WHERE reason IS NULL GROUP BY year, month"""

BUILD_PERSON_HISTORY = f"""
SELECT {PERSON_COLUMNS_SQL}, row_number() OVER arrival AS version_no, file_time AS valid_from,
       lead(file_time) OVER arrival AS valid_to
FROM (SELECT * FROM people_landing WHERE id IS NOT NULL
      QUALIFY lag(struct_pack({PERSON_COLUMNS_SQL})) OVER (PARTITION BY id ORDER BY file_time, file_name, row_no)
              IS DISTINCT FROM struct_pack({PERSON_COLUMNS_SQL}))
WINDOW arrival AS (PARTITION BY id ORDER BY file_time, file_name, row_no)"""

STREAM_DELIVERY_BURSTS = """
WITH moments AS (
    SELECT file_time, coalesce(file_time > lag(file_time) OVER (ORDER BY file_time) + INTERVAL 12 HOUR, true) AS opens
    FROM (SELECT DISTINCT file_time FROM people_landing))
SELECT min(file_time) AS burst_start, max(file_time) AS burst_end, count(DISTINCT file_name) AS file_count,
       count(*) AS row_count
FROM people_landing
JOIN (SELECT file_time, sum(opens::INT) OVER (ORDER BY file_time) AS burst FROM moments) USING (file_time)
GROUP BY burst"""

STREAM_SILENT_FEEDS = """
SELECT country, file_time AS last_seen, lead(file_time) OVER (PARTITION BY country ORDER BY file_time) AS resumed_at
FROM (SELECT DISTINCT country, file_time FROM people_landing WHERE country IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(file_time) FROM people_landing)) > last_seen + INTERVAL 24 HOUR"""

STREAM_MATCH_CORRECTIONS = """
WITH feeds AS (
    SELECT *, coalesce(first_name <> '' AND last_name <> '' AND email <> '', false) AS is_complete FROM people_landing)
SELECT early.file_name, early.row_no, early.id, count(later.id) AS correction_count,
       first(later.file_name ORDER BY later.file_time, later.file_name, later.row_no) AS correction_file,
       first(later.row_no ORDER BY later.file_time, later.file_name, later.row_no) AS correction_row_no
FROM (FROM feeds WHERE NOT is_complete) early LEFT JOIN (FROM feeds WHERE is_complete) later
  ON early.id = later.id AND later.file_time BETWEEN early.file_time AND early.file_time + INTERVAL 168 HOUR
GROUP BY early.file_name, early.row_no, early.id"""
