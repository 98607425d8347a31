"""Monthly archive resolution in DuckDB SQL. The other file queries extract ZIPs, which SQL cannot do."""

ARCHIVE_RESOLVE = """
WITH candidates AS (
    SELECT run_id, publisher, started_at, months_back, preference,
           strftime(date_trunc('month', started_at) - to_months(months_back), '%Y%m') AS archive_month,
           archive_month || '-' || publisher || '-tripdata' || ending AS wanted_name
    FROM training_runs, (SELECT DISTINCT publisher FROM trip_archives),
         (VALUES (1, 1, '.csv.zip'), (2, 1, '.zip'), (3, 2, '.csv.zip'), (4, 2, '.zip'))
             AS choices (preference, months_back, ending)
)
SELECT run_id, c.publisher, started_at::DATE AS run_date, file_name,
       CASE WHEN file_name IS NOT NULL THEN archive_month END AS archive_month,
       CASE WHEN file_name IS NOT NULL THEN months_back END AS months_back
FROM candidates c
LEFT JOIN trip_archives a ON file_name = wanted_name AND a.publisher = c.publisher AND published_at <= started_at
QUALIFY row_number() OVER (PARTITION BY run_id, c.publisher ORDER BY file_name IS NULL, preference) = 1
"""
