-- meter_coverage_report: DuckDB statement of what the query returns, over tables registered as views.
WITH lines AS (
    SELECT * FROM meter_readings
    QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1
), cells AS (
    SELECT *, trim(kwh, ' ' || chr(9)) AS t FROM lines
), vlines AS (SELECT * FROM cells WHERE zeitstempel IS NOT NULL), agg AS (
    SELECT meter_id, min(zeitstempel) AS first_stamp, max(zeitstempel) AS last_stamp,
           count(DISTINCT zeitstempel) AS n_stamps,
           sum(CASE WHEN t IS NULL OR t = '' THEN 1 ELSE 0 END) AS n_missing,
           sum(CASE WHEN t IS NOT NULL AND t <> '' AND NOT regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 0 END) AS n_bad
    FROM vlines GROUP BY meter_id
)
SELECT meter_id, first_stamp, last_stamp,
       CAST((epoch(last_stamp) - epoch(first_stamp)) / 900 AS BIGINT) + 1 AS expected,
       n_stamps, n_missing, n_bad,
       n_stamps / (CAST((epoch(last_stamp) - epoch(first_stamp)) / 900 AS BIGINT) + 1) AS coverage
FROM agg
