-- irregular_reading_hours: DuckDB statement of what the query returns, over tables registered as views.
WITH lines AS (
    SELECT * FROM meter_readings
    QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1
), cells AS (
    SELECT *, trim(kwh, ' ' || chr(9)) AS t FROM lines
), vlines AS (SELECT * FROM cells WHERE zeitstempel IS NOT NULL)
SELECT meter_id, date_trunc('hour', zeitstempel - INTERVAL 15 MINUTE) AS hour,
       count(*) AS n_lines, count(DISTINCT zeitstempel) AS n_stamps
FROM vlines GROUP BY ALL HAVING count(*) <> 4
