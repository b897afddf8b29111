-- duplicate_reading_stamps: DuckDB statement of what the query returns, over tables registered as views.
WITH lines AS (
    SELECT * FROM meter_readings
    QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1
), cells AS (
    SELECT *, trim(kwh, ' ' || chr(9)) AS t FROM lines
), vlines AS (SELECT * FROM cells WHERE zeitstempel IS NOT NULL)
SELECT meter_id, zeitstempel, count(*) AS n_lines,
       count(DISTINCT t) + max(CASE WHEN t IS NULL THEN 1 ELSE 0 END) AS n_values
FROM vlines GROUP BY meter_id, zeitstempel HAVING count(*) >= 2
