-- stream_late_arrivals: DuckDB statement of what the query returns, over tables registered as views.
WITH lines AS (
    SELECT * FROM meter_readings
    QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1
), cells AS (
    SELECT *, trim(kwh, ' ' || chr(9)) AS t FROM lines
), vlines AS (SELECT * FROM cells WHERE zeitstempel IS NOT NULL), d AS (
    SELECT meter_id, CAST(received_at AS DATE) AS arrival_day,
           (epoch(received_at) - epoch(zeitstempel)) / 3600.0 AS delay FROM vlines
)
SELECT meter_id, arrival_day, count(*) AS n_late, max(delay) AS max_delay_hours
FROM d WHERE delay > 24 GROUP BY ALL
