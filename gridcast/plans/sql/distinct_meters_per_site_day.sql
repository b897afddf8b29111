-- distinct_meters_per_site_day: DuckDB statement of what the query returns, over tables registered as views.
SELECT site_id, CAST(zeitstempel - INTERVAL 15 MINUTE AS DATE) AS day,
       count(DISTINCT meter_id) AS n_meters_approx, count(*) AS n_lines
FROM meter_readings WHERE zeitstempel IS NOT NULL GROUP BY ALL
