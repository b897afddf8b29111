-- duplicate_covariate_hours: DuckDB statement of what the query returns, over tables registered as views.
SELECT 'transfer_capacity' AS table_name, CAST(NULL AS BIGINT) AS station_id, datetime,
       count(*) AS n_rows, count(DISTINCT (ntc_a, ntc_b, ntc_c)) AS n_distinct
FROM transfer_capacity GROUP BY datetime HAVING count(*) > 1
UNION ALL
SELECT 'renewables', NULL, datetime, count(*), count(DISTINCT (solar_mw, wind_mw, hydro_mw))
FROM renewables GROUP BY datetime HAVING count(*) > 1
UNION ALL
SELECT 'temperature', station_id, datetime, count(*), count(DISTINCT temp_c) + max(CASE WHEN temp_c IS NULL THEN 1 ELSE 0 END)
FROM temperature GROUP BY station_id, datetime HAVING count(*) > 1
