-- covariate_gap_report: DuckDB statement of what the query returns, over tables registered as views.
WITH cells AS (
    SELECT 'transfer_capacity' AS table_name, CAST(NULL AS BIGINT) AS station_id, datetime, column_name, v
    FROM transfer_capacity UNPIVOT INCLUDE NULLS (v FOR column_name IN (ntc_a, ntc_b, ntc_c))
    UNION ALL
    SELECT 'renewables', NULL, datetime, replace(column_name, '_mw', ''), v
    FROM renewables UNPIVOT INCLUDE NULLS (v FOR column_name IN (solar_mw, wind_mw, hydro_mw))
    UNION ALL
    SELECT 'temperature', station_id, datetime, column_name, v
    FROM temperature UNPIVOT INCLUDE NULLS (v FOR column_name IN (temp_c))
), per_hour AS (
    SELECT table_name, station_id, column_name, datetime, max(CASE WHEN v IS NOT NULL THEN 1 ELSE 0 END) AS known
    FROM cells WHERE datetime BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2021-12-31 23:00:00'
    GROUP BY ALL
), series AS (SELECT DISTINCT table_name, station_id, column_name FROM per_hour
), spine AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2019-01-01 00:00:00', TIMESTAMP '2021-12-31 23:00:00', INTERVAL 1 HOUR)) AS datetime
    FROM series
), full_ AS (
    SELECT s.*, p.known FROM spine s LEFT JOIN per_hour p
    ON s.table_name = p.table_name AND s.station_id IS NOT DISTINCT FROM p.station_id
       AND s.column_name = p.column_name AND s.datetime = p.datetime
), runs AS (
    SELECT table_name, station_id, column_name, count(*) AS len FROM (
        SELECT *, epoch(datetime) / 3600 - row_number() OVER (PARTITION BY table_name, station_id, column_name ORDER BY datetime) AS grp
        FROM full_ WHERE coalesce(known, 0) = 0)
    GROUP BY table_name, station_id, column_name, grp
), longest AS (
    SELECT table_name, station_id, column_name, max(len) AS longest_gap FROM runs GROUP BY ALL
)
SELECT f.table_name, f.station_id, f.column_name,
       sum(CASE WHEN known IS NULL THEN 1 ELSE 0 END) AS missing_hours,
       sum(CASE WHEN known = 0 THEN 1 ELSE 0 END) AS null_cells,
       coalesce(max(l.longest_gap), 0) AS longest_gap
FROM full_ f LEFT JOIN longest l ON f.table_name = l.table_name AND f.station_id IS NOT DISTINCT FROM l.station_id
     AND f.column_name = l.column_name
GROUP BY f.table_name, f.station_id, f.column_name
