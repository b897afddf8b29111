-- energy_temperature_correlation: DuckDB statement of what the query returns, over tables registered as views.
WITH lines AS (
    SELECT * FROM meter_readings
    QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1
), cells AS (
    SELECT *, trim(kwh, ' ' || chr(9)) AS t FROM lines
), kept AS (
    SELECT meter_id, site_id, zeitstempel, source_file, line_no, received_at,
           CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t AS DOUBLE) / 1000 END AS mwh
    FROM cells
    WHERE zeitstempel IS NOT NULL
      AND (t IS NULL OR t = '' OR regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
), site_hourly AS (
    SELECT site_id, date_trunc('hour', zeitstempel - INTERVAL 15 MINUTE) AS datetime,
           sum(coalesce(mwh, 0)) AS energy_mwh, count(DISTINCT meter_id) AS n_meters,
           count(*) AS n_readings
    FROM kept GROUP BY ALL
), temp_first AS (
    SELECT station_id, datetime, temp_c FROM (
        SELECT *, row_number() OVER () AS file_pos FROM temperature)
    QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY file_pos) = 1
), pairs AS (
    SELECT h.site_id, h.energy_mwh, t.temp_c FROM site_hourly h
    JOIN sites s ON s.site_id = h.site_id
    JOIN temp_first t ON t.station_id = s.station_id AND t.datetime = h.datetime
    WHERE t.temp_c IS NOT NULL
), agg AS (
    SELECT site_id, count(*) AS n_pairs, covar_pop(energy_mwh, temp_c) AS c,
           stddev_pop(energy_mwh) AS sx, stddev_pop(temp_c) AS sy
    FROM pairs GROUP BY site_id
)
SELECT s.site_id, coalesce(a.n_pairs, 0) AS n_pairs,
       CASE WHEN a.n_pairs >= 2 AND a.sx > 0 AND a.sy > 0 THEN a.c / (a.sx * a.sy) END AS corr
FROM (SELECT DISTINCT site_id FROM site_hourly) s LEFT JOIN agg a USING (site_id)
