-- join_site_temperature: DuckDB statement of what the query returns, over tables registered as views.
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
), hourly AS (
    SELECT meter_id, date_trunc('hour', zeitstempel - INTERVAL 15 MINUTE) AS datetime,
           sum(coalesce(mwh, 0)) AS active_losses, count(*) AS n_readings
    FROM kept GROUP BY ALL
), temp_first AS (
    SELECT station_id, datetime, temp_c FROM (
        SELECT *, row_number() OVER () AS file_pos FROM temperature)
    QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY file_pos) = 1
), st AS (
    SELECT m.meter_id, s.station_id FROM meters m LEFT JOIN sites s ON s.site_id = m.site_id
)
SELECT h.meter_id, h.datetime, h.active_losses, st.station_id, t.temp_c
FROM hourly h LEFT JOIN st ON st.meter_id = h.meter_id
LEFT JOIN temp_first t ON t.station_id = st.station_id AND t.datetime = h.datetime + INTERVAL 1 HOUR
