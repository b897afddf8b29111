-- complete_hourly_grid: DuckDB statement of what the query returns, over tables registered as views.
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
), bounds AS (
    SELECT meter_id, min(datetime) AS f, max(datetime) AS l FROM hourly GROUP BY meter_id
), spine AS (
    SELECT meter_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS datetime FROM bounds
), grid AS (
    SELECT s.meter_id, s.datetime, h.active_losses, h.n_readings, h.meter_id IS NULL AS is_added
    FROM spine s LEFT JOIN hourly h USING (meter_id, datetime)
)
SELECT meter_id, datetime, active_losses, n_readings, is_added FROM grid
