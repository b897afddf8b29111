-- interpolate_gaps_quadratic: DuckDB statement of what the query returns, over tables registered as views.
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
), pos AS (
    SELECT meter_id, datetime, active_losses, epoch(datetime) / 3600.0 AS x FROM grid
), nb AS (SELECT *,
        lag(CASE WHEN active_losses IS NOT NULL THEN {'x': x, 'y': active_losses} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b1_active_losses,
        lag(CASE WHEN active_losses IS NOT NULL THEN {'x': x, 'y': active_losses} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b2_active_losses,
        lead(CASE WHEN active_losses IS NOT NULL THEN {'x': x, 'y': active_losses} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a1_active_losses,
        lead(CASE WHEN active_losses IS NOT NULL THEN {'x': x, 'y': active_losses} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a2_active_losses
    FROM pos)
SELECT meter_id, datetime, coalesce(active_losses, CASE
        WHEN b1_active_losses IS NULL OR a1_active_losses IS NULL THEN NULL
        WHEN b2_active_losses IS NOT NULL THEN (b2_active_losses.y * (x - b1_active_losses.x) / (b2_active_losses.x - b1_active_losses.x) * (x - a1_active_losses.x) / (b2_active_losses.x - a1_active_losses.x) + b1_active_losses.y * (x - b2_active_losses.x) / (b1_active_losses.x - b2_active_losses.x) * (x - a1_active_losses.x) / (b1_active_losses.x - a1_active_losses.x) + a1_active_losses.y * (x - b2_active_losses.x) / (a1_active_losses.x - b2_active_losses.x) * (x - b1_active_losses.x) / (a1_active_losses.x - b1_active_losses.x))
        WHEN a2_active_losses IS NOT NULL THEN (b1_active_losses.y * (x - a1_active_losses.x) / (b1_active_losses.x - a1_active_losses.x) * (x - a2_active_losses.x) / (b1_active_losses.x - a2_active_losses.x) + a1_active_losses.y * (x - b1_active_losses.x) / (a1_active_losses.x - b1_active_losses.x) * (x - a2_active_losses.x) / (a1_active_losses.x - a2_active_losses.x) + a2_active_losses.y * (x - b1_active_losses.x) / (a2_active_losses.x - b1_active_losses.x) * (x - a1_active_losses.x) / (a2_active_losses.x - a1_active_losses.x))
        ELSE (b1_active_losses.y * (x - a1_active_losses.x) / (b1_active_losses.x - a1_active_losses.x) + a1_active_losses.y * (x - b1_active_losses.x) / (a1_active_losses.x - b1_active_losses.x)) END) AS active_losses FROM nb
