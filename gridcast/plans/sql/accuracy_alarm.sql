-- accuracy_alarm: DuckDB statement of what the query returns, over tables registered as views.
WITH cur AS (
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
), grid_e AS (
    SELECT s.meter_id, s.datetime, h.active_losses, h.n_readings, h.meter_id IS NULL AS is_added
    FROM spine s LEFT JOIN hourly h USING (meter_id, datetime)
), tc_first AS (
    SELECT datetime, ntc_a, ntc_b, ntc_c FROM (
        SELECT *, row_number() OVER () AS file_pos FROM transfer_capacity)
    QUALIFY row_number() OVER (PARTITION BY datetime ORDER BY file_pos) = 1
), rn_first AS (
    SELECT datetime, solar_mw AS solar, wind_mw AS wind, hydro_mw AS hydro FROM (
        SELECT *, row_number() OVER () AS file_pos FROM renewables)
    QUALIFY row_number() OVER (PARTITION BY datetime ORDER BY file_pos) = 1
), joined AS (
    SELECT h.meter_id, h.datetime, h.active_losses, t.ntc_a, t.ntc_b, t.ntc_c, r.solar, r.wind, r.hydro
    FROM hourly h LEFT JOIN tc_first t USING (datetime) LEFT JOIN rn_first r USING (datetime)
), completed AS (
    SELECT s.meter_id, s.datetime, j.active_losses, j.ntc_a, j.ntc_b, j.ntc_c, j.solar, j.wind, j.hydro,
           j.meter_id IS NULL AS added
    FROM spine s LEFT JOIN joined j USING (meter_id, datetime)
), pos0 AS (
    SELECT *, epoch(datetime) / 3600.0 AS x, bool_or(added) OVER (PARTITION BY meter_id) AS any_added
    FROM completed
), nb0 AS (SELECT *,
        lag(CASE WHEN active_losses IS NOT NULL THEN {'x': x, 'y': active_losses} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b1_active_losses,
        lag(CASE WHEN active_losses IS NOT NULL THEN {'x': x, 'y': active_losses} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b2_active_losses,
        lead(CASE WHEN active_losses IS NOT NULL THEN {'x': x, 'y': active_losses} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a1_active_losses,
        lead(CASE WHEN active_losses IS NOT NULL THEN {'x': x, 'y': active_losses} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a2_active_losses
    FROM pos0), nb1 AS (SELECT *,
        lag(CASE WHEN ntc_a IS NOT NULL THEN {'x': x, 'y': ntc_a} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b1_ntc_a,
        lag(CASE WHEN ntc_a IS NOT NULL THEN {'x': x, 'y': ntc_a} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b2_ntc_a,
        lead(CASE WHEN ntc_a IS NOT NULL THEN {'x': x, 'y': ntc_a} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a1_ntc_a,
        lead(CASE WHEN ntc_a IS NOT NULL THEN {'x': x, 'y': ntc_a} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a2_ntc_a
    FROM nb0), nb2 AS (SELECT *,
        lag(CASE WHEN ntc_b IS NOT NULL THEN {'x': x, 'y': ntc_b} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b1_ntc_b,
        lag(CASE WHEN ntc_b IS NOT NULL THEN {'x': x, 'y': ntc_b} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b2_ntc_b,
        lead(CASE WHEN ntc_b IS NOT NULL THEN {'x': x, 'y': ntc_b} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a1_ntc_b,
        lead(CASE WHEN ntc_b IS NOT NULL THEN {'x': x, 'y': ntc_b} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a2_ntc_b
    FROM nb1), nb3 AS (SELECT *,
        lag(CASE WHEN ntc_c IS NOT NULL THEN {'x': x, 'y': ntc_c} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b1_ntc_c,
        lag(CASE WHEN ntc_c IS NOT NULL THEN {'x': x, 'y': ntc_c} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b2_ntc_c,
        lead(CASE WHEN ntc_c IS NOT NULL THEN {'x': x, 'y': ntc_c} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a1_ntc_c,
        lead(CASE WHEN ntc_c IS NOT NULL THEN {'x': x, 'y': ntc_c} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a2_ntc_c
    FROM nb2), nb4 AS (SELECT *,
        lag(CASE WHEN solar IS NOT NULL THEN {'x': x, 'y': solar} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b1_solar,
        lag(CASE WHEN solar IS NOT NULL THEN {'x': x, 'y': solar} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b2_solar,
        lead(CASE WHEN solar IS NOT NULL THEN {'x': x, 'y': solar} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a1_solar,
        lead(CASE WHEN solar IS NOT NULL THEN {'x': x, 'y': solar} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a2_solar
    FROM nb3), nb5 AS (SELECT *,
        lag(CASE WHEN wind IS NOT NULL THEN {'x': x, 'y': wind} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b1_wind,
        lag(CASE WHEN wind IS NOT NULL THEN {'x': x, 'y': wind} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b2_wind,
        lead(CASE WHEN wind IS NOT NULL THEN {'x': x, 'y': wind} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a1_wind,
        lead(CASE WHEN wind IS NOT NULL THEN {'x': x, 'y': wind} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a2_wind
    FROM nb4), nb6 AS (SELECT *,
        lag(CASE WHEN hydro IS NOT NULL THEN {'x': x, 'y': hydro} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b1_hydro,
        lag(CASE WHEN hydro IS NOT NULL THEN {'x': x, 'y': hydro} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS b2_hydro,
        lead(CASE WHEN hydro IS NOT NULL THEN {'x': x, 'y': hydro} END, 1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a1_hydro,
        lead(CASE WHEN hydro IS NOT NULL THEN {'x': x, 'y': hydro} END, 2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime) AS a2_hydro
    FROM nb5), interpolated AS (
    SELECT meter_id, datetime,
       CASE WHEN any_added THEN coalesce(active_losses, CASE
        WHEN b1_active_losses IS NULL OR a1_active_losses IS NULL THEN NULL
        WHEN b2_active_losses IS NOT NULL THEN (b2_active_losses.y * (x - b1_active_losses.x) / (b2_active_losses.x - b1_active_losses.x) * (x - a1_active_losses.x) / (b2_active_losses.x - a1_active_losses.x) + b1_active_losses.y * (x - b2_active_losses.x) / (b1_active_losses.x - b2_active_losses.x) * (x - a1_active_losses.x) / (b1_active_losses.x - a1_active_losses.x) + a1_active_losses.y * (x - b2_active_losses.x) / (a1_active_losses.x - b2_active_losses.x) * (x - b1_active_losses.x) / (a1_active_losses.x - b1_active_losses.x))
        WHEN a2_active_losses IS NOT NULL THEN (b1_active_losses.y * (x - a1_active_losses.x) / (b1_active_losses.x - a1_active_losses.x) * (x - a2_active_losses.x) / (b1_active_losses.x - a2_active_losses.x) + a1_active_losses.y * (x - b1_active_losses.x) / (a1_active_losses.x - b1_active_losses.x) * (x - a2_active_losses.x) / (a1_active_losses.x - a2_active_losses.x) + a2_active_losses.y * (x - b1_active_losses.x) / (a2_active_losses.x - b1_active_losses.x) * (x - a1_active_losses.x) / (a2_active_losses.x - a1_active_losses.x))
        ELSE (b1_active_losses.y * (x - a1_active_losses.x) / (b1_active_losses.x - a1_active_losses.x) + a1_active_losses.y * (x - b1_active_losses.x) / (a1_active_losses.x - b1_active_losses.x)) END) ELSE active_losses END AS active_losses,
       CASE WHEN any_added THEN coalesce(ntc_a, CASE
        WHEN b1_ntc_a IS NULL OR a1_ntc_a IS NULL THEN NULL
        WHEN b2_ntc_a IS NOT NULL THEN (b2_ntc_a.y * (x - b1_ntc_a.x) / (b2_ntc_a.x - b1_ntc_a.x) * (x - a1_ntc_a.x) / (b2_ntc_a.x - a1_ntc_a.x) + b1_ntc_a.y * (x - b2_ntc_a.x) / (b1_ntc_a.x - b2_ntc_a.x) * (x - a1_ntc_a.x) / (b1_ntc_a.x - a1_ntc_a.x) + a1_ntc_a.y * (x - b2_ntc_a.x) / (a1_ntc_a.x - b2_ntc_a.x) * (x - b1_ntc_a.x) / (a1_ntc_a.x - b1_ntc_a.x))
        WHEN a2_ntc_a IS NOT NULL THEN (b1_ntc_a.y * (x - a1_ntc_a.x) / (b1_ntc_a.x - a1_ntc_a.x) * (x - a2_ntc_a.x) / (b1_ntc_a.x - a2_ntc_a.x) + a1_ntc_a.y * (x - b1_ntc_a.x) / (a1_ntc_a.x - b1_ntc_a.x) * (x - a2_ntc_a.x) / (a1_ntc_a.x - a2_ntc_a.x) + a2_ntc_a.y * (x - b1_ntc_a.x) / (a2_ntc_a.x - b1_ntc_a.x) * (x - a1_ntc_a.x) / (a2_ntc_a.x - a1_ntc_a.x))
        ELSE (b1_ntc_a.y * (x - a1_ntc_a.x) / (b1_ntc_a.x - a1_ntc_a.x) + a1_ntc_a.y * (x - b1_ntc_a.x) / (a1_ntc_a.x - b1_ntc_a.x)) END) ELSE ntc_a END AS ntc_a,
       CASE WHEN any_added THEN coalesce(ntc_b, CASE
        WHEN b1_ntc_b IS NULL OR a1_ntc_b IS NULL THEN NULL
        WHEN b2_ntc_b IS NOT NULL THEN (b2_ntc_b.y * (x - b1_ntc_b.x) / (b2_ntc_b.x - b1_ntc_b.x) * (x - a1_ntc_b.x) / (b2_ntc_b.x - a1_ntc_b.x) + b1_ntc_b.y * (x - b2_ntc_b.x) / (b1_ntc_b.x - b2_ntc_b.x) * (x - a1_ntc_b.x) / (b1_ntc_b.x - a1_ntc_b.x) + a1_ntc_b.y * (x - b2_ntc_b.x) / (a1_ntc_b.x - b2_ntc_b.x) * (x - b1_ntc_b.x) / (a1_ntc_b.x - b1_ntc_b.x))
        WHEN a2_ntc_b IS NOT NULL THEN (b1_ntc_b.y * (x - a1_ntc_b.x) / (b1_ntc_b.x - a1_ntc_b.x) * (x - a2_ntc_b.x) / (b1_ntc_b.x - a2_ntc_b.x) + a1_ntc_b.y * (x - b1_ntc_b.x) / (a1_ntc_b.x - b1_ntc_b.x) * (x - a2_ntc_b.x) / (a1_ntc_b.x - a2_ntc_b.x) + a2_ntc_b.y * (x - b1_ntc_b.x) / (a2_ntc_b.x - b1_ntc_b.x) * (x - a1_ntc_b.x) / (a2_ntc_b.x - a1_ntc_b.x))
        ELSE (b1_ntc_b.y * (x - a1_ntc_b.x) / (b1_ntc_b.x - a1_ntc_b.x) + a1_ntc_b.y * (x - b1_ntc_b.x) / (a1_ntc_b.x - b1_ntc_b.x)) END) ELSE ntc_b END AS ntc_b,
       CASE WHEN any_added THEN coalesce(ntc_c, CASE
        WHEN b1_ntc_c IS NULL OR a1_ntc_c IS NULL THEN NULL
        WHEN b2_ntc_c IS NOT NULL THEN (b2_ntc_c.y * (x - b1_ntc_c.x) / (b2_ntc_c.x - b1_ntc_c.x) * (x - a1_ntc_c.x) / (b2_ntc_c.x - a1_ntc_c.x) + b1_ntc_c.y * (x - b2_ntc_c.x) / (b1_ntc_c.x - b2_ntc_c.x) * (x - a1_ntc_c.x) / (b1_ntc_c.x - a1_ntc_c.x) + a1_ntc_c.y * (x - b2_ntc_c.x) / (a1_ntc_c.x - b2_ntc_c.x) * (x - b1_ntc_c.x) / (a1_ntc_c.x - b1_ntc_c.x))
        WHEN a2_ntc_c IS NOT NULL THEN (b1_ntc_c.y * (x - a1_ntc_c.x) / (b1_ntc_c.x - a1_ntc_c.x) * (x - a2_ntc_c.x) / (b1_ntc_c.x - a2_ntc_c.x) + a1_ntc_c.y * (x - b1_ntc_c.x) / (a1_ntc_c.x - b1_ntc_c.x) * (x - a2_ntc_c.x) / (a1_ntc_c.x - a2_ntc_c.x) + a2_ntc_c.y * (x - b1_ntc_c.x) / (a2_ntc_c.x - b1_ntc_c.x) * (x - a1_ntc_c.x) / (a2_ntc_c.x - a1_ntc_c.x))
        ELSE (b1_ntc_c.y * (x - a1_ntc_c.x) / (b1_ntc_c.x - a1_ntc_c.x) + a1_ntc_c.y * (x - b1_ntc_c.x) / (a1_ntc_c.x - b1_ntc_c.x)) END) ELSE ntc_c END AS ntc_c,
       CASE WHEN any_added THEN coalesce(solar, CASE
        WHEN b1_solar IS NULL OR a1_solar IS NULL THEN NULL
        WHEN b2_solar IS NOT NULL THEN (b2_solar.y * (x - b1_solar.x) / (b2_solar.x - b1_solar.x) * (x - a1_solar.x) / (b2_solar.x - a1_solar.x) + b1_solar.y * (x - b2_solar.x) / (b1_solar.x - b2_solar.x) * (x - a1_solar.x) / (b1_solar.x - a1_solar.x) + a1_solar.y * (x - b2_solar.x) / (a1_solar.x - b2_solar.x) * (x - b1_solar.x) / (a1_solar.x - b1_solar.x))
        WHEN a2_solar IS NOT NULL THEN (b1_solar.y * (x - a1_solar.x) / (b1_solar.x - a1_solar.x) * (x - a2_solar.x) / (b1_solar.x - a2_solar.x) + a1_solar.y * (x - b1_solar.x) / (a1_solar.x - b1_solar.x) * (x - a2_solar.x) / (a1_solar.x - a2_solar.x) + a2_solar.y * (x - b1_solar.x) / (a2_solar.x - b1_solar.x) * (x - a1_solar.x) / (a2_solar.x - a1_solar.x))
        ELSE (b1_solar.y * (x - a1_solar.x) / (b1_solar.x - a1_solar.x) + a1_solar.y * (x - b1_solar.x) / (a1_solar.x - b1_solar.x)) END) ELSE solar END AS solar,
       CASE WHEN any_added THEN coalesce(wind, CASE
        WHEN b1_wind IS NULL OR a1_wind IS NULL THEN NULL
        WHEN b2_wind IS NOT NULL THEN (b2_wind.y * (x - b1_wind.x) / (b2_wind.x - b1_wind.x) * (x - a1_wind.x) / (b2_wind.x - a1_wind.x) + b1_wind.y * (x - b2_wind.x) / (b1_wind.x - b2_wind.x) * (x - a1_wind.x) / (b1_wind.x - a1_wind.x) + a1_wind.y * (x - b2_wind.x) / (a1_wind.x - b2_wind.x) * (x - b1_wind.x) / (a1_wind.x - b1_wind.x))
        WHEN a2_wind IS NOT NULL THEN (b1_wind.y * (x - a1_wind.x) / (b1_wind.x - a1_wind.x) * (x - a2_wind.x) / (b1_wind.x - a2_wind.x) + a1_wind.y * (x - b1_wind.x) / (a1_wind.x - b1_wind.x) * (x - a2_wind.x) / (a1_wind.x - a2_wind.x) + a2_wind.y * (x - b1_wind.x) / (a2_wind.x - b1_wind.x) * (x - a1_wind.x) / (a2_wind.x - a1_wind.x))
        ELSE (b1_wind.y * (x - a1_wind.x) / (b1_wind.x - a1_wind.x) + a1_wind.y * (x - b1_wind.x) / (a1_wind.x - b1_wind.x)) END) ELSE wind END AS wind,
       CASE WHEN any_added THEN coalesce(hydro, CASE
        WHEN b1_hydro IS NULL OR a1_hydro IS NULL THEN NULL
        WHEN b2_hydro IS NOT NULL THEN (b2_hydro.y * (x - b1_hydro.x) / (b2_hydro.x - b1_hydro.x) * (x - a1_hydro.x) / (b2_hydro.x - a1_hydro.x) + b1_hydro.y * (x - b2_hydro.x) / (b1_hydro.x - b2_hydro.x) * (x - a1_hydro.x) / (b1_hydro.x - a1_hydro.x) + a1_hydro.y * (x - b2_hydro.x) / (a1_hydro.x - b2_hydro.x) * (x - b1_hydro.x) / (a1_hydro.x - b1_hydro.x))
        WHEN a2_hydro IS NOT NULL THEN (b1_hydro.y * (x - a1_hydro.x) / (b1_hydro.x - a1_hydro.x) * (x - a2_hydro.x) / (b1_hydro.x - a2_hydro.x) + a1_hydro.y * (x - b1_hydro.x) / (a1_hydro.x - b1_hydro.x) * (x - a2_hydro.x) / (a1_hydro.x - a2_hydro.x) + a2_hydro.y * (x - b1_hydro.x) / (a2_hydro.x - b1_hydro.x) * (x - a1_hydro.x) / (a2_hydro.x - a1_hydro.x))
        ELSE (b1_hydro.y * (x - a1_hydro.x) / (b1_hydro.x - a1_hydro.x) + a1_hydro.y * (x - b1_hydro.x) / (a1_hydro.x - b1_hydro.x)) END) ELSE hydro END AS hydro
    FROM nb6
)
SELECT meter_id, datetime,
       coalesce(active_losses, last_value(active_losses IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(active_losses IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS active_losses,
       coalesce(ntc_a, last_value(ntc_a IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(ntc_a IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS ntc_a,
       coalesce(ntc_b, last_value(ntc_b IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(ntc_b IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS ntc_b,
       coalesce(ntc_c, last_value(ntc_c IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(ntc_c IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS ntc_c,
       coalesce(solar, last_value(solar IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(solar IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS solar,
       coalesce(wind, last_value(wind IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(wind IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS wind,
       coalesce(hydro, last_value(hydro IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(hydro IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY datetime
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS hydro
FROM interpolated
), pos AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY datetime) AS rn,
           count(*) OVER (PARTITION BY meter_id) AS cnt
    FROM cur
), sup AS (
    SELECT meter_id, datetime, rn, cnt, ntc_a, ntc_b, ntc_c, solar, wind, hydro,
           lag(active_losses, 1) OVER w AS x,
           [lead(active_losses, 0) OVER w, lead(active_losses, 1) OVER w, lead(active_losses, 2) OVER w, lead(active_losses, 3) OVER w, lead(active_losses, 4) OVER w, lead(active_losses, 5) OVER w, lead(active_losses, 6) OVER w, lead(active_losses, 7) OVER w, lead(active_losses, 8) OVER w, lead(active_losses, 9) OVER w, lead(active_losses, 10) OVER w, lead(active_losses, 11) OVER w, lead(active_losses, 12) OVER w, lead(active_losses, 13) OVER w, lead(active_losses, 14) OVER w, lead(active_losses, 15) OVER w, lead(active_losses, 16) OVER w, lead(active_losses, 17) OVER w, lead(active_losses, 18) OVER w, lead(active_losses, 19) OVER w, lead(active_losses, 20) OVER w, lead(active_losses, 21) OVER w, lead(active_losses, 22) OVER w, lead(active_losses, 23) OVER w] AS ys,
           [lag(active_losses, 24) OVER w, lag(active_losses, 23) OVER w, lag(active_losses, 22) OVER w, lag(active_losses, 21) OVER w, lag(active_losses, 20) OVER w, lag(active_losses, 19) OVER w, lag(active_losses, 18) OVER w, lag(active_losses, 17) OVER w, lag(active_losses, 16) OVER w, lag(active_losses, 15) OVER w, lag(active_losses, 14) OVER w, lag(active_losses, 13) OVER w, lag(active_losses, 12) OVER w, lag(active_losses, 11) OVER w, lag(active_losses, 10) OVER w, lag(active_losses, 9) OVER w, lag(active_losses, 8) OVER w, lag(active_losses, 7) OVER w, lag(active_losses, 6) OVER w, lag(active_losses, 5) OVER w, lag(active_losses, 4) OVER w, lag(active_losses, 3) OVER w, lag(active_losses, 2) OVER w, lag(active_losses, 1) OVER w] AS naive
    FROM pos WINDOW w AS (PARTITION BY meter_id ORDER BY datetime)
), complete AS (
    SELECT *, CASE WHEN datetime <= TIMESTAMP '2020-12-31 23:00:00' THEN 'train' ELSE 'test' END AS split
    FROM sup
    WHERE rn > 168 AND rn <= cnt - 23
      AND ntc_a IS NOT NULL AND ntc_b IS NOT NULL AND ntc_c IS NOT NULL
      AND solar IS NOT NULL AND wind IS NOT NULL AND hydro IS NOT NULL
      AND datetime >= TIMESTAMP '2019-01-01 00:00:00'
), long AS (
    SELECT meter_id, datetime, split, x, unnest(generate_series(0, 23)) AS horizon,
           unnest(ys) AS actual, unnest(naive) AS naive_prediction
    FROM complete
), coef AS (
    SELECT horizon, regr_intercept(actual, x) AS a, regr_slope(actual, x) AS b
    FROM long WHERE split = 'train' GROUP BY horizon
), pairs AS (
    SELECT l.meter_id, l.datetime, CAST(l.horizon AS INTEGER) AS horizon,
           l.datetime + l.horizon * INTERVAL 1 HOUR AS target_time,
           l.actual, c.a + c.b * l.x AS prediction
    FROM long l JOIN coef c USING (horizon) WHERE l.split = 'test'
), d AS (SELECT *, CAST(target_time AS DATE) AS day FROM pairs)
SELECT meter_id, day, count(*) AS n_pairs,
       avg(abs(actual - prediction) / greatest(abs(actual), 2.220446049250313e-16)) AS mape,
       avg(abs(actual - prediction) / greatest(abs(actual), 2.220446049250313e-16)) > 0.25 AS alarm
FROM d GROUP BY meter_id, day
