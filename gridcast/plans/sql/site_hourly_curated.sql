-- site_hourly_curated: DuckDB statement of what the query returns, over tables registered as views.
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
), b AS (
    SELECT site_id, min(datetime) AS f, max(datetime) AS l FROM site_hourly GROUP BY site_id
), spine AS (
    SELECT site_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS datetime FROM b
), g AS (
    SELECT s.site_id, s.datetime, h.energy_mwh, h.n_meters, h.site_id IS NULL AS filled
    FROM spine s LEFT JOIN site_hourly h USING (site_id, datetime)
)
SELECT site_id, datetime,
       coalesce(energy_mwh,
                last_value(energy_mwh IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY datetime
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(energy_mwh IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY datetime
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS energy_mwh,
       coalesce(n_meters, 0) AS n_meters, filled
FROM g
