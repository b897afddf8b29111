-- holiday_effect_by_site: DuckDB statement of what the query returns, over tables registered as views.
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
), hd AS (
    SELECT DISTINCT holiday_date FROM holidays WHERE canton IS NULL
), f AS (
    SELECT s.*, hd.holiday_date IS NOT NULL AS hol FROM site_hourly s
    LEFT JOIN hd ON hd.holiday_date = CAST(s.datetime AS DATE)
), agg AS (
    SELECT site_id, avg(CASE WHEN hol THEN energy_mwh END) AS holiday_mean,
           avg(CASE WHEN isodow(datetime) <= 5 AND NOT hol THEN energy_mwh END) AS weekday_mean,
           sum(CASE WHEN hol THEN 1 ELSE 0 END) AS n_holiday_hours,
           sum(CASE WHEN isodow(datetime) <= 5 AND NOT hol THEN 1 ELSE 0 END) AS n_weekday_hours
    FROM f GROUP BY site_id
)
SELECT site_id, holiday_mean, weekday_mean,
       CASE WHEN weekday_mean <> 0 THEN holiday_mean / weekday_mean END AS ratio,
       n_holiday_hours, n_weekday_hours
FROM agg
