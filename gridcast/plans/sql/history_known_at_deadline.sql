-- The state of each meter's past week at every day's 10:40 deadline, by joining days with lines.
WITH lines AS (
    SELECT * FROM meter_readings
    QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1
), cells AS (
    SELECT *, trim(kwh, ' ' || chr(9)) AS t,
           regexp_full_match(trim(kwh, ' ' || chr(9)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number
    FROM lines
), kept AS (
    SELECT meter_id, received_at, date_trunc('hour', zeitstempel - INTERVAL 15 MINUTE) AS datetime,
           CASE WHEN is_number THEN CAST(t AS DOUBLE) / 1000 ELSE 0 END AS mwh
    FROM cells WHERE zeitstempel IS NOT NULL AND (t IS NULL OR t = '' OR is_number)
), days AS (
    SELECT meter_id, unnest(generate_series(min(datetime)::DATE, max(datetime)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM kept GROUP BY meter_id
), deadlines AS (
    SELECT meter_id, day, day + INTERVAL 9 HOUR AS last_hour,
           day + CASE WHEN day >= make_date(year(day), 3, 31) - isodow(make_date(year(day), 3, 31))::INTEGER % 7
                       AND day < make_date(year(day), 10, 31) - isodow(make_date(year(day), 10, 31))::INTEGER % 7
                      THEN INTERVAL 520 MINUTE ELSE INTERVAL 580 MINUTE END AS deadline
    FROM days
), hours AS (
    SELECT d.meter_id, d.day, k.datetime, count(*) AS n, count(*) FILTER (k.received_at < d.deadline) AS known,
           sum(mwh) AS mwh, coalesce(sum(mwh) FILTER (k.received_at < d.deadline), 0) AS mwh_known
    FROM deadlines d JOIN kept k ON k.meter_id = d.meter_id
     AND k.datetime BETWEEN d.last_hour - INTERVAL 167 HOUR AND d.last_hour
    GROUP BY ALL
)
SELECT d.meter_id, d.day, count(*) FILTER (h.n = h.known) AS n_final,
       count(*) FILTER (h.known > 0 AND h.known < h.n) AS n_partial, count(*) FILTER (h.known = 0) AS n_late,
       168 - count(h.n) AS n_empty, coalesce(sum(h.mwh_known), 0) AS mwh_known, coalesce(sum(h.mwh), 0) AS mwh_final,
       max(h.datetime) FILTER (h.known > 0) AS last_known_hour
FROM deadlines d LEFT JOIN hours h ON h.meter_id = d.meter_id AND h.day = d.day
GROUP BY d.meter_id, d.day
