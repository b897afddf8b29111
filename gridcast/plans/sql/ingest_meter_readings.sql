-- ingest_meter_readings: DuckDB statement of what the query returns, over tables registered as views.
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
)
SELECT meter_id, site_id, zeitstempel, mwh, source_file, line_no, received_at FROM kept
