-- parse_kwh_to_mwh: DuckDB statement of what the query returns, over tables registered as views.
WITH c AS (SELECT *, trim(kwh, ' ' || chr(9)) AS t FROM meter_readings)
SELECT meter_id, source_file, line_no, kwh,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t AS DOUBLE) / 1000 END AS mwh,
       CASE WHEN t IS NULL OR t = '' THEN 'missing'
            WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'ok' ELSE 'bad_number' END AS status
FROM c
