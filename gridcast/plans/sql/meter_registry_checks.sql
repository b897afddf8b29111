-- meter_registry_checks: DuckDB statement of what the query returns, over tables registered as views.
WITH lines AS (
    SELECT * FROM meter_readings
    QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1
), cells AS (
    SELECT *, trim(kwh, ' ' || chr(9)) AS t FROM lines
), vlines AS (SELECT * FROM cells WHERE zeitstempel IS NOT NULL), j AS (
    SELECT v.meter_id, v.site_id, v.zeitstempel, m.meter_id IS NOT NULL AS known, m.site_id AS msite,
           m.installed_on, m.removed_on
    FROM vlines v LEFT JOIN meters m ON m.meter_id = v.meter_id
), issues AS (
    SELECT meter_id, zeitstempel, 'unknown_meter' AS issue FROM j WHERE NOT known
    UNION ALL SELECT meter_id, zeitstempel, 'site_mismatch' FROM j WHERE known AND site_id IS DISTINCT FROM msite
    UNION ALL SELECT meter_id, zeitstempel, 'before_install' FROM j WHERE CAST(zeitstempel AS DATE) < installed_on
    UNION ALL SELECT meter_id, zeitstempel, 'after_removal' FROM j WHERE removed_on IS NOT NULL AND CAST(zeitstempel AS DATE) > removed_on
)
SELECT meter_id, issue, count(*) AS n_lines, min(zeitstempel) AS first_stamp, max(zeitstempel) AS last_stamp
FROM issues GROUP BY meter_id, issue
