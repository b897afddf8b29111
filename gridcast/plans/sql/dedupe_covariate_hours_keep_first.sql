-- dedupe_covariate_hours_keep_first: DuckDB statement of what the query returns, over tables registered as views.
WITH tc_first AS (
    SELECT datetime, ntc_a, ntc_b, ntc_c FROM (
        SELECT *, row_number() OVER () AS file_pos FROM transfer_capacity)
    QUALIFY row_number() OVER (PARTITION BY datetime ORDER BY file_pos) = 1
), rn_first AS (
    SELECT datetime, solar_mw AS solar, wind_mw AS wind, hydro_mw AS hydro FROM (
        SELECT *, row_number() OVER () AS file_pos FROM renewables)
    QUALIFY row_number() OVER (PARTITION BY datetime ORDER BY file_pos) = 1
)
SELECT datetime, ntc_a, ntc_b, ntc_c FROM tc_first
