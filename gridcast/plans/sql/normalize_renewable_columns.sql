-- normalize_renewable_columns: DuckDB statement of what the query returns, over tables registered as views.
SELECT datetime, solar_mw AS solar, wind_mw AS wind, hydro_mw AS hydro FROM renewables
