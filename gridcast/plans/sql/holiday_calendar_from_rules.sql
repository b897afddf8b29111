-- holiday_calendar_from_rules: DuckDB statement of what the query returns, over tables registered as views.
WITH years AS (
    SELECT DISTINCT CAST(year(zeitstempel) AS INTEGER) AS y FROM meter_readings WHERE zeitstempel IS NOT NULL
), e AS (
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM years
), e2 AS (
    SELECT *, b // 4 AS d, b % 4 AS ee, (b + 8) // 25 AS f, c // 4 AS i, c % 4 AS k FROM e
), e3 AS (
    SELECT *, (b - f + 1) // 3 AS g FROM e2
), e4 AS (
    SELECT *, (19 * a + b - d - g + 15) % 30 AS h FROM e3
), e5 AS (
    SELECT *, (32 + 2 * ee + 2 * i - h - k) % 7 AS l FROM e4
), e6 AS (
    SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM e5
), easter AS (
    SELECT y, make_date(y, (h + l - 7 * m + 114) // 31, (h + l - 7 * m + 114) % 31 + 1) AS es FROM e6
)
SELECT 'New Year''s Day' AS holiday_name, make_date(y, 1, 1) AS holiday_date FROM years
UNION ALL SELECT 'Ascension Day', CAST(es + INTERVAL 39 DAY AS DATE) FROM easter
UNION ALL SELECT 'National Day', make_date(y, 8, 1) FROM years
UNION ALL SELECT 'Christmas Day', make_date(y, 12, 25) FROM years
